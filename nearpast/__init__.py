"""As-of joins on Spark: match each event to the nearest past event in another table or stream."""

from nearpast.functions.latest import latest, newest
from nearpast.operators.interval_join import interval_join
from nearpast.operators.latest_join import join_to_latest
from nearpast.operators.match import Match
from nearpast.session import build_session
from nearpast.sources.topics import Topics, declare_stream
from nearpast.streaming.retention import Retention

__all__ = [
    "Match",
    "Retention",
    "Topics",
    "build_session",
    "declare_stream",
    "interval_join",
    "join_to_latest",
    "latest",
    "newest",
]
