"""The join condition that determines which right records match a left record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME
from nearpast.functions.fields import quoted
from nearpast.functions.times import Duration, parse_duration


@dataclass(frozen=True)
class Match:
    """A temporal join condition: equal keys, and a right timestamp at or before the left one.

    Both sides use the same column names. A null timestamp never matches.

    Attributes:
        on: join keys that must be equal and non-null.
        where: join keys compared with null-safe equality; arrays and structs
            are compared element by element.
        within: the maximum age of a right record, inclusive; None for no limit.
        time: the time column that orders records.
        ties: right columns that break ties between equal timestamps; the greatest is chosen.
    """

    on: Sequence[str] = ()
    where: Sequence[str] = ()
    within: Duration | None = None
    time: str = EVENT_TIME
    ties: Sequence[str] = ARRIVAL

    def __post_init__(self) -> None:
        for name in ("on", "where", "ties"):
            cols = getattr(self, name)
            object.__setattr__(
                self, name, (cols,) if isinstance(cols, str) else tuple(cols)
            )
        if self.within is not None:
            object.__setattr__(self, "within", parse_duration(self.within))

    @property
    def keys(self) -> list[str]:
        """All join keys, which together identify a series of records."""
        return [*self.on, *self.where]

    @property
    def window(self) -> timedelta:
        """The `within` duration, for operators that require a bounded window. Raises if unset."""
        if self.within is None:
            raise ValueError("this operator needs a match with a window ('within')")
        return parse_duration(self.within)

    def matchable(self, df: DataFrame) -> DataFrame:
        """Filter out records with a null timestamp or `on` key, which can never match."""
        required_cols = (self.time, *self.on)
        return df.where(
            " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols)
        )


def check_join_type(how: str) -> None:
    """Raise ValueError unless `how` is a supported join type: "inner" or "left"."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
