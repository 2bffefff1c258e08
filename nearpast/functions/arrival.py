"""Log metadata columns and ingestion delay expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros

from nearpast.functions.times import Duration, micros, millis_between

RECORD_KEY = "rowkey"
EVENT_TIME = "event_time"
INGEST_TIME = "ingest_time"
POSITION = ("partition_id", "log_offset")
ARRIVAL = (INGEST_TIME, *POSITION)


def delay_ms(time_col: str = EVENT_TIME) -> Column:
    """Return the ingestion delay in milliseconds, negative if the producer's clock was ahead."""
    return millis_between(time_col, INGEST_TIME)


def later_than(max_delay: Duration, time_col: str = EVENT_TIME) -> Column:
    """Return whether the ingestion delay exceeds `max_delay`, or null if a timestamp is missing."""
    return unix_micros(INGEST_TIME) - unix_micros(time_col) > micros(max_delay)
