"""Allowed lateness and state retention for streams.

A standard watermark tracks the maximum event time, so one gateway whose clock is a year
ahead would make every other record late. Here lateness depends only on a record's own delay,
and time advances with ingestion. Results therefore don't depend on batch sizes or restarts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME, later_than
from nearpast.functions.times import Duration, interval_text, parse_duration


class OutOfOrderError(RuntimeError):
    """Records within the retention period were read after the state they need was evicted."""

    def __init__(self) -> None:
        super().__init__(
            "records were read further out of arrival order than the retention's 'disorder' "
            "allows; recalculate into a new output with a greater value"
        )


@dataclass(frozen=True)
class Retention:
    """The limits that bound the state of a stream.

    Attributes:
        period: records ingested more than this after their event time are ignored.
        disorder: how far out of order ingest times may be as a topic is read, for instance
            because one partition is read ahead of another. State is kept that much longer.
            Records that are read even later require a scan of the stored topics.
    """

    period: Duration = "PT1H"
    disorder: Duration = "PT5M"

    @property
    def lag(self) -> timedelta:
        """The maximum lag of an unread record's event time behind the latest ingest time."""
        return parse_duration(self.period) + parse_duration(self.disorder)

    def admit(self, df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
        """Keep records that have a non-null `time_col` and were ingested at most `period` later."""
        return df.where(~later_than(self.period, time_col))

    def watermarked(self, df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
        """Apply `admit` and add a watermark that future-dated records don't advance."""
        accepted_df = self.admit(df, time_col)
        is_future_dated = col(time_col) > col(INGEST_TIME)
        # Spark also drops records that lie exactly on the watermark.
        delay = interval_text(self.lag + timedelta(milliseconds=1))
        watermarked_df = accepted_df.where(~is_future_dated).withWatermark(
            time_col, delay
        )
        return watermarked_df.unionByName(accepted_df.where(is_future_dated))
