"""A buffer of recent topic records, stored as a plain Parquet table partitioned by event time.

Topics are stored in arrival order, and one bad timestamp per file defeats min/max data skipping.
This table lets a job read just the hours that it needs. It is only an optimization: evicted
records remain in the topics. Times are in microseconds since the epoch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.types import StructType

from nearpast.functions.arrival import EVENT_TIME
from nearpast.functions.times import DAY, HOUR, floor_to, instant, micros
from nearpast.operators.timeline import slices_between
from nearpast.session import PARQUET_SETTINGS, default_settings
from nearpast.sources.files import HadoopDirectory

_HOUR, _DAY = micros(HOUR), micros(DAY)
# Above this many hours, filtering on them saves little and bloats the query plan.
_MAX_LISTED_HOURS = 200


def is_at_or_after(
    cutoff: int | None, lookback: int = 0, time_col: Column | None = None
) -> Column:
    """Test `time_col` (default: event time) >= `cutoff - lookback`; true if `cutoff` is None."""
    if cutoff is None:
        return lit(True)
    return (col(EVENT_TIME) if time_col is None else time_col) >= instant(
        cutoff - lookback
    )


@dataclass(frozen=True)
class HourFilter:
    """Restricts a scan to the UTC hours beginning at `starts`; None selects all hours."""

    starts: frozenset[int] | None = None

    @classmethod
    def around(
        cls, df: DataFrame, time_col: Column | str, reach: int = 0
    ) -> HourFilter:
        """Build a filter covering at least the hours within `reach` of any row's timestamp."""
        time_micros = unix_micros(time_col)
        hours_df = df.select(
            slices_between(time_micros - reach, time_micros + reach, _HOUR)
        ).distinct()
        starts = frozenset(start for (start,) in hours_df.take(_MAX_LISTED_HOURS + 1))
        return cls(starts if len(starts) <= _MAX_LISTED_HOURS else None)

    def hold(self, time_col: Column) -> Column:
        """Test whether `time_col` is in these hours, in a form that allows Parquet pushdown."""
        if self.starts is None:
            return lit(True)
        ends = {start + _HOUR for start in self.starts}
        ranges = zip(sorted(self.starts - ends), sorted(ends - self.starts))
        predicates = (
            (time_col >= instant(start)) & (time_col < instant(end))
            for start, end in ranges
        )
        return reduce(or_, predicates, lit(False))


class RecentRecords:
    """Buffers records in `until=<time>` partitions, each named for the end of its hour or day.

    Attributes:
        start: the event time from which the table is complete; None if nothing has been evicted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._made: set[str] = set()
        self.start = max(
            map(_parse_partition_time, self._folder.names("_start_*")), default=None
        )

    def read(self, schema: StructType, hours: HourFilter) -> DataFrame:
        """Read the records in `hours`, skipping all other partitions."""
        ends = set(map(_parse_partition_time, self._folder.names("until=*")))
        if hours.starts is not None:
            ends &= {
                hour - hour % step + step
                for hour in hours.starts
                for step in (_HOUR, _DAY)
            }
        partitions = (
            f"until={end}" for end in ends if self.start is None or end > self.start
        )
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(self._folder.child, partitions))
        return df.where(is_at_or_after(self.start) & hours.hold(col(EVENT_TIME)))

    def add(self, df: DataFrame, now: int, retain_from: int | None) -> None:
        """Append the records that `release(retain_from)` would retain.

        Records far from `now` are partitioned by day, so clock skew doesn't create many files.
        """
        event_time = unix_micros(EVENT_TIME)
        step = when(F.abs(event_time - now) < 3 * _HOUR, _HOUR).otherwise(_DAY)
        retained_df = df.where(is_at_or_after(self.start_after(retain_from)))
        retained_df = retained_df.withColumn(
            "until", floor_to(event_time, step) + step
        ).hint("rebalance", "until")
        existing_partitions = set(self._folder.names("until=*"))
        with default_settings(df.sparkSession, PARQUET_SETTINGS):
            retained_df.write.mode("append").partitionBy("until").parquet(
                self._folder.path
            )
        self._made |= set(self._folder.names("until=*")) - existing_partitions

    def release(self, retain_from: int | None) -> None:
        """Evict whole hours before `retain_from`, deleting only paths this instance created."""
        start = self.start_after(retain_from)
        if start != self.start:
            self._folder.create(marker := f"_start_{start}")
            self.start = start
            expired = {
                name for name in self._made if _parse_partition_time(name) <= start
            }
            for name in expired:
                self._folder.remove(name)
            self._made = self._made - expired | {marker}

    def start_after(self, retain_from: int | None) -> int | None:
        """Return the value that `start` will have after `release(retain_from)`."""
        if retain_from is None or (self.start is not None and retain_from < self.start):
            return self.start
        return retain_from - retain_from % _HOUR


def _parse_partition_time(name: str) -> int:
    return int(re.split("[=_]", name)[-1])
