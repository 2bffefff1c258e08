"""Operators based on arrival order: lateness flags, stream time and re-keying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, when

from nearpast.functions.arrival import EVENT_TIME, RECORD_KEY, delay_ms, later_than
from nearpast.functions.times import Duration, millis_between
from nearpast.operators.running import MAX, SUM, running_by_arrival, running_by_offset

STREAM_TIME = "stream_time"


def flag_lateness(
    df: DataFrame, keys: Sequence[str], late_after: Duration
) -> DataFrame:
    """Set `kind` to the first that applies of `out_of_order`, `late` and `on_time`.

    `behind_ms` is how far a record lags the maximum event time of its key's earlier arrivals;
    a positive value marks it out of order. `delay_ms` is its ingestion delay. Records with a
    null event time are dropped.
    """
    timestamped = df.where(col(EVENT_TIME).isNotNull()).withColumn(
        "_newest", col(EVENT_TIME)
    )
    behind_ms = greatest(millis_between(EVENT_TIME, "_newest"), lit(0))
    kind = when(behind_ms > 0, "out_of_order").when(later_than(late_after), "late")
    flags = {
        "delay_ms": delay_ms(),
        "behind_ms": behind_ms,
        "kind": kind.otherwise("on_time"),
    }
    return (
        running_by_arrival(timestamped, keys, {"_newest": MAX})
        .withColumns(flags)
        .drop("_newest")
    )


def with_stream_time(df: DataFrame) -> DataFrame:
    """Add `stream_time`: the maximum event time over all earlier offsets in the partition."""
    return running_by_offset(
        df.withColumn(STREAM_TIME, col(EVENT_TIME)), {STREAM_TIME: MAX}
    )


def rekey(df: DataFrame, key_col: str, num_partitions: int) -> DataFrame:
    """Copy `key_col` to `new_key`, dropping rows where it is null; rename `rowkey` to `old_key`.

    `key_seq` numbers each key's records from 1 in arrival order. `new_partition` depends only
    on the key, so topics that are re-keyed separately end up co-partitioned.
    """
    keyed = df.where(col(key_col).isNotNull()).withColumn("key_seq", lit(1))
    numbered = running_by_arrival(keyed, [key_col], {"key_seq": SUM})
    return numbered.withColumnRenamed(RECORD_KEY, "old_key").withColumns(
        {
            "new_key": col(key_col),
            "key_seq": coalesce("key_seq", lit(0)) + 1,
            "new_partition": pmod(F.hash(col(key_col).cast("string")), num_partitions),
        }
    )
