"""Changelog operators with last-write-wins semantics per key.

A changelog is a topic whose value is the struct `payload`. A null payload is a tombstone
that deletes its key; a payload of null fields is not. Records with a null key are ignored,
and duplicate deliveries of a record count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME, POSITION, RECORD_KEY
from nearpast.functions.latest import latest
from nearpast.functions.times import (
    Duration,
    parse_duration,
    shifted,
    truncate,
    utc_date,
)
from nearpast.operators.running import SUM, running
from nearpast.plans.lookups import lookup_join

PAYLOAD = "payload"

# Tombstones are numbered within 2**16 buckets of their keys' 64-bit hashes.
_HASH_BITS_PER_SLICE = 48


def get_latest_changes(
    log: DataFrame, *group_by: Column, counted: bool = False
) -> DataFrame:
    """Return the latest record by arrival for each key and `group_by`, including tombstones.

    If `counted` is set, add `n_changes`, the number of distinct records in the group.
    Otherwise, `log` may be a streaming DataFrame.
    """
    aggregates = [latest(struct(*POSITION, INGEST_TIME, PAYLOAD)).alias("_last")]
    keyed = log.where(col(RECORD_KEY).isNotNull())
    if counted:
        keyed = keyed.distinct()
        aggregates.append(count("*").alias("n_changes"))
    return (
        keyed.groupBy(*group_by, RECORD_KEY)
        .agg(*aggregates)
        .select("*", "_last.*")
        .drop("_last")
    )


def compact(log: DataFrame) -> DataFrame:
    """Keep the latest record per key, with `n_changes`. The result is also a changelog."""
    return get_latest_changes(log, counted=True)


def compact_by_interval(log: DataFrame, interval: Duration) -> DataFrame:
    """Keep the latest record per key and ingest-time `interval_start`, with `n_replaced`."""
    start = truncate(INGEST_TIME, interval).alias("interval_start")
    compacted = get_latest_changes(log, start, counted=True)
    return compacted.withColumn("n_replaced", col("n_changes") - 1).drop("n_changes")


def build_daily_snapshots(log: DataFrame) -> DataFrame:
    """Return each key's active record at the end of every UTC `snapshot_day` with ingested data."""
    day = utc_date(INGEST_TIME)
    days = log.select(day.alias("snapshot_day")).distinct()
    last_day = days.select(F.max("snapshot_day")).scalar()

    # A key has at most one row per day here, so this window is small even for a hot key.
    next_change = lead("_day").over(Window.partitionBy(RECORD_KEY).orderBy("_day"))
    daily = get_latest_changes(log, day.alias("_day")).withColumn(
        "_until", date_sub(next_change, 1)
    )
    active = daily.where(col(PAYLOAD).isNotNull())
    intervals = active.withColumn("_until", coalesce("_until", last_day))
    forward_filled = intervals.withColumn(
        "snapshot_day", explode(sequence("_day", "_until"))
    )
    return lookup_join(forward_filled, days, ["snapshot_day"], "left_semi").drop(
        "_day", "_until"
    )


def build_expiry_tombstones(log: DataFrame, max_age: Duration) -> DataFrame:
    """Build tombstones for keys whose `last_time` is over `max_age` before the latest ingest time.

    `last_time` is the payload's event time, falling back to the ingest time. Each tombstone
    gets an unused offset in its key's partition and the log's latest ingest time.
    """
    now = log.select(F.max(INGEST_TIME)).scalar()
    last_time = coalesce(f"{PAYLOAD}.{EVENT_TIME}", INGEST_TIME)
    active = get_latest_changes(log).where(col(PAYLOAD).isNotNull())
    keys = active.select(
        RECORD_KEY, "partition_id", last_time.alias("last_time"), now.alias("_now")
    )
    expired = keys.where(col("last_time") < shifted("_now", -parse_duration(max_age)))

    end_offsets = log.groupBy("partition_id").agg(
        (F.max("log_offset") + 1).alias("_end")
    )
    return lookup_join(
        _number_keys_per_partition(expired), end_offsets, ["partition_id"]
    ).select(
        "partition_id",
        (col("_end") + coalesce("_before", lit(0))).alias("log_offset"),
        col("_now").alias(INGEST_TIME),
        RECORD_KEY,
        lit(None).cast(log.schema[PAYLOAD].dataType).alias(PAYLOAD),
        "last_time",
    )


def _number_keys_per_partition(keys: DataFrame) -> DataFrame:
    """Add `_before`, the number of preceding keys in the partition (null for the first key)."""
    bucket = shiftright(xxhash64(RECORD_KEY), _HASH_BITS_PER_SLICE)
    increments = keys.withColumn("_before", lit(1))
    return running(
        increments, ["partition_id"], [RECORD_KEY], {"_before": SUM}, [bucket]
    )
