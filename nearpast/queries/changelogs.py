"""Queries over the changelog of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpast.functions.arrival import INGEST_TIME, POSITION
from nearpast.functions.keys import split_table_key
from nearpast.jobs.upkeep import expire_keys
from nearpast.operators.changelog import (
    compact,
    build_daily_snapshots,
    compact_by_interval,
)
from nearpast.queries.fleet import CHANGELOG, get_fleet_topics, arrival_desc_sql
from nearpast.sources.topics import Topics
from nearpast.streaming.aggregates import apply_changelog

_CHANGE_EXPRS = ("payload IS NULL AS deleted", "payload.*")

_CHANGES_SQL = f"(SELECT DISTINCT * FROM {CHANGELOG} WHERE rowkey IS NOT NULL)"
_LAST_CHANGES_SQL = f"""(
    SELECT *, count(*) OVER (PARTITION BY rowkey) AS n_changes FROM {_CHANGES_SQL} c
    QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY {arrival_desc_sql("c")}) = 1
)"""


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted changelog with the latest record per key, including tombstones."""
    compacted = Topics.fresh(spark, "compacted").table(CHANGELOG)
    compacted.replace(compact(get_fleet_topics(spark, data_dir).read(CHANGELOG)))
    return compacted.read().selectExpr(
        "rowkey", *POSITION, INGEST_TIME, *_CHANGE_EXPRS, "n_changes"
    )


CHANGELOG_COMPACT_SQL = f"""
    SELECT rowkey, partition_id, log_offset, ingest_time, payload IS NULL AS deleted, payload.*,
        n_changes
    FROM {_LAST_CHANGES_SQL}
"""


def changelog_thin_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the latest update per key and 30-second interval, for slow consumers."""
    downsampled = compact_by_interval(
        get_fleet_topics(spark, data_dir).read(CHANGELOG), "PT30S"
    )
    return downsampled.selectExpr(
        "rowkey", "interval_start", *POSITION, *_CHANGE_EXPRS, "n_replaced"
    )


CHANGELOG_THIN_UPDATES_SQL = f"""
    SELECT rowkey, time_bucket(INTERVAL 30 SECONDS, ingest_time) AS interval_start,
        partition_id, log_offset, payload IS NULL AS deleted, payload.*,
        count(*) OVER (PARTITION BY rowkey, interval_start) - 1 AS n_replaced
    FROM {_CHANGES_SQL} c
    QUALIFY row_number()
        OVER (PARTITION BY rowkey, interval_start ORDER BY {arrival_desc_sql("c")}) = 1
"""


def changelog_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-day snapshots of the table, partitioned by day."""
    snapshots = build_daily_snapshots(get_fleet_topics(spark, data_dir).read(CHANGELOG))
    flattened = snapshots.selectExpr(
        "snapshot_day", "rowkey", "payload.*", f"{INGEST_TIME} AS updated_at"
    )
    table = Topics.fresh(spark, "snapshots").table(
        "daily", partition_by=["snapshot_day"]
    )
    table.replace(flattened)
    return table.read()


CHANGELOG_DAILY_SNAPSHOTS_SQL = f"""
    WITH dated AS (SELECT *, make_timestamp(epoch_us(ingest_time))::DATE AS day FROM {CHANGELOG})
    SELECT snapshot_day, rowkey, payload.*, ingest_time AS updated_at
    FROM (SELECT DISTINCT day AS snapshot_day FROM dated) JOIN dated c ON day <= snapshot_day
    WHERE rowkey IS NOT NULL
    QUALIFY payload IS NOT NULL AND row_number()
        OVER (PARTITION BY snapshot_day, rowkey ORDER BY {arrival_desc_sql("c")}) = 1
"""


def stream_changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog stream into a replica, and return it with its composite key split."""
    table = Topics.fresh(spark, "replica").keyed_table("current", ["rowkey"])
    apply_changelog(get_fleet_topics(spark, data_dir).stream(CHANGELOG), table)
    key1, key2 = split_table_key("rowkey")
    keys = "rowkey", key1.alias("key1"), key2.alias("key2")
    return table.read().select(*keys, "payload.*", col(INGEST_TIME).alias("updated_at"))


STREAM_CHANGELOG_UPSERT_SQL = f"""
    SELECT rowkey, split_part(rowkey, '|+|', 1) AS key1,
        substr(rowkey, nullif(strpos(rowkey, '|+|'), 0) + 3) AS key2,
        payload.*, ingest_time AS updated_at
    FROM {_LAST_CHANGES_SQL} WHERE payload IS NOT NULL
"""


def table_expiry_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the changelog, and append a tombstone for each key that is over a week old."""
    changelog = Topics.fresh(spark, "expiry").table(CHANGELOG)
    changelog.append(get_fleet_topics(spark, data_dir).read(CHANGELOG))
    tombstones = expire_keys(changelog, "P7D").withColumnRenamed(
        INGEST_TIME, "tombstone_time"
    )
    return tombstones.select("rowkey", "partition_id", "last_time", "tombstone_time")


TABLE_EXPIRY_TOMBSTONES_SQL = f"""
    FROM (
        SELECT rowkey, partition_id, coalesce(payload.event_time, ingest_time) AS last_time,
            (SELECT max(ingest_time) FROM {CHANGELOG}) AS tombstone_time
        FROM {_LAST_CHANGES_SQL} WHERE payload IS NOT NULL
    ) WHERE last_time < tombstone_time - INTERVAL 168 HOURS
"""
