"""Queries that update stored results after late data, manual entries, patches and logic changes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from nearpast.functions.arrival import EVENT_TIME, POSITION, later_than
from nearpast.jobs.repairs import StoredJoin, StoredReadings, apply_archive, reprocess
from nearpast.operators.entries import (
    PRECEDENCE,
    get_all_readings,
    get_feed_readings,
    trace_corrections,
)
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.patches import SECTION, with_null_patch_id
from nearpast.operators.repair import PREVIOUS, near
from nearpast.queries.fleet import (
    ARCHIVE,
    ENTRIES,
    LATE_THRESHOLD,
    READING_FIELDS,
    SAME_KEY2_SQL,
    SERIES_MATCH,
    SERIES,
    OUTPUT_FIELDS,
    X_SHOWN_SQL,
    Y_SHOWN_SQL,
    X,
    Y,
    get_fleet_topics,
    arrival_desc_sql,
    asof_join_sql,
    read_join_inputs,
    within_retention_sql,
    output_columns,
    pair_output_columns,
)
from nearpast.sources.topics import Topics

_TIME_AND_VAL = (EVENT_TIME, "val")


def _old_and_new_matches_sql(old_join_sql: str, new_join_sql: str) -> str:
    """Build a subquery pairing each left row `x` with its old match `was` and new match `y`."""
    return f"""(
        SELECT b.x, b.y, a.y AS was FROM {old_join_sql} a JOIN {new_join_sql} b
            ON a.x.partition_id = b.x.partition_id AND a.x.log_offset = b.x.log_offset
    )"""


def late_right_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join without late y records, then apply them and return the changed rows."""
    left, right = read_join_inputs(spark, data_dir)
    is_late = later_than(LATE_THRESHOLD)
    table = Topics.fresh(spark, "repair").keyed_table("xy", POSITION)
    stored_join = StoredJoin(table, replace(SERIES_MATCH, within=None))
    stored_join.build(
        left.select(*OUTPUT_FIELDS, *SERIES), right.where(~is_late), ["val"]
    )
    changes = stored_join.add_right(right.where(is_late))
    return changes.select(
        *pair_output_columns(), *output_columns("old_y", PREVIOUS, *_TIME_AND_VAL)
    )


_WITHOUT_AND_WITH_LATE_SQL = _old_and_new_matches_sql(
    asof_join_sql(right=within_retention_sql(Y, 60), seconds=None),
    asof_join_sql(seconds=None),
)
LATE_RIGHT_RECOMPUTE_SQL = f"""
    SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}, was.event_time AS old_y_time, was.val AS old_y_val
    FROM {_WITHOUT_AND_WITH_LATE_SQL} WHERE y IS DISTINCT FROM was
"""


def reprocess_after_logic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the join with a ten-second lookback across gateways and return the changed rows."""
    left, right = read_join_inputs(spark, data_dir)

    def build_join(match: Match) -> DataFrame:
        return join_to_latest(left, right, match, fields=OUTPUT_FIELDS).select(
            *POSITION, EVENT_TIME, RIGHT
        )

    table = Topics.fresh(spark, "reprocess").keyed_table("xy", POSITION)
    table.replace(build_join(SERIES_MATCH))
    return reprocess(table, build_join(Match(on="key2", within="PT10S"))).select(
        *output_columns("x", None, *POSITION),
        coalesce("new.event_time", "old.event_time").alias("x_time"),
        "change",
        *output_columns("old_y", f"old.{RIGHT}", *_TIME_AND_VAL),
        *output_columns("new_y", f"new.{RIGHT}", *_TIME_AND_VAL),
    )


REPROCESS_AFTER_LOGIC_CHANGE_SQL = f"""
    SELECT x.partition_id AS x_partition, x.log_offset AS x_offset, x.event_time AS x_time,
        CASE WHEN was.event_time IS NULL THEN 'insert' WHEN y.event_time IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        was.event_time AS old_y_time, was.val AS old_y_val,
        y.event_time AS new_y_time, y.val AS new_y_val
    FROM {_old_and_new_matches_sql(asof_join_sql(), asof_join_sql(on=SAME_KEY2_SQL, seconds=10))}
    WHERE y IS DISTINCT FROM was
"""


def manual_entries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store y keyed by series and event time, upsert the manual entries, and return the table."""
    topics = get_fleet_topics(spark, data_dir)
    target = Topics.fresh(spark, "readings")
    feed = topics.read(Y)
    table = target.keyed_table("y", [*SERIES, EVENT_TIME])
    stored_readings = StoredReadings(table, SERIES_MATCH, ["key1", "val"])
    stored_readings.build(feed)
    stored_readings.apply_entries(
        feed, topics.read(ENTRIES), target.table("entries.rejected")
    )
    return table.read()


_FEED_AND_ENTRIES_SQL = f"""(
    FROM {Y} UNION ALL BY NAME
    FROM {ENTRIES} e WHERE NOT EXISTS (
        FROM {ENTRIES} later WHERE later.replaces_id = e.entry_id AND later.entry_id > e.entry_id
    )
)"""
_ENTRIES_FIRST_SQL = (
    f"y.entered_at DESC NULLS LAST, y.entry_id DESC, {arrival_desc_sql('y')}"
)
MANUAL_ENTRIES_UPSERT_SQL = f"""
    SELECT rowkey, key2, event_time, key1, val, entry_id,
        CASE WHEN entry_id IS NULL THEN 'feed' WHEN count(log_offset) OVER instant > 0
            THEN 'corrected' ELSE 'added' END AS origin
    FROM {_FEED_AND_ENTRIES_SQL} y WHERE rowkey IS NOT NULL AND event_time IS NOT NULL
    WINDOW instant AS (PARTITION BY rowkey, key2, event_time)
    QUALIFY row_number() OVER (instant ORDER BY {_ENTRIES_FIRST_SQL}) = 1
"""


def manual_entries_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join, then update and return the rows that now match a manual entry."""
    topics = get_fleet_topics(spark, data_dir)
    feed = topics.read(Y)
    entries = topics.read(ENTRIES)
    left_fields = [*POSITION, EVENT_TIME]
    right_fields = [*SERIES, *_TIME_AND_VAL]
    table = Topics.fresh(spark, "repair").keyed_table("xy", POSITION)
    stored_join = StoredJoin(table, replace(SERIES_MATCH, ties=PRECEDENCE))
    left = topics.read(X).select(*left_fields, *SERIES)
    stored_join.build(left, get_feed_readings(feed, right_fields), ["entry_id", "val"])
    return stored_join.correct_right(
        get_all_readings(feed, entries, right_fields), entries
    ).select(
        *output_columns("x", None, *left_fields),
        f"{RIGHT}.entry_id",
        *output_columns("new_y", RIGHT, *_TIME_AND_VAL),
        *output_columns("old_y", PREVIOUS, *_TIME_AND_VAL),
    )


_WITH_ENTRIES_SQL = asof_join_sql(right=_FEED_AND_ENTRIES_SQL, ties=_ENTRIES_FIRST_SQL)
MANUAL_ENTRIES_REJOIN_SQL = f"""
    SELECT x.partition_id AS x_partition, x.log_offset AS x_offset, x.event_time AS x_time,
        y.entry_id, y.event_time AS new_y_time, y.val AS new_y_val,
        was.event_time AS old_y_time, was.val AS old_y_val
    FROM {_old_and_new_matches_sql(asof_join_sql(), _WITH_ENTRIES_SQL)} WHERE y.entry_id IS NOT NULL
"""


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manual entry to the root and current version of its correction chain."""
    return trace_corrections(get_fleet_topics(spark, data_dir).read(ENTRIES), "val")


CORRECTION_CHAINS_SQL = f"""
    WITH RECURSIVE linked AS (
        SELECT e.*, p.entry_id AS parent_id FROM {ENTRIES} e
        LEFT JOIN {ENTRIES} p ON p.entry_id = e.replaces_id AND p.entry_id < e.entry_id
    ), placed AS (
        SELECT entry_id, val, entry_id AS root_id, 0 AS depth, replaces_id IS NOT NULL AS is_broken
        FROM linked WHERE parent_id IS NULL
        UNION ALL
        SELECT e.entry_id, e.val, root_id, depth + 1, is_broken
        FROM linked e JOIN placed p ON e.parent_id = p.entry_id
    )
    SELECT entry_id, root_id, depth,
        EXISTS (FROM linked WHERE parent_id = placed.entry_id) AS is_replaced,
        first(entry_id) OVER tree AS current_id, first(val) OVER tree AS current_val, is_broken
    FROM placed WINDOW tree AS (PARTITION BY root_id ORDER BY entry_id DESC)
"""


def archive_patch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the x history, overwrite the sections covered by archive patches, and return it."""
    topics = get_fleet_topics(spark, data_dir)
    target = Topics.fresh(spark, "patched")
    archive = topics.read(ARCHIVE)
    history = target.keyed_table("x", SECTION)
    history.replace(with_null_patch_id(topics.read(X), archive))
    apply_archive(history, archive, target.table("archive.rejected"))
    return history.read().select(*READING_FIELDS, "patch_id")


ARCHIVE_PATCH_MERGE_SQL = f"""
    WITH patches AS (
        SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour FROM {ARCHIVE}
        WHERE rowkey IS NOT NULL AND event_time IS NOT NULL
        QUALIFY patch_id = max(patch_id) OVER (PARTITION BY rowkey, hour)
    )
    SELECT rowkey, event_time, key1, key2, val, patch_id FROM patches
    UNION ALL
    SELECT rowkey, event_time, key1, key2, val, NULL FROM {X} x
    ANTI JOIN patches p ON p.rowkey = x.rowkey AND hour = time_bucket(INTERVAL 1 HOUR, x.event_time)
"""


def archive_patch_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join, recompute only the patched sections of x, and return the table."""
    topics = get_fleet_topics(spark, data_dir)
    target = Topics.fresh(spark, "patched")
    archive = topics.read(ARCHIVE)
    right = topics.read(Y)

    def build_join(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = join_to_latest(
            left, right, SERIES_MATCH, how="left", fields=_TIME_AND_VAL
        )
        return joined.drop("key1")

    table = target.keyed_table("xy", SECTION)
    table.replace(build_join(with_null_patch_id(topics.read(X), archive), right))
    rejoin_fn = partial(build_join, right=near(right, archive, SERIES_MATCH))
    apply_archive(table, archive, target.table("archive.rejected"), rejoin_fn)
    return table.read().select(
        *SERIES,
        *output_columns("x", None, *_TIME_AND_VAL),
        "patch_id",
        *output_columns("y", RIGHT, *_TIME_AND_VAL),
    )


ARCHIVE_PATCH_REJOIN_SQL = f"""
    SELECT x.rowkey, x.key2, x.event_time AS x_time, x.val AS x_val, x.patch_id,
        y.event_time AS y_time, y.val AS y_val
    FROM {asof_join_sql(left=f"({ARCHIVE_PATCH_MERGE_SQL})")}
"""
