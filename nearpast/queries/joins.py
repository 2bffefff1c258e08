"""Batch joins of stored topics: as-of joins, interval joins, and aggregated joins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nearpast.functions.arrival import INGEST_TIME, POSITION
from nearpast.functions.times import millis_between
from nearpast.operators.grouped_join import collected_values, greatest_values
from nearpast.operators.interval_join import interval_join
from nearpast.operators.latest_join import RIGHT, join_to_latest, join_to_latest_of_each
from nearpast.operators.match import Match
from nearpast.queries.fleet import (
    SAME_KEY2_SQL,
    SERIES_MATCH,
    SERIES,
    OUTPUT_FIELDS,
    X_SHOWN_SQL,
    Y_SHOWN_SQL,
    X,
    Y,
    Z,
    get_fleet_topics,
    arrival_desc_sql,
    asof_join_sql,
    event_time_desc_sql,
    read_join_inputs,
    output_columns,
    pair_output_columns,
    lookback_condition_sql,
)


def latest_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each x to the latest y of its series in the preceding five seconds."""
    joined = join_to_latest(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, fields=OUTPUT_FIELDS
    )
    age_ms = millis_between("y_time", "x_time")
    return joined.select(*pair_output_columns(*SERIES)).withColumn("age_ms", age_ms)


LATEST_JOIN_INNER_SQL = f"""
    SELECT {X_SHOWN_SQL}, x.rowkey, x.key2, {Y_SHOWN_SQL},
        epoch_ms(x.event_time) - epoch_ms(y.event_time) AS age_ms
    FROM {asof_join_sql()} WHERE y.event_time IS NOT NULL
"""


def latest_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each x on `key2` to the latest y in the preceding second, from any gateway."""
    match = Match(on="key2", within="PT1S")
    joined = join_to_latest(
        *read_join_inputs(spark, data_dir), match, how="left", fields=OUTPUT_FIELDS
    )
    return joined.select(*pair_output_columns("key2"))


LATEST_JOIN_LEFT_SQL = f"""
    SELECT {X_SHOWN_SQL}, x.key2, {Y_SHOWN_SQL} FROM {asof_join_sql(on=SAME_KEY2_SQL, seconds=1)}
"""


def latest_join_deep_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each status report to its gateway's previous one with equal tags, within a minute."""
    reports = get_fleet_topics(spark, data_dir).read(Z)
    match = Match(on="rowkey", where="tags", within="PT1M")
    id_cols = [*POSITION, "event_time"]
    previous_reports = reports.withColumnRenamed("string_val", "state")
    fields = [*id_cols, "state"]
    joined = join_to_latest(
        reports, previous_reports, match, how="left", fields=fields, strict=True
    )
    return joined.select(*id_cols, "tags", *output_columns("prev", RIGHT, *fields))


_EARLIER_WITH_SAME_TAGS_SQL = """
    x.rowkey = y.rowkey AND x.tags IS NOT DISTINCT FROM y.tags AND y.event_time < x.event_time
"""
LATEST_JOIN_DEEP_WHERE_SQL = f"""
    SELECT x.partition_id, x.log_offset, x.event_time, x.tags, y.partition_id AS prev_partition,
        y.log_offset AS prev_offset, y.event_time AS prev_time, y.string_val AS prev_state
    FROM {asof_join_sql(Z, Z, _EARLIER_WITH_SAME_TAGS_SQL, seconds=60)}
"""


def latest_join_by_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each x to the latest y by ingest time, for topics without an event time."""
    match = replace(SERIES_MATCH, time=INGEST_TIME, ties=POSITION)
    fields = [*POSITION, INGEST_TIME, "val"]
    joined = join_to_latest(
        *read_join_inputs(spark, data_dir), match, how="left", fields=fields
    )
    return joined.select(
        *output_columns("x", None, *fields), *output_columns("y", RIGHT, *fields)
    )


LATEST_JOIN_BY_INGEST_TIME_SQL = f"""
    SELECT x.partition_id AS x_partition, x.log_offset AS x_offset,
        x.ingest_time AS x_ingest_time, x.val AS x_val,
        y.partition_id AS y_partition, y.log_offset AS y_offset,
        y.ingest_time AS y_ingest_time, y.val AS y_val
    FROM {asof_join_sql(time=INGEST_TIME)}
"""


def latest_join_three_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each x to the latest y (five-second lookback) and status (one-minute lookback)."""
    topics = get_fleet_topics(spark, data_dir)
    status = topics.read(Z).withColumnsRenamed(
        {"string_val": "state", "bool_val": "enabled"}
    )
    join_cols = [*SERIES_MATCH.keys, SERIES_MATCH.time, *SERIES_MATCH.ties]
    right_inputs = {
        "y": (topics.read(Y).select(*join_cols, "val"), "PT5S"),
        "z": (status.select(*join_cols, "state", "enabled"), "PT1M"),
    }
    return join_to_latest_of_each(topics.read(X), right_inputs, SERIES_MATCH).select(
        *output_columns("x"),
        *output_columns("y", "y", "event_time", "val"),
        *output_columns("z", "z", "event_time", "state", "enabled"),
    )


LATEST_JOIN_THREE_STREAMS_SQL = f"""
    FROM (SELECT {X_SHOWN_SQL}, y.event_time AS y_time, y.val AS y_val FROM {asof_join_sql()})
    JOIN (
        SELECT x.partition_id AS x_partition, x.log_offset AS x_offset,
            y.event_time AS z_time, y.string_val AS z_state, y.bool_val AS z_enabled
        FROM {asof_join_sql(right=Z, seconds=60)}
    ) USING (x_partition, x_offset)
"""


def views_to_latest_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each view in the events table to the user's latest click in the prior 24 hours."""
    events = get_fleet_topics(spark, data_dir).read("events")
    views, clicks = (
        events.where(col("event_type") == event_type)
        for event_type in ("view", "click")
    )
    match = Match(on="user_id", within="PT24H", time="ts", ties="event_id")
    joined = join_to_latest(views, clicks, match, how="left", fields=["event_id", "ts"])
    return joined.selectExpr(
        "event_id AS view_id",
        "user_id",
        "ts AS view_ts",
        f"{RIGHT}.event_id AS click_id",
        f"{RIGHT}.ts AS click_ts",
    )


_VIEWS_SQL = "(FROM events WHERE event_type = 'view')"
_CLICKS_SQL = "(FROM events WHERE event_type = 'click')"
_SAME_USER_SQL = "x.user_id = y.user_id"
VIEWS_TO_LATEST_CLICK_SQL = f"""
    SELECT x.event_id AS view_id, x.user_id, x.ts AS view_ts,
        y.event_id AS click_id, y.ts AS click_ts
    FROM {asof_join_sql(_VIEWS_SQL, _CLICKS_SQL, _SAME_USER_SQL, 86400, "ts", "y.event_id DESC")}
"""


def interval_join_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each x to every y from its gateway in the preceding five seconds, across all series."""
    match = Match(on="rowkey", within="PT5S")
    pairs = interval_join(
        *read_join_inputs(spark, data_dir), match, fields=[*OUTPUT_FIELDS, "key2"]
    )
    same_key2 = col("key2").eqNullSafe(col(RIGHT)["key2"])
    return pairs.select(*pair_output_columns(), "rowkey", same_key2.alias("same_key2"))


INTERVAL_JOIN_RECORD_KEY_SQL = f"""
    SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}, x.rowkey, x.key2 IS NOT DISTINCT FROM y.key2 AS same_key2
    FROM {X} x JOIN {Y} y ON x.rowkey = y.rowkey AND {lookback_condition_sql(5)}
"""


def interval_join_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each x on `key2` to every y up to five seconds before or after it."""
    match = Match(on="key2", within="PT5S")
    pairs = interval_join(
        *read_join_inputs(spark, data_dir), match, after="PT5S", fields=OUTPUT_FIELDS
    )
    return pairs.select(*pair_output_columns(), "key2").withColumn(
        "is_past", expr("y_time <= x_time")
    )


INTERVAL_JOIN_SYMMETRIC_SQL = f"""
    SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}, x.key2, y.event_time <= x.event_time AS is_past
    FROM {X} x JOIN {Y} y
        ON x.key2 = y.key2 AND abs(epoch_us(x.event_time) - epoch_us(y.event_time)) <= 5000000
"""


def joined_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum joined values per x event time and `key2`, with a five-second lookback."""
    match = Match(on="key2", within="PT5S")
    left, right = read_join_inputs(spark, data_dir)
    return greatest_values(match.matchable(left), right, match, "val").where(
        "n_pairs > 0"
    )


JOINED_GROUP_MAX_SQL = f"""
    SELECT x.event_time, x.key2, max(x.val) AS x_val, max(y.val) AS y_val, count(*) AS n_pairs
    FROM {X} x JOIN {Y} y ON x.key2 = y.key2 AND {lookback_condition_sql(5)} GROUP BY ALL
"""


def joined_collect_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect ordered y values and the last pair per x event time and `key2` (five-second lookback)."""
    return collected_values(
        *read_join_inputs(spark, data_dir), Match(on="key2", within="PT5S"), "val"
    )


_LAST_PAIR_FIRST_SQL = f"{event_time_desc_sql('y')}, {arrival_desc_sql('x')}"
JOINED_COLLECT_LAST_SQL = f"""
    SELECT x.event_time, x.key2,
        list_reverse(list(y.val ORDER BY {_LAST_PAIR_FIRST_SQL})) AS y_vals, count(*) AS n_pairs,
        first(x.val ORDER BY {_LAST_PAIR_FIRST_SQL}) AS x_val,
        first(y.val ORDER BY {_LAST_PAIR_FIRST_SQL}) AS y_val
    FROM {X} x JOIN {Y} y ON x.key2 = y.key2 AND {lookback_condition_sql(5)} GROUP BY ALL
"""
