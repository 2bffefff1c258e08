"""Queries for the latest values per series: overall, per window or session, and point-in-time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME, POSITION
from nearpast.functions.keys import table_key
from nearpast.operators.history import forward_fill, build_validity_intervals
from nearpast.operators.summaries import (
    get_latest_per_key,
    summarize_keys,
    summarize_windows,
)
from nearpast.queries.fleet import (
    RETENTION,
    SERIES_MATCH,
    SERIES,
    X,
    Y,
    Z,
    get_fleet_topics,
    arrival_desc_sql,
    event_time_desc_sql,
    within_retention_sql,
)
from nearpast.sources.topics import Topics
from nearpast.streaming.aggregates import stream_sessions, stream_windows
from nearpast.streaming.runner import upsert_stream

_NEWEST_VAL_SQL = f"first(val ORDER BY {event_time_desc_sql('r')}) AS latest_val"


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest y record per series by event time, even if records arrive out of order."""
    timestamped_records = (
        get_fleet_topics(spark, data_dir).read(Y).where(isnotnull(EVENT_TIME))
    )
    fields = [EVENT_TIME, "key1", "val", *POSITION]
    return get_latest_per_key(
        timestamped_records, SERIES, fields, order=[EVENT_TIME, *ARRIVAL]
    )


LATEST_BY_EVENT_TIME_SQL = f"""
    SELECT rowkey, key2, event_time, key1, val, partition_id, log_offset,
        count(*) OVER (PARTITION BY rowkey, key2) AS n_records
    FROM {Y} y WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rowkey, key2 ORDER BY {event_time_desc_sql("y")}) = 1
"""


def latest_by_arrival_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five typed status values that arrived last for each series, including nulls."""
    value_types = ("long", "int", "double", "string", "bool")
    column_renames = {
        f"{value_type}_val": f"latest_{value_type}" for value_type in value_types
    }
    reports = (
        get_fleet_topics(spark, data_dir).read(Z).withColumnsRenamed(column_renames)
    )
    return get_latest_per_key(reports, SERIES, list(column_renames.values()))


LATEST_BY_ARRIVAL_TYPED_SQL = f"""
    SELECT rowkey, key2, long_val AS latest_long, int_val AS latest_int,
        double_val AS latest_double, string_val AS latest_string, bool_val AS latest_bool,
        count(*) OVER (PARTITION BY rowkey, key2) AS n_records
    FROM {Z} z
    QUALIFY row_number() OVER (PARTITION BY rowkey, key2 ORDER BY {arrival_desc_sql("z")}) = 1
"""


def hopping_window_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, max and latest y value per `key2` in 60s windows sliding every 20s."""
    return summarize_windows(
        get_fleet_topics(spark, data_dir).read(Y), ["key2"], "val", "PT60S", "PT20S"
    )


HOPPING_WINDOW_LATEST_SQL = f"""
    SELECT window_start, key2, window_start + INTERVAL 60 SECONDS AS window_end,
        count(*) AS n_records, max(val) AS max_val, {_NEWEST_VAL_SQL}
    FROM (
        SELECT *, time_bucket(INTERVAL 20 SECONDS, event_time) - to_seconds(unnest([0, 20, 40]))
            AS window_start
        FROM {Y} WHERE event_time IS NOT NULL
    ) r GROUP BY window_start, key2
"""


def fill_previous_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each y series to a five-second grid, forward-filling for up to one minute."""
    match = replace(SERIES_MATCH, within="PT60S")
    return forward_fill(
        get_fleet_topics(spark, data_dir).read(Y), match, ["val"], "PT5S"
    )


FILL_PREVIOUS_GRID_SQL = f"""
    SELECT rowkey, key2, grid_time, event_time AS source_time, val,
        event_time <= grid_time - INTERVAL 5 SECONDS AS is_filled
    FROM (
        SELECT *, time_bucket(INTERVAL 5 SECONDS, event_time) + to_seconds(unnest(range(0, 65, 5)))
            AS grid_time
        FROM {Y} WHERE rowkey IS NOT NULL
    ) y
    WHERE event_time BETWEEN grid_time - INTERVAL 60 SECONDS AND grid_time
    QUALIFY row_number() OVER (PARTITION BY rowkey, key2, grid_time ORDER BY {event_time_desc_sql("y")}) = 1
"""


def right_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of each y series as validity intervals (SCD Type 2)."""
    intervals = build_validity_intervals(
        get_fleet_topics(spark, data_dir).read(Y), SERIES_MATCH, ["key1", "val"]
    )
    history = Topics.fresh(spark, "history").table("y")
    history.replace(intervals)
    return history.read()


RIGHT_VALIDITY_INTERVALS_SQL = f"""
    SELECT rowkey, key2, event_time AS valid_from,
        lead(event_time) OVER (PARTITION BY rowkey, key2 ORDER BY event_time) AS valid_to,
        first(key1 ORDER BY {arrival_desc_sql("y")}) AS key1,
        first(val ORDER BY {arrival_desc_sql("y")}) AS val, count(*) AS n_versions
    FROM {Y} y WHERE rowkey IS NOT NULL AND event_time IS NOT NULL
    GROUP BY rowkey, key2, event_time
"""


def stream_unwindowed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the count, max and latest x value per site and series."""
    keys = ["key1", "key2"]
    summary = summarize_keys(get_fleet_topics(spark, data_dir).stream(X), keys, "val")
    keyed_summary = summary.select(
        *keys, table_key(*keys).alias("table_key"), *summary.drop(*keys).columns
    )
    table = Topics.fresh(spark, "summary").keyed_table("x", keys)
    upsert_stream(keyed_summary, table)
    return table.read()


STREAM_UNWINDOWED_LATEST_SQL = f"""
    SELECT key1, key2, coalesce(key1, 'null') || '|+|' || coalesce(key2, 'null') AS table_key,
        count(*) AS n_records, max(val) AS max_val, max(event_time) AS latest_time,
        {_NEWEST_VAL_SQL}
    FROM {X} r WHERE event_time IS NOT NULL GROUP BY key1, key2
"""


def stream_tumbling_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample stream x to the count, max and latest value per `key2` in 5s tumbling windows."""
    table = Topics.fresh(spark, "windows").keyed_table("x", ["window_start", "key2"])
    stream_windows(
        get_fleet_topics(spark, data_dir).source(X),
        table,
        ["key2"],
        "val",
        "PT5S",
        RETENTION,
    )
    return table.read()


STREAM_TUMBLING_LATEST_SQL = f"""
    SELECT time_bucket(INTERVAL 5 SECONDS, event_time) AS window_start, key2,
        window_start + INTERVAL 5 SECONDS AS window_end,
        count(*) AS n_records, max(val) AS max_val, {_NEWEST_VAL_SQL}
    FROM {within_retention_sql(X)} r GROUP BY window_start, key2
"""


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series in stream x, ending a session after a gap of more than one minute."""
    records = RETENTION.admit(get_fleet_topics(spark, data_dir).stream(X)).drop("key1")
    table = Topics.fresh(spark, "sessions").keyed_table("x", [*SERIES, "first_time"])
    stream_sessions(records, table, SERIES, "val", "PT60S")
    return table.read().withColumn("latest_val", col("newest.val")).drop("newest")


STREAM_SESSION_WINDOWS_SQL = f"""
    WITH paused AS (
        SELECT *, event_time - INTERVAL 60 SECONDS > lag(event_time) OVER series AS is_start
        FROM {within_retention_sql(X)} WINDOW series AS (PARTITION BY rowkey, key2 ORDER BY event_time)
    ), numbered AS (
        SELECT *, count(*) FILTER (is_start) OVER series AS session
        FROM paused WINDOW series AS (PARTITION BY rowkey, key2 ORDER BY event_time)
    )
    SELECT rowkey, key2, min(event_time) AS first_time, max(event_time) AS last_time,
        count(*) AS n_records, {_NEWEST_VAL_SQL}
    FROM numbered r GROUP BY rowkey, key2, session
"""
