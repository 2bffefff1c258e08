"""Stream-stream joins of x and y that run until all available input is processed."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME, POSITION
from nearpast.functions.keys import table_key
from nearpast.functions.times import Duration, parse_duration, shifted, truncate
from nearpast.operators.grouped_join import (
    greatest_value_changes,
    greatest_values,
    latest_values,
)
from nearpast.operators.interval_join import interval_join
from nearpast.operators.latest_join import join_to_latest
from nearpast.operators.match import Match
from nearpast.queries.fleet import (
    RETENTION,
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
    event_time_desc_sql,
    within_retention_sql,
    pair_output_columns,
    lookback_condition_sql,
)
from nearpast.session import default_settings
from nearpast.sources.topics import RECORD_TIME, StreamSource, Topics, declare_stream
from nearpast.streaming.joins import (
    UpsertJoin,
    FinalizedJoin,
    GroupedJoin,
    ChangelogJoin,
    StreamingIntervalJoin,
)
from nearpast.streaming.runner import append_stream

_ONE_SECOND_MATCH = Match(on="key2", within="PT1S")
_GROUP_KEYS = (EVENT_TIME, "key2")


def _declare_streams(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> list[StreamSource]:
    """Declare streams `x` and `y` with event time, `key2`, `val`, arrival and extra columns."""
    topics = get_fleet_topics(spark, data_dir)
    return [
        topics.source(topic)
        .declared(name, EVENT_TIME)
        .transform(
            lambda records: records.select(
                *_GROUP_KEYS, "val", *ARRIVAL, *extra_columns
            )
        )
        for name, topic in (("x", X), ("y", Y))
    ]


def _key_and_time_columns() -> dict[str, Column]:
    rowtime = unix_millis(EVENT_TIME)
    return {"table_key": table_key(rowtime, "key2"), RECORD_TIME: rowtime}


def stream_incremental_latest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each x to y on arrival, with unbounded lookback, and upsert any corrections."""
    table = Topics.fresh(spark, "incremental").keyed_table("xy", POSITION)
    join = UpsertJoin(table, replace(SERIES_MATCH, within=None), RETENTION)
    join.follow(*_declare_streams(spark, data_dir, "rowkey"))
    return table.read().select(*pair_output_columns(*SERIES))


STREAM_INCREMENTAL_LATEST_JOIN_SQL = f"""
    SELECT {X_SHOWN_SQL}, x.rowkey, x.key2, {Y_SHOWN_SQL}
    FROM {asof_join_sql(within_retention_sql(X), within_retention_sql(Y), seconds=None)}
    WHERE y.event_time IS NOT NULL
"""


def stream_latest_join_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each x record once with its final match, for consumers that cannot handle updates."""
    sink = Topics.fresh(spark, "finalized").table("xy")
    join_fn = partial(join_to_latest, how="left", fields=OUTPUT_FIELDS)
    join = FinalizedJoin(sink, SERIES_MATCH, RETENTION, join_fn)
    sources = _declare_streams(spark, data_dir, "rowkey")
    join.follow(*sources)
    join.drain(*sources)
    return sink.read().select(*pair_output_columns(*SERIES))


STREAM_LATEST_JOIN_FINALIZED_SQL = f"""
    SELECT {X_SHOWN_SQL}, x.rowkey, x.key2, {Y_SHOWN_SQL}
    FROM {asof_join_sql(within_retention_sql(X), within_retention_sql(Y))}
"""


def stream_interval_join_before_after(
    spark: SparkSession,
    data_dir: str,
    before: Duration = "PT5S",
    after: Duration = "PT0S",
) -> DataFrame:
    """Interval join on `key2`, appending pairs with y's time in `[x - before, x + after]`."""
    sink = Topics.fresh(spark, "pairs").table("xy")
    join = StreamingIntervalJoin(
        sink, Match(on="key2", within=before), RETENTION, after=after
    )
    join.follow(*_declare_streams(spark, data_dir))
    return sink.read().select(*pair_output_columns(), "key2")


STREAM_INTERVAL_JOIN_BEFORE_AFTER_SQL = f"""
    SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}, x.key2
    FROM {within_retention_sql(X)} x JOIN {within_retention_sql(Y)} y ON x.key2 = y.key2 AND {lookback_condition_sql(5)}
"""


def stream_interval_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left interval join on `key2` with a one-second lookback, appending each unmatched x once."""
    sink = Topics.fresh(spark, "pairs").table("xy")
    join_fn = partial(interval_join, how="left", fields=OUTPUT_FIELDS)
    join = FinalizedJoin(sink, _ONE_SECOND_MATCH, RETENTION, join_fn)
    sources = _declare_streams(spark, data_dir)
    join.follow(*sources)
    join.drain(*sources)
    return sink.read().select(*pair_output_columns(), "key2")


STREAM_INTERVAL_JOIN_LEFT_SQL = f"""
    SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}, x.key2
    FROM {within_retention_sql(X)} x LEFT JOIN {within_retention_sql(Y)} y ON x.key2 = y.key2 AND {lookback_condition_sql(1)}
"""


def sql_table_left_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the max x and y values per x event time and `key2`, with a one-second y lookback.

    No retention limit applies, so arbitrarily late records still update the table.
    """

    def aggregate_max(left: DataFrame, right: DataFrame, match: Match) -> DataFrame:
        max_values = greatest_values(left, right, match, "val").withColumns(
            _key_and_time_columns()
        )
        return max_values.select(
            *_GROUP_KEYS, *_key_and_time_columns(), "x_val", "y_val"
        )

    table = Topics.fresh(spark, "greatest").keyed_table("xy", _GROUP_KEYS)
    GroupedJoin(table, _ONE_SECOND_MATCH, None, aggregate_max).follow(
        *_declare_streams(spark, data_dir)
    )
    return table.read()


SQL_TABLE_LEFT_MAX_SQL = f"""
    SELECT x.event_time, x.key2,
        epoch_ms(x.event_time) || '|+|' || coalesce(x.key2, 'null') AS table_key,
        epoch_ms(x.event_time) AS rowtime, max(x.val) AS x_val, max(y.val) AS y_val
    FROM {X} x LEFT JOIN {Y} y ON x.key2 = y.key2 AND {lookback_condition_sql(1)}
    WHERE x.event_time IS NOT NULL GROUP BY x.event_time, x.key2
"""


def sql_table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the `sql_table_left_max` table and read its durable changelog back as a stream."""

    def compute_changes(
        left: DataFrame, right: DataFrame, match: Match, published: DataFrame | None
    ):
        changes = greatest_value_changes(left, right, match, "val", published)
        return changes.withColumns(_key_and_time_columns()).select(
            RECORD_TIME, "table_key", *changes.columns
        )

    target = Topics.fresh(spark, "changelog")
    changelog = target.table("xy.changelog")
    sink = target.table("received")
    join = ChangelogJoin(
        target.keyed_table("xy", _GROUP_KEYS),
        changelog,
        _ONE_SECOND_MATCH,
        compute_changes,
    )
    # Use zstd because input is retained indefinitely and each change is stored up to three times.
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        join.follow(*_declare_streams(spark, data_dir))
        append_stream(changelog.stream(), sink)
    return sink.read()


SQL_TABLE_CHANGELOG_SQL = f"""
    WITH begun AS (
        SELECT event_time, key2, min(ingest_time) AS ingest_time FROM {X} GROUP BY ALL
    ), arrivals AS (
        SELECT event_time, key2, ingest_time AS emitted_at, val AS x_val, NULL AS y_val FROM {X}
        UNION ALL
        SELECT x.event_time, x.key2, greatest(x.ingest_time, y.ingest_time), NULL, y.val
        FROM begun x JOIN {Y} y ON x.key2 = y.key2 AND {lookback_condition_sql(1)}
    ), states AS (
        SELECT event_time, key2, max(x_val) OVER so_far AS x_val, max(y_val) OVER so_far AS y_val,
            emitted_at AS instant
        FROM arrivals WHERE event_time IS NOT NULL
        WINDOW so_far AS (PARTITION BY event_time, key2 ORDER BY emitted_at)
    )
    SELECT epoch_ms(event_time) AS rowtime, rowtime || '|+|' || coalesce(key2, 'null') AS table_key,
        *, (row_number() OVER (PARTITION BY event_time, key2 ORDER BY emitted_at))::INT AS revision
    FROM (SELECT * EXCLUDE (instant), min(instant) AS emitted_at FROM states GROUP BY ALL)
"""


def sql_table_x_to_latest_y(
    spark: SparkSession, data_dir: str, window: Duration = "PT3S"
) -> DataFrame:
    """Maintain the latest x and y values per x event time and `key2`, with tumbling `window` bounds."""

    def aggregate_latest(left: DataFrame, right: DataFrame, match: Match) -> DataFrame:
        start = truncate(EVENT_TIME, window)
        end = shifted(start, parse_duration(window))
        bounds = start.alias("window_start"), end.alias("window_end")
        return latest_values(left, right, match, "val").select(
            *_GROUP_KEYS, *bounds, "x_val", "y_val"
        )

    table = Topics.fresh(spark, "latest").keyed_table("x_to_latest_y", _GROUP_KEYS)
    GroupedJoin(table, _ONE_SECOND_MATCH, RETENTION, aggregate_latest).follow(
        *_declare_streams(spark, data_dir)
    )
    return declare_stream("x_to_latest_y", table.read(), EVENT_TIME).drop(RECORD_TIME)


SQL_TABLE_X_TO_LATEST_Y_SQL = f"""
    SELECT x.event_time, x.key2, time_bucket(INTERVAL 3 SECONDS, x.event_time) AS window_start,
        window_start + INTERVAL 3 SECONDS AS window_end,
        first(x.val ORDER BY {arrival_desc_sql("x")}) AS x_val,
        first(y.val ORDER BY {event_time_desc_sql("y")}) AS y_val
    FROM {within_retention_sql(X)} x LEFT JOIN {within_retention_sql(Y)} y ON x.key2 = y.key2 AND {lookback_condition_sql(1)}
    GROUP BY x.event_time, x.key2
"""
