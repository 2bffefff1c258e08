"""Detect and measure late and out-of-order records, and their effect on the as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME, POSITION, delay_ms
from nearpast.operators.ordering import STREAM_TIME, flag_lateness
from nearpast.operators.replay import known_at_arrival, match_revisions
from nearpast.queries.fleet import (
    BOTH_TOPICS_SQL,
    LATE_THRESHOLD,
    RETENTION,
    SERIES_MATCH,
    SAME_SERIES_SQL,
    SERIES,
    OUTPUT_FIELDS,
    X_SHOWN_SQL,
    Y_SHOWN_SQL,
    X,
    Y,
    get_fleet_topics,
    asof_join_sql,
    read_join_inputs,
    pair_output_columns,
    lookback_condition_sql,
)
from nearpast.reports.models import fit_lateness_model
from nearpast.reports.sizing import estimate_percentiles
from nearpast.sources.topics import Topics, union_topics
from nearpast.streaming.aggregates import compute_hourly_lag
from nearpast.streaming.cleaning import divert_late_records
from nearpast.streaming.runner import upsert_stream


def out_of_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each x that has an event time as on time, late, or out of order in its series."""
    flagged = flag_lateness(
        get_fleet_topics(spark, data_dir).read(X), SERIES, LATE_THRESHOLD
    )
    return flagged.select(*POSITION, "delay_ms", "behind_ms", "kind")


OUT_OF_ORDER_FLAGS_SQL = f"""
    SELECT partition_id, log_offset, epoch_ms(ingest_time) - epoch_ms(event_time) AS delay_ms,
        epoch_ms(max(event_time) OVER so_far) - epoch_ms(event_time) AS behind_ms,
        CASE WHEN behind_ms > 0 THEN 'out_of_order' WHEN delay_ms > 60000 THEN 'late'
            ELSE 'on_time' END AS kind
    FROM {X} WHERE event_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY rowkey, key2 ORDER BY ingest_time, partition_id, log_offset)
"""


def latest_join_known_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each x to the latest y available on arrival, and flag whether that match is final."""
    joined = known_at_arrival(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, OUTPUT_FIELDS
    )
    return joined.select(*pair_output_columns(), "is_final")


LATEST_JOIN_KNOWN_AT_ARRIVAL_SQL = f"""
    SELECT known.*, known.y_partition IS NOT DISTINCT FROM settled.y_partition
        AND known.y_offset IS NOT DISTINCT FROM settled.y_offset AS is_final
    FROM (
        SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL}
        FROM {asof_join_sql(on=f"{SAME_SERIES_SQL} AND y.ingest_time <= x.ingest_time")}
    ) known
    JOIN (SELECT {X_SHOWN_SQL}, {Y_SHOWN_SQL} FROM {asof_join_sql()}) settled
        USING (x_partition, x_offset)
"""


def latest_join_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a changelog with every revision of each x's match as records arrived."""
    revisions = match_revisions(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, OUTPUT_FIELDS
    )
    changelog = Topics.fresh(spark, "revisions").table("xy")
    changelog.replace(revisions.select(*pair_output_columns("revision", "emitted_at")))
    return changelog.read()


LATEST_JOIN_CHANGELOG_SQL = f"""
    SELECT {X_SHOWN_SQL},
        (row_number() OVER (PARTITION BY x.partition_id, x.log_offset ORDER BY arrival))::INTEGER
            AS revision,
        greatest(x.ingest_time, y.ingest_time) AS emitted_at, {Y_SHOWN_SQL}
    FROM (
        SELECT x, y, (y.ingest_time, y.partition_id, y.log_offset) AS arrival
        FROM {X} x JOIN {Y} y ON {SAME_SERIES_SQL} AND {lookback_condition_sql(5)}
        QUALIFY (y.event_time, arrival) = max((y.event_time, arrival)) OVER (
            PARTITION BY x.partition_id, x.log_offset
            ORDER BY CASE WHEN y.ingest_time > x.ingest_time THEN arrival END NULLS FIRST
        )
    )
"""


def stream_late_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return x records more than an hour behind their partition's stream time."""
    target = Topics.fresh(spark, "stragglers")
    accepted_table = target.table("x")
    late_table = target.keyed_table("x.discarded", POSITION)
    divert_late_records(
        get_fleet_topics(spark, data_dir).stream(X),
        accepted_table,
        late_table,
        RETENTION.period,
    )
    return late_table.read().select(*POSITION, "rowkey", EVENT_TIME, STREAM_TIME)


STREAM_LATE_DISCARD_SQL = f"""
    SELECT partition_id, log_offset, rowkey, event_time,
        max(event_time) OVER (PARTITION BY partition_id ORDER BY log_offset) AS stream_time
    FROM {X} QUALIFY event_time < stream_time - INTERVAL 1 HOUR
"""


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly ingestion lag metrics for topics x and y into a table."""
    topics = get_fleet_topics(spark, data_dir)
    lag = compute_hourly_lag(
        {"x": topics.stream(X), "y": topics.stream(Y)}, LATE_THRESHOLD, RETENTION.period
    )
    table = Topics.fresh(spark, "lag").keyed_table("hourly", ["topic", "hour_start"])
    upsert_stream(lag, table)
    return table.read()


_DELAYS_SQL = f"""
    (SELECT *, epoch_ms(ingest_time) - epoch_ms(event_time) AS delay FROM {BOTH_TOPICS_SQL})
"""
STREAM_LAG_MONITOR_SQL = f"""
    SELECT topic, time_bucket(INTERVAL 1 HOUR, ingest_time) AS hour_start, count(*) AS n_records,
        count(*) FILTER (delay IS NULL) AS n_no_time, count(*) FILTER (delay < 0) AS n_ahead,
        count(*) FILTER (delay > 60000) AS n_late, count(*) FILTER (delay > 3600000) AS n_expired,
        max(delay) AS max_delay_ms, max(event_time) AS newest_event_time
    FROM {_DELAYS_SQL} GROUP BY ALL
"""


def delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per topic and site, to help choose a retention period."""
    dfs_by_topic = dict(zip("xy", read_join_inputs(spark, data_dir)))
    records = union_topics(dfs_by_topic, "key1", EVENT_TIME, INGEST_TIME)
    return estimate_percentiles(records, ["topic", "key1"], delay_ms(), "n_records")


SORTED_DELAYS_SQL = f"""
    SELECT topic, key1, list(delay ORDER BY delay) FROM {_DELAYS_SQL}
    WHERE delay IS NOT NULL GROUP BY ALL
"""


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that an x arrives over a minute late, by site and hour of day."""
    return fit_lateness_model(
        get_fleet_topics(spark, data_dir).read(X), "key1", LATE_THRESHOLD
    )


LATE_COUNTS_SQL = f"""
    SELECT key1, hour(make_timestamp(epoch_us(event_time)))::INTEGER AS hour_of_day,
        count(*) AS n_records,
        count(*) FILTER (ingest_time > event_time + INTERVAL 60 SECONDS) AS n_late
    FROM {X} WHERE event_time IS NOT NULL GROUP BY ALL
"""
