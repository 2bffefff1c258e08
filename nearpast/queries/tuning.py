"""Reports for tuning the join of x and y and diagnosing its output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nearpast.functions.arrival import EVENT_TIME, POSITION
from nearpast.functions.times import parse_duration
from nearpast.queries.fleet import (
    BOTH_TOPICS_SQL,
    RETENTION,
    SERIES_MATCH,
    SAME_SERIES_SQL,
    SERIES,
    X,
    Y,
    get_fleet_topics,
    arrival_desc_sql,
    asof_join_sql,
    event_time_desc_sql,
    read_join_inputs,
    output_columns,
    lookback_condition_sql,
)
from nearpast.reports.keys import (
    check_copartitioning,
    estimate_daily_distinct_keys,
    find_hot_keys,
    find_key_collisions,
)
from nearpast.reports.matching import (
    compute_hourly_match_quality,
    count_right_record_usage,
    count_shortcut_errors,
    classify_unmatched_records,
    with_match_age,
)
from nearpast.reports.models import fit_match_regression
from nearpast.reports.sizing import (
    compare_retentions,
    compare_windows,
    compute_hourly_backlog,
    estimate_percentiles,
)

_WINDOW_SECONDS = [1, 5, 30, 60, 300, 3600]
_RETENTION_SECONDS = [60, 600, 3600, 21600, 86400]

_AGE_SQL = "epoch_ms(x.event_time) - epoch_ms(y.event_time)"


def match_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of matched x records and the age of their y matches per hour and site."""
    return compute_hourly_match_quality(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, ["key1"]
    )


MATCH_QUALITY_HOURLY_SQL = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, x.event_time) AS hour_start, x.key1,
        count(*) AS n_left, count(y.event_time) AS n_matched,
        avg({_AGE_SQL}) AS mean_age_ms, max({_AGE_SQL}) AS max_age_ms
    FROM {asof_join_sql()} WHERE x.event_time IS NOT NULL GROUP BY ALL
"""


def unmatched_left_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each x record dropped by the inner join, with the reason it has no match."""
    unmatched = classify_unmatched_records(
        *read_join_inputs(spark, data_dir), SERIES_MATCH
    )
    return unmatched.select(*POSITION, *SERIES, EVENT_TIME, "reason", "gap_ms")


UNMATCHED_LEFT_REASONS_SQL = f"""
    SELECT * EXCLUDE (back, ahead),
        CASE WHEN event_time IS NULL THEN 'no_time' WHEN rowkey IS NULL THEN 'no_rowkey'
            WHEN back IS NOT NULL THEN 'too_old' WHEN ahead IS NOT NULL THEN 'only_future'
            ELSE 'no_series' END AS reason,
        coalesce(back, ahead) AS gap_ms
    FROM (
        SELECT x.partition_id, x.log_offset, x.rowkey, x.key2, x.event_time,
            min({_AGE_SQL}) FILTER ({lookback_condition_sql(None)}) AS back, -max({_AGE_SQL}) AS ahead
        FROM {X} x LEFT JOIN {Y} y ON {SAME_SERIES_SQL} GROUP BY ALL
    ) WHERE back IS NULL OR back > 5000
"""


def right_record_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the x records matched to each y record, to show the impact of correcting it."""
    usage = count_right_record_usage(*read_join_inputs(spark, data_dir), SERIES_MATCH)
    column_renames = {
        "first_left_time": "first_x_time",
        "last_left_time": "last_x_time",
    }
    y_columns = output_columns("y", None, *POSITION, EVENT_TIME)
    return usage.select(*y_columns, "n_left", *column_renames).withColumnsRenamed(
        column_renames
    )


RIGHT_RECORD_USAGE_SQL = f"""
    SELECT r.partition_id AS y_partition, r.log_offset AS y_offset, r.event_time AS y_time,
        count(x.event_time) AS n_left,
        min(x.event_time) AS first_x_time, max(x.event_time) AS last_x_time
    FROM {Y} r
    LEFT JOIN {asof_join_sql()} ON r.partition_id = y.partition_id AND r.log_offset = y.log_offset
    GROUP BY ALL
"""


def shortcut_join_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incorrect values per site for common approximations of an as-of join."""
    return count_shortcut_errors(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, "val", ["key1"]
    )


SHORTCUT_JOIN_ERRORS_SQL = f"""
    SELECT key1, count(*) AS n_left,
        count(*) FILTER (by_max IS DISTINCT FROM truth) AS wrong_max,
        count(*) FILTER (by_arrival IS DISTINCT FROM truth) AS wrong_arrival,
        count(*) FILTER (by_memory IS DISTINCT FROM truth) AS wrong_memory
    FROM (
        SELECT x.partition_id, x.log_offset, x.key1, max(y.val) AS by_max,
            first(y.val ORDER BY {event_time_desc_sql("y")}) AS truth,
            first(y.val ORDER BY {arrival_desc_sql("y")}) AS by_arrival
        FROM {X} x JOIN {Y} y ON {SAME_SERIES_SQL} AND {lookback_condition_sql(5)} GROUP BY ALL
    ) JOIN (
        SELECT x.partition_id, x.log_offset, y.val AS by_memory
        FROM {asof_join_sql(seconds=None, time="ingest_time")}
    ) USING (partition_id, log_offset)
    GROUP BY key1
"""


def match_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match rates and candidate pair counts for windows from one second to one hour."""
    return compare_windows(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, _WINDOW_SECONDS
    )


MATCH_RATE_BY_WINDOW_SQL = " UNION ALL ".join(f"""
    SELECT {seconds} AS window_s, count(*) AS n_left, count(*) FILTER (n > 0) AS n_matched,
        coalesce(sum(n), 0)::BIGINT AS n_pairs, n_matched / nullif(n_left, 0) AS match_rate
    FROM (
        SELECT count(y.event_time) AS n
        FROM {X} x LEFT JOIN {Y} y ON {SAME_SERIES_SQL} AND {lookback_condition_sql(seconds)}
        GROUP BY x.partition_id, x.log_offset
    )
    """ for seconds in _WINDOW_SECONDS)


def retention_loss_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped records and lost or incorrect matches for retentions from a minute to a day."""
    return compare_retentions(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, _RETENTION_SECONDS
    )


def _is_discarded_sql(table: str, seconds: int) -> str:
    return f"{table}.ingest_time > {table}.event_time + INTERVAL {seconds} SECONDS"


RETENTION_LOSS_BY_SETTING_SQL = " UNION ALL ".join(f"""
    SELECT {seconds} AS retention_s,
        (SELECT count(*) FROM {X} x WHERE {_is_discarded_sql("x", seconds)}) AS x_discarded,
        (SELECT count(*) FROM {Y} y WHERE {_is_discarded_sql("y", seconds)}) AS y_discarded,
        count(*) FILTER (all_gone) AS n_lost,
        count(*) FILTER (best_gone AND NOT all_gone) AS n_wrong
    FROM (
        SELECT bool_and({_is_discarded_sql("y", seconds)}) AS all_gone,
            first({_is_discarded_sql("y", seconds)} ORDER BY {event_time_desc_sql("y")}) AS best_gone
        FROM {X} x JOIN {Y} y ON {SAME_SERIES_SQL} AND {lookback_condition_sql(5)}
        WHERE NOT {_is_discarded_sql("x", seconds)} GROUP BY x.partition_id, x.log_offset
    )
    """ for seconds in _RETENTION_SECONDS)


def join_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records held in the streaming join's state at the end of each hour."""
    state_ttl = parse_duration(RETENTION.period) + SERIES_MATCH.window
    return compute_hourly_backlog(
        dict(zip("xy", read_join_inputs(spark, data_dir))), state_ttl
    )


JOIN_BACKLOG_BY_HOUR_SQL = f"""
    SELECT at_time, sum(n_x)::BIGINT AS x_held, sum(n_y)::BIGINT AS y_held,
        count(rowkey) AS n_keys, max(n_x + n_y) AS top_key_held
    FROM (
        SELECT at_time, rowkey,
            count(*) FILTER (topic = 'x') AS n_x, count(*) FILTER (topic = 'y') AS n_y
        FROM (
            SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, ingest_time) + INTERVAL 1 HOUR AS at_time
            FROM {BOTH_TOPICS_SQL}
        ) LEFT JOIN (FROM {BOTH_TOPICS_SQL} WHERE rowkey IS NOT NULL)
            ON ingest_time < at_time AND event_time >= at_time - INTERVAL 3605 SECONDS
        GROUP BY ALL
    ) GROUP BY at_time
"""


def output_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output key collisions that would collapse multiple x records into one published row."""
    return find_key_collisions(get_fleet_topics(spark, data_dir).read(X), "key2", "val")


OUTPUT_KEY_COLLISIONS_SQL = f"""
    SELECT epoch_ms(event_time) || '_' || coalesce(key2, 'null') AS out_key, count(*) AS n_records,
        count(DISTINCT rowkey) AS n_rowkeys, count(DISTINCT [val]) AS n_values,
        CASE WHEN n_rowkeys > 1 THEN 'across_keys' WHEN n_values > 1 THEN 'rewrite'
            ELSE 'repeat' END AS kind
    FROM {X} WHERE rowkey IS NOT NULL AND event_time IS NOT NULL
    GROUP BY out_key HAVING n_records > 1
"""


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether x and y are co-partitioned by gateway, as a partition-wise join requires."""
    return check_copartitioning(*read_join_inputs(spark, data_dir))


COPARTITION_CHECK_SQL = f"""
    SELECT rowkey, list(DISTINCT partition_id ORDER BY partition_id) AS x_partitions, y_partitions,
        x_partitions = y_partitions AND len(y_partitions) = 1 AS aligned, count(*) AS n_x, n_y,
        count(*) FILTER (NOT list_contains(y_partitions, partition_id)) AS n_x_stranded
    FROM {X} JOIN (
        SELECT rowkey, count(*) AS n_y,
            list(DISTINCT partition_id ORDER BY partition_id) AS y_partitions
        FROM {Y} GROUP BY rowkey
    ) USING (rowkey)
    GROUP BY rowkey, y_partitions, n_y
"""


def match_age_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match age percentiles per site to help choose a lookback window."""
    match_ages = with_match_age(
        *read_join_inputs(spark, data_dir), replace(SERIES_MATCH, within=None), "inner"
    )
    return estimate_percentiles(match_ages, ["key1"], "age_ms", "n_matched")


SORTED_AGES_SQL = f"""
    SELECT x.key1, list_sort(list({_AGE_SQL})) FROM {asof_join_sql(seconds=None)}
    WHERE y.event_time IS NOT NULL GROUP BY ALL
"""


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record and output keys in x, daily and overall, to forecast table growth."""
    keys = {"n_rowkeys": ["rowkey"], "n_output_keys": [EVENT_TIME, "key2"]}
    return estimate_daily_distinct_keys(get_fleet_topics(spark, data_dir).read(X), keys)


EXACT_DISTINCT_KEYS_SQL = f"""
    SELECT make_timestamp(epoch_us(ingest_time))::DATE AS ingest_day, count(*),
        count(DISTINCT rowkey), count(DISTINCT (event_time, key2)) FILTER (event_time IS NOT NULL)
    FROM {X} GROUP BY ROLLUP (ingest_day)
"""


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateways that account for at least 0.5% of x records and could skew a keyed join."""
    return find_hot_keys(
        get_fleet_topics(spark, data_dir).read(X), "rowkey", share=0.005
    )


RECORDS_PER_KEY_SQL = (
    f"SELECT rowkey, count(*) FROM {X} WHERE rowkey IS NOT NULL GROUP BY rowkey"
)


def left_on_latest_right_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of x readings on their latest y reading for each site."""
    return fit_match_regression(
        *read_join_inputs(spark, data_dir), SERIES_MATCH, "val", ["key1"]
    )


LEFT_ON_LATEST_RIGHT_FIT_SQL = f"""
    SELECT key1, count(*) AS n_pairs, slope, intercept,
        sqrt(avg(pow(target - slope * given - intercept, 2))) AS rmse
    FROM (
        SELECT x.key1, x.val AS target, y.val AS given,
            count(*) OVER site >= 10 AND min(given) OVER site < max(given) OVER site AS is_fit,
            CASE WHEN is_fit THEN regr_slope(target, given) OVER site END AS slope,
            CASE WHEN is_fit THEN regr_intercept(target, given) OVER site END AS intercept
        FROM {asof_join_sql()}
        WHERE x.val NOT IN (-2147483648, 2147483647) AND y.val NOT IN (-2147483648, 2147483647)
        WINDOW site AS (PARTITION BY x.key1)
    ) GROUP BY ALL
"""
