"""Metrics for sizing a join's window and retention before deployment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
)

from nearpast.functions.arrival import (
    EVENT_TIME,
    INGEST_TIME,
    POSITION,
    RECORD_KEY,
    later_than,
)
from nearpast.functions.times import (
    HOUR,
    SECOND,
    Duration,
    micros,
    parse_duration,
    period_number,
    shifted,
)
from nearpast.operators.latest_join import Lookup, attach_latest
from nearpast.operators.match import Match
from nearpast.operators.past_window import count_past_windows
from nearpast.sources.topics import union_topics

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], duration_ms: Column | str, count_col: str
) -> DataFrame:
    """Estimate duration `PERCENTILES` per `by`, with the non-null count in `count_col`.

    Each percentile is an observed value. Only fixed-accuracy sketches are shuffled.
    """
    non_null = df.where(isnotnull(duration_ms))
    aggregated = non_null.groupBy(*by).agg(
        count("*").alias(count_col),
        percentile_approx(
            duration_ms, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("_found"),
    )
    percentiles = (
        col("_found")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return aggregated.select(*by, count_col, *percentiles)


def compare_windows(
    left: DataFrame, right: DataFrame, match: Match, seconds: Sequence[int]
) -> DataFrame:
    """Count the matched left records and candidate join pairs for each `window_s`."""
    windows = {f"_within_{size}": size * SECOND for size in seconds}
    window_counts = count_past_windows(left, right, match, windows)
    per_window = (
        struct(
            lit(size).alias("window_s"),
            count("*").alias("n_left"),
            count_if(col(name) > 0).alias("n_matched"),
            coalesce(F.sum(name), lit(0)).alias("n_pairs"),
        )
        for size, name in zip(seconds, windows)
    )
    report = window_counts.agg(array(*per_window).alias("_all")).select(inline("_all"))
    return report.withColumn("match_rate", try_divide("n_matched", "n_left"))


def compare_retentions(
    left: DataFrame, right: DataFrame, match: Match, seconds: Sequence[int]
) -> DataFrame:
    """Count the discarded late records and affected matches for each `retention_s`.

    Among retained left records, `n_lost` lose their match and `n_wrong` match a different record.
    """

    def is_discarded(retention: int) -> Column:
        return coalesce(later_than(retention * SECOND, match.time), lit(False))

    def build_report(
        df: DataFrame, metrics: Mapping[int, Mapping[str, Column]]
    ) -> DataFrame:
        per_retention = (
            struct(
                lit(retention).alias("retention_s"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ),
            )
            for retention, conditions in metrics.items()
        )
        return df.agg(array(*per_retention).alias("_all")).select(inline("_all"))

    def build_left_conditions(retention: int) -> dict[str, Column]:
        actual_match = col(f"_with_{retention}")
        should_match = ~is_discarded(retention) & isnotnull("_true")
        return {
            "x_discarded": is_discarded(retention),
            "n_lost": should_match & actual_match.isNull(),
            "n_wrong": should_match & (actual_match != col("_true")),
        }

    lookups = {
        f"_with_{retention}": Lookup(POSITION, among=~is_discarded(retention))
        for retention in seconds
    }
    matched = attach_latest(left, right, match, {"_true": Lookup(POSITION), **lookups})
    left_report = build_report(
        matched, {retention: build_left_conditions(retention) for retention in seconds}
    )
    right_report = build_report(
        right,
        {retention: {"y_discarded": is_discarded(retention)} for retention in seconds},
    )
    report = left_report.join(right_report, "retention_s")
    return report.select(
        "retention_s", "x_discarded", "y_discarded", "n_lost", "n_wrong"
    )


def compute_hourly_backlog(
    topics: Mapping[str, DataFrame], retention: Duration
) -> DataFrame:
    """Count the records in join state at `at_time`, the end of each hour with any ingestion.

    A keyed record stays in state from ingestion until `retention` after its event time. Returns
    a `<topic>_held` count per topic, `n_keys`, and the hottest key's count in `top_key_held`.
    """
    records = union_topics(topics, RECORD_KEY, INGEST_TIME, EVENT_TIME)
    held_columns = [f"{name}_held" for name in topics]
    totals = [F.sum(name).alias(name) for name in held_columns]
    expiry_hour = period_number(shifted(EVENT_TIME, parse_duration(retention)), HOUR)
    intervals = records.groupBy(
        RECORD_KEY,
        (period_number(INGEST_TIME, HOUR) + 1).alias("_from"),
        expiry_hour.alias("_to"),
    ).agg(*(count_if(col("topic") == name).alias(f"{name}_held") for name in topics))

    hours = records.select(
        (period_number(INGEST_TIME, HOUR) + 1).alias("_hour")
    ).distinct()
    retained = intervals.where(isnotnull(RECORD_KEY) & (col("_from") <= col("_to")))
    capped = retained.withColumn(
        "_to", least("_to", hours.select(F.max("_hour")).scalar())
    )
    hourly = capped.withColumn("_hour", explode(sequence("_from", "_to")))
    per_key = hourly.groupBy("_hour", RECORD_KEY).agg(*totals)
    per_hour = per_key.groupBy("_hour").agg(
        *totals,
        count("*").alias("n_keys"),
        F.max(sum(map(col, held_columns))).alias("top_key_held"),
    )
    at_time = timestamp_micros(col("_hour") * micros(HOUR)).alias("at_time")
    count_columns = per_hour.drop("_hour").columns
    return (
        hours.join(per_hour, "_hour", "left")
        .fillna(0, count_columns)
        .select(at_time, *count_columns)
    )
