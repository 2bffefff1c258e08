"""Match quality reports for the as-of join: matched records, unmatched records and their causes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

from nearpast.functions.arrival import ARRIVAL, INGEST_TIME, POSITION
from nearpast.functions.times import HOUR, millis_between, shifted, truncate
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.past_window import aggregate_past_window
from nearpast.operators.running import MAX
from nearpast.plans.lookups import lookup_join


def with_match_age(
    left: DataFrame, right: DataFrame, match: Match, how: str = "left"
) -> DataFrame:
    """Add the timestamp (`match_time`) and age (`age_ms`) of each left record's match."""
    no_tiebreak_match = replace(match, ties=())
    joined = join_to_latest(
        left, right, no_tiebreak_match, how=how, fields=[match.time]
    )
    match_time = col(RIGHT)[match.time]
    age_columns = {
        "match_time": match_time,
        "age_ms": millis_between(match_time, match.time),
    }
    return joined.withColumns(age_columns).drop(RIGHT)


def compute_hourly_match_quality(
    left: DataFrame, right: DataFrame, match: Match, by: Sequence[str]
) -> DataFrame:
    """Summarize timestamped left records, their matches and match age per UTC hour and `by`."""
    with_age = with_match_age(left.where(col(match.time).isNotNull()), right, match)
    return with_age.groupBy(truncate(match.time, HOUR).alias("hour_start"), *by).agg(
        count("*").alias("n_left"),
        count("age_ms").alias("n_matched"),
        avg("age_ms").alias("mean_age_ms"),
        F.max("age_ms").alias("max_age_ms"),
    )


def classify_unmatched_records(
    left: DataFrame, right: DataFrame, match: Match
) -> DataFrame:
    """Return the left records an inner join drops, each with the first applicable `reason`.

    `no_time` and `no_<key>` indicate a null timestamp or join key. `no_series` means no timestamped
    right record has the same keys, `only_future` that all such records are later, and `too_old` that
    the latest earlier one is outside the window. `gap_ms` is the time gap in the last two cases.
    """
    time = col(match.time)
    with_age = with_match_age(left, right, replace(match, within=None))
    unmatched = with_age.where(
        isnull("match_time") | (shifted("match_time", match.window) < time)
    )
    series_starts = (
        match.matchable(right).groupBy(*match.keys).agg(F.min(time).alias("_start"))
    )

    reason = when(time.isNull(), "no_time")
    for key in match.on:
        reason = reason.when(isnull(key), f"no_{key}")
    reason = reason.when(isnull("_start"), "no_series").when(
        isnull("age_ms"), "only_future"
    )
    return lookup_join(unmatched, series_starts, match.keys).select(
        *left.columns,
        reason.otherwise("too_old").alias("reason"),
        coalesce("age_ms", millis_between(time, "_start")).alias("gap_ms"),
    )


def count_right_record_usage(
    left: DataFrame, right: DataFrame, match: Match
) -> DataFrame:
    """Return the count (`n_left`) and time range of left records matched to each right record."""
    id_columns = [*reversed(POSITION), match.time]
    matched = join_to_latest(left, right, match, fields=id_columns)
    usages = matched.select(f"{RIGHT}.*", col(match.time).alias("_used_at"))
    combined = usages.unionByName(right.select(*id_columns), allowMissingColumns=True)
    return combined.groupBy(*id_columns).agg(
        count("_used_at").alias("n_left"),
        F.min("_used_at").alias("first_left_time"),
        F.max("_used_at").alias("last_left_time"),
    )


def count_shortcut_errors(
    left: DataFrame, right: DataFrame, match: Match, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Count matched left records and each join approximation's `value_col` errors, per `by`.

    `wrong_max` uses the maximum value in the window, `wrong_arrival` the last record to arrive
    in the window, and `wrong_memory` the last record ingested before the left record.
    """
    ingest_match = replace(match, time=INGEST_TIME, within=None, ties=POSITION)
    joined = join_to_latest(
        match.matchable(left), right, ingest_match, how="left", fields=[value_col]
    )
    window_aggs = {
        "_true": (MAX, struct(match.time, *match.ties, value_col)),
        "_max": (MAX, col(value_col)),
        "_arrival": (MAX, struct(*ARRIVAL, value_col)),
    }
    compared = aggregate_past_window(joined, right, match, window_aggs).where(
        "_true IS NOT NULL"
    )
    estimates = {
        "wrong_max": col("_max"),
        "wrong_arrival": col("_arrival")[value_col],
        "wrong_memory": col(RIGHT)[value_col],
    }
    expected = col("_true")[value_col]
    errors = (
        count_if(~estimate.eqNullSafe(expected)).alias(name)
        for name, estimate in estimates.items()
    )
    return compared.groupBy(*by).agg(count("*").alias("n_left"), *errors)
