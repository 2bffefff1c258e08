"""Joins aggregated to one row per left timestamp and series.

Each join reads the column `value` from both sides and names its outputs `x_<value>` for the
left side and `y_<value>` for the right.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from nearpast.functions.arrival import INGEST_TIME
from nearpast.functions.latest import latest
from nearpast.functions.times import (
    SECOND,
    epoch_micros,
    floor_to,
    micros,
    shifted,
    truncate,
)
from nearpast.operators.interval_join import interval_join
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.past_window import aggregate_past_window
from nearpast.operators.running import EMITTED_AT, MAX, SUM, emission_slices, running
from nearpast.operators.timeline import SLICE, slices_between
from nearpast.plans.skew import estimate_skew

_BLOCKS_PER_WINDOW = 32
_MICROSECOND = timedelta(microseconds=1)


def greatest_values(
    left: DataFrame, right: DataFrame, match: Match, *values: str
) -> DataFrame:
    """Return each side's maximum non-null values per group, and `n_pairs` (0 if unmatched).

    Matching pairs are counted without being materialized.
    """
    aggregates = {f"y_{name}": (MAX, col(name)) for name in values} | {
        "n_pairs": (SUM, lit(1))
    }
    joined = aggregate_past_window(
        left, right, match, aggregates, cluster_by=match.keys
    )
    grouped = joined.groupBy(SLICE, match.time, *match.keys).agg(
        *(F.max(name).alias(f"x_{name}") for name in values),
        *(F.max(f"y_{name}").alias(f"y_{name}") for name in values),
        coalesce(F.sum("n_pairs"), lit(0)).alias("n_pairs"),
    )
    return grouped.drop(SLICE)


def greatest_value_changes(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    value: str,
    published: DataFrame | None = None,
) -> DataFrame:
    """Return the changelog of `greatest_values`: one row per new group or increased maximum.

    Each change has its ingest time as `emitted_at` and a 1-based `revision`. To resume from
    previously emitted changes, pass them as `published`.

    Matching pairs are not materialized. Right records are reduced to running maximum increases
    per timestamp and per time block. Each group joins to the blocks inside its window, and to
    individual timestamps only at the two window edges.
    """
    group_keys = [match.time, *match.keys]
    x_col = f"x_{value}"
    y_col = f"y_{value}"
    emitted_at = col(INGEST_TIME).alias(EMITTED_AT)
    left_df = left.select(
        *group_keys, emitted_at, col(value).alias(x_col), lit(0).alias("revision")
    )
    right_df = match.matchable(right).select(
        *group_keys, emitted_at, col(value).alias(y_col)
    )

    def with_slice(df: DataFrame) -> DataFrame:
        return df.withColumn(
            SLICE, floor_to(epoch_micros(df, match.time), micros(SECOND))
        )

    partition_keys = [SLICE, *match.keys]
    skew = estimate_skew([with_slice(left_df), with_slice(right_df)], partition_keys)
    slices = emission_slices(any(skew.crowded))
    if slices or match.window > SECOND:
        events = _build_events(
            left_df,
            _find_running_max_increases(right_df, group_keys, [y_col], slices),
            match,
            y_col,
            slices,
        )
    else:
        # All of a group's matches fit in one short slice, so every step reuses one shuffle.
        group_keys = [*partition_keys, match.time]
        right_time = epoch_micros(right, match.time)
        target_slices = slices_between(
            right_time, right_time + micros(match.window), micros(SECOND)
        )
        right_updates = _find_running_max_increases(
            skew.deal(right_df.withColumn(SLICE, target_slices), *partition_keys),
            group_keys,
            [y_col],
        )
        events = _build_copartitioned_events(
            skew.deal(with_slice(left_df), *partition_keys), right_updates, match, y_col
        )

    if published is not None:
        events = events.unionByName(
            with_slice(published).select(*group_keys, x_col, y_col, "revision"), True
        )
    changes = _find_running_max_increases(
        events, group_keys, [x_col, y_col, "revision"], slices
    ).where(isnotnull(EMITTED_AT))
    counted = running(
        changes.withColumn("_n", lit(1)), group_keys, [EMITTED_AT], {"_n": SUM}, slices
    )
    revision = expr("CAST(revision + coalesce(_n, 0) + 1 AS int) AS revision")
    return counted.select(match.time, *match.keys, x_col, y_col, EMITTED_AT, revision)


def latest_values(
    left: DataFrame, right: DataFrame, match: Match, *values: str
) -> DataFrame:
    """Return the values of each group's last-arriving left record and its match (null if none)."""
    joined = join_to_latest(
        left, right, match, how="left", fields=values, cluster_by=match.keys
    )
    pair_values = struct(
        *(col(name).alias(f"x_{name}") for name in values),
        *(col(f"{RIGHT}.{name}").alias(f"y_{name}") for name in values),
    )
    grouped = joined.groupBy(SLICE, *match.keys, match.time).agg(
        latest(pair_values).alias("_last")
    )
    return grouped.select(match.time, *match.keys, "_last.*")


def collected_values(
    left: DataFrame, right: DataFrame, match: Match, value: str
) -> DataFrame:
    """Collect each pair's right value per group in time order, plus the last pair's values.

    The array `y_<value>s` has `n_pairs` elements, so this is best for short windows. If only
    the last element is needed, `latest_values` returns it without building an array.
    """
    group_keys = [match.time, *match.keys]
    left_groups = match.matchable(left).groupBy(*group_keys)
    left_counts = left_groups.agg(
        count("*").alias("_copies"), latest(value).alias(f"x_{value}")
    )
    pairs = interval_join(
        left_counts, right, match, fields=[match.time, *match.ties, value]
    )
    collected = pairs.groupBy(*left_counts.columns).agg(
        sort_array(collect_list(RIGHT))[value].alias("_values")
    )
    left_row_count = col("_copies")
    repeated = transform(
        "_values", lambda x: array_repeat(x, left_row_count.cast("int"))
    )
    return collected.select(
        *group_keys,
        flatten(repeated).alias(f"y_{value}s"),
        (left_row_count * size("_values")).alias("n_pairs"),
        f"x_{value}",
        element_at("_values", -1).alias(f"y_{value}"),
    )


def _find_running_max_increases(
    df: DataFrame,
    group_keys: Sequence[str],
    values: Sequence[str],
    slices: Sequence[Column] = (),
) -> DataFrame:
    """Per group, the first instant and each later one at which a running maximum rises."""
    emissions = df.groupBy(*group_keys, EMITTED_AT).agg(
        *(F.max(v).alias(v) for v in values)
    )
    running_cols = {f"_{name}": col(name) for name in values} | {
        "_has_begun": lit(True)
    }
    folds = dict.fromkeys(running_cols, MAX)
    with_previous = running(
        emissions.withColumns(running_cols), group_keys, [EMITTED_AT], folds, slices
    )
    with_max = with_previous.withColumns(
        {name: greatest(name, f"_{name}") for name in values}
    )
    change_conditions = (f"NOT ({name} <=> _{name})" for name in values)
    return with_max.where(" OR ".join(["_has_begun IS NULL", *change_conditions])).drop(
        *running_cols
    )


def _block_span_and_end(match: Match) -> tuple[timedelta, Column]:
    """Return a block's span (first to last timestamp) and the inclusive end of each row's block."""
    block_span = match.window // _BLOCKS_PER_WINDOW
    return block_span, shifted(
        truncate(match.time, block_span + _MICROSECOND), block_span
    )


def _build_events(
    left_df: DataFrame,
    right_updates: DataFrame,
    match: Match,
    y_col: str,
    slices: Sequence[Column],
) -> DataFrame:
    """Union the left rows with one row per increase of `y_col` that matches their group.

    Each increase is emitted at the later of its own arrival and the group's first arrival.
    """
    group_keys, (block_span, block_end) = [
        match.time,
        *match.keys,
    ], _block_span_and_end(match)
    group_starts = left_df.groupBy(*group_keys).agg(F.min(EMITTED_AT).alias(EMITTED_AT))
    block_updates = _find_running_max_increases(
        right_updates.withColumn(match.time, block_end), group_keys, [y_col], slices
    )
    edge_times = explode(
        array(match.time, shifted(match.time, match.window - block_span))
    )
    edge_updates = right_updates.withColumn(match.time, edge_times)

    events = left_df
    for updates, within in (
        (block_updates, match.window - block_span),
        (edge_updates, block_span),
    ):
        joined = interval_join(group_starts, updates, replace(match, within=within))
        emitted_at = greatest(EMITTED_AT, f"{RIGHT}.{EMITTED_AT}").alias(EMITTED_AT)
        events = events.unionByName(
            joined.select(*group_keys, emitted_at, f"{RIGHT}.{y_col}"), True
        )
    return events


def _build_copartitioned_events(
    left_df: DataFrame, right_updates: DataFrame, match: Match, y_col: str
) -> DataFrame:
    """Like `_build_events`, for inputs co-partitioned by slice and keys. Preserves partitioning."""
    partition_keys, (block_span, block_end) = [SLICE, *match.keys], _block_span_and_end(
        match
    )
    time = col(match.time)
    inner_span = match.window - block_span

    def build_interval(start: Column, length: timedelta) -> Column:
        return struct(start.alias("_from"), shifted(start, length).alias("_until"))

    block_window = Window.partitionBy(*partition_keys, block_end).orderBy(
        EMITTED_AT, desc(y_col)
    )
    previous_max = F.max(y_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edge_intervals = build_interval(time, block_span), build_interval(
        shifted(time, inner_span), block_span
    )
    intervals = when(col(y_col) <= col("_reached"), array(*edge_intervals))
    candidates = right_updates.withColumn("_reached", previous_max).select(
        inline(
            intervals.otherwise(
                array(*edge_intervals, build_interval(block_end, inner_span))
            )
        ),
        *(
            col(name).alias(f"_right_{name}")
            for name in (*partition_keys, EMITTED_AT, y_col)
        ),
    )

    group_window = Window.partitionBy(*partition_keys, match.time).orderBy(
        asc_nulls_last(EMITTED_AT)
    )
    condition = (col("_place") == 1) & time.between(col("_from"), col("_until"))
    for name in partition_keys:
        left_key = col(name)
        right_key = col(f"_right_{name}")
        condition &= (
            left_key.eqNullSafe(right_key)
            if name in match.where
            else left_key == right_key
        )
    numbered = left_df.withColumn("_place", row_number().over(group_window))
    joined = numbered.join(candidates.hint("shuffle_merge"), condition, "left")

    update_flags = expr("explode(IF(_from IS NULL, array(false), array(false, true)))")
    is_update = col("_is_offer")
    return joined.withColumn("_is_offer", update_flags).select(
        *left_df.drop(EMITTED_AT).columns,
        greatest(EMITTED_AT, when(is_update, col(f"_right_{EMITTED_AT}"))).alias(
            EMITTED_AT
        ),
        when(is_update, col(f"_right_{y_col}")).alias(y_col),
    )
