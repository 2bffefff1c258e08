"""Aggregate right records over each left record's lookback window, without materializing pairs.

Spark recomputes a sliding window frame for every row, which is quadratic on a hot key.
These operators use only expanding frames, which run in linear time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from nearpast.functions.fields import quoted, refuse_repeats
from nearpast.functions.times import MINUTE, Duration, micros, parse_duration
from nearpast.operators.match import Match
from nearpast.operators.running import SUM, Fold
from nearpast.operators.timeline import IS_LEFT, SLICE, TIME, build_timeline


def aggregate_past_window(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    aggregates: Mapping[str, tuple[Fold, Column]],
    *,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add one column per aggregate to each left record; the value is null if the window is empty.

    Each aggregate pairs an order-independent `Fold`, such as `MAX` or `SUM`, with the right
    column to aggregate. See `join_to_latest` for `cluster_by`.

    Slices are as long as the window, so every window is a suffix of one slice plus a
    prefix of the next (van Herk, 1992).
    """
    refuse_repeats("column", [*left.columns, *aggregates])
    slice_micros = micros(match.window) + 1
    folds = {name: fold for name, (fold, _) in aggregates.items()}
    values = {name: value for name, (_, value) in aggregates.items()}
    unordered_match = replace(match, ties=())
    timeline = build_timeline(
        left, right, unordered_match, slice_micros, values, folds, cluster_by
    )

    # Sort a right record from the previous slice at the first timestamp whose window excludes it.
    is_previous_slice = col(TIME) < col(SLICE)
    sort_time = col(TIME) + when(is_previous_slice, slice_micros).otherwise(0)
    prefix_window = timeline.so_far("_place", IS_LEFT)
    suffix_window = timeline.so_far(desc("_place"), desc(IS_LEFT))
    aggregated = timeline.rows.withColumn("_place", sort_time).withColumns(
        {
            name: fold.merge(
                fold.over(when(is_previous_slice, col(name))).over(suffix_window),
                fold.over(when(~is_previous_slice, col(name))).over(prefix_window),
            )
            for name, fold in folds.items()
        }
    )
    output_cols = [*map(quoted, left.columns), *([] if cluster_by is None else [SLICE])]
    return aggregated.where(IS_LEFT).select(*output_cols, *aggregates)


def count_past_windows(
    left: DataFrame, right: DataFrame, match: Match, windows: Mapping[str, Duration]
) -> DataFrame:
    """Add the count of matching right records in each lookback window to every left record.

    Each count is the difference of two running totals, so all windows share one sort.
    """
    refuse_repeats("column", [*left.columns, *windows])
    max_window = max(map(parse_duration, windows.values()))
    widest_match = replace(match, within=max_window, ties=())
    slice_micros = micros(max(max_window, MINUTE))
    timeline = build_timeline(
        left, right, widest_match, slice_micros, {"_n": lit(1)}, {"_n": SUM}
    )

    def count_with_min_age(min_age: int) -> Column:
        return coalesce(F.sum("_n").over(timeline.at_least_as_old(min_age)), lit(0))

    running_count = count_with_min_age(0)
    counts = {
        name: running_count - count_with_min_age(micros(size) + 1)
        for name, size in windows.items()
    }
    counted = timeline.rows.withColumns(counts)
    return counted.where(IS_LEFT).select(*map(quoted, left.columns), *windows)
