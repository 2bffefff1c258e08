"""Union both sides of a join into one timeline, split into independently sorted groups.

A sort-based join takes one shuffle and linear work no matter how many right records fall
into a window, whereas enumerating pairs is quadratic in the number of records per key.

A group is one join key in one time slice. It holds that slice's left records and the
right-side history they need: either copies of the right records just before the slice or,
if the window is longer than a slice, one seed row that aggregates the earlier slices.
Seeds require an extra pass, so with such a window only hot keys are sliced.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from nearpast.functions.times import MINUTE, epoch_micros, floor_to, micros
from nearpast.operators.match import Match
from nearpast.operators.running import Fold, compute_slice_seeds, totals
from nearpast.plans.skew import (
    SALTS,
    with_group_hash,
    is_in_skewed_group,
    assign_salts,
    estimate_skew,
    with_salt_count,
)

TIME = "_time"
TIEBREAKER = "_tie"
SLICE = "_slice"
IS_LEFT = "_is_left"
_SALT = "_lane"


class Timeline(NamedTuple):
    """The unioned rows of both join sides, and the columns that identify a group (`cell`)."""

    rows: DataFrame
    cell: Sequence[str]

    def so_far(self, *order_by: Column | str) -> WindowSpec:
        """Return a window from the start of the group to the current row, sorted by `order_by`."""
        ordered_window = Window.partitionBy(*self.cell).orderBy(*order_by)
        return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def at_least_as_old(self, age_micros: int) -> WindowSpec:
        """Return a window over the group's rows at least `age_micros` before the current row."""
        time_window = Window.partitionBy(*self.cell).orderBy(TIME)
        return time_window.rangeBetween(Window.unboundedPreceding, -age_micros)


def slice_length(window: timedelta) -> int:
    """Return a slice length in microseconds that is short but replicates few right records."""
    return micros(max(8 * window, MINUTE))


def slices_between(start: Column, end: Column, slice_micros: int) -> Column:
    """Explode into the start time of every slice from `start` to `end`, in microseconds."""
    return explode(sequence(floor_to(start, slice_micros), end, lit(slice_micros)))


def build_timeline(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    slice_micros: int,
    values: Mapping[str, Column],
    folds: Mapping[str, Fold] | None = None,
    cluster_by: Sequence[str] | None = None,
) -> Timeline:
    """Union the left records with `values` of the right records, partitioned for sorting.

    Args:
        slice_micros: slice length in microseconds.
        folds: how to aggregate `values`; needed for seeds and to pre-aggregate skewed groups.
        cluster_by: a subset of the join keys. If possible, the rows are partitioned by
            only these and the slice, so that a later aggregation needs no shuffle.
    """
    needs_seeds = match.within is None or micros(match.window) > slice_micros
    overlap_micros = 0 if needs_seeds else micros(match.window)
    left_time = epoch_micros(left, match.time)
    right_time = epoch_micros(right, match.time)
    left_df = left.withColumns(
        {TIME: left_time, SLICE: floor_to(left_time, slice_micros), IS_LEFT: lit(True)}
    )
    right_df = match.matchable(right).select(
        *match.keys,
        right_time.alias(TIME),
        slices_between(right_time, right_time + overlap_micros, slice_micros).alias(
            SLICE
        ),
        lit(False).alias(IS_LEFT),
        (struct(*match.ties) if match.ties else lit(0)).alias(TIEBREAKER),
        *(value.alias(name) for name, value in values.items()),
    )
    df = left_df.unionByName(right_df, allowMissingColumns=True)
    group_cols = [SLICE, *match.keys]

    cluster_cols = match.keys if needs_seeds else [SLICE, *(cluster_by or match.keys)]
    skew_stats = estimate_skew(
        [left_df, right_df],
        cluster_cols,
        group_cols,
        divisible=col(IS_LEFT),
        must_fit_task=True,
    )
    hot_keys, skewed_groups = skew_stats.crowded
    if needs_seeds:
        df = _with_seeds(df, match.keys, hot_keys, folds)
    elif not hot_keys:
        return Timeline(
            *with_group_hash(skew_stats.deal(df, *cluster_cols), group_cols)
        )
    if skewed_groups:
        salt_cols = [TIME, *(name for name in match.ties if name in left.columns)]
        df = _salt_skewed_cells(
            with_salt_count(df, group_cols, skewed_groups), group_cols, salt_cols, folds
        )
        group_cols = [*group_cols, _SALT]
    return Timeline(*with_group_hash(skew_stats.deal(df, *group_cols), group_cols))


def _with_seeds(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: Collection[int],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Slice only `hot_keys`, seeding each slice with a right row that aggregates earlier ones."""
    if not hot_keys:
        return df.withColumn(SLICE, lit(0))
    is_hot = is_in_skewed_group(keys, hot_keys)
    left_slices = df.where(is_hot & col(IS_LEFT)).select(SLICE, *keys).distinct()
    seed_inputs = df.where(is_hot & ~col(IS_LEFT)).unionByName(
        left_slices, allowMissingColumns=True
    )
    seeds = compute_slice_seeds(seed_inputs, keys, [TIME, TIEBREAKER], folds, [SLICE])
    seed_rows = seeds.withColumns({TIME: col(SLICE) - 1, IS_LEFT: lit(False)})
    sliced = df.withColumn(SLICE, when(is_hot, col(SLICE)))
    return sliced.unionByName(seed_rows, allowMissingColumns=True)


def _salt_skewed_cells(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    folds: Mapping[str, Fold] | None,
) -> DataFrame:
    """Salt the left rows of skewed groups, and replicate the right rows to every salt.

    With `folds`, right rows are pre-aggregated per timestamp, so slice length bounds their count.
    """
    if folds:
        is_replicated = col(SALTS).isNotNull() & ~col(IS_LEFT)
        aggregated = totals(
            df.where(is_replicated),
            [*group_cols, TIME, IS_LEFT, SALTS],
            [TIEBREAKER],
            folds,
        )
        df = df.where(~is_replicated).unionByName(aggregated, allowMissingColumns=True)
    salts = assign_salts(col(IS_LEFT), salt_cols)
    return df.withColumn(SALTS, salts).withColumn(_SALT, explode(SALTS)).drop(SALTS)
