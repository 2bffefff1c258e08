"""Per-key running aggregates that avoid sorting a hot key in a single task.

A plain window function sends all rows of a key to one task. Here, skewed keys are split into
slices along the sort order. Each slice is pre-aggregated before the shuffle, the partial results
are accumulated, and every slice starts from a seed row that aggregates all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from nearpast.functions.arrival import ARRIVAL, INGEST_TIME
from nearpast.functions.times import MINUTE, SECOND, floor_to, micros, truncate
from nearpast.plans.skew import (
    GROUP_HASH,
    with_group_hash,
    find_skewed_groups,
    is_in_skewed_group,
)

SLICE_LENGTH = 10 * MINUTE
OFFSETS_PER_SLICE = 1 << 14
EMITTED_AT = "emitted_at"


@dataclass(frozen=True)
class Fold:
    """An associative aggregate that ignores nulls, in the three forms needed for slicing.

    Attributes:
        over: aggregates the values of an ordered window frame.
        total: aggregates an unordered group, given each row's value and sort key.
        merge: combines the partial aggregates of earlier and later rows.
    """

    over: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


MAX = Fold(F.max, lambda value, _: F.max(value), greatest)
MIN = Fold(F.min, lambda value, _: F.min(value), least)
SUM = Fold(F.sum, lambda value, _: F.sum(value), lambda a, b: coalesce(a + b, a, b))
LAST = Fold(
    lambda value: last(value, ignorenulls=True),
    lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    lambda earlier, later: coalesce(later, earlier),
)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
    slices: Sequence[Column] = (),
) -> DataFrame:
    """Replace each column in `folds` with its aggregate over the key's preceding rows in `order`.

    The current row is excluded, so each key's first row gets null. `slices` are progressively
    finer bucketing expressions, each applied only where the previous level is still skewed.
    Their values must be non-null and non-decreasing in `order`.
    """
    slice_exprs = {f"_slice_{level}": expr for level, expr in enumerate(slices)}
    groupings = [
        [*keys, *list(slice_exprs)[:level]] for level in range(len(slice_exprs))
    ]
    df, slice_cols = df.withColumns(slice_exprs), []
    for name, group_keys, skewed_groups in zip(
        slice_exprs, groupings, find_skewed_groups([df], *groupings)
    ):
        if skewed_groups:
            df = df.withColumn(
                name, when(is_in_skewed_group(group_keys, skewed_groups), col(name))
            )
            slice_cols.insert(0, name)
    return _fold_preceding(df, keys, order, folds, slice_cols).drop(*slice_exprs)


def running_by_arrival(
    df: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Apply `running` in arrival order, also handling bulk loads that share one ingest time."""
    bulk_load_slice = struct(
        INGEST_TIME, "partition_id", _offset_slice().alias("offsets")
    )
    time_slices = (truncate(INGEST_TIME, length) for length in (SLICE_LENGTH, SECOND))
    return running(df, keys, ARRIVAL, folds, [*time_slices, bulk_load_slice])


def running_by_offset(df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    """Apply `running` to each log partition in offset order."""
    return running(df, ["partition_id"], ["log_offset"], folds, [_offset_slice()])


def emission_slices(is_skewed: bool) -> list[Column]:
    """Return the `slices` for a running aggregate ordered by `emitted_at`, which may be null."""
    return [struct(truncate(EMITTED_AT, SECOND).alias("start"))] if is_skewed else []


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next `time_col` value as `output_col`. Rows must be unique by key and time."""
    with_sort_key = df.withColumns(
        {"_back": -unix_micros(time_col), output_col: col(time_col)}
    )
    time_slice = floor_to(col("_back"), micros(SLICE_LENGTH))
    return running(
        with_sort_key, keys, ["_back"], {output_col: MIN}, [time_slice]
    ).drop("_back")


def totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Return one row per group, aggregating each column in `folds` according to `order`."""
    sort_key = struct(*order)
    return df.groupBy(*group_keys).agg(
        *(fold.total(col(name), sort_key).alias(name) for name, fold in folds.items())
    )


def compute_slice_seeds(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
    slice_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key and non-empty slice, with the aggregates of all preceding slices.

    `slice_cols` is ordered from finest to coarsest; each is null for rows not sliced at that level.
    """
    finest_col, *coarser_cols = slice_cols
    slice_totals = totals(
        df.where(isnotnull(slice_cols[-1])), [*slice_cols, *keys], order, folds
    )
    return _fold_preceding(slice_totals, keys, [finest_col], folds, coarser_cols)


def _fold_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
    slice_cols: Sequence[str],
) -> DataFrame:
    if not slice_cols:
        window = Window.partitionBy(*keys).orderBy(*order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: fold.over(col(name)).over(preceding) for name, fold in folds.items()}
        )
    seeded = df.withColumn("_is_row", lit(True)).unionByName(
        compute_slice_seeds(df, keys, order, folds, slice_cols).withColumn(
            "_is_row", lit(False)
        ),
        allowMissingColumns=True,
    )
    hashed, partition_keys = with_group_hash(
        seeded.repartition(*keys, *slice_cols), [*keys, *slice_cols]
    )
    aggregated = _fold_preceding(hashed, partition_keys, ["_is_row", *order], folds, [])
    return aggregated.where("_is_row").drop("_is_row", GROUP_HASH)


def _offset_slice() -> Column:
    return floor_to(col("log_offset"), OFFSETS_PER_SLICE)
