"""As-of join: match each left record to the latest right record at or before its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, last, struct, when

from nearpast.functions.fields import quoted, refuse_repeats
from nearpast.functions.times import Duration, epoch_micros, micros, parse_duration
from nearpast.operators.match import Match, check_join_type
from nearpast.operators.running import LAST, SLICE_LENGTH
from nearpast.operators.timeline import (
    IS_LEFT,
    SLICE,
    TIEBREAKER,
    TIME,
    build_timeline,
    slice_length,
)

RIGHT = "right"


@dataclass(frozen=True)
class Lookup:
    """An as-of lookup whose result `attach_latest` adds to each left record.

    Attributes:
        fields: the right columns to return.
        among: a filter on right records; only those that satisfy it are candidates.
        within: a tighter tolerance than that of the match.
    """

    fields: Sequence[str]
    among: Column | None = None
    within: Duration | None = None


def join_to_latest(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    *,
    how: str = "inner",
    fields: Sequence[str] | None = None,
    alias: str = RIGHT,
    strict: bool = False,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add the latest matching right record to each left record as the struct `alias`.

    Args:
        how: "inner" drops unmatched left records; "left" keeps them with a null struct.
        fields: the right columns to return; all by default.
        strict: exclude right records with the same timestamp as the left record.
        cluster_by: a subset of the join keys. Adds the column `SLICE` to the result, so
            a grouping that includes `SLICE` and these keys reuses the join's shuffle.
    """
    check_join_type(how)
    lookups = {alias: Lookup([quoted(name) for name in fields or right.columns])}
    left_df = left if how == "left" else match.matchable(left)
    joined = attach_latest(
        left_df, right, match, lookups, strict=strict, cluster_by=cluster_by
    )
    return joined if how == "left" else joined.where(col(alias).isNotNull())


def join_to_latest_of_each(
    left: DataFrame,
    right_tables: Mapping[str, tuple[DataFrame, Duration]],
    match: Match,
) -> DataFrame:
    """Left-join to the latest record of several tables, each within its own tolerance.

    `right_tables` maps each output struct name to a table and its tolerance. The result is
    equivalent to chained joins, but the left records are shuffled only once.
    """
    shared_cols = [*match.keys, match.time, *match.ties]
    right_dfs, lookups = [], {}
    for name, (df, within) in right_tables.items():
        value_cols = [
            field for field in df.columns if field not in (*match.keys, *match.ties)
        ]
        right_dfs.append(df.select(*shared_cols, struct(*value_cols).alias(name)))
        lookups[name] = Lookup([f"{name}.*"], col(name).isNotNull(), within)
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), right_dfs)
    max_tolerance = max(parse_duration(within) for _, within in right_tables.values())
    return attach_latest(left, unioned, replace(match, within=max_tolerance), lookups)


def attach_latest(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    lookups: Mapping[str, Lookup],
    *,
    strict: bool = False,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run several as-of lookups in one shuffle; each adds a struct that is null if unmatched."""
    refuse_repeats("column", [*left.columns, *lookups])
    # Cap the slice length: slices that scaled with a long window would not spread a hot key.
    is_short_window = match.within is not None and match.window <= SLICE_LENGTH
    slice_micros = (
        slice_length(match.window) if is_short_window else micros(SLICE_LENGTH)
    )
    right_time = epoch_micros(right, match.time)
    candidates = {
        name: _match_candidate(lookup, right_time) for name, lookup in lookups.items()
    }
    folds = dict.fromkeys(lookups, LAST)
    timeline = build_timeline(
        left, right, match, slice_micros, candidates, folds, cluster_by
    )

    running_window = timeline.so_far(
        TIME, desc(IS_LEFT) if strict else IS_LEFT, TIEBREAKER
    )
    forward_filled = timeline.rows.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in lookups}
    )
    output_cols = [*map(quoted, left.columns), *([] if cluster_by is None else [SLICE])]
    lookup_cols = (
        _answer(name, lookup, match).alias(name) for name, lookup in lookups.items()
    )
    return forward_filled.where(IS_LEFT).select(*output_cols, *lookup_cols)


def _match_candidate(lookup: Lookup, time: Column) -> Column:
    candidate = struct(time.alias("time"), struct(*lookup.fields).alias("record"))
    return candidate if lookup.among is None else when(lookup.among, candidate)


def _answer(candidate: str, lookup: Lookup, match: Match) -> Column:
    age = col(TIME) - col(f"{candidate}.time")
    limits = [
        micros(limit) for limit in (match.within, lookup.within) if limit is not None
    ]
    return when(
        age <= min(limits) if limits else age.isNotNull(), col(f"{candidate}.record")
    )
