"""Manually entered readings and their corrections.

Each entry has a monotonically increasing `entry_id` and an `entered_at` timestamp. Its optional
`replaces_id` references an earlier entry that it corrects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from nearpast.functions.arrival import INGEST_TIME
from nearpast.functions.latest import latest
from nearpast.operators.match import Match
from nearpast.plans.lineage import materialize, scratch
from nearpast.plans.lookups import lookup_join

PRECEDENCE = "precedence"
_HOPS_PER_PASS = 3


def get_active_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have not been replaced by a later entry."""
    return entries.join(_get_replaced_ids(entries), "entry_id", "left_anti")


def get_feed_readings(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select `fields` from a topic, with a null `entry_id` and arrival order as `precedence`."""
    rank = f"struct(false AS by_hand, {INGEST_TIME} AS at, partition_id AS part, log_offset AS id)"
    return feed.selectExpr(
        *fields, "CAST(NULL AS BIGINT) AS entry_id", f"{rank} AS {PRECEDENCE}"
    )


def get_all_readings(
    feed: DataFrame, entries: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Union `get_feed_readings` with the active entries, which always have higher `precedence`."""
    rank = "struct(true AS by_hand, entered_at AS at, 0L AS part, entry_id AS id)"
    manual = get_active_entries(entries).selectExpr(
        *fields, "entry_id", f"{rank} AS {PRECEDENCE}"
    )
    return get_feed_readings(feed, fields).unionByName(manual)


def get_effective_readings(
    readings: DataFrame, series: Match, value_cols: Sequence[str]
) -> DataFrame:
    """Return the reading with the highest precedence for each series and timestamp.

    Its `origin` is `feed` for a feed record, `corrected` for an entry that overrides one, and
    `added` for an entry with no matching feed record.
    """
    grouped = series.matchable(readings).groupBy(series.time, *series.keys)
    effective = grouped.agg(
        latest(struct(*value_cols, "entry_id"), PRECEDENCE).alias("_winner"),
        bool_or(isnull("entry_id")).alias("_in_feed"),
    )
    origin = when(isnull("_winner.entry_id"), "feed").when(col("_in_feed"), "corrected")
    return effective.select(
        *series.keys,
        series.time,
        "_winner.*",
        origin.otherwise("added").alias("origin"),
    )


def trace_corrections(entries: DataFrame, value_col: str) -> DataFrame:
    """Resolve each entry's position in its correction tree.

    `root_id` is the original entry, `depth` steps away. `current_id` is the tree's latest entry,
    and `current_<value_col>` is its value. `is_broken` is true if the root's `replaces_id`
    references an entry that doesn't exist or isn't earlier.
    """
    existing_ids = entries.select(col("entry_id").alias("replaces_id"))
    edges = _filter_corrections(entries).join(existing_ids, "replaces_id", "left_semi")
    nodes = entries.join(_find_roots(edges), "entry_id", "left").withColumns(
        {"root_id": coalesce("root_id", "entry_id"), "depth": coalesce("depth", lit(0))}
    )
    trees = nodes.groupBy("root_id").agg(
        F.max("entry_id").alias("current_id"),
        max_by(value_col, "entry_id").alias(f"current_{value_col}"),
        bool_or(expr("depth = 0 AND replaces_id IS NOT NULL")).alias("is_broken"),
    )
    replaced = _get_replaced_ids(entries).withColumn("_replaced", lit(True))
    return lookup_join(
        nodes.join(replaced, "entry_id", "left"), trees, ["root_id"]
    ).select(
        "entry_id",
        "root_id",
        "depth",
        isnotnull("_replaced").alias("is_replaced"),
        *trees.drop("root_id").columns,
    )


def _filter_corrections(entries: DataFrame) -> DataFrame:
    return entries.where("replaces_id < entry_id")


def _get_replaced_ids(entries: DataFrame) -> DataFrame:
    return (
        _filter_corrections(entries)
        .select(col("replaces_id").alias("entry_id"))
        .distinct()
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each correction's `root_id` by pointer jumping.

    Every pass multiplies the distance covered, so the number of passes is logarithmic in the
    length of the longest chain. A path shorter than `max_depth` has reached its root.
    """
    initial_paths = edges.selectExpr("entry_id", "replaces_id AS root_id", "1 AS depth")
    with scratch(edges.sparkSession, "paths") as store:
        paths, max_depth = store(initial_paths), 1
        while not (unresolved := paths.where(col("depth") == max_depth)).isEmpty():
            jumps = paths.selectExpr(
                "entry_id AS root_id", "root_id AS _next", "depth AS _steps"
            )
            for _ in range(_HOPS_PER_PASS):
                unresolved = lookup_join(unresolved, jumps, ["root_id"]).selectExpr(
                    "entry_id",
                    "coalesce(_next, root_id) AS root_id",
                    "depth + coalesce(_steps, 0) AS depth",
                )
            paths = store(paths.where(col("depth") < max_depth).union(unresolved))
            max_depth *= _HOPS_PER_PASS + 1
        return materialize(paths, "roots")
