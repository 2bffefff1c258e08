"""Detect and salt groups that are too large for one task.

Most operators split each key's rows into short time slices, which spreads a hot key over
many tasks at no cost. A *group* (the rows that one task must process together) can still be
skewed: a clock may be stuck, or one record may be resent indefinitely. Large inputs are sampled
to find such groups, and only those are salted. The same sample determines the number of
partitions. None of this affects query results.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from nearpast.functions.fields import quoted

MIN_INPUT_BYTES = "spark.nearpast.skew.minInputBytes"
MIN_CELL_ROWS = "spark.nearpast.skew.minCellRows"
MAX_CELL_ROWS = "spark.nearpast.skew.maxCellRows"
ROWS_PER_TASK = "spark.nearpast.skew.rowsPerTask"
_DEFAULTS = {
    MIN_INPUT_BYTES: 16 << 20,
    MIN_CELL_ROWS: 50_000,
    MAX_CELL_ROWS: 1_000_000,
    ROWS_PER_TASK: 300_000,
}

SALTS = "_lanes"
GROUP_HASH = "_cell_hash"
_MAX_SKEWED_GROUPS = 100_000
_SAMPLED_ROWS_PER_SKEWED_GROUP = 200
_TASKS_PER_CORE = 4
_SALTS_PER_FULL_GROUP = 4


class SkewStats(NamedTuple):
    """The estimated row count (0 for small inputs), and the result of `find_skewed_groups`."""

    n_rows: float
    crowded: list[dict[int, int]]

    def deal(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Repartition `df` by `group_cols`, so that partition size doesn't grow with the input.

        Spark sizes partitions by compressed bytes, and caps their number. Rows that go
        through several sorts take dozens of times their compressed size in memory.
        """
        spark = df.sparkSession
        n_partitions = math.ceil(self.n_rows / _get_int_conf(spark, ROWS_PER_TASK))
        if n_partitions <= spark.sparkContext.defaultParallelism:
            return df.repartition(*group_cols)
        return df.repartition(n_partitions, *group_cols)


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the sources of `dfs` are too small to justify an extra scan."""
    source_bytes = {}
    for df in dfs:
        sources = df._jdf.queryExecution().analyzed().collectLeaves()
        for source in map(sources.apply, range(sources.size())):
            source_bytes[source.semanticHash()] = int(source.stats().sizeInBytes())
    return sum(source_bytes.values()) < _get_int_conf(
        dfs[0].sparkSession, MIN_INPUT_BYTES
    )


def find_skewed_groups(
    dfs: Sequence[DataFrame], *groupings: Sequence[str], divisible: Column | None = None
) -> list[dict[int, int]]:
    """For each grouping, map skewed group hashes to the salt count their `divisible` rows need.

    A group is skewed if it holds more than one task's share of the rows across all `dfs`.
    The estimate comes from one sample of the grouping columns. Small inputs aren't sampled.
    """
    return (
        estimate_skew(dfs, *groupings, divisible=divisible).crowded if groupings else []
    )


def estimate_skew(
    dfs: Sequence[DataFrame],
    *groupings: Sequence[str],
    divisible: Column | None = None,
    must_fit_task: bool = False,
) -> SkewStats:
    """Estimate the row count and the skewed groups (see `find_skewed_groups`) from one sample.

    With `must_fit_task`, a group is also skewed if it exceeds the partition size of `SkewStats.deal`.
    """
    spark = dfs[0].sparkSession
    skewed_groups: list[dict[int, int]] = [{} for _ in groupings]
    if is_small(*dfs):
        return SkewStats(0, skewed_groups)

    min_rows = _get_int_conf(spark, MIN_CELL_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_GROUP / min_rows)
    samples = (df.sample(fraction, seed=0) for df in dfs)
    hashes = array(*(expr(_cell_hash(group_cols)) for group_cols in (*groupings, [])))
    n_divisible = count("*") if divisible is None else count_if(divisible)
    largest_groups = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), samples)
        .select("*", posexplode(hashes).alias("_grouping", "_cell"))
        .groupBy("_grouping", "_cell")
        .agg(
            (count("*") / fraction).alias("size"),
            (n_divisible / fraction).alias("divisible"),
        )
        .where(col("size") > min_rows)
        .orderBy(desc("size"), "_cell")
        .take(_MAX_SKEWED_GROUPS)
    )
    total_rows = largest_groups[0].size if largest_groups else 0
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    threshold = max(
        min_rows, min(total_rows / n_tasks, _get_int_conf(spark, MAX_CELL_ROWS))
    )
    rows_per_salt = threshold / _SALTS_PER_FULL_GROUP
    if must_fit_task:
        threshold = min(threshold, _get_int_conf(spark, ROWS_PER_TASK))
    for index, group_hash, size, rows_to_salt in largest_groups:
        if index < len(groupings) and size > threshold:
            skewed_groups[index][group_hash] = max(
                1, math.ceil(rows_to_salt / min(rows_per_salt, threshold))
            )
    return SkewStats(total_rows, skewed_groups)


def is_in_skewed_group(
    group_cols: Sequence[str], skewed_groups: Collection[int]
) -> Column:
    """Return a predicate for rows in a skewed group; it can be evaluated during the scan."""
    return expr(
        f"{_cell_hash(group_cols)} IN ({', '.join(f'{group_hash}L' for group_hash in skewed_groups)})"
    )


def with_salt_count(
    df: DataFrame, group_cols: Sequence[str], skewed_groups: Mapping[int, int]
) -> DataFrame:
    """Add the salt count from `find_skewed_groups` as `SALTS`; it is null outside skewed groups."""
    # Safe to broadcast: at most _MAX_SKEWED_GROUPS pairs of integers, regardless of input size.
    salt_counts = pa.table(
        {"_cell": list(skewed_groups), SALTS: list(skewed_groups.values())}
    )
    salt_counts_df = broadcast(df.sparkSession.createDataFrame(salt_counts))
    return df.join(
        salt_counts_df, expr(f"{_cell_hash(group_cols)} = _cell"), "left"
    ).drop("_cell")


def assign_salts(is_salted: Column, salt_cols: Sequence[Column | str]) -> Column:
    """Return a row's salts: one if `is_salted`, otherwise all. Call `with_salt_count` first."""
    n_salts = coalesce(SALTS, lit(1))
    # The input partition ID spreads even exact duplicates, and is stable across task retries.
    salt = pmod(xxhash64(*salt_cols, spark_partition_id()), n_salts)
    return when(is_salted, array(salt)).otherwise(sequence(lit(0), n_salts - 1))


def with_group_hash(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a `GROUP_HASH` column, and prepend it to the grouping columns.

    Spark sorts by a prefix of the first column, and fetches whole rows only to break ties.
    """
    return df.withColumn(GROUP_HASH, expr(_cell_hash(group_cols))), [
        GROUP_HASH,
        *group_cols,
    ]


def _cell_hash(group_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, group_cols)) or 0})"


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))
