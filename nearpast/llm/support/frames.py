"""DataFrame helpers that tolerate data skew and limit the rows collected in one place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from nearpast.functions.fields import quoted
from nearpast.plans.lineage import materialize

# Config key for the maximum number of values that `broadcast_if_small` will broadcast.
MAX_BROADCAST_VALUES = "spark.nearpast.llm.maxBroadcastValues"

_ROW_BITS_OF_INCREASING_IDS = 33


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `order_by` value per key."""
    df = df.where(col(key).isNotNull())
    if df.select(key).groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(order_by, row_struct.cast("string")))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one `doc_id`, `text` row per document, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` and anti-join them with `excluded` on `doc_id`, keeping all columns."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id"), "dropped"))
    return (
        deduplicate_by_key(docs)
        .join(ids, "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Sum an integer column over all rows, returning 0 if there are no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def uniform_hash(column: str) -> Column:
    """Hash a column to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(column), lit(1 << 52)) / (1 << 52)


def sample_by_id(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` rows deterministically, prefiltering so no task collects many more."""
    fraction = (size + 6 * math.sqrt(size) + 10) / max(df.count(), 1)
    return df.where(uniform_hash(key) < fraction).orderBy(uniform_hash(key)).limit(size)


def broadcast_if_small(
    materialized: DataFrame, array_size: Column | int = 0
) -> DataFrame:
    """Hint a broadcast join if cells plus array elements fit the limit, else a sort-merge join."""
    limit = int(materialized.sparkSession.conf.get(MAX_BROADCAST_VALUES, "2000000"))
    num_values = total(materialized, lit(len(materialized.columns)) + array_size)
    return (
        broadcast(materialized)
        if num_values <= limit
        else materialized.hint("shuffle_merge")
    )


def choose_group_count(spark: SparkSession, total_size: float, group_size: int) -> int:
    """Return the number of groups of `group_size` needed, or more if cores would be idle."""
    min_groups = total_size / group_size
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(min_groups), min(4 * cores, math.ceil(64 * min_groups)))


def with_rank(distinct_df: DataFrame, *order_by: str) -> DataFrame:
    """Add a `rank` that increases with `order_by`, with gaps. Materialize the result before use."""
    sorted_df = distinct_df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumn("rank", monotonically_increasing_id())


def with_position(ranked_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `position` to a materialized result of `with_rank`."""
    df = ranked_df.withColumn("_range", shiftright("rank", _ROW_BITS_OF_INCREASING_IDS))
    partitions = df.groupBy("_range").agg(
        count("*").alias("size"), F.max("rank").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - 1 - col("last")
    # Small enough to broadcast: one row per shuffle partition.
    offsets = broadcast(partitions.select("_range", offset.alias("_shift")))
    position = col("rank") + col("_shift")
    return df.join(offsets, "_range").select(
        *ranked_df.columns, position.alias("position")
    )
