"""Diagnostic reports on topic keys and partitions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME, RECORD_KEY
from nearpast.functions.keys import key_text, output_key
from nearpast.functions.times import utc_date
from nearpast.plans.lookups import lookup_join
from nearpast.sources.topics import union_topics

# 2**16 HyperLogLog registers give a 0.4% standard error, and near-exact counts at low cardinality.
_SKETCH_BITS = 16
_SKETCH_CAPACITY_FACTOR = 25


def get_end_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset range of each topic partition; `end_offset` is the next to be written."""
    records = union_topics(topics, "partition_id", "log_offset", INGEST_TIME)
    return records.groupBy("topic", "partition_id").agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
        count("*").alias("n_records"),
        max_by(INGEST_TIME, "log_offset").alias("last_ingest_time"),
    )


def check_copartitioning(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the partitions and record counts for each record key present in both topics.

    A key is `aligned` if all its records on both sides share a single partition.
    `n_x_stranded` counts left records whose partition has no right record with the same key.
    """
    records = union_topics({"x": left, "y": right}, RECORD_KEY, "partition_id")
    per_partition = (
        records.where(isnotnull(RECORD_KEY))
        .groupBy(RECORD_KEY, "partition_id")
        .agg(*(count_if(col("topic") == side).alias(f"n_{side}") for side in "xy"))
    )

    def collect_partitions(side: str) -> Column:
        partition_id = when(col(f"n_{side}") > 0, col("partition_id"))
        return sort_array(collect_list(partition_id)).alias(f"{side}_partitions")

    per_key = per_partition.groupBy(RECORD_KEY).agg(
        collect_partitions("x"),
        collect_partitions("y"),
        (count("*") == 1).alias("aligned"),
        F.sum("n_x").alias("n_x"),
        F.sum("n_y").alias("n_y"),
        F.sum(when(col("n_y") == 0, col("n_x")).otherwise(0)).alias("n_x_stranded"),
    )
    return per_key.where("n_x > 0 AND n_y > 0")


def find_key_collisions(records: DataFrame, group_by: str, value_col: str) -> DataFrame:
    """Find output keys shared by multiple left records, of which only one is published.

    `kind` is `across_keys` if their record keys differ, `rewrite` if they share a record key
    but their values differ, and `repeat` otherwise.
    """
    hashed = records.dropna(subset=[RECORD_KEY, EVENT_TIME]).withColumn(
        "_hash", xxhash64(unix_millis(EVENT_TIME), key_text(group_by))
    )
    # Prefilter on duplicate hashes so that most records skip the expensive distinct counts.
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    candidates = lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi")
    per_key = candidates.groupBy(output_key(EVENT_TIME, group_by).alias("out_key")).agg(
        count("*").alias("n_records"),
        count_distinct(RECORD_KEY).alias("n_rowkeys"),
        count_distinct(struct(value_col)).alias("n_values"),
    )
    kind = when(col("n_rowkeys") > 1, "across_keys").when(
        col("n_values") > 1, "rewrite"
    )
    return per_key.where("n_records > 1").withColumn("kind", kind.otherwise("repeat"))


def estimate_daily_distinct_keys(
    records: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct keys per UTC `ingest_day`, plus a grand total row with a null day.

    `keys` maps each output column name to its key columns. A record is skipped for a key if
    the first column is null; nulls in the remaining columns are treated as values.
    """

    def build_hll_sketch(columns: Sequence[str]) -> Column:
        key_hash = xxhash64(*columns, *map(isnull, columns[1:]))
        return hll_sketch_agg(when(isnotnull(columns[0]), key_hash), _SKETCH_BITS)

    daily = records.groupBy(utc_date(INGEST_TIME).alias("ingest_day")).agg(
        count("*").alias("n_records"),
        *(build_hll_sketch(columns).alias(name) for name, columns in keys.items()),
    )
    overall = daily.agg(
        coalesce(F.sum("n_records"), lit(0)).alias("n_records"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    sketches = daily.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns({name: hll_sketch_estimate(name) for name in keys})


def find_hot_keys(records: DataFrame, key: str, share: float) -> DataFrame:
    """Find all keys with at least `share` of the keyed records, and none below `share / 2`.

    Uses a fixed-size frequent-items sketch built in one pass, so the keys are never shuffled.
    """
    top_k = math.ceil(2 / share)
    sketch_args = lit(top_k), lit(top_k * _SKETCH_CAPACITY_FACTOR)
    aggregated = records.where(isnotnull(key)).agg(
        call_function("approx_top_k", col(key), *sketch_args).alias("_top"),
        count("*").alias("n_total"),
    )
    top_keys = aggregated.select(inline("_top").alias(key, "n_estimate"), "n_total")
    threshold = (share + share / 2) / 2
    return top_keys.where(col("n_estimate") >= threshold * col("n_total"))
