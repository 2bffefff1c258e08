"""Approximate nearest neighbour search over learned partitions.

Each vector is stored in its most probable partition, as predicted by a `Router`. A query probes
several of its most probable partitions, whose vectors are reranked by exact Euclidean distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
)

from nearpast.llm.router import Router, fit_router
from nearpast.llm.support import arrays, frames
from nearpast.plans.lineage import materialize

_ROUTED = "vec_id long, embedding array<double>, partitions array<long>"
_FOUND = "query_id long, vec_id long, score double, probe int"
_QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class PartitionIndex:
    """Materialised `vectors` with their `partition`, row counts per partition, and the router."""

    vectors: DataFrame
    sizes: np.ndarray
    router: Router


def build_index(
    vectors: DataFrame, partitions: int = 256, sample: int = 16_384
) -> PartitionIndex:
    """Index rows of `vec_id` and `embedding`, fitting the router on at most `sample` of them.

    Vectors are excluded if they are null, empty or all zeros, have a null or non-finite component,
    or do not have the most common dimension. Rows with a null ID are dropped, duplicate IDs keep
    the greatest vector, and other columns are ignored. Empty input gives an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim = valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
    valid_vectors = valid_vectors.where(size("embedding") == dim)
    sampled = frames.sample_by_id(valid_vectors, "vec_id", sample).toArrow()
    router = fit_router(
        _to_embedding_matrix(sampled) if len(sampled) else np.zeros((1, dim)),
        partitions,
    )

    routed = _route_vectors(
        valid_vectors, router, np.ones(router.partitions), probes=1, min_rows=0
    )
    assigned = routed.selectExpr("vec_id", "embedding", "partitions[0] AS partition")
    indexed = materialize(assigned, "index")
    return PartitionIndex(indexed, _count_rows_per_partition(indexed, router), router)


def estimate_probes_for_recall(
    index: PartitionIndex, recall: float, k: int = 10, n_queries: int = 256
) -> int:
    """Estimate the minimum number of probes per query needed to reach the target `recall` at `k`.

    Runs an exhaustive search for `n_queries` vectors sampled from the index.
    """
    # Sample on a different key than the router did, or all queries would be from its training set.
    queries = frames.sample_by_id(
        index.vectors.withColumn("key", expr("~vec_id")), "key", n_queries
    )
    ground_truth = search(index, queries, k, probes=index.router.partitions)
    required_probes = ground_truth.select("probe").toArrow()["probe"].to_numpy()
    return (
        int(np.quantile(required_probes, recall, method="higher"))
        if len(required_probes)
        else 1
    )


def search(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    lane_rows: int = 8192,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own `vec_id`.

    Returns `query_id`, a 1-based `rank`, `vec_id`, the exact distance as `score`, and the 1-based
    `probe` that found the neighbour. Ties are broken by the smaller ID. A query searches more than
    `probes` partitions if needed, until it has `k` candidates or has searched them all. Queries are
    validated like the vectors in `build_index`.

    Partitions are salted so that, however large they are, a task compares at most about `lane_rows`
    vectors with as many queries. A vector is shuffled once per `lane_rows` queries that probe its
    partition.
    """
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be positive")
    queries = _filter_valid_vectors(queries).where(
        size("embedding") == len(index.router.centre)
    )
    routed = materialize(
        _route_vectors(queries, index.router, index.sizes, probes, k + 1), "queries"
    )
    query_probes = routed.selectExpr(
        "vec_id", "embedding", "posexplode(partitions) (probe, partition)"
    )
    vector_buckets, query_buckets = (
        lit((-(-row_counts // lane_rows)).tolist())[col("partition")]
        for row_counts in (
            index.sizes,
            _count_rows_per_partition(query_probes, index.router),
        )
    )

    def assign_salt(n_buckets: Column) -> Column:
        return pmod(F.hash("vec_id"), n_buckets)

    def explode_salts(n_buckets: Column) -> Column:
        return explode(sequence(lit(0), n_buckets - 1))

    query_df = query_probes.where(vector_buckets > 0)
    vector_df = index.vectors.where(query_buckets > 0)
    query_df = query_df.withColumns(
        {
            "lane": explode_salts(vector_buckets),
            "query_lane": assign_salt(query_buckets),
        }
    )
    vector_df = vector_df.withColumns(
        {
            "lane": assign_salt(vector_buckets),
            "query_lane": explode_salts(query_buckets),
        }
    )
    group_keys = ["partition", "lane", "query_lane"]
    candidates = (
        query_df.groupBy(group_keys)
        .cogroup(vector_df.groupBy(group_keys))
        .applyInArrow(
            lambda query_group, vector_group: _rerank(query_group, vector_group, k),
            _FOUND,
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    )
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return frames.deduplicate_by_key(df, "vec_id", "embedding").where(is_valid)


def _count_rows_per_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().take(router.partitions))
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _route_vectors(
    vectors: DataFrame, router: Router, sizes: np.ndarray, probes: int, min_rows: int
) -> DataFrame:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probe_order = router.preferences(_to_embedding_matrix(batch))
            preceding_rows = sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
            is_probed = (np.arange(router.partitions) < probes) | (
                preceding_rows < min_rows
            )
            partitions = arrays.to_lists(
                probe_order[is_probed], arrays.sizes_to_bounds(is_probed.sum(axis=1))
            )
            yield batch.append_column("partitions", partitions)

    return vectors.mapInArrow(route, _ROUTED)


def _rerank(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(vectors):
        query_matrix = _to_embedding_matrix(queries)
        vector_matrix = _to_embedding_matrix(vectors)
        for i, candidates in enumerate(
            _select_candidates(query_matrix, vector_matrix, k + 1)
        ):
            candidates = candidates[vector_ids[candidates] != query_ids[i]]
            scores = np.sqrt(
                ((vector_matrix[candidates] - query_matrix[i]) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((vector_ids[candidates], scores))[:k]
            results.append(
                (np.full(len(top_k), i), vector_ids[candidates[top_k]], scores[top_k])
            )
    query_indices, neighbour_ids, scores = map(np.concatenate, zip(*results))
    probe = queries["probe"].to_numpy()[query_indices] + 1
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": neighbour_ids,
            "score": scores,
            "probe": probe,
        }
    )


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, n_neighbours: int
) -> Iterator[np.ndarray]:
    """Yield candidate indices for each query's top `n_neighbours`, allowing for rounding error."""
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(n_neighbours, len(vectors)) - 1
    for batch in np.split(
        queries, range(_QUERIES_AT_ONCE, len(queries), _QUERIES_AT_ONCE)
    ):
        approx_scores = squared_norms - 2 * batch @ vectors.T
        tolerance = 1e-10 * (squared_norms + (batch**2).sum(axis=1, keepdims=True))
        threshold = np.partition(approx_scores + tolerance, kth)[:, kth, None]
        yield from map(np.flatnonzero, ~(approx_scores - tolerance > threshold))


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.from_lists(table["embedding"])[0].reshape(len(table), -1)
