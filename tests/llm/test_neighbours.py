"""Tests nearest-neighbour search over learned partitions against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearpast.llm import neighbours, queries
from nearpast.llm.neighbours import build_index, estimate_probes_for_recall, search
from nearpast.llm.router import partition_graph, build_neighbour_graph
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, dimensions=8):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 3, (30, dimensions))
    return centres[rng.integers(30, size=count)] + rng.normal(size=(count, dimensions))


def brute_force(vectors, query_ids, k=10):
    def rank_by_distance(query):
        return sorted(
            (math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query
        )

    return [
        (query, rank, neighbour, pytest.approx(distance, rel=1e-12))
        for query in query_ids
        for rank, (distance, neighbour) in enumerate(rank_by_distance(query)[:k], 1)
    ]


def collect_sorted_rows(df):
    return sorted(row[:4] for row in df.collect())


def compute_recall(actual, exact):
    retrieved, relevant = (
        {(query, neighbour) for query, _, neighbour, _ in rows}
        for rows in (actual, exact)
    )
    return len(retrieved & relevant) / len(relevant)


def test_reaches_high_recall_with_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(df, partitions=32, sample=1500)
    probes = estimate_probes_for_recall(index, 0.97)
    assert index.sizes.sum() == 3000 and index.sizes.max() < 2.5 * index.sizes.mean()
    assert probes <= 8
    actual = collect_sorted_rows(search(index, df.where("vec_id % 50 = 0"), 10, probes))
    assert compute_recall(actual, brute_force(vectors, range(0, 3000, 50))) >= 0.93


def test_probing_all_partitions_is_exact_on_edge_case_rows(spark):
    vectors = dict(
        enumerate(
            make_clustered_vectors(300, 2).round().tolist()
            + [[1.5, 2.5]] * 150
            + [[1e30, 1.0]]
        )
    )
    vectors = {vec_id: vector for vec_id, vector in vectors.items() if any(vector)}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid * 2, 1001),
        (None, [1.0, 1.0]),
        (301, [1.5, 2.5]),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result = search(
        build_index(df), df.where("vec_id % 7 = 0 OR vec_id > 449"), 10, 64, 40
    )
    assert collect_sorted_rows(result) == brute_force(
        vectors, [i for i in vectors if i % 7 == 0 or i > 449]
    )


def test_probes_more_partitions_until_enough_candidates(spark):
    df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(100).tolist())), SCHEMA
    )
    assert (
        search(build_index(df), df.where("vec_id = 0"), k=500, probes=1).count() == 99
    )


def test_shuffle_volume_scales_with_probes_per_partition(spark, monkeypatch):
    df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(3000).tolist())), SCHEMA
    )
    index = build_index(df, partitions=32)
    rerank = neighbours._rerank

    def count_shuffled_vectors(query_df):
        shuffled = spark.sparkContext.accumulator(0)

        def rerank_spy(query_batch, vectors, k):
            shuffled.add(len(vectors))
            return rerank(query_batch, vectors, k)

        monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
        assert (
            search(index, query_df, k=10, probes=1, lane_rows=200).count()
            == 10 * query_df.count()
        )
        return shuffled.value

    assert 10 < count_shuffled_vectors(df.where("vec_id = 0")) <= index.sizes.max()
    assert 3000 <= count_shuffled_vectors(df) < 2 * 3000


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_index_returns_no_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(df)
    assert search(index, df, 10, estimate_probes_for_recall(index, 0.9)).isEmpty()


def test_graph_partitions_are_balanced_and_preserve_locality():
    graph = build_neighbour_graph(make_clustered_vectors(1200))
    partition_ids = partition_graph(graph, 12, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [100] * 12
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_query_meets_recall_target_on_stored_embeddings(spark, fleet_dir):
    embeddings = pq.read_table(f"{fleet_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    exact = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    actual = collect_sorted_rows(queries.find_nearest_neighbours(spark, fleet_dir))
    assert len(actual) == len(exact) and compute_recall(actual, exact) >= 0.9
