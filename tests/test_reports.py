"""Tests for reports with approximate, model-fitted or implementation-dependent results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from nearpast.queries import lateness, topics, tuning
from nearpast.reports.keys import estimate_daily_distinct_keys, find_hot_keys
from nearpast.reports.models import fit_lateness_model
from tests.compare import assert_same_rows, connect_duckdb
from tests.samples import EXAMPLE_X, create_df


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sorted_values"),
    [
        (lateness.delay_percentiles_approx, lateness.SORTED_DELAYS_SQL),
        (tuning.match_age_percentiles_approx, tuning.SORTED_AGES_SQL),
    ],
    ids=["delay", "age"],
)
def test_approx_percentiles_are_within_rank_tolerance(
    spark, folder, query, sorted_values
):
    exact = {
        row[:-1]: row[-1]
        for row in connect_duckdb(folder).sql(sorted_values).fetchall()
    }
    actual = query(spark, folder).collect()
    assert len(actual) == len(exact)
    for *group, n, p50, p95, p99 in actual:
        values = exact[tuple(group)]
        assert n == len(values) and p50 <= p95 <= p99
        for quantile, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * n + 1) <= quantile * n <= max_rank + (0.005 * n + 1)
            )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = {
        r[0]: r[1:]
        for r in connect_duckdb(folder).sql(tuning.EXACT_DISTINCT_KEYS_SQL).fetchall()
    }
    actual = tuning.distinct_keys_approx(spark, folder).collect()
    assert len(actual) == len(exact)
    for day, n_records, *estimates in actual:
        assert n_records == exact[day][0]
        assert estimates == pytest.approx(exact[day][1:], rel=0.05, abs=2)


def test_approx_distinct_count_with_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(id) ingest_time", "id % 400000 key"
    )
    overall = (
        estimate_daily_distinct_keys(df, {"n": ["key"]})
        .where("ingest_day IS NULL")
        .first()
    )
    assert overall.n == pytest.approx(400_000, rel=0.02)


def assert_hot_keys(actual, counts):
    total = sum(counts.values())
    estimates = {row[0]: row.n_estimate for row in actual}
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= estimates.keys()
    assert {row.n_total for row in actual} == {total}
    for key, estimate in estimates.items():
        assert counts[key] >= 0.0025 * total
        assert abs(estimate - counts[key]) <= math.ceil(0.0025 * total)


def test_hot_keys(spark, folder):
    counts = dict(connect_duckdb(folder).sql(tuning.RECORDS_PER_KEY_SQL).fetchall())
    assert_hot_keys(tuning.hot_keys_approx(spark, folder).collect(), counts)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 450 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 END"
    df = spark.range(300_000).selectExpr(f"coalesce({hot_key_expr}, id) AS key")
    counts = dict(zip(*df.groupBy("key").count().toArrow().to_pydict().values()))
    assert_hot_keys(find_hot_keys(df, "key", 0.005).collect(), counts)


def compute_optimal_probabilities(groups):
    """Return reference probabilities from an L2-regularized logistic regression.

    The model is fitted with Newton's method on the full one-hot design matrix.
    """
    sites = list({group.key1 for group in groups})
    features = [
        [
            1,
            *(group.key1 == site for site in sites),
            *(group.hour_of_day == h for h in range(24)),
        ]
        for group in groups
    ]
    x = np.array(features, float)
    n, n_late = np.array([(group.n_records, group.n_late) for group in groups]).T
    ridge = np.diag([0] + [2 * 0.0005 * n.sum()] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (n * p * (1 - p)) @ x + ridge
        weights -= np.linalg.solve(hessian, x.T @ (n * p - n_late) + ridge @ weights)
    return p


def test_lateness_model_converges_to_optimum(spark, folder):
    model_df = lateness.late_arrival_model(spark, folder)
    assert_same_rows(
        model_df.drop("p_late"), connect_duckdb(folder).sql(lateness.LATE_COUNTS_SQL)
    )
    groups = model_df.collect()
    assert [group.p_late for group in groups] == pytest.approx(
        compute_optimal_probabilities(groups), rel=1e-6
    )


def test_lateness_model_without_late_records(spark):
    assert (
        fit_lateness_model(create_df(spark, EXAMPLE_X), "key1", "PT1M").first().p_late
        == 0
    )
    assert fit_lateness_model(create_df(spark, []), "key1", "PT1M").isEmpty()


def test_rekeyed_topics_are_copartitioned(spark, folder):
    rekeyed_df = topics.rekey_and_copartition(spark, folder)
    assert_same_rows(
        rekeyed_df.drop("new_partition"),
        connect_duckdb(folder).sql(topics.REKEYED_RECORDS_SQL),
    )
    assignments = (
        rekeyed_df.groupBy("new_key").agg(collect_set("new_partition")).collect()
    )
    assert all(
        len(partitions) == 1 and 0 <= partitions[0] < 12
        for _, partitions in assignments
    )
    assert len({partitions[0] for _, partitions in assignments}) > 1
