"""Tests for join operators with settings beyond the fleet defaults, and for their query plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from nearpast import Match, interval_join, join_to_latest
from nearpast.operators import repair
from nearpast.operators.grouped_join import greatest_values
from nearpast.operators.ordering import flag_lateness
from nearpast.plans import lookups, skew
from nearpast.queries import joins
from nearpast.queries.fleet import SERIES_MATCH
from nearpast.session import default_settings
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.samples import (
    arrival,
    generate_edge_case_records,
    collect_dicts,
    create_df,
    to_millis,
)

LEFT = generate_edge_case_records(11, 300)
RIGHT = generate_edge_case_records(12, 200)
LOW_SKEW_THRESHOLD_CONF = {
    skew.MIN_INPUT_BYTES: "0",
    skew.MIN_CELL_ROWS: "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def candidates(x, max_age, strict=False):
    valid_rows = (
        y
        for y in RIGHT
        if x["event_time"] and y["event_time"] and y["rowkey"] is not None
    )
    key_matches = (
        y for y in valid_rows if (x["rowkey"], x["key2"]) == (y["rowkey"], y["key2"])
    )
    return [
        y
        for y in key_matches
        if strict <= to_millis(x["event_time"], y["event_time"]) <= max_age
    ]


def get_task_sizes(df):
    task_df = df.selectExpr("spark_partition_id() AS task", "hash(*) AS sum")
    return [
        row[1]
        for row in task_df.groupBy("task").agg(count("*"), F.max("sum")).collect()
    ]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    ("within", "max_age"),
    [("PT0S", 0), ("PT0.5S", 500), ("PT1H", 3_600_000), (None, float("inf"))],
)
def test_asof_join_matches_brute_force_for_any_tolerance(
    spark, within, max_age, strict
):
    match = Match(on="rowkey", where="key2", within=within)
    left_df = create_df(spark, LEFT)
    right_df = create_df(spark, RIGHT)
    actual = collect_dicts(
        join_to_latest(left_df, right_df, match, how="left", strict=strict)
    )
    assert len(actual) == len(LEFT)
    for x in actual:
        candidate_rows = candidates(x, max_age, strict)
        assert x["right"] == max(
            candidate_rows, key=lambda y: (y["event_time"], arrival(y)), default=None
        )


def test_join_supports_epoch_millis_without_join_keys(spark):
    match = Match(within="PT0.002S", time="id", ties=())
    joined_df = join_to_latest(spark.range(-2, 6), spark.range(-1, 9, 5), match)
    assert dict(joined_df.select("id", "right.id").collect()) == {
        -1: -1,
        0: -1,
        1: -1,
        4: 4,
        5: 4,
    }


def test_rejects_invalid_arguments(spark):
    df = create_df(spark, [])
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        join_to_latest(df, df, SERIES_MATCH, how="full")
    with pytest.raises(ValueError, match="repeated column: val"):
        join_to_latest(df, df, SERIES_MATCH, alias="val")
    with pytest.raises(ValueError, match="window"):
        interval_join(df, df, Match(on="rowkey"))
    with pytest.raises(TypeError, match="not a time"):
        join_to_latest(df, df, Match(time="key1"))


def test_nearby_rows_are_independent_of_size_thresholds(spark, monkeypatch):
    df = create_df(spark, LEFT)
    changed_df = create_df(spark, RIGHT[:5])
    nearby_df = repair.near(df, changed_df, SERIES_MATCH)
    assert 0 < nearby_df.count() < len(LEFT)
    with default_settings(spark, {skew.MIN_INPUT_BYTES: "0"}):
        assert_same_rows(repair.near(df, changed_df, SERIES_MATCH), nearby_df)
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
        assert_same_rows(repair.near(df, changed_df, SERIES_MATCH), nearby_df)


def test_is_small_counts_distinct_inputs_of_equal_size(spark):
    with default_settings(spark, {skew.MIN_INPUT_BYTES: "1000"}):
        assert skew.is_small(spark.range(100), spark.range(100))
        assert not skew.is_small(spark.range(100), spark.range(100, 200))


def create_single_window_df(spark, event_micros, ingest_micros, size=50_000):
    return spark.range(size).selectExpr(
        *("'k' AS rowkey", "'k' AS key1", "'k' AS key2", "id AS val"),
        f"timestamp_micros({event_micros}) AS event_time",
        f"timestamp_micros({ingest_micros}) AS ingest_time",
        *("0L AS partition_id", "id AS log_offset"),
    )


@pytest.mark.parametrize("stuck", ["left", "right"])
def test_interval_join_distributes_identical_timestamps_across_tasks(spark, stuck):
    input_dfs = create_single_window_df(spark, "0", "id"), create_single_window_df(
        spark, "0", "id", size=2
    )
    with default_settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        task_sizes = get_task_sizes(
            interval_join(*input_dfs[:: 1 if stuck == "left" else -1], SERIES_MATCH)
        )
    assert sum(task_sizes) == 100_000 and max(task_sizes) < 25_000


@pytest.mark.parametrize(
    "name",
    ["views_to_latest_click", "match_quality_hourly", "changelog_daily_snapshots"],
)
def test_results_are_independent_of_session_time_zone(spark, fleet_dir, name):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    assert_matches_reference_sql(non_utc_session, name, fleet_dir)


def test_predicate_pushdown_and_column_pruning(spark, fleet_dir, capsys):
    plan = get_query_plan(joins.latest_join_inner(spark, fleet_dir), capsys)
    assert plan.count("PushedFilters: [IsNotNull(event_time), IsNotNull(rowkey)]") == 2
    assert "key1" not in plan


@pytest.mark.parametrize("time", ["id * 1000", "0"], ids=["busy key", "copies"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: join_to_latest(df, df, Match(on="rowkey", within="PT5S")),
        lambda df: join_to_latest(df, df, Match(on="rowkey")),
        lambda df: flag_lateness(df, ["rowkey"], "PT1M"),
    ],
    ids=["short window", "no window", "running maximum"],
)
def test_skewed_key_is_distributed_across_tasks(spark, operator, time):
    df = spark.range(100_000).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS rowkey",
        f"timestamp_millis({time}) AS event_time",
        f"timestamp_millis({time}) AS ingest_time",
        "0L AS partition_id",
        "id * 9 AS log_offset",
    )
    with default_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        task_sizes = get_task_sizes(operator(df))
    assert sum(task_sizes) == 100_000 and max(task_sizes) < 25_000


def test_counts_join_pairs_without_materializing_them(spark):
    df = spark.range(200_000).selectExpr(
        "timestamp_millis(id % 2) AS event_time", "id AS val"
    )
    keyed_df = df.withColumn("rowkey", lit("hot"))
    grouped_df = greatest_values(
        keyed_df, keyed_df, Match(on="rowkey", within="PT5S"), "val"
    )
    assert sorted(row.n_pairs for row in grouped_df.collect()) == [10**10, 2 * 10**10]
