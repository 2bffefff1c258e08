"""A worked example with known results: x reports every second, y at 0 s (10) and 5 s (50)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearpast import Match, Retention, declare_stream, interval_join, join_to_latest
from nearpast.functions.arrival import POSITION
from nearpast.jobs.sql import persist
from nearpast.operators.grouped_join import (
    collected_values,
    greatest_values,
    latest_values,
)
from nearpast.streaming.joins import UpsertJoin, StreamingIntervalJoin
from tests.samples import (
    EXAMPLE_X,
    EXAMPLE_Y,
    at,
    collect_dicts,
    create_df,
    append_parquet,
    to_millis,
    record,
)

FIVE_SECOND_MATCH = Match(on="key2", within="PT5S")
ONE_SECOND_MATCH = Match(on="key2", within="PT1S")
EXPECTED_LATEST_WITHIN_5S = {
    **dict.fromkeys(range(5), 10),
    **dict.fromkeys(range(5, 11), 50),
}
EXPECTED_PAST_PAIRS = sorted(
    [*((n, 10) for n in range(6)), *((n, 50) for n in range(5, 11))]
)


@pytest.fixture
def sides(spark):
    return create_df(spark, EXAMPLE_X), create_df(spark, EXAMPLE_Y)


def values(joined_df):
    return sorted(map(tuple, joined_df.select("val", "right.val").collect()))


def collect_y_values_by_time(grouped_df):
    return {
        to_millis(row["event_time"]): row["y_val"] for row in collect_dicts(grouped_df)
    }


def test_symmetric_window_matches_future_records(sides):
    joined_df = interval_join(*sides, FIVE_SECOND_MATCH, after="PT5S")
    assert values(joined_df) == sorted(
        [*EXPECTED_PAST_PAIRS, *((n, 50) for n in range(5))]
    )
    assert (
        values(joined_df.where("event_time >= right.event_time")) == EXPECTED_PAST_PAIRS
    )


def test_lookback_window_bounds_are_inclusive(sides):
    assert values(interval_join(*sides, FIVE_SECOND_MATCH)) == EXPECTED_PAST_PAIRS


def test_asof_join_returns_only_latest_match(sides):
    assert values(join_to_latest(*sides, FIVE_SECOND_MATCH)) == sorted(
        EXPECTED_LATEST_WITHIN_5S.items()
    )


@pytest.mark.parametrize("grouped", [greatest_values, latest_values, collected_values])
def test_grouped_joins_agree_for_increasing_values(sides, grouped):
    grouped_df = grouped(*sides, FIVE_SECOND_MATCH, "val").where("y_val IS NOT NULL")
    assert (
        dict(grouped_df.select("x_val", "y_val").collect()) == EXPECTED_LATEST_WITHIN_5S
    )


def test_left_join_keeps_records_with_only_future_candidates(sides):
    matched = {0: 10, 1000: 10, 5000: 50, 6000: 50}
    expected = dict.fromkeys(range(0, 14_000, 1000)) | matched
    assert (
        collect_y_values_by_time(greatest_values(*sides, ONE_SECOND_MATCH, "val"))
        == expected
    )


def test_late_records_on_both_sides(spark):
    left_df = create_df(spark, [*EXAMPLE_X, record(4500, 4, arrives=22_000)])
    late_rows = [
        record(3000, 30, 20_000),
        record(4000, 40, 21_000),
        record(4500, 45, 23_000),
    ]
    matched = {0: 10, 1000: 10, 3000: 30, 4000: 40, 4500: 45, 5000: 50, 6000: 50}
    grouped_df = latest_values(
        left_df, create_df(spark, EXAMPLE_Y + late_rows), ONE_SECOND_MATCH, "val"
    )
    assert (
        collect_y_values_by_time(grouped_df)
        == dict.fromkeys(range(0, 14_000, 1000)) | matched
    )


def test_sql_join_over_declared_streams_returns_latest_match(spark, sides):
    for name, df in zip("xy", sides):
        declare_stream(name, df, "event_time")
    joined_df = spark.sql("""
        SELECT max(x.val), max_by(y.val, y.rowtime)
        FROM x JOIN y ON x.key2 = y.key2 AND y.rowtime BETWEEN x.rowtime - 5000 AND x.rowtime
        GROUP BY x.event_time, x.key2
    """)
    assert dict(joined_df.collect()) == EXPECTED_LATEST_WITHIN_5S
    assert spark.table("x").agg(F.min("rowtime")).first()[0] == 1552680000000


def test_persistent_sql_join(topics, tmp_path):
    statement = """
        SELECT x.val, struct(y.val) AS `right` FROM x JOIN y ON x.key2 = y.key2
            AND y.event_time BETWEEN x.event_time - INTERVAL 5 SECONDS AND x.event_time
    """
    append_parquet(tmp_path / "x", EXAMPLE_X)
    for row in EXAMPLE_Y:
        append_parquet(tmp_path / "y", [row])
        time_columns = dict.fromkeys("xy", "event_time")
        joined_df = persist(
            topics, statement, time_columns, "xy", retention=Retention()
        )
    assert values(joined_df) == EXPECTED_PAST_PAIRS


@pytest.mark.parametrize(
    ("join_type", "from_the_older"),
    [(StreamingIntervalJoin, range(7, 12)), (UpsertJoin, [])],
)
def test_streaming_join_output_for_late_right_records(
    topics, tmp_path, join_type, from_the_older
):
    def process_right_batch(right_rows):
        append_parquet(tmp_path / "y", right_rows)
        output = topics.keyed_table("xy", POSITION)
        join_type(output, FIVE_SECOND_MATCH, Retention()).follow(
            topics.source("x"), topics.source("y")
        )
        return values(output.last_written())

    append_parquet(tmp_path / "x", EXAMPLE_X)
    process_right_batch(EXAMPLE_Y)
    assert process_right_batch([record(7000, 70, arrives=20_000)]) == [
        (n, 70) for n in range(7, 13)
    ]
    assert process_right_batch([record(6500, 65, arrives=21_000)]) == [
        (n, 65) for n in from_the_older
    ]
