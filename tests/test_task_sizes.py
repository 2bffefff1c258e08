"""Tests that task sizes stay bounded as input grows and that plans avoid extra shuffles."""

from __future__ import annotations

import pytest

from nearpast import Match
from nearpast.operators import grouped_join
from nearpast.plans import skew
from nearpast.queries.fleet import SERIES_MATCH
from nearpast.session import default_settings
from tests.test_operators import get_query_plan, get_task_sizes

ROWS_PER_TASK = 1000


@pytest.fixture
def readings(spark):
    """Yield enough records for two tasks per core, each matching itself in a self-join."""
    settings = {
        skew.MIN_INPUT_BYTES: 0,
        skew.MIN_CELL_ROWS: 200,
        skew.ROWS_PER_TASK: ROWS_PER_TASK,
    }
    with default_settings(spark, settings):
        yield spark.range(
            2 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism
        ).selectExpr(
            *(
                "string(id % 997) AS rowkey",
                "'k' AS key1",
                "string(id % 997) AS key2",
                "id AS val",
            ),
            *(
                "timestamp_seconds(id) AS event_time",
                "timestamp_seconds(id) AS ingest_time",
            ),
            *("0L AS partition_id", "id AS log_offset"),
        )


def assert_task_sizes_bounded(result_df, input_df):
    sizes = get_task_sizes(result_df)
    assert sum(sizes) == input_df.count() and max(sizes) < 1.3 * ROWS_PER_TASK


def test_greatest_value_changes_shuffles_each_side_once(readings, capsys):
    match = Match(on="key2", within="PT1S")
    changes_df = grouped_join.greatest_value_changes(readings, readings, match, "val")
    assert get_query_plan(changes_df, capsys).count("Exchange") == 2
    assert_task_sizes_bounded(changes_df.where("x_val = y_val"), readings)


def test_greatest_values_keeps_task_sizes_bounded(readings):
    result_df = grouped_join.greatest_values(readings, readings, SERIES_MATCH, "val")
    assert_task_sizes_bounded(result_df, readings)
