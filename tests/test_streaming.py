"""Tests for streaming join output, emission timing and state eviction."""

from __future__ import annotations

import time
from functools import partial

import pytest

from nearpast import Match, Retention, interval_join, join_to_latest
from nearpast.functions.arrival import POSITION
from nearpast.jobs.sql import persist
from nearpast.operators.grouped_join import greatest_values
from nearpast.sources.topics import StreamSource
from nearpast.streaming.aggregates import stream_windows
from nearpast.streaming.cleaning import divert_late_records, deduplicate_stream
from nearpast.streaming.joins import (
    UpsertJoin,
    FinalizedJoin,
    GroupedJoin,
    StreamingIntervalJoin,
)
from nearpast.streaming.retention import OutOfOrderError
from nearpast.streaming.runner import append_stream, get_checkpoint_dir
from tests.compare import assert_same_rows
from tests.samples import (
    DAY_MS,
    EXAMPLE_X,
    EXAMPLE_Y,
    HOUR_MS,
    write_batches_incrementally,
    append_parquet,
    record,
)

RETENTION = Retention()


def streams(topics):
    return topics.source("x_records"), topics.source("y_records")


def read_retained_records(topics):
    return RETENTION.admit(topics.read("x_records")), RETENTION.admit(
        topics.read("y_records")
    )


@pytest.mark.parametrize(
    ("operator", "after"),
    [(join_to_latest, "PT0S"), (partial(interval_join, after="PT2S"), "PT2S")],
)
def test_finalized_rows_are_written_once_and_never_change(
    topics, tmp_path, operator, after
):
    match = Match(on="key2", within="PT1S")
    left_join = partial(operator, how="left")
    row_counts = []
    for _ in write_batches_incrementally(tmp_path):
        join = FinalizedJoin(
            topics.table("xy"), match, RETENTION, left_join, after=after
        )
        join.follow(*streams(topics))
        row_counts.append(topics.read("xy").count())
    join.drain(*streams(topics))
    join.drain(*streams(topics))
    assert (
        row_counts[0] == 0 < row_counts[2] < row_counts[3] < topics.read("xy").count()
    )
    assert_same_rows(
        topics.read("xy"), left_join(*read_retained_records(topics), match)
    )


def finalize(topics):
    left_join = partial(join_to_latest, how="left")
    join = FinalizedJoin(topics.table("xy"), Match(within="PT5S"), RETENTION, left_join)
    join.follow(topics.source("x"), topics.source("y"))
    return join


def test_resuming_after_drain_writes_no_duplicates(topics, tmp_path):
    for rows in (EXAMPLE_X, [record(3 * HOUR_MS, 99)]):
        append_parquet(tmp_path / "x", rows)
        append_parquet(tmp_path / "y", rows)
        finalize(topics).drain(topics.source("x"), topics.source("y"))
    assert sorted(row.val for row in topics.read("xy").collect()) == [*range(14), 99]


def test_file_arriving_after_finalization_is_not_lost(topics, tmp_path):
    append_parquet(tmp_path / "x", [EXAMPLE_X[6], record(9 * HOUR_MS, 99)])
    append_parquet(tmp_path / "y", [EXAMPLE_Y[0], record(9 * HOUR_MS, 99)])
    finalize(topics)
    append_parquet(tmp_path / "x", [EXAMPLE_X[1]])
    append_parquet(tmp_path / "y", [EXAMPLE_Y[1]])
    join = finalize(topics)
    assert dict(join.output.read().select("val", "right.val").collect()) == {
        1: 10,
        6: None,
    }
    assert join.overdue.read().select("val", "right.val").collect() == [(6, 50)]


@pytest.mark.usefixtures("nothing_is_small")
def test_each_pair_is_written_once_regardless_of_arrival_order(topics, tmp_path):
    match = Match(on="key2", within="PT1S")
    for _ in write_batches_incrementally(tmp_path):
        StreamingIntervalJoin(
            topics.table("xy"), match, RETENTION, after="PT3S"
        ).follow(*streams(topics))
    left, right = read_retained_records(topics)
    expected = interval_join(
        left, right, match, after="PT3S", fields=right.drop("key2").columns
    )
    assert_same_rows(topics.read("xy"), expected)


def test_interval_join_accepts_watermarked_streams(topics, tmp_path):
    match = Match(on="rowkey", where="key2", within="PT2S")
    for _ in write_batches_incrementally(tmp_path):
        joined_df = interval_join(
            *(RETENTION.watermarked(source.stream) for source in streams(topics)), match
        )
        append_stream(joined_df, topics.table("xy"))
    assert_same_rows(
        topics.read("xy"), interval_join(*read_retained_records(topics), match)
    )


def test_recent_state_is_evicted_after_retention_period(topics, tmp_path):
    join = UpsertJoin(topics.keyed_table("xy", POSITION), Match("key2"), RETENTION)
    future_record = record(365 * DAY_MS, 99, arrives=0)
    for left, right in (
        ([*EXAMPLE_X, future_record], EXAMPLE_Y),
        ([record(3 * HOUR_MS, 20)], [record(3 * HOUR_MS, 21, key2="other")]),
        ([record(3 * HOUR_MS, 22)], []),
    ):
        append_parquet(tmp_path / "x", left)
        append_parquet(tmp_path / "y", right)
        join.follow(topics.source("x"), topics.source("y"))
    state_rows = topics.spark.read.parquet(f"{join.checkpoint}/recent").collect()
    assert {(row.left or row.right).val for row in state_rows} == {99, 20, 21, 22}
    assert join.output.last_written().select("val", "right.val").collect() == [(22, 50)]


def test_record_at_retention_boundary_matches_evicted_record(topics, tmp_path):
    join = UpsertJoin(topics.keyed_table("xy", POSITION), Match("key2"), RETENTION)
    append_parquet(
        tmp_path / "y",
        [record(0, 10), record(HOUR_MS + 1, 11), record(3 * HOUR_MS, 12)],
    )
    for left in (record(3 * HOUR_MS, 2), record(HOUR_MS, 1)):
        append_parquet(tmp_path / "x", [left])
        join.follow(topics.source("x"), topics.source("y"))
    assert dict(join.output.read().select("val", "right.val").collect()) == {
        1: 10,
        2: 12,
    }


@pytest.mark.parametrize("retention", [RETENTION, None])
def test_small_batch_io_is_independent_of_history_size(topics, tmp_path, retention):
    scanned_files = {}

    class SpyJoin(GroupedJoin):
        def write(self, increment):
            scanned_files[self.output.path] = increment.held.inputFiles()
            super().write(increment)

    def count_rows_read_and_written(days):
        topic = f"x{days}"
        output = topics.keyed_table(f"xy{days}", ["event_time"])
        join = SpyJoin(output, Match(within="PT1S"), retention, greatest_values)
        history = [record(30_000 - n * HOUR_MS // 6, n) for n in range(6 * 24 * days)]
        for rows in (history, [record(31_000, 1)]):
            append_parquet(tmp_path / topic, rows)
            join.follow(*[StreamSource(topics.stream(topic), stored=None)] * 2)
        scanned_df = topics.spark.read.parquet(*scanned_files[output.path])
        return scanned_df.count(), output.last_written().count()

    n_read, n_written = count_rows_read_and_written(days=2)
    assert n_written == 2 and count_rows_read_and_written(days=20) == (
        n_read,
        n_written,
    )


def tumble(topics):
    output = topics.keyed_table("out", ["window_start"])
    stream_windows(topics.source("x"), output, [], "val", "PT5S", RETENTION)


def deduplicate(topics):
    deduplicate_stream(
        topics.stream("x"), topics.table("out"), ["event_time", "val"], RETENTION
    )


@pytest.mark.parametrize("job", [tumble, deduplicate])
def test_aggregation_state_is_evicted_after_retention_period(topics, tmp_path, job):
    for rows in (EXAMPLE_X, [record(2 * HOUR_MS, 1)], [record(2 * HOUR_MS, 1)]):
        append_parquet(tmp_path / "x", rows)
        job(topics)
    state_df = topics.spark.read.format("statestore").load(
        get_checkpoint_dir(topics.table("out"))
    )
    assert state_df.count() == 1


def test_ad_hoc_sql_raises_instead_of_silently_dropping_late_records(topics, tmp_path):
    def run_windowed_count():
        statement = "SELECT window(event_time, '5 seconds') AS w, count(*) AS n FROM x GROUP BY w"
        persist(
            topics,
            statement,
            {"x": "event_time"},
            "out",
            key=["w"],
            retention=RETENTION,
        )

    for _ in range(2):
        append_parquet(tmp_path / "x", [record(9 * HOUR_MS, 1)])
        run_windowed_count()
    append_parquet(tmp_path / "x", EXAMPLE_X)
    for _ in range(2):
        with pytest.raises(OutOfOrderError, match="disorder"):
            run_windowed_count()


def test_late_records_are_detected_per_partition(topics, tmp_path):
    def process_batch(*rows):
        append_parquet(tmp_path / "x", rows)
        late_table = topics.keyed_table("late", POSITION)
        divert_late_records(
            topics.stream("x"), topics.table("kept"), late_table, "PT1H"
        )
        return [
            sorted(row.val for row in topics.read(name).collect())
            for name in ("kept", "late")
        ]

    process_batch(record(2 * HOUR_MS, 1), record(0, 2, event_time=None))
    in_offset_order = (
        record(HOUR_MS, 3),
        record(HOUR_MS - 1, 4),
        record(0, 5, partition_id=1),
    )
    assert process_batch(*in_offset_order) == [[1, 2, 3, 5], [4]]
    assert process_batch(record(0, 6, log_offset=-2)) == [[1, 2, 3, 5, 6], [4]]
    assert process_batch(record(2 * HOUR_MS + 1, 7, log_offset=-1)) == [
        [1, 2, 3, 5, 6, 7],
        [3, 4],
    ]
