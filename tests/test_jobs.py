"""Jobs on stored tables write only changed rows, quarantine invalid input and are idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from nearpast import Match, join_to_latest
from nearpast.functions.arrival import POSITION, later_than
from nearpast.jobs.feeds import FeedLoader
from nearpast.jobs.repairs import StoredJoin, StoredReadings, apply_archive, reprocess
from nearpast.jobs.upkeep import expire_keys, purge_topic, write_rekeyed_topic
from nearpast.operators.changelog import get_latest_changes, compact_by_interval
from nearpast.operators.entries import PRECEDENCE, get_all_readings
from nearpast.operators.patches import SECTION, with_null_patch_id
from nearpast.plans import lookups
from nearpast.queries import repairs
from nearpast.queries.fleet import (
    ARCHIVE,
    CHANGELOG,
    ENTRIES,
    READING_FIELDS,
    SERIES_MATCH,
    X,
    Y,
    get_fleet_topics,
)
from nearpast.streaming.runner import append_stream
from tests.compare import assert_matches_reference_sql, assert_same_rows, connect_duckdb
from tests.samples import EXAMPLE_X, create_df, append_parquet, record

NULL_KEY_OR_TIME_FILTER = "rowkey IS NULL OR event_time IS NULL"


@pytest.fixture
def read(spark, awkward_dir):
    return get_fleet_topics(spark, awkward_dir).read


@pytest.mark.usefixtures("nothing_is_small")
def test_late_record_repair_matches_full_rebuild(topics, read):
    match = replace(SERIES_MATCH, within=None)
    repaired, rebuilt = (
        StoredJoin(topics.keyed_table(name, POSITION), match) for name in "ab"
    )
    late_df = read(Y).where(later_than("PT1M"))
    repaired.build(read(X), read(Y).exceptAll(late_df), ["val"])
    rebuilt.build(read(X), read(Y), ["val"])

    changed_count = repaired.add_right(late_df).count()
    assert 0 < changed_count == repaired.table.last_written().count() < read(X).count()
    assert repaired.add_right(late_df).isEmpty()
    assert_same_rows(repaired.table.read(), rebuilt.table.read())


@pytest.mark.usefixtures("nothing_is_small")
def test_superseded_entries_are_retracted_from_stored_join(topics, read):
    match = replace(SERIES_MATCH, ties=PRECEDENCE)
    entries_df = read(ENTRIES)
    repaired, rebuilt = (
        StoredJoin(topics.keyed_table(name, POSITION), match) for name in "ab"
    )
    before_df = get_all_readings(
        read(Y), entries_df.where("entry_id % 2 = 0"), READING_FIELDS
    )
    after_df = get_all_readings(read(Y), entries_df, READING_FIELDS)
    repaired.build(read(X), before_df, ["val"])
    rebuilt.build(read(X), after_df, ["val"])

    assert not repaired.correct_right(after_df, entries_df).isEmpty()
    assert repaired.correct_right(after_df, entries_df).isEmpty()
    assert_same_rows(repaired.table.read(), rebuilt.table.read())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize(
    "small", [PRECEDENCE, "right"], ids=["readings small", "join small"]
)
def test_repair_result_is_independent_of_join_strategy(
    spark, awkward_dir, monkeypatch, small, broadcast_bytes
):
    monkeypatch.setattr(lookups, "is_small", lambda df: small in df.columns)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_matches_reference_sql(spark, "manual_entries_rejoin", awkward_dir)


def test_superseded_entries_are_removed_from_stored_readings(topics, read, awkward_dir):
    table = topics.keyed_table("y", ["rowkey", "key2", "event_time"])
    stored_readings = StoredReadings(table, SERIES_MATCH, ["key1", "val"])
    entries_df = read(ENTRIES)
    stored_readings.build(read(Y))
    for snapshot_df in (entries_df.where("entry_id % 2 = 0"), entries_df, entries_df):
        stored_readings.apply_entries(read(Y), snapshot_df, topics.table("rejected"))
    assert table.last_written().isEmpty()
    assert_same_rows(
        table.read(), connect_duckdb(awkward_dir).sql(repairs.MANUAL_ENTRIES_UPSERT_SQL)
    )
    assert_same_rows(topics.read("rejected"), entries_df.where(NULL_KEY_OR_TIME_FILTER))


def test_patches_are_order_independent_and_idempotent(topics, read, awkward_dir):
    history_table = topics.keyed_table("x", SECTION)
    archive_df = read(ARCHIVE)
    history_table.replace(with_null_patch_id(read(X), archive_df))
    for batch_df in (
        archive_df.where("patch_id = 1"),
        archive_df.where("patch_id = 0"),
        archive_df,
    ):
        apply_archive(history_table, batch_df, topics.table("rejected"))
    assert history_table.last_written().isEmpty()
    expected = connect_duckdb(awkward_dir).sql(repairs.ARCHIVE_PATCH_MERGE_SQL)
    assert_same_rows(history_table.read().select(*READING_FIELDS, "patch_id"), expected)
    assert_same_rows(topics.read("rejected"), archive_df.where(NULL_KEY_OR_TIME_FILTER))


def test_reprocess_syncs_table_with_new_result(topics, read):
    new_match = Match(on="key2", within="PT10S")
    old_df, new_df = (
        join_to_latest(read(X), read(Y), match) for match in (SERIES_MATCH, new_match)
    )
    table = topics.keyed_table("xy", POSITION)
    table.replace(old_df)
    assert {row.change for row in reprocess(table, new_df).collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert reprocess(table, new_df).isEmpty()
    assert_same_rows(table.read(), new_df)


def test_purge_preserves_records_within_retention(topics, read, tmp_path):
    topic = topics.table("x")
    topic.append(read(X))
    report = purge_topic(topic, "P7D").collect()
    assert all(row.n_deleted for row in report) and not list(tmp_path.glob("x/*1"))
    assert not any(row.n_deleted for row in purge_topic(topic, "P7D").collect())
    assert topic.read().count() == sum(row.n_kept for row in report)
    assert topic.read().exceptAll(read(X)).isEmpty()


@pytest.mark.parametrize("stored_as", ["plain files", "earlier run", "same run"])
def test_load_and_purge_do_not_lose_or_duplicate_records(
    spark, topics, tmp_path, stored_as
):
    def read_values(name):
        return sorted(row.val for row in topics.read(name).collect())

    recent_record = record(0, 20, ingest_time=datetime.now(UTC))
    writer = topics.table("x")
    for rows in (EXAMPLE_X[:7], [*EXAMPLE_X[7:], recent_record]):
        if stored_as == "plain files":
            append_parquet(tmp_path / "x", rows)
        else:
            writer.append(create_df(spark, rows).coalesce(1))
    append_stream(topics.stream("x"), topics.table("early"))

    report_df = purge_topic(
        writer if stored_as == "same run" else topics.table("x"), "P1D"
    )
    assert report_df.first().n_deleted == 14
    (tmp_path / "feed").write_text(
        '"k"\t{"event_time": 0, "key1": "", "key2": "", "val": 21}'
    )
    FeedLoader(topics, {"x": str(tmp_path / "feed")}).load()
    for sink_name in ("early", "late"):
        append_stream(topics.stream("x"), topics.table(sink_name))
    assert read_values("x") == read_values("late") == [20, 21] and read_values(
        "early"
    ) == [*range(14), 20, 21]

    obsolete_df = spark.read.schema("val int").parquet(*topics.table("x").leftovers())
    assert obsolete_df.count() == (0 if stored_as == "same run" else 7)


def test_tombstones_are_emitted_once_at_unused_offsets(topics, read):
    changelog = topics.table("log")
    changelog.append(read(CHANGELOG).distinct())
    tombstone_count = expire_keys(changelog, "PT0S").count()
    assert tombstone_count > 3 and expire_keys(changelog, "PT0S").isEmpty()
    positions_df = changelog.read().select(*POSITION).distinct()
    assert positions_df.count() == read(CHANGELOG).distinct().count() + tombstone_count


def test_changelog_compaction_preserves_latest_state(read):
    assert_same_rows(
        get_latest_changes(compact_by_interval(read(CHANGELOG), "PT30S")),
        get_latest_changes(read(CHANGELOG)),
    )


def test_rekeying_quarantines_records_with_null_key(topics, read, tmp_path):
    write_rekeyed_topic(read(X), "key2", 12, topics, "x")
    assert list((tmp_path / "x").glob("*/new_partition=*"))
    assert_same_rows(topics.read("x.unkeyed"), read(X).where("key2 IS NULL"))
