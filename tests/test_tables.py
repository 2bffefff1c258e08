"""Tests for table appends, upserts, compaction and preservation of existing data."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull, lit, timestamp_micros

from nearpast.jobs.sql import persist_hourly
from nearpast.session import CHECKPOINT_DIR, new_workspace_path
from nearpast.sources.tables import KeyedTable, MicroBatchId
from nearpast.streaming.runner import append_stream


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_micro_batch_append_is_idempotent(spark, topics):
    for batch_id in (MicroBatchId("a", 0), MicroBatchId("a", 0), MicroBatchId("b", 0)):
        topics.table("t").append(spark.range(1), batch_id)
    assert ids(topics.table("t")) == [0, 0]


def test_failed_write_leaves_table_unchanged(spark, topics):
    table = topics.table("t")
    table.append(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(assert_true(col("id") < 8).isNull()))
    assert ids(table) == ids(topics.table("t")) == [0, 1, 2]


def test_rejects_concurrent_writer(spark, topics):
    first_writer = topics.table("t")
    second_writer = topics.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(OSError, match="another job"):
        second_writer.append(spark.range(2))


def test_schema_evolution_allows_new_columns_but_not_type_changes(spark, topics):
    table = topics.table("t")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", lit("new")))
    assert sorted(table.read().collect()) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(spark.sql("SELECT 'text' AS id"))


def test_expire_rewrites_only_affected_commits(spark, topics):
    table = topics.table("t")
    for df in (spark.range(3), spark.range(3, 6)):
        table.append(df.withColumn("ingest_time", timestamp_micros("id")))
    table.expire(before=2)
    assert dict(table.log().select("id", "commit").collect()) == {
        2: 3,
        3: 2,
        4: 2,
        5: 2,
    }


def test_rejects_write_that_would_shadow_existing_data(spark, topics, tmp_path):
    spark.range(2).withColumn("part", col("id")).write.parquet(
        f"{tmp_path}/t", partitionBy="part"
    )
    for path in (tmp_path / "t", next(tmp_path.glob("t/*/*.parquet"))):
        with pytest.raises(ValueError, match="would hide"):
            topics.table(str(path)).append(spark.range(1))


def test_vacuum_removes_only_commits_from_current_run(spark, topics, tmp_path):
    topics.table("t").append(spark.range(1))
    table = topics.table("t")
    table.replace(spark.range(2))
    table.replace(table.read().where("id = 1"))
    table.vacuum()
    assert sorted(path.name[-1] for path in (tmp_path / "t").iterdir()) == ["1", "3"]
    assert any("commit=000000001/" in path for path in table.leftovers())
    assert ids(table) == [1]


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, keys = random.Random(0), [None, *range(6)]
    table = KeyedTable(spark, str(tmp_path), ["key"], max_commits=3)
    expected = {key: rng.getrandbits(30) for key in [*keys, *range(10, 2000)]}
    table.upsert(spark.createDataFrame(list(expected.items()), "key int, value int"))
    for iteration in range(7):
        changes = {key: rng.choice([None, iteration]) for key in rng.sample(keys, 3)}
        changes_df = spark.createDataFrame(list(changes.items()), "key int, value int")
        table.upsert(changes_df, deleted=isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        actual = table.read().collect()
        assert len(actual) == len(expected) and dict(actual) == expected
    assert table.log().select("commit").distinct().count() <= 3


def test_keyed_table_reads_as_snapshot_and_streams_as_changelog(spark, topics):
    for value in (1, 2):
        topics.keyed_table("t", ["id"]).upsert(
            spark.range(1).withColumn("value", lit(value))
        )
    assert topics.read("t").collect() == [(0, 2)]
    append_stream(topics.stream("t"), topics.table("changes"))
    assert sorted(topics.read("changes").collect()) == [
        (0, 1, False, 1),
        (0, 2, False, 2),
    ]
    topics.table("t").delete(col("value") == 2)
    assert topics.read("t").isEmpty()


def test_changelog_is_preserved_across_compaction_and_replace(spark, topics, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], max_commits=2)
    for value in range(6):
        table.upsert(spark.range(1).withColumn("value", lit(value)))
        if value % 2:
            append_stream(table.stream(), topics.table("early"))
    table.replace(spark.range(1, 2).withColumn("value", lit(9)))
    expected = [*((0, value, False) for value in range(6)), (0, 5, True), (1, 9, False)]
    for consumer in ("early", "late"):
        append_stream(topics.stream("t"), topics.table(consumer))
        assert (
            topics.read(consumer).orderBy("sequence", "id").drop("sequence").collect()
            == expected
        )


def test_hourly_summary_handles_updates_deletes_and_compaction(spark, topics, tmp_path):
    def create_hourly_df(*rows):
        df = spark.createDataFrame(rows, "id int, hour int, value int")
        return df.selectExpr("id", "timestamp_seconds(3600 * hour) AS time", "value")

    def refresh_summary():
        statement = (
            "SELECT hour_start, count(*) AS n, max(value) AS top FROM t GROUP BY ALL"
        )
        return sorted(
            row[1:]
            for row in persist_hourly(topics, statement, "t", "time", "s").collect()
        )

    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], max_commits=2)
    table.upsert(create_hourly_df((1, 0, 9), (2, 0, 5), (3, 1, 7)))
    assert refresh_summary() == [(1, 7), (2, 9)]
    for value in (3, 2, 1):
        table.upsert(create_hourly_df((1, 0, value)))
    assert refresh_summary() == [(1, 7), (2, 5)]
    table.replace(create_hourly_df((1, 0, 4)))
    assert refresh_summary() == [(1, 4)]


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_workspace_path(SimpleNamespace(conf={}, sparkContext=context), "job")
