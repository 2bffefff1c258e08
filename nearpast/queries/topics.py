"""Common topic operations: scan, project, copy, dump, re-key, purge and deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearpast.functions.arrival import EVENT_TIME, POSITION
from nearpast.functions.fields import project
from nearpast.jobs.upkeep import purge_topic, write_rekeyed_topic
from nearpast.queries.fleet import (
    BOTH_TOPICS_SQL,
    READING_FIELDS,
    RETENTION,
    X,
    Y,
    Z,
    get_fleet_topics,
    within_retention_sql,
)
from nearpast.reports.keys import get_end_offsets
from nearpast.sources.text import dump_topic, format_lines
from nearpast.sources.topics import (
    Topics,
    declare_stream,
    union_topics,
    with_record_time,
)
from nearpast.streaming.cleaning import deduplicate_stream
from nearpast.streaming.runner import append_stream


def declare_streams_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare `x` and `y` with their stored schemas and event times, and scan both with SQL."""
    topics = Topics(spark, data_dir)
    declare_stream("x", topics.read(X), EVENT_TIME)
    declare_stream("y", topics.read(Y), EVENT_TIME)
    return spark.sql("""
        SELECT rowtime, rowkey, event_time, key1, key2, val, unix_millis(ingest_time) AS ingest_ms,
            topic, partition_id, log_offset
        FROM (SELECT 'x' AS topic, * FROM x UNION ALL SELECT 'y' AS topic, * FROM y)
    """)


DECLARE_STREAMS_SCAN_SQL = f"""
    SELECT epoch_ms(event_time) AS rowtime, rowkey, event_time, key1, key2, val,
        epoch_ms(ingest_time) AS ingest_ms, topic, partition_id, log_offset
    FROM {BOTH_TOPICS_SQL} WHERE event_time IS NOT NULL
"""


def project_fields_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename status report fields using a comma-separated field spec."""
    field_spec = (
        " string_val AS state ,event_time as taken_at, tags As labels,"
        " long_val as counter, bool_val as enabled"
    )
    return project(get_fleet_topics(spark, data_dir).read(Z), field_spec)


PROJECT_FIELDS_BY_SPEC_SQL = f"""
    SELECT event_time AS taken_at, long_val AS counter, string_val AS state,
        bool_val AS enabled, tags AS labels
    FROM {Z}
"""


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range of each partition of x, y and z."""
    topics = get_fleet_topics(spark, data_dir)
    return get_end_offsets(
        {"x": topics.read(X), "y": topics.read(Y), "z": topics.read(Z)}
    )


TOPIC_END_OFFSETS_SQL = f"""
    SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset,
        count(*) AS n_records, arg_max(ingest_time, log_offset) AS last_ingest_time
    FROM (FROM {BOTH_TOPICS_SQL} UNION ALL BY NAME SELECT 'z' AS topic, * FROM {Z}) GROUP BY ALL
"""


def dump_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export x as text files in the feed loader's format and return the formatted lines."""
    records = get_fleet_topics(spark, data_dir).read(X)
    dump_topic(records, Topics.fresh(spark, "dump").path("x"))
    return format_lines(records)


DUMP_TOPIC_LINES_SQL = f"""
    SELECT partition_id, log_offset,
        coalesce(to_json(rowkey)::VARCHAR, 'null') || chr(9) || CASE
            WHEN event_time IS NULL AND key1 IS NULL AND key2 IS NULL AND val IS NULL THEN 'null'
            ELSE json_object(
                'event_time', epoch_ms(event_time), 'key1', key1, 'key2', key2, 'val', val
            )::VARCHAR
        END AS line
    FROM {X}
"""


def stream_copy_keep_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stream x to a new topic, preserving event time as the record timestamp."""
    sink = Topics.fresh(spark, "copy").table("x")
    append_stream(
        with_record_time(get_fleet_topics(spark, data_dir).stream(X), EVENT_TIME), sink
    )
    return sink.read().select(*POSITION, "rowtime", *READING_FIELDS)


STREAM_COPY_KEEP_EVENT_TIME_SQL = f"""
    SELECT partition_id, log_offset, epoch_ms(event_time) AS rowtime,
        rowkey, event_time, key1, key2, val
    FROM {X}
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stream y, deduplicating records that were sent or loaded more than once."""
    sink = Topics.fresh(spark, "distinct").table("y")
    deduplicate_stream(
        get_fleet_topics(spark, data_dir).stream(Y), sink, READING_FIELDS, RETENTION
    )
    return sink.read()


STREAM_DROP_REPEATS_SQL = f"""
    SELECT DISTINCT rowkey, event_time, key1, key2, val FROM {within_retention_sql(Y)}
"""


def topic_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to a copy of x and return purge statistics per partition."""
    topic_copy = Topics.fresh(spark, "purge").table("x")
    topic_copy.append(get_fleet_topics(spark, data_dir).read(X))
    return purge_topic(topic_copy, "P7D")


TOPIC_RETENTION_PURGE_SQL = f"""
    SELECT partition_id, count(*) FILTER (ingest_time < cutoff) AS n_deleted,
        count(*) FILTER (ingest_time >= cutoff) AS n_kept,
        min(log_offset) FILTER (ingest_time >= cutoff) AS start_offset, cutoff
    FROM (SELECT *, max(ingest_time) OVER () - INTERVAL 168 HOURS AS cutoff FROM {X}) GROUP BY ALL
"""


def rekey_and_copartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key x and y by the join key `key2` and store them co-partitioned in 12 partitions."""
    topics = get_fleet_topics(spark, data_dir)
    target = Topics.fresh(spark, "rekeyed")
    rekeyed = {
        name: write_rekeyed_topic(topics.read(topic), "key2", 12, target, name)
        for name, topic in (("x", X), ("y", Y))
    }
    fields = "new_key", "old_key", EVENT_TIME, "val", "key_seq", "new_partition"
    return union_topics(rekeyed, *POSITION, *fields)


# Omits new_partition, which depends on Spark's hash function.
REKEYED_RECORDS_SQL = f"""
    SELECT topic, partition_id, log_offset, key2 AS new_key, rowkey AS old_key, event_time, val,
        row_number() OVER (PARTITION BY topic, key2 ORDER BY ingest_time, partition_id, log_offset)
            AS key_seq
    FROM {BOTH_TOPICS_SQL} WHERE key2 IS NOT NULL
"""
