"""Jobs that process topics x and y in Avro wire format using their schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from nearpast.functions.arrival import EVENT_TIME, POSITION
from nearpast.jobs.join import JoinJob
from nearpast.jobs.wire import WireJoin, decode_topics, encode_topic, get_schemas_in_use
from nearpast.queries.fleet import (
    REGISTRY,
    REPORT_REGISTRY,
    REPORTS,
    WIRE,
    X,
    get_fleet_topics,
)
from nearpast.sources.avro_schemas import parse_schema
from nearpast.sources.registry import Registry
from nearpast.sources.text import READING_SCHEMA
from nearpast.sources.topics import Topics
from nearpast.sources.wire import BINARY_COLUMNS

# Registered schema IDs and schemas that consumers expect for a reading's key and value.
KEY_ID, VALUE_ID = 1, 2
KEY_SCHEMA = '{"type": "string"}'
VALUE_SCHEMA = """{"type": "record", "name": "reading", "fields": [
    {"name": "event_time", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "key1", "type": "string"},
    {"name": "key2", "type": "string"},
    {"name": "val", "type": "int"}
]}"""

_TIME_FIELDS = {"x": EVENT_TIME, "y": EVENT_TIME}


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each binary record using its schema ID, reporting any failure reason in `status`."""
    topics = get_fleet_topics(spark, data_dir)
    registry = Registry.read(topics.read(REGISTRY))
    schema = StructType([*READING_SCHEMA, StructField("note", StringType())])
    target = Topics.fresh(spark, "decoded")
    decoded = decode_topics(
        topics.read(WIRE), registry, schema, target, "records"
    ).read()
    return decoded.select(
        "topic", *POSITION, "status", "schema_id", "rowkey", *schema.names
    )


def encode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write x in wire format, quarantining records that have a null field."""
    registry = Registry(
        {KEY_ID: parse_schema(KEY_SCHEMA), VALUE_ID: parse_schema(VALUE_SCHEMA)}
    )
    records = get_fleet_topics(spark, data_dir).read(X)
    target = Topics.fresh(spark, "encoded")
    encoded = encode_topic(records, registry, (KEY_ID, VALUE_ID), target, "x")
    return encoded.select(*POSITION, *BINARY_COLUMNS)


def latest_join_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join with wire-format input and output, and return the decoded output."""
    topics = get_fleet_topics(spark, data_dir)
    registry = Registry.read(topics.read(REGISTRY))
    schemas_by_topic = get_schemas_in_use(topics.read(WIRE), registry, _TIME_FIELDS)
    join = WireJoin(JoinJob(), registry, Topics.fresh(spark, "wire"), schemas_by_topic)
    join.follow(topics.source(WIRE))
    return join.read()


def latest_join_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wire-format topics, selecting all fields from the schema versions each topic uses.

    Left fields are suffixed `_1` and right fields `_2`. Types, docs and defaults are preserved.
    """
    topics = get_fleet_topics(spark, data_dir)
    records = topics.read(WIRE)
    registry = Registry.read(topics.read(REGISTRY))
    schemas_by_topic = get_schemas_in_use(records, registry, _TIME_FIELDS)
    job = JoinJob(
        left_fields=_suffixed_field_spec(schemas_by_topic["x"], 1),
        right_fields=_suffixed_field_spec(schemas_by_topic["y"], 2),
    )
    join = WireJoin(job, registry, Topics.fresh(spark, "wire"), schemas_by_topic)
    join.backfill(records)
    return join.read()


def latest_join_wire_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wire-format readings to probe reports with different field names, arrays and structs."""
    topics = get_fleet_topics(spark, data_dir)
    records = topics.read(WIRE).unionByName(topics.read(REPORTS))
    registry = Registry.read(
        topics.read(REGISTRY).unionByName(topics.read(REPORT_REGISTRY))
    )
    schemas_by_topic = get_schemas_in_use(
        records, registry, {"x": EVENT_TIME, "r": "taken_at"}
    )
    job = JoinJob(
        right_topic="r",
        left_fields=_suffixed_field_spec(schemas_by_topic["x"], 1),
        right_fields=_suffixed_field_spec(schemas_by_topic["r"], 2),
        right_where="series",
        right_time="taken_at",
        latest_by="taken_at_2",
    )
    join = WireJoin(job, registry, Topics.fresh(spark, "wire"), schemas_by_topic)
    join.backfill(records)
    return join.read()


def _suffixed_field_spec(registry: Registry, suffix: int) -> str:
    fields = registry.record_schema()["fields"]
    return ", ".join(f"{field['name']} as {field['name']}_{suffix}" for field in fields)
