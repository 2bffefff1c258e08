"""Tests for the Avro wire-format codec, derived schemas and end-to-end binary record jobs."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from nearpast.functions.times import event_timestamp
from nearpast.jobs.wire import (
    QUARANTINED,
    decode_topics,
    encode_topic,
    get_schemas_in_use,
)
from nearpast.queries import wire as queries
from nearpast.sources.avro_schemas import parse_schema, serialize_schema, spark_type
from nearpast.sources.registry import Registry
from nearpast.sources.tables import Table
from nearpast.sources.topics import from_kafka, to_kafka
from nearpast.sources.wire import decode_records, encode_records
from tests import plain
from tests.compare import assert_same_rows
from tests.samples import (
    WIRE_SCHEMA,
    generate_edge_case_records,
    collect_dicts,
    create_df,
    record,
)

TIMESTAMP_MILLIS_TYPE = {"type": "long", "logicalType": "timestamp-millis"}


def make_record_schema(name: str, /, **fields: object) -> dict:
    avro_fields = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


SCHEMAS = {
    1: "string",
    2: make_record_schema(
        "reading",
        event_time=TIMESTAMP_MILLIS_TYPE,
        key1="string",
        key2="string",
        val="int",
    ),
    300: make_record_schema(
        "reading",
        val=["int", "null"],
        note=["null", "string"],
        key2=["null", "string"],
        key1=["null", "string"],
        event_time=["null", TIMESTAMP_MILLIS_TYPE],
    ),
}


def make_registry(schemas):
    return Registry(
        {
            schema_id: parse_schema(json.dumps(schema))
            for schema_id, schema in schemas.items()
        }
    )


def encode_record(row, topic="x", schema_id=2, schemas=SCHEMAS):
    return row | {
        "topic": topic,
        "key_bytes": (
            None
            if row["rowkey"] is None
            else plain.encode_wire_format(1, "string", row["rowkey"])
        ),
        "value_bytes": plain.encode_wire_format(
            schema_id, schemas[schema_id], {"note": "n"} | row
        ),
    }


def index_by_position(rows):
    return {
        (row.get("topic"), row["partition_id"], row["log_offset"]): row for row in rows
    }


def assert_decoded_matches_reference(decoded_df, records, schemas):
    actual = index_by_position(collect_dicts(decoded_df))
    assert decoded_df.count() == len(records)
    for position, row in index_by_position(records).items():
        assert actual[position].items() >= plain.decode_record(row, schemas).items()


@pytest.fixture(scope="module")
def fleet_wire(spark, fleet_dir):
    schemas = spark.read.parquet(f"{fleet_dir}/wire_schemas.parquet").collect()
    records = collect_dicts(spark.read.parquet(f"{fleet_dir}/wire_records.parquet"))
    return records, {row.schema_id: json.loads(row.schema_json) for row in schemas}


def test_decoded_fleet_records_match_reference(spark, fleet_dir, fleet_wire):
    assert_decoded_matches_reference(
        queries.decode_wire_records(spark, fleet_dir), *fleet_wire
    )


@pytest.mark.parametrize(
    ("query", "max_delay", "fields"),
    [
        (queries.latest_join_from_wire, timedelta(hours=1), plain.FIELDS),
        (queries.latest_join_any_schema, timedelta.max, (*plain.FIELDS, "note")),
    ],
)
def test_joined_fleet_records_match_reference(
    spark, fleet_dir, fleet_wire, query, max_delay, fields
):
    records, schemas = fleet_wire
    rows = [row | plain.decode_record(row, schemas) for row in records]
    rows = [
        r
        for r in rows
        if r["event_time"] and r["ingest_time"] - r["event_time"] <= max_delay
    ]
    left, right = ([row for row in rows if row["topic"] == topic] for topic in "xy")
    expected = plain.compute_keyed_output(left, right, fields=fields)
    actual = collect_dicts(query(spark, fleet_dir).orderBy("out_key"))
    assert actual and actual == [row for _, row in sorted(expected.items())]


def test_encoder_produces_minimal_encoding(spark, awkward_dir):
    rows = collect_dicts(spark.read.parquet(f"{awkward_dir}/x_records.parquet"))
    expected = [
        encode_record(row, None)
        for row in rows
        if None not in map(row.get, plain.FIELDS)
    ]
    actual = index_by_position(
        collect_dicts(queries.encode_wire_records(spark, awkward_dir))
    )
    assert actual.keys() == index_by_position(expected).keys()
    assert all(
        row.items() >= actual[position].items()
        for position, row in index_by_position(expected).items()
    )


def test_encode_topic_quarantines_records_that_violate_schema(spark, topics):
    df = create_df(spark, [record(0, 1), record(0, None), record(0, 3, rowkey=None)])
    assert encode_topic(df, make_registry(SCHEMAS), (1, 2), topics, "x").count() == 2
    assert [row.val for row in topics.read("x.rejected").collect()] == [None]


def test_encode_topic_uses_file_scans_for_both_outputs(
    spark, topics, monkeypatch, capsys
):
    original_replace = Table.replace

    def explain_and_replace(table, df):
        df.explain()
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    df = create_df(spark, [record(0, 1), record(0, None)])
    assert encode_topic(df, make_registry(SCHEMAS), (1, 2), topics, "x").count() == 1
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == 2 and "InMemoryTableScan" not in plans
    assert "Python" not in plans


def test_corrupt_records_are_quarantined_with_raw_bytes(spark, topics):
    valid_records = [
        encode_record(row, "y", 300) for row in generate_edge_case_records(0, 100)
    ]
    # Synthetic test data: records truncated at every length, plus other intentional corruption.
    base_record = encode_record(record(0, -(2**31), key1="é" * 70))
    value = base_record["value_bytes"]
    key = base_record["key_bytes"]
    values = [value[:n] for n in range(len(value))] + [
        None,
        value + b"junk",
        b"\1" + value[1:],
    ]
    values += [
        b"\0\xff\xff\xff\xff",
        b'{"val": 1}',
        value.replace("é".encode(), b"\xff\xff"),
        key,
    ]
    overrides = [{"value_bytes": data} for data in values]
    overrides += [{"key_bytes": data} for data in (None, b"rk1", key[:-1], value)]
    records = valid_records + [
        base_record | override | {"log_offset": n}
        for n, override in enumerate(overrides)
    ]

    registry = make_registry(SCHEMAS)
    value_schema = spark_type(registry.record_schema())
    decoded_df = decode_topics(
        create_df(spark, records, WIRE_SCHEMA), registry, value_schema, topics, "all"
    ).read()
    assert_decoded_matches_reference(decoded_df, records, SCHEMAS)
    assert spark.read.parquet(topics.path("all") + "/*/*=false/topic=y").count() == len(
        valid_records
    )
    assert value[:-1] in [
        row["value_bytes"] for row in collect_dicts(decoded_df.where(QUARANTINED))
    ]


def test_unused_schemas_do_not_affect_results(spark, fleet_dir, tmp_path):
    (tmp_path / "wire_records.parquet").symlink_to(f"{fleet_dir}/wire_records.parquet")
    unused = [
        make_record_schema("node", next=["null", "node"]),
        make_record_schema("other", val="string"),
    ]
    registry_df = spark.read.parquet(f"{fleet_dir}/wire_schemas.parquet")
    unused_df = spark.createDataFrame(
        list(enumerate(map(json.dumps, unused), 70_001)), registry_df.schema
    )
    registry_df.union(unused_df).write.parquet(f"{tmp_path}/wire_schemas.parquet")
    for query in (queries.decode_wire_records, queries.latest_join_from_wire):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, fleet_dir))


def test_joins_readings_to_reports_with_different_schema(spark, fleet_dir, fleet_wire):
    records, schemas = fleet_wire
    readings = [
        row | plain.decode_record(row, schemas)
        for row in records
        if row["topic"] == "x"
    ]
    registry = Registry.read(
        spark.read.parquet(f"{fleet_dir}/wire_report_schemas.parquet")
    )
    encoded_df = spark.read.parquet(f"{fleet_dir}/wire_reports.parquet")
    value_schema = spark_type(
        get_schemas_in_use(encoded_df, registry, {"r": "taken_at"})["r"].record_schema()
    )
    reports_df = decode_records(encoded_df, registry, value_schema)
    timestamped_df = reports_df.withColumn(
        "event_time", event_timestamp(reports_df, "taken_at")
    )
    column_mapping = {"series": "key2", "position": "key1", "samples": "val"}
    expected = plain.compute_keyed_output(
        readings, collect_dicts(timestamped_df.withColumnsRenamed(column_mapping))
    )

    actual = collect_dicts(queries.latest_join_wire_reports(spark, fleet_dir))
    assert actual
    assert {
        r["out_key"]: (r["val_1"], r["position_2"], r["samples_2"]) for r in actual
    } == {
        key: (row["val_1"], row["key1_2"], row["val_2"])
        for key, row in expected.items()
    }


def test_all_types_round_trip(spark):
    point_schema = make_record_schema(
        "point", n="long", tags={"type": "array", "items": ["null", "string"]}
    )
    schema = make_record_schema(
        "everything",
        on="boolean",
        small="float",
        large=["null", "double"],
        data="bytes",
        digest={"type": "fixed", "name": "digest", "size": 2},
        state={"type": "enum", "name": "state", "symbols": ["up", "down"]},
        day={"type": "int", "logicalType": "date"},
        first=point_schema,
        path={"type": "array", "items": "point"},
        counts={"type": "map", "values": "int"},
    )
    registry = make_registry({1: "string", 2: schema})
    assert json.loads(serialize_schema(registry.schemas[2])) == schema
    schema["fields"][8]["type"]["items"] = point_schema
    min_point = {"n": -(2**63), "tags": []}
    max_point = {"n": 2**63 - 1, "tags": ["a", None, ""]}
    columns = {
        "on": [True, False, True],
        "small": [0.5, float("-inf"), -(2.0**-140)],
        "large": [None, -1e300, 5e-324],
        "data": [b"", b"\xff\0", b"\x80" * 300],
        "digest": [b"ab", b"\0\0", b"\xff\xff"],
        "state": ["up", "down", "up"],
        "day": [0, -1, 20_000],
        "first": [min_point, max_point, min_point],
        "path": [[], [min_point, max_point] * 40, [max_point]],
        "counts": [[], [("a", 1), ("", -1)], [("é", 2**31 - 1)]],
    }
    values = [dict(zip(columns, row)) for row in zip(*columns.values())]
    rows = [
        encode_record(record(0, 0) | value, schemas={2: schema}) for value in values
    ]

    decoded_df = decode_records(
        create_df(spark, rows, WIRE_SCHEMA), registry, spark_type(registry.schemas[2])
    )
    expected = [
        value | {"day": date(1970, 1, 1) + timedelta(value["day"])} for value in values
    ]
    assert collect_dicts(decoded_df.select(*columns)) == expected
    reencoded_df = encode_records(
        decoded_df.drop("key_bytes", "value_bytes"), registry, 1, 2
    )
    assert [row["value_bytes"] for row in collect_dicts(reencoded_df)] == [
        row["value_bytes"] for row in rows
    ]


def test_multi_type_unions_and_size_prefixed_array_blocks(spark):
    schema = make_record_schema(
        "r", either=["null", "int", "string"], ns={"type": "array", "items": "int"}
    )
    registry = make_registry({1: "string", 2: schema})
    payloads = [b"\0\0", b"\2\x0e\0", b"\4\2a" + b"\3\4\2\4" + b"\2\6\0"]
    df = create_df(
        spark,
        [{"value_bytes": b"\0\0\0\0\2" + payload} for payload in payloads],
        WIRE_SCHEMA,
    )
    decoded_df = decode_records(df, registry, spark_type(registry.schemas[2]))
    expected = [(None, []), ((7, None), []), ((None, "a"), [1, 2, 3])]
    assert decoded_df.select("either", "ns").collect() == expected
    reencoded = [
        row["value_bytes"][5:]
        for row in collect_dicts(encode_records(decoded_df, registry, 1, 2))
    ]
    assert reencoded == [*payloads[:2], b"\4\2a" + b"\6\2\4\6\0"]


def test_rejects_recursive_schemas_and_conflicting_type_names():
    with pytest.raises(ValueError, match="recursive"):
        make_registry({1: make_record_schema("node", next=["null", "node"])})
    conflicting = make_record_schema(
        "r",
        a=make_record_schema("inner", n="int"),
        b=make_record_schema("inner", n="string"),
    )
    with pytest.raises(ValueError, match="two different"):
        serialize_schema(parse_schema(json.dumps(conflicting)))


def test_schema_versions_merge_by_field_name():
    versions = {
        1: make_record_schema("r", a="int", b="string"),
        2: make_record_schema("r", c="float", a="long"),
    }
    merged = json.loads(serialize_schema(make_registry(versions).record_schema()))
    assert merged == make_record_schema(
        "r", a="long", b=["null", "string"], c=["null", "float"]
    )
    with pytest.raises(ValueError, match="incompatible"):
        make_registry(
            versions | {3: make_record_schema("r", a="string")}
        ).record_schema()


def test_converts_to_and_from_kafka_columns(spark):
    kafka_df = spark.sql("""
        SELECT X'01' AS key, X'02' AS value, 'x' AS topic, 3 AS partition, 4L AS offset,
            now() AS timestamp
    """)
    assert from_kafka(kafka_df).dtypes == create_df(spark, [], WIRE_SCHEMA).dtypes
    assert (
        to_kafka(from_kafka(kafka_df)).collect()
        == kafka_df.select("key", "value").collect()
    )
