"""Tests for parsing, numbering, loading and dumping key-value text lines."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from nearpast.jobs.feeds import FeedLoader
from nearpast.session import default_settings
from nearpast.sources.text import dump_topic, numbered_lines, parse_lines, read_text
from tests import plain
from tests.samples import (
    EPOCH,
    EXAMPLE_X,
    EXAMPLE_Y,
    generate_edge_case_records,
    collect_dicts,
    create_df,
    to_millis,
)
from tests.test_operators import get_query_plan


def value(**overrides: str | None) -> str:
    fields = {
        "event_time": "1000",
        "key1": '"a"',
        "key2": '"b"',
        "val": "7",
    } | overrides
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in fields.items() if text)
        + "}"
    )


def line_of(row: dict) -> str:
    fields = {name: row[name] for name in plain.FIELDS}
    fields["event_time"] = to_millis(row["event_time"], EPOCH)
    return f"{json.dumps(row['rowkey'])}\t{json.dumps(fields)}\n"


# Synthetic keys and values; most are intentionally malformed.
KEYS = [
    '"k"',
    ' "k" ',
    '""',
    r'"é\"\\"',
    r'"\x"',
    '"k" x',
    '"k","k"',
    "'k'",
    "k",
    "7",
    "null",
    "",
]
NUMBERS = [
    "0",
    "-0",
    "-1",
    "4.5",
    "-4.5",
    "1e3",
    "1.0",
    "007",
    "+1",
    "NaN",
    "1e999",
    '"7"',
    '""',
]
BOUNDARY_NUMBERS = [
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
    "-2147483649",
    "253402300799999",
]
STRINGS = ['"12"', '"true"', '"{}"', '"-"', '"NaN"', r'"😀\n"', '"a\tb"', r'"\q"', "12"]
MISC_VALUES = [
    "253402300800000",
    "9" * 30,
    "null",
    "true",
    "[1]",
    '{"a": 1}',
    '["a"]',
    None,
]
SENTINEL_FIELD_NAMES = ["(record key)", "(end of value)"]
LONG_NUMBERS = [
    *(
        "2147483647.9999999",
        "-2147483648.99999999",
        "4.99999999999999999",
        "0." + "9" * 60,
    ),
    *(
        "5.00000000000000001",
        "-9.99999999999999999e2",
        "1000000000000000000e-15",
        "1e-400",
    ),
]
VALUES = [
    *(
        value(key1=r'"1 \" 2"', val=number, extra='{"val": 3}')
        for number in LONG_NUMBERS
    ),
    value(val="100", extra="0.12345678901234567890"),
    *(
        value() + f',{{"{name}":"evil"}}{suffix}'
        for name in SENTINEL_FIELD_NAMES
        for suffix in ("", "]")
    ),
    *(
        value(**{name: text})
        for name in plain.FIELDS
        for text in NUMBERS + BOUNDARY_NUMBERS + STRINGS + MISC_VALUES
    ),
    *(
        value() + suffix
        for suffix in [" \r", "\t", "}", " x", ",", ',"more":1', "," + value(), "]"]
    ),
    *(value()[:length] for length in range(0, len(value()), 5)),
    *[
        "null",
        "7",
        '"text"',
        '""',
        "{}",
        "[]",
        f"[{value()}]",
        value().replace('"', "'"),
    ],
    value(extra='{"val": "nested", "key1": [1]}'),
    value(val=None, Val="7"),
    value(key1=json.dumps("é😀\0"), key2=json.dumps('"quoted"')),
    value().replace(" ", "\t"),
    value(key1='"' + "long \\\\ " * 50_000 + '"'),
]
LINES = [
    *["", "no tab"],
    *(f"{key}\t{value()}" for key in (*KEYS, json.dumps("é😀"))),
    f'k\t{value()},{{"(record key)":"evil"}}]',
    *(f'"k"\t{text}' for text in VALUES),
]


def assert_parsed_matches_reference(lines_df):
    for row in collect_dicts(parse_lines(lines_df.select("line"))):
        line = row.pop("line")
        assert row == plain.parse_line(line), line[:200]


def test_parses_malformed_and_edge_case_lines(spark):
    assert_parsed_matches_reference(
        spark.createDataFrame([(line,) for line in LINES], "line string")
    )


def test_parses_fleet_lines(spark, fleet_dir):
    assert_parsed_matches_reference(
        spark.read.parquet(f"{fleet_dir}/feed_lines.parquet")
    )


def test_custom_value_schemas(spark):
    lines_df = spark.createDataFrame(
        [('"k"\t{"n": 9007199254740993, "on": true}',)], "line string"
    )
    parsed = parse_lines(lines_df, StructType.fromDDL("n long, on boolean")).first()
    assert (parsed.status, parsed.n, parsed.on) == ("ok", 2**53 + 1, True)
    with pytest.raises(TypeError, match="array<int>"):
        parse_lines(lines_df, StructType.fromDDL("n array<int>"))


def test_each_line_is_split_and_hashed_once(spark, capsys):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    plan = get_query_plan(parse_lines(lines_df), capsys)
    assert (plan.count("regexp_extract("), plan.count("md5(")) == (2, 1)


def test_preserves_null_empty_and_duplicate_lines(spark):
    valid_line = line_of(EXAMPLE_Y[0])
    lines_df = spark.createDataFrame(
        [(None,), ("",), ("\t",), (valid_line,), (valid_line,)], "line string"
    )
    actual = parse_lines(lines_df).select("line", "status", "val").collect()
    invalid_rows = [
        (None, "bad_key", None),
        ("", "no_tab", None),
        ("\t", "bad_key", None),
    ]
    assert actual == invalid_rows + [(valid_line, "ok", 10)] * 2


def test_caches_raw_text_only_for_invalid_lines(topics, tmp_path, monkeypatch):
    cached_rows = []

    def spy_numbered_lines(lines_df, *args):
        cached_rows.extend(lines_df.select("status", "line").collect())
        return numbered_lines(lines_df, *args)

    monkeypatch.setattr("nearpast.jobs.feeds.numbered_lines", spy_numbered_lines)
    # The invalid lines are synthetic test data.
    (tmp_path / "feed.dat").write_text(line_of(EXAMPLE_Y[0]) + "no tab\n\n")
    FeedLoader(topics, {"y": str(tmp_path / "feed.dat")}).load()
    assert cached_rows == [("ok", None), ("no_tab", "no tab"), ("no_tab", "")]
    assert (
        topics.read("y.rejected").select("status", "line").collect() == cached_rows[1:]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{n}\n" if n % 7 else "\n" for n in range(1, 900))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        text_df = read_text(spark.read, str(tmp_path))
        with numbered_lines(text_df) as lines_df:
            rows = lines_df.collect()
        assert text_df.rdd.getNumPartitions() > 10
    assert len(rows) == 2 * 899
    assert all(
        row.line == (str(row.line_no) if row.line_no % 7 else "") for row in rows
    )


def test_load_appends_valid_lines_and_quarantines_invalid_lines(topics, tmp_path):
    (tmp_path / "feed.dat").write_text(
        line_of(EXAMPLE_Y[0]) + "no tab\n" + line_of(EXAMPLE_Y[1])
    )
    for _ in range(2):
        FeedLoader(topics, {"y": str(tmp_path / "feed.dat")}).load()
    loaded = sorted((row.line_no, row.val) for row in topics.read("y").collect())
    assert loaded == [(1, 10), (1, 10), (3, 50), (3, 50)]
    rejected = topics.read("y.rejected").select("line_no", "status", "line").collect()
    assert rejected == [(2, "no_tab", "no tab")] * 2


def test_streaming_load_ingests_each_file_once(topics, tmp_path):
    landing_dir = tmp_path / "landing"
    for day in ("monday", "tuesday"):
        (landing_dir / day).mkdir(parents=True)
        (landing_dir / day / "x.dat").write_text(
            "".join(map(line_of, EXAMPLE_X)) + "\n"
        )
        for _ in range(2):
            FeedLoader(topics, {"x": str(landing_dir)}).follow()
    ledger = collect_dicts(topics.read("x.ledger").drop("file_name", "topic"))
    time_range = {
        "first_time": EXAMPLE_X[0]["event_time"],
        "last_time": EXAMPLE_X[-1]["event_time"],
    }
    assert (
        ledger == [{"n_lines": 15, "n_loaded": 14, "n_rejected": 1, **time_range}] * 2
    )
    assert (topics.read("x").count(), topics.read("x.rejected").count()) == (28, 2)


def test_dump_is_ordered_by_offset_and_round_trips(spark, tmp_path):
    rows = [
        row for row in generate_edge_case_records(1, 300) if None not in row.values()
    ]
    rows = [row for row in rows if row["event_time"] >= EPOCH]
    dump_topic(create_df(spark, rows), str(tmp_path / "dump"))
    files = sorted((tmp_path / "dump").glob("partition_id=*/part-*"))
    lines = [
        line for file in files for line in file.read_text("utf-8").split("\n") if line
    ]
    rows.sort(key=lambda row: (row["partition_id"], row["log_offset"]))
    fields = ("rowkey", *plain.FIELDS)
    expected = [{"status": "ok"} | {name: row[name] for name in fields} for row in rows]
    assert list(map(plain.parse_line, lines)) == expected
