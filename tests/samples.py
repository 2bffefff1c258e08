"""Synthetic test data: a worked example and randomly generated edge-case tables."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2019, 3, 15, 20, tzinfo=UTC)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LOG_FIELDS = [
    ("partition_id", pa.int64()),
    ("log_offset", pa.int64()),
    ("ingest_time", _TIMESTAMP_TYPE),
]
_KEY_FIELDS = [("rowkey", pa.string()), ("event_time", _TIMESTAMP_TYPE)]
_READING_FIELDS = [
    *_KEY_FIELDS,
    ("key1", pa.string()),
    ("key2", pa.string()),
    ("val", pa.int32()),
]
_STATUS_FIELDS = [
    ("key2", pa.string()),
    ("long_val", pa.int64()),
    ("int_val", pa.int32()),
    ("double_val", pa.float64()),
    ("string_val", pa.string()),
    ("bool_val", pa.bool_()),
    ("tags", pa.list_(pa.string())),
]
_PAYLOAD_TYPE = pa.struct(
    [("event_time", _TIMESTAMP_TYPE), ("val", pa.int32()), ("note", pa.string())]
)
_ENTRY_FIELDS = [
    ("entry_id", pa.int64()),
    ("replaces_id", pa.int64()),
    ("entered_at", _TIMESTAMP_TYPE),
]

RECORD_SCHEMA = pa.schema([*_LOG_FIELDS, *_READING_FIELDS])
STATUS_SCHEMA = pa.schema([*_LOG_FIELDS, *_KEY_FIELDS, *_STATUS_FIELDS])
CHANGE_SCHEMA = pa.schema(
    [*_LOG_FIELDS, ("rowkey", pa.string()), ("payload", _PAYLOAD_TYPE)]
)
ENTRY_SCHEMA = pa.schema([*_ENTRY_FIELDS, *_READING_FIELDS, ("remark", pa.string())])
PATCH_SCHEMA = pa.schema([("patch_id", pa.int64()), *_READING_FIELDS])
EVENT_SCHEMA = pa.schema(
    {
        "event_id": "int64",
        "ts": "timestamp[us]",
        "user_id": "int64",
        "event_type": "string",
    }
)
WIRE_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        *_LOG_FIELDS,
        ("key_bytes", pa.binary()),
        ("value_bytes", pa.binary()),
    ]
)

_offsets = count()


def at(millis: int) -> datetime:
    """Return the timestamp `millis` milliseconds after `START`."""
    return START + timedelta(milliseconds=millis)


def to_millis(timestamp: datetime, origin: datetime = START) -> int:
    """Return the milliseconds from `origin` to `timestamp`; by default, the inverse of `at`."""
    return (timestamp - origin) // timedelta(milliseconds=1)


def record(
    millis: int, val: int | None, arrives: int | None = None, **overrides: object
) -> dict:
    """Build a reading in the default series at the next offset; ingest time defaults to event time."""
    return {
        "partition_id": 0,
        "log_offset": next(_offsets),
        "ingest_time": at(millis if arrives is None else arrives),
        "rowkey": "rk1",
        "event_time": at(millis),
        "key1": "k1",
        "key2": "k2",
        "val": val,
        **overrides,
    }


# The worked example: x reports every second, y twice.
EXAMPLE_X = [record(1000 * n, n) for n in range(14)]
EXAMPLE_Y = [record(0, 10), record(5000, 50)]


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = RECORD_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def append_parquet(
    topic_dir: Path, rows: Iterable[dict], schema: pa.Schema = RECORD_SCHEMA
) -> None:
    """Write rows to a new Parquet file in the topic directory."""
    topic_dir.mkdir(exist_ok=True)
    filename = f"part-{len(list(topic_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), topic_dir / filename)


def arrival(row: dict) -> tuple:
    """Return the sort key for arrival order."""
    return row["ingest_time"], row["partition_id"], row["log_offset"]


def _split_by_ingest_time(
    rows: Sequence[dict], cutoffs_ms: Sequence[int]
) -> list[list[dict]]:
    """Split rows into batches at the ingest-time cutoffs; the last batch holds the remainder."""
    batches: list[list[dict]] = [[] for _ in range(len(cutoffs_ms) + 1)]
    for row in rows:
        batches[sum(row["ingest_time"] >= at(cutoff) for cutoff in cutoffs_ms)].append(
            row
        )
    return batches


def _generate_edge_case_reading(rng: random.Random) -> tuple[dict, int]:
    """Return a random reading from one of several bursts and its true time in ms after `START`."""
    burst_start_ms = rng.choice(
        [-4000, -4000, 56_000, HOUR_MS - 4000, 4 * HOUR_MS - 4000, 8 * DAY_MS]
    )
    true_time_ms = burst_start_ms + 500 * rng.randrange(20) + rng.choice([0, 0, 0, 1])
    bad_timestamps = [
        None,
        EPOCH,
        EPOCH - timedelta(seconds=3),
        at(true_time_ms + 365 * DAY_MS),
    ]
    reading = {
        "rowkey": rng.choice(["a"] * 6 + ["b", "b", "A", None]),
        "event_time": (
            at(true_time_ms) if rng.random() < 0.9 else rng.choice(bad_timestamps)
        ),
        "key1": rng.choice(["north", "north", 'q"\\\t\x1fé 😀', "", None]),
        "key2": rng.choice(["s"] * 6 + ["s ", "", "null", None, None]),
        "val": rng.choice([*range(12), None, -(2**31), 2**31 - 1]),
    }
    return reading, true_time_ms


def generate_edge_case_records(seed: int, size: int) -> list[dict]:
    """Generate unordered topic records, including late, early, duplicate and updated ones."""
    rng, rows = random.Random(seed), []
    delays_ms = [
        0,
        0,
        500,
        1000,
        3000,
        -2000,
        60_000,
        60_001,
        HOUR_MS,
        HOUR_MS + 1,
        7 * HOUR_MS,
    ]
    while len(rows) < size:
        reading, true_time_ms = _generate_edge_case_reading(rng)
        for _ in range(rng.choice([1] * 30 + [2] * 6 + [15])):
            ingest_time = at(true_time_ms + rng.choice(delays_ms))
            rows.append(
                {
                    **reading,
                    "partition_id": rng.randrange(3),
                    "ingest_time": ingest_time,
                }
            )
    for position, row in enumerate(sorted(rows, key=lambda row: row["ingest_time"])):
        row["log_offset"] = 2**32 - 100_000 + 997 * position
    return rows


def generate_edge_case_changes(seed: int, size: int) -> list[dict]:
    """Generate a changelog with tombstones, all-null payloads, edge-case keys and duplicates."""
    rng, rows = random.Random(seed), []
    keys = [
        *["hot|+|key"] * 9,
        "plain",
        "a|+|b|+|c",
        "|+|",
        "null|+|null",
        None,
        *"defghijklmnopq",
    ]
    for row in generate_edge_case_records(seed, size):
        value = {
            "event_time": row["event_time"],
            "val": row["val"],
            "note": row["key1"],
        }
        key = rng.choice(keys)
        payload = rng.choice([value] * 3 + [{}, None])
        rows += [row | {"rowkey": key, "payload": payload}] * rng.choice([1, 1, 1, 2])
    return rows


def write_edge_case_fleet_tables(output_dir: Path, seed: int = 0) -> None:
    """Write random edge-case data for each of the fleet's typed tables."""
    rng = random.Random(seed)
    status_values = {
        "long_val": [None, 2**53 + 1, -(2**63)],
        "int_val": [None, 1, 2],
        "double_val": [None, 0.5, float("nan"), float("-inf")],
        "string_val": [None, "", "on", "off"],
        "bool_val": [None, True, False],
        "tags": [
            None,
            [],
            [None],
            ["a", "b"],
            ["a", "b"],
            ["b", "a"],
            ["A", "b"],
            ["a", None],
        ],
    }
    statuses = [
        row | {name: rng.choice(values) for name, values in status_values.items()}
        for row in generate_edge_case_records(seed + 3, 300)
    ]
    entries = [
        {
            **_generate_edge_case_reading(rng)[0],
            "entry_id": n,
            "replaces_id": (
                n - 1 if n < 70 else rng.choice([None, None, 3, n, n + 1, n - 2, 999])
            ),
            "entered_at": at(60_000 * rng.randrange(3)),
        }
        for n in range(160)
    ]
    patches = [
        _generate_edge_case_reading(rng)[0] | {"patch_id": rng.randrange(2)}
        for _ in range(14)
    ]
    event_micros = [
        hours * HOUR_MS * 1000 + offset
        for hours in range(0, 72, 8)
        for offset in (0, 1)
    ]
    events = [
        {
            "event_id": rng.randrange(200),
            "ts": rng.choice([None, *event_micros]),
            "user_id": rng.choice([1, 1, 1, None, *range(2, 12)]),
            "event_type": rng.choice(["view", "view", "view", "click", "View", None]),
        }
        for _ in range(300)
    ]

    append_parquet(
        output_dir / "x_records.parquet", generate_edge_case_records(seed + 1, 600)
    )
    append_parquet(
        output_dir / "y_records.parquet", generate_edge_case_records(seed + 2, 300)
    )
    append_parquet(output_dir / "z_records.parquet", statuses, STATUS_SCHEMA)
    append_parquet(
        output_dir / "table_changelog.parquet",
        generate_edge_case_changes(seed + 4, 150),
        CHANGE_SCHEMA,
    )
    append_parquet(output_dir / "y_manual_entries.parquet", entries, ENTRY_SCHEMA)
    append_parquet(
        output_dir / "x_archive_records.parquet",
        patches * 2 + [patches[0] | {"val": 99}],
        PATCH_SCHEMA,
    )
    append_parquet(output_dir / "events.parquet", events + events[:20], EVENT_SCHEMA)


def write_batches_incrementally(
    output_dir: Path, batch_order: Sequence[int] = (0, 1, 2, 3)
) -> Iterator[int]:
    """Write the edge-case topics as four batches in `batch_order`, yielding after each batch."""
    # The cutoffs fall mid-burst, and the last one comes after state has been evicted.
    cutoffs_ms = [1000, HOUR_MS + 1500, 4 * HOUR_MS + 1000]
    tables = {
        "x_records": (generate_edge_case_records(1, 600), RECORD_SCHEMA),
        "y_records": (generate_edge_case_records(2, 300), RECORD_SCHEMA),
        "z_records": (
            [
                row | {"string_val": row["key1"]}
                for row in generate_edge_case_records(4, 200)
            ],
            STATUS_SCHEMA,
        ),
        "table_changelog": (generate_edge_case_changes(3, 150), CHANGE_SCHEMA),
    }
    for step, batch_index in enumerate(batch_order):
        for name, (rows, schema) in tables.items():
            append_parquet(
                output_dir / f"{name}.parquet",
                _split_by_ingest_time(rows, cutoffs_ms)[batch_index],
                schema,
            )
            # File streams read in modification-time order, so each file needs a distinct mtime.
            os.utime(
                max((output_dir / f"{name}.parquet").iterdir()),
                (0, START.timestamp() + step),
            )
        yield step
