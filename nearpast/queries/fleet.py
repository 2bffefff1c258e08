"""Shared query definitions: the fleet's topics, the default `Match`, and SQL fragments.

A gateway (`rowkey`) is located at a site (`key1`) and reports a few series (`key2`). Topic x
holds frequent readings (`val`), y the sparser readings that they depend on, and z status
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from nearpast.operators.latest_join import RIGHT
from nearpast.operators.match import Match
from nearpast.sources.topics import Topics
from nearpast.streaming.retention import Retention

X, Y, Z = "x_records", "y_records", "z_records"
CHANGELOG = "table_changelog"
ENTRIES = "y_manual_entries"
ARCHIVE = "x_archive_records"
WIRE = "wire_records"
REGISTRY = "wire_schemas"
REPORTS = "wire_reports"
REPORT_REGISTRY = "wire_report_schemas"

SERIES = ("rowkey", "key2")
READING_FIELDS = ("rowkey", "event_time", "key1", "key2", "val")

SERIES_MATCH = Match(on="rowkey", where="key2", within="PT5S")
RETENTION = Retention("PT1H")
LATE_THRESHOLD = "PT60S"

_LOG_DDL = "partition_id bigint, log_offset bigint, ingest_time timestamp"
_ENTRY_DDL = "entry_id bigint, replaces_id bigint, entered_at timestamp"
_READING_DDL = "rowkey string, event_time timestamp, key1 string, key2 string, val int"
SCHEMAS = {
    X: f"{_LOG_DDL}, {_READING_DDL}",
    Y: f"{_LOG_DDL}, {_READING_DDL}",
    Z: f"""{_LOG_DDL}, rowkey string, event_time timestamp, key2 string, long_val bigint, int_val int,
        double_val double, string_val string, bool_val boolean, tags array<string>""",
    CHANGELOG: f"{_LOG_DDL}, rowkey string, payload struct<event_time timestamp, val int, note string>",
    ENTRIES: f"{_ENTRY_DDL}, {_READING_DDL}, remark string",
    ARCHIVE: f"patch_id bigint, {_READING_DDL}",
    WIRE: f"topic string, {_LOG_DDL}, key_bytes binary, value_bytes binary",
    REGISTRY: "schema_id bigint, schema_json string",
}

_COLUMN_ALIASES = {
    "partition_id": "partition",
    "log_offset": "offset",
    "event_time": "time",
}
OUTPUT_FIELDS = (*_COLUMN_ALIASES, "val")


def get_fleet_topics(spark: SparkSession, data_dir: str) -> Topics:
    """Return the fleet's topics with their declared schemas."""
    return Topics(spark, data_dir, SCHEMAS)


def read_join_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read topics x and y as batch DataFrames."""
    topics = get_fleet_topics(spark, data_dir)
    return topics.read(X), topics.read(Y)


def output_columns(
    prefix: str, struct_col: str | None = None, *fields: str
) -> list[Column]:
    """Return struct or top-level `fields` (default `OUTPUT_FIELDS`), aliased like `y_time`."""
    return [
        col(f"{struct_col}.{name}" if struct_col else name).alias(
            f"{prefix}_{_COLUMN_ALIASES.get(name, name)}"
        )
        for name in fields or OUTPUT_FIELDS
    ]


def pair_output_columns(*extra_cols: Column | str) -> list[Column | str]:
    """Return a left record's `x_` columns, then `extra_cols`, then its match's `y_` columns."""
    return [*output_columns("x"), *extra_cols, *output_columns("y", RIGHT)]


BOTH_TOPICS_SQL = f"(SELECT 'x' AS topic, * FROM {X} UNION ALL SELECT 'y', * FROM {Y})"
SAME_SERIES_SQL = "x.rowkey = y.rowkey AND x.key2 IS NOT DISTINCT FROM y.key2"
SAME_KEY2_SQL = "x.key2 = y.key2"
X_SHOWN_SQL = """x.partition_id AS x_partition, x.log_offset AS x_offset, x.event_time AS x_time,
    x.val AS x_val"""
Y_SHOWN_SQL = """y.partition_id AS y_partition, y.log_offset AS y_offset, y.event_time AS y_time,
    y.val AS y_val"""


def arrival_desc_sql(table: str) -> str:
    """Build ORDER BY expressions that sort by arrival, latest first."""
    return (
        f"{table}.ingest_time DESC, {table}.partition_id DESC, {table}.log_offset DESC"
    )


def event_time_desc_sql(table: str) -> str:
    """Build ORDER BY expressions that sort by event time and then arrival, latest first."""
    return f"{table}.event_time DESC, {arrival_desc_sql(table)}"


def within_retention_sql(table: str, seconds: int = 3600) -> str:
    """Build a subquery for the rows ingested at most `seconds` after their event time."""
    return (
        f"(FROM {table} WHERE ingest_time <= event_time + INTERVAL {seconds} SECONDS)"
    )


def lookback_condition_sql(seconds: int | None, time: str = "event_time") -> str:
    """Build the condition that y is at or before x, by at most `seconds` if given."""
    lower_bound = (
        ""
        if seconds is None
        else f" AND y.{time} >= x.{time} - INTERVAL {seconds} SECONDS"
    )
    return f"y.{time} <= x.{time}{lower_bound}"


def asof_join_sql(
    left: str = X,
    right: str = Y,
    on: str = SAME_SERIES_SQL,
    seconds: int | None = 5,
    time: str = "event_time",
    ties: str = arrival_desc_sql("y"),
) -> str:
    """Build a left as-of join that ranks all pairs and returns the sides as structs x and y."""
    return f"""(
        SELECT x, y
        FROM (SELECT *, row_number() OVER () AS row_id FROM {left}) x
        LEFT JOIN {right} y ON {on} AND {lookback_condition_sql(seconds, time)}
        QUALIFY row_number() OVER (PARTITION BY x.row_id ORDER BY y.{time} DESC, {ties}) = 1
    )"""
