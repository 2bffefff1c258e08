"""Keyed text lines: a JSON string (the record key), a TAB, and a JSON object (the value)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rpad,
    schema_of_variant,
    signum,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from nearpast.functions.arrival import INGEST_TIME, POSITION, RECORD_KEY
from nearpast.plans.lineage import with_columns_computed_once, persisted

# Default value schema for feeds.
READING_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("key1", StringType()),
        StructField("key2", StringType()),
        StructField("val", IntegerType()),
    ]
)

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253402300799999

OK = "ok"
LINE_POSITION = ("file_name", "line_no")

# Maximum number of file blocks for which line offsets are broadcast.
MAX_BROADCAST_BLOCKS = 500_000

# Match the key and value of a line, excluding surrounding whitespace.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_KEY_PATTERN = rf"\A[^\S\t]*({_JSON_STRING_PATTERN})[^\S\t]*\t"
_VALUE_PATTERN = r"(?s)\A[^\t]*\t\s*+(.*\S)"
# Match the start of a non-string JSON value that Spark has coerced to a string.
_JSON_START_PATTERN = r'\A(?:[-0-9\[{"]|true\z|false\z)'
# Match a number that exceeds double precision, and the next number outside a string literal.
_LONG_NUMBER_PATTERN = r"[0-9.]{16}"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^-0-9"])*+)([-0-9][-+.0-9eE]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "(end of value)"
_PARSE_TYPES = {
    TimestampType(): LongType(),
    IntegerType(): DoubleType(),
    **{
        dtype: dtype
        for dtype in (LongType(), DoubleType(), StringType(), BooleanType())
    },
}


def read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text lines in batch or streaming mode, with the file metadata `numbered_lines` needs.

    `file_name` is the file's path, and the ingest time is its modification time. Large files
    are split into blocks that are read by separate tasks.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
        col("_metadata.file_modification_time").alias(INGEST_TIME),
        col("value").alias("line"),
    )


@contextmanager
def numbered_lines(text_df: DataFrame, *group_cols: str) -> Iterator[DataFrame]:
    """Cache the lines from `read_text` and add a 1-based `line_no` per file and `group_cols`.

    Each block is read sequentially by one task, so its row ids are consecutive. Only one count
    per block is shuffled, and no file has to pass through a single task. Caching also pins the
    block boundaries, which could differ on a second scan if executors are added or removed.
    """
    block_keys = ["file_name", *group_cols, "_block"]
    running_window = Window.partitionBy("file_name", *group_cols).orderBy("_block")
    line_offset = F.sum("size").over(running_window) - col("last_id")
    with persisted(
        text_df.withColumn("_id", monotonically_increasing_id())
    ) as lines_df:
        block_stats_df = lines_df.groupBy(*block_keys).agg(
            count("*").alias("size"), F.max("_id").alias("last_id")
        )
        with persisted(
            block_stats_df.select(*block_keys, line_offset.alias("_shift"))
        ) as offsets_df:
            can_broadcast = offsets_df.count() <= MAX_BROADCAST_BLOCKS
            joined_df = lines_df.join(
                broadcast(offsets_df) if can_broadcast else offsets_df, block_keys
            ).drop("_block")
            yield joined_df.withColumn("line_no", expr("_id + _shift")).drop(
                "_id", "_shift"
            )


def parse_lines(
    lines_df: DataFrame, value_schema: StructType = READING_SCHEMA
) -> DataFrame:
    """Parse and validate each `line`, adding `status`, `rowkey` and the value's fields.

    The status is the first failed check among `no_tab`, `bad_key`, `bad_json` and
    `bad_field`, or `ok` if all pass. The key and fields are null unless the status is `ok`.
    Every field is required and must have the correct JSON type, so quoted numbers are rejected.
    Timestamps are epoch milliseconds, and fractions are truncated for 32-bit integer fields.
    """
    key_text, value_expr = (
        regexp_extract("line", pattern, 1) for pattern in (_KEY_PATTERN, _VALUE_PATTERN)
    )
    # Several projections use these two columns, and Spark doesn't reuse expressions across them.
    prepared_df = lines_df.withColumns(
        {"_value_text": value_expr, "_digest": md5("line")}
    )
    value_text = col("_value_text")
    digest = col("_digest")
    parsed_df = with_columns_computed_once(
        prepared_df, _json=_parse_value(value_text, digest, value_schema)
    )

    value = get("_json", 0)
    sentinel = get("_json", 1)[_SENTINEL_FIELD]
    key = get(from_json(concat(lit("["), key_text, lit("]")), "array<string>"), 0)
    fields = {
        field.name: _validate_and_cast(value[field.name], field, value_text)
        for field in value_schema
    }
    typed_df = with_columns_computed_once(parsed_df, **{RECORD_KEY: key}, **fields)

    status = (
        when(~col("line").contains("\t"), "no_tab")
        .when(isnull(RECORD_KEY), "bad_key")
        .when(value.isNull() | ~sentinel.eqNullSafe(digest), "bad_json")
        .when(reduce(or_, map(isnull, fields)), "bad_field")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    validated_cols = (
        when(is_ok, col(name)).alias(name) for name in (RECORD_KEY, *fields)
    )
    return typed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *validated_cols
    )


def _parse_value(value_text: Column, digest: Column, schema: StructType) -> Column:
    """Parse the JSON value into an array of the value followed by a sentinel.

    Spark's parser ignores anything after a complete value. The sentinel detects truncated
    values and trailing garbage, because it is then not the second element. It is a digest of
    the line, so the line itself cannot contain it.
    """
    element_schema = StructType([StructField(_SENTINEL_FIELD, StringType())])
    for field in schema:
        if field.dataType not in _PARSE_TYPES:
            raise TypeError(
                f"feeds cannot hold fields of type {field.dataType.simpleString()}"
            )
        element_schema.add(field.name, _PARSE_TYPES[field.dataType])
    array_text = concat(
        lit("["), value_text, lit(f',{{"{_SENTINEL_FIELD}":"'), digest, lit('"}]')
    )
    return from_json(array_text, ArrayType(element_schema), _STRICT_JSON_OPTIONS)


def _validate_and_cast(
    parsed: Column, field: StructField, value_text: Column
) -> Column:
    """Cast a parsed field to its declared type; null if out of range or of the wrong JSON type."""
    if field.dataType == TimestampType():
        return when(parsed.between(0, MAX_EPOCH_MILLIS), timestamp_millis(parsed))
    if field.dataType == StringType():
        # Spark coerces any JSON value to a string, so ambiguous values need a slower variant parse.
        variant_schema = StructType([StructField(field.name, VariantType())])
        json_type = schema_of_variant(from_json(value_text, variant_schema)[field.name])
        return when(
            ~parsed.rlike(_JSON_START_PATTERN) | (json_type == "STRING"), parsed
        )
    if field.dataType == IntegerType():
        may_be_rounded = (
            (parsed % 1 == 0) & (parsed != 0) & value_text.rlike(_LONG_NUMBER_PATTERN)
        )
        was_rounded_up = may_be_rounded & ~_matches_integer_prefix(
            value_text, field.name, parsed
        )
        parsed = when(was_rounded_up, parsed - signum(parsed)).otherwise(parsed)
    return parsed.try_cast(field.dataType)


def _matches_integer_prefix(
    value_text: Column, field_name: str, nearest_int: Column
) -> Column:
    """Check whether a field's raw significant digits start with the digits of `nearest_int`."""
    string_schema = StructType([StructField(field_name, StringType())])
    raw_number = from_json(
        regexp_replace(value_text, _NEXT_NUMBER_PATTERN, '$1"$2"'), string_schema
    )[field_name]
    digits = regexp_replace(raw_number, r"\A[-0.]+|\.|[eE].*", "")
    return rpad(digits, 20, "0").startswith(
        F.abs(nearest_int).try_cast("long").cast("string")
    )


def format_lines(
    df: DataFrame, fields: Sequence[str] = tuple(READING_SCHEMA.names)
) -> DataFrame:
    """Return each record's log position and its `line`, serialized as `parse_lines` expects.

    A value whose fields are all null is written as `null`.
    """
    timestamp_cols = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    value = struct(
        *(unix_millis(n).alias(n) if n in timestamp_cols else n for n in fields)
    )
    has_value = reduce(or_, map(isnotnull, fields))
    value_text = when(has_value, to_json(value, {"ignoreNullFields": "false"}))
    key_text = regexp_extract(to_json(array(RECORD_KEY)), r"(?s)\A\[(.*)\]\z", 1)
    line = concat_ws("\t", key_text, value_text.otherwise("null"))
    return df.select(*POSITION, line.alias("line"))


def dump_topic(
    df: DataFrame, output_dir: str, fields: Sequence[str] = tuple(READING_SCHEMA.names)
) -> None:
    """Write a topic's `format_lines` output to a new directory, one subdirectory per partition.

    A large partition is split across several files, whose names sort in offset order.
    """
    sorted_df = df.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION)
    format_lines(sorted_df, fields).drop("log_offset").write.partitionBy(
        "partition_id"
    ).text(output_dir)
