"""Build and parse the string keys used to publish grouped results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, split, unix_millis

# Downstream consumers of the output topics and tables parse these key formats.
OUTPUT_KEY_SEPARATOR = "_"
TABLE_KEY_SEPARATOR = "|+|"
NULL_TEXT = "null"


def key_text(part: Column | str) -> Column:
    """Cast a key component to a string, encoding null as the literal `null`."""
    value = col(part) if isinstance(part, str) else part
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def output_key(time_col: Column | str, field: Column | str) -> Column:
    """Build the key of a joined record: `<epoch milliseconds>_<field>`."""
    return concat_ws(
        OUTPUT_KEY_SEPARATOR, key_text(unix_millis(time_col)), key_text(field)
    )


def table_key(*parts: Column | str) -> Column:
    """Build a composite key from a row's grouping values: `a|+|b`."""
    return concat_ws(TABLE_KEY_SEPARATOR, *map(key_text, parts))


def split_table_key(key: Column | str) -> tuple[Column, Column]:
    """Split a key at the first separator. The second part is null if there is no separator."""
    parts = split(key, rf"\Q{TABLE_KEY_SEPARATOR}\E", 2)
    return get(parts, 0), get(parts, 1)
