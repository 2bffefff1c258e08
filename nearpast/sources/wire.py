"""Confluent wire format: magic byte 0, a 4-byte big-endian schema id, then the Avro payload."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from nearpast.functions.arrival import RECORD_KEY
from nearpast.sources import avro_batches, avro_schemas
from nearpast.sources.avro_batches import Reader, encode, joined
from nearpast.sources.registry import Registry
from nearpast.sources.text import OK

MAGIC_BYTE = b"\0"
HEADER_LENGTH = 5
TOMBSTONE = "tombstone"
BINARY_COLUMNS = ("key_bytes", "value_bytes")

# Pickle these modules by value so executors don't need this package installed.
for _module in (avro_batches, avro_schemas, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def schema_id(column: Column | str) -> Column:
    """Extract the schema id from the wire format header, or null if there is no valid header."""
    has_header = (length(column) >= HEADER_LENGTH) & (
        substring(column, 1, 1) == lit(MAGIC_BYTE)
    )
    return when(has_header, conv(F.hex(substring(column, 2, 4)), 16, 10).cast("long"))


def decode_records(df: DataFrame, registry: Registry, fields: StructType) -> DataFrame:
    """Decode `key_bytes` and `value_bytes`, each with the writer schema its header references.

    Adds `status`, the value's `schema_id`, `rowkey` and `fields`. The status is the first
    match among `tombstone`, `bad_frame`, `unknown_schema` and `bad_body`, otherwise `ok`.
    Fields are resolved by name, and are null unless the status is `ok` and the writer
    schema includes them. `rowkey` is null unless the key is a decodable string.
    """
    key_schemas = {
        key_id: {"type": "record", "fields": [{"name": RECORD_KEY, "type": schema}]}
        for key_id, schema in registry.schemas.items()
        if avro_schemas.spark_type(schema) == StringType()
    }
    key_fields = StructType([StructField(RECORD_KEY, StringType())])
    decoded_df = df.withColumns(
        {
            "schema_id": schema_id("value_bytes"),
            "_key": _decoded("key_bytes", key_schemas, key_fields),
            "_value": _decoded("value_bytes", dict(registry.schemas), fields),
        }
    )
    status = (
        when(isnull("value_bytes"), TOMBSTONE)
        .when(isnull("schema_id"), "bad_frame")
        .when(~col("schema_id").isin(list(registry.schemas)), "unknown_schema")
        .when(isnull("_value"), "bad_body")
        .otherwise(OK)
    )
    value_cols = (
        col("_value")[f.name].alias(f.name, metadata=f.metadata or None) for f in fields
    )
    return decoded_df.select(
        *df.columns, status.alias("status"), "schema_id", "_key.*", *value_cols
    )


def is_undecodable() -> Column:
    """Check whether a row from `decode_records` has a key or value that failed to decode."""
    is_bad_key = isnotnull("key_bytes") & isnull(RECORD_KEY)
    return is_bad_key | ~col("status").isin(OK, TOMBSTONE)


def encode_records(
    df: DataFrame,
    registry: Registry,
    key_id: int,
    value_id: int,
    key_col: str = RECORD_KEY,
) -> DataFrame:
    """Add encoded `key_bytes` and `value_bytes`, each null if the data doesn't fit its schema."""
    value = struct(*(field["name"] for field in registry.schemas[value_id]["fields"]))
    key_bytes = _encode_column(col(key_col), key_id, registry.schemas[key_id])
    value_bytes = _encode_column(value, value_id, registry.schemas[value_id])
    return df.withColumns({"key_bytes": key_bytes, "value_bytes": value_bytes})


def _encode_column(column: Column, writer_schema_id: int, schema: dict) -> Column:
    header = MAGIC_BYTE + writer_schema_id.to_bytes(HEADER_LENGTH - 1, "big")

    def encode_batch(values: pa.Array) -> pa.Array:
        return joined(header, encode(schema, values))

    return arrow_udf(encode_batch, BinaryType()).asNondeterministic()(column)


def _decoded(column: str, schemas: Mapping[int, dict], fields: StructType) -> Column:
    """Decode a wire format column into a struct of `fields`, or null if decoding fails."""
    target_type = to_arrow_type(fields)

    def decode_batch(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        schema_ids = ids.fill_null(-1).to_numpy()
        chunks = [pa.array([], target_type)]
        take_indices = np.full(len(schema_ids), -1)
        for writer_schema_id in schemas.keys() & set(np.unique(schema_ids)):
            row_indices = np.flatnonzero(schema_ids == writer_schema_id)
            reader = Reader(payloads.take(row_indices))
            values = reader.read(schemas[writer_schema_id], np.arange(len(row_indices)))
            take_indices[row_indices[reader.valid]] = sum(
                map(len, chunks)
            ) + np.flatnonzero(reader.valid)
            columns = [_extract_field(values, field) for field in target_type]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(target_type)))
        return pa.concat_arrays(chunks).take(
            pa.array(take_indices, mask=take_indices < 0)
        )

    # Marked nondeterministic so a filter on the result doesn't make Spark decode the bytes twice.
    decode_udf = arrow_udf(
        decode_batch, from_arrow_type(target_type)
    ).asNondeterministic()
    return decode_udf(schema_id(column), substr(col(column), lit(HEADER_LENGTH + 1)))


def _extract_field(records: pa.Array, field: pa.Field) -> pa.Array:
    if (
        not pa.types.is_struct(records.type)
        or records.type.get_field_index(field.name) < 0
    ):
        return pa.nulls(len(records), field.type)
    values = pc.struct_field(records, field.name)
    if pa.types.is_timestamp(field.type) and pa.types.is_integer(values.type):
        values = values.cast(pa.int64()).cast(pa.timestamp("ms", "UTC"))
    return values.cast(field.type, safe=not pa.types.is_floating(field.type))
