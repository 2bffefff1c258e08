"""Row-by-row Python reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import io
import json
import math
import struct
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

from tests.samples import EPOCH, arrival, to_millis

FIELDS = ("event_time", "key1", "key2", "val")


def compute_keyed_output(
    left: Iterable[dict],
    right: Iterable[dict],
    sort_key: Callable[[dict], tuple] = arrival,
    fields: Iterable[str] = FIELDS,
) -> dict[str, dict]:
    """Compute the default join job's output with a nested-loop join, indexed by output key."""
    right = [
        y for y in right if y["event_time"] is not None and y["rowkey"] is not None
    ]
    pairs = [
        (x, y)
        for x in left
        for y in right
        if (x["rowkey"], x["key2"]) == (y["rowkey"], y["key2"])
        and x["event_time"] is not None
        and 0 <= to_millis(x["event_time"], y["event_time"]) <= 5000
    ]
    pairs.sort(
        key=lambda pair: (pair[1]["event_time"], sort_key(pair[1]), sort_key(pair[0]))
    )
    output = {}
    for x, y in pairs:
        key = f"{to_millis(x['event_time'], EPOCH)}_{'null' if x['key2'] is None else x['key2']}"
        joined_fields = {
            f"{name}_{n}": row[name] for n, row in ((1, x), (2, y)) for name in fields
        }
        output[key] = {"out_key": key, **joined_fields}
    return output


def parse_line(line: str) -> dict:
    """Parse a feed line into its status, key and fields."""
    null_record = dict.fromkeys(("rowkey", *FIELDS))
    if "\t" not in line:
        return {"status": "no_tab", **null_record}
    key, value = map(_try_parse_json, line.split("\t", 1))
    if not isinstance(key, str):
        return {"status": "bad_key", **null_record}
    if not isinstance(value, dict):
        return {"status": "bad_json", **null_record}
    millis, key1, key2, val = map(value.get, FIELDS)
    if not (
        type(millis) is int
        and 0 <= millis <= 253402300799999
        and type(key1) is type(key2) is str
        and type(val) in (int, Decimal)
        and -(2**31) - 1 < val < 2**31
    ):
        return {"status": "bad_field", **null_record}
    fields = (key, EPOCH + timedelta(milliseconds=millis), key1, key2, math.trunc(val))
    return {"status": "ok", **dict(zip(null_record, fields))}


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int, parse_float=Decimal)
    except ValueError:
        return None


def encode_wire_format(schema_id: int, schema: object, value: object) -> bytes:
    """Encode a value as Avro binary, prefixed with the magic byte and schema ID."""
    return b"\0" + schema_id.to_bytes(4, "big") + _encode_avro(schema, value)


def _encode_avro(schema: object, value: object) -> bytes:
    if isinstance(schema, list):
        union_index = next(
            n
            for n, avro_type in enumerate(schema)
            if (avro_type == "null") == (value is None)
        )
        return _encode_avro("long", union_index) + _encode_avro(
            schema[union_index], value
        )
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "float" | "double" as avro_type:
            return struct.pack(f"<{avro_type[0]}", value)
        case "fixed":
            return value
        case "bytes":
            return _encode_avro("long", len(value)) + value
        case "string":
            return _encode_avro("bytes", value.encode())
        case "enum":
            return _encode_avro("long", schema["symbols"].index(value))
        case "record":
            return b"".join(
                _encode_avro(field["type"], value[field["name"]])
                for field in schema["fields"]
            )
        case "array":
            return _block([_encode_avro(schema["items"], item) for item in value])
        case "map":
            return _block(
                [
                    _encode_avro("string", k) + _encode_avro(schema["values"], v)
                    for k, v in value
                ]
            )
    number = to_millis(value, EPOCH) if isinstance(value, datetime) else value
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([zigzag])


def _block(items: list[bytes]) -> bytes:
    return (
        (_encode_avro("long", len(items)) if items else b"") + b"".join(items) + b"\0"
    )


def decode_record(row: dict, schemas: Mapping[int, object]) -> dict:
    """Decode a wire-format record into its status, schema ID, key and fields."""
    status, schema_id, value = _decode_wire_format(row["value_bytes"], schemas)
    key = _decode_wire_format(row["key_bytes"], schemas)[2]
    fields = value if isinstance(value, dict) else {}
    return {
        "status": status,
        "schema_id": schema_id,
        "rowkey": key if isinstance(key, str) else None,
        **{name: fields.get(name) for name in (*FIELDS, "note")},
    }


def _decode_wire_format(
    data: bytes | None, schemas: Mapping[int, object]
) -> tuple[str, int | None, object]:
    if data is None:
        return "tombstone", None, None
    if len(data) < 5 or data[0] != 0:
        return "bad_frame", None, None
    schema_id = int.from_bytes(data[1:5], "big")
    if schema_id not in schemas:
        return "unknown_schema", schema_id, None
    try:
        return "ok", schema_id, _decode_avro(schemas[schema_id], io.BytesIO(data[5:]))
    except (IndexError, ValueError):
        return "bad_body", schema_id, None


def _decode_avro(schema: object, buffer: io.BytesIO) -> object:
    if isinstance(schema, list):
        return _decode_avro(schema[_decode_avro("long", buffer)], buffer)
    if isinstance(schema, dict) and schema["type"] == "record":
        return {
            field["name"]: _decode_avro(field["type"], buffer)
            for field in schema["fields"]
        }
    if isinstance(schema, dict):
        value = _decode_avro(schema["type"], buffer)
        return (
            EPOCH + timedelta(milliseconds=value) if "logicalType" in schema else value
        )
    if schema == "null":
        return None
    if schema == "string":
        text = buffer.read(length := _decode_avro("long", buffer))
        if len(text) != length:
            raise ValueError("cut off")
        return text.decode()
    zigzag, multiplier = 0, 1
    while (byte := buffer.read(1)[0]) >= 128:
        zigzag = zigzag + multiplier * (byte - 128)
        multiplier = multiplier * 128
    quotient, is_negative = divmod(zigzag + multiplier * byte, 2)
    return -quotient - 1 if is_negative else quotient
