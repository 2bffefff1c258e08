"""Parse Avro schemas into plain dictionaries and map them to Spark types."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SPARK_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "fixed": BinaryType(),
}
_LOGICAL_TYPES = {
    "date": DateType(),
    "timestamp-millis": TimestampType(),
    "timestamp-micros": TimestampType(),
}


def parse_schema(text: str) -> dict:
    """Parse schema JSON, expanding every type to a dictionary; unions get the type `union`."""
    named_types: dict[str, dict] = {}

    def expand_type(node: str | list | dict) -> dict:
        if isinstance(node, list):
            return {"type": "union", "branches": list(map(expand_type, node))}
        if isinstance(node, str):
            if _strip_namespace(node) not in named_types and node not in _SPARK_TYPES:
                raise ValueError(f"unknown or recursive Avro type {node!r}")
            return named_types.get(_strip_namespace(node), {"type": node})
        if not isinstance(node["type"], str):
            return expand_type(node["type"])
        expanded = _map_nested_types(node, expand_type)
        if "name" in node:
            named_types[_strip_namespace(node["name"])] = expanded
        return expanded

    return expand_type(json.loads(text))


def serialize_schema(schema: dict) -> str:
    """Serialize a schema returned by `parse_schema` to JSON."""
    named_types: dict[str, dict] = {}

    def serialize_type(node: dict) -> str | list | dict:
        if node["type"] == "union":
            return list(map(serialize_type, node["branches"]))
        if node.get("name") in named_types:
            if node != named_types[node["name"]]:
                raise ValueError(f"two different Avro types are named {node['name']!r}")
            return node["name"]
        if "name" in node:
            named_types[node["name"]] = node
        return (
            node["type"] if len(node) == 1 else _map_nested_types(node, serialize_type)
        )

    return json.dumps(serialize_type(schema), separators=(",", ":"), ensure_ascii=False)


def get_non_null_branches(schema: dict) -> list[dict]:
    """Return the non-null union branches, treating a non-union schema as a single branch."""
    return [
        branch
        for branch in schema.get("branches", [schema])
        if branch["type"] != "null"
    ]


def is_nullable(schema: dict) -> bool:
    """Return whether the schema allows null values."""
    return len(get_non_null_branches(schema)) < len(schema.get("branches", [schema]))


def get_item_schema(collection: dict) -> dict:
    """Return the schema of an array's items or a map's key-value entries."""
    if collection["type"] == "array":
        return collection["items"]
    key_field = {"name": "key", "type": {"type": "string"}}
    return {
        "type": "record",
        "fields": [key_field, {"name": "value", "type": collection["values"]}],
    }


def spark_type(schema: dict) -> DataType:
    """Convert an Avro schema to a Spark type, keeping field docs as column comments.

    A multi-type union becomes a struct of `member0`, `member1` and so on, with one member set.
    """
    match schema["type"]:
        case "record":
            return StructType(list(map(_to_spark_field, schema["fields"])))
        case "array":
            return ArrayType(spark_type(schema["items"]))
        case "map":
            return MapType(StringType(), spark_type(schema["values"]))
        case "union":
            branch_types = list(map(spark_type, get_non_null_branches(schema))) or [
                NullType()
            ]
            members = [
                StructField(f"member{i}", dtype) for i, dtype in enumerate(branch_types)
            ]
            return branch_types[0] if len(branch_types) == 1 else StructType(members)
        case type_name:
            return _LOGICAL_TYPES.get(
                schema.get("logicalType"), _SPARK_TYPES[type_name]
            )


def _to_spark_field(field: dict) -> StructField:
    metadata = {"comment": field["doc"]} if "doc" in field else None
    return StructField(field["name"], spark_type(field["type"]), metadata=metadata)


def _map_nested_types(schema: dict, convert: Callable) -> dict:
    nested = {key: convert(schema[key]) for key in ("items", "values") if key in schema}
    if "fields" in schema:
        nested["fields"] = [
            field | {"type": convert(field["type"])} for field in schema["fields"]
        ]
    return schema | nested


def _strip_namespace(name: str) -> str:
    return name.rpartition(".")[2]
