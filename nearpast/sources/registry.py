"""Avro schema registry and helpers for deriving merged and projected schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from nearpast.sources import avro_schemas as avro

_TYPE_PROMOTION_ORDER = [{"type": name} for name in ("int", "long", "float", "double")]


@dataclass(frozen=True)
class Registry:
    """Avro schemas keyed by ID, in the format returned by `avro.parse_schema`."""

    schemas: Mapping[int, dict]

    @classmethod
    def read(cls, table: DataFrame) -> Registry:
        """Load a table of `schema_id` and `schema_json`, with one row per schema version.

        Schemas with no Spark equivalent, such as recursive ones, are skipped. Records that
        reference them are treated as having an unknown schema; other records are unaffected.
        """
        schemas = {}
        for schema_id, schema_json in table.select(
            "schema_id", "schema_json"
        ).toLocalIterator():
            with suppress(ValueError):
                schemas[schema_id] = avro.parse_schema(schema_json)
        return cls(schemas)

    @property
    def record_ids(self) -> list[int]:
        """The IDs of all record schemas, oldest first."""
        return sorted(
            schema_id
            for schema_id, schema in self.schemas.items()
            if schema["type"] == "record"
        )

    def ids_with_field(self, name: str) -> list[int]:
        """Return the IDs of record schemas containing the named field, oldest first."""
        return [
            schema_id
            for schema_id in self.record_ids
            if name in avro.spark_type(self.schemas[schema_id]).names
        ]

    def with_records(self, schema_ids: Collection[int]) -> Registry:
        """Return a registry with only the given record schemas, plus all non-record schemas."""
        excluded_ids = set(self.record_ids) - set(schema_ids)
        return Registry(
            {
                schema_id: schema
                for schema_id, schema in self.schemas.items()
                if schema_id not in excluded_ids
            }
        )

    def register(
        self, schema: dict, reserved_ids: Collection[int] = ()
    ) -> tuple[Registry, int]:
        """Return a registry containing `schema`, and its ID; a new ID exceeds all `reserved_ids`."""
        for schema_id, existing in sorted(self.schemas.items()):
            if existing == schema:
                return self, schema_id
        schema_id = max([*self.schemas, *reserved_ids], default=0) + 1
        return Registry({**self.schemas, schema_id: schema}), schema_id

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Convert the registry to a DataFrame that `read` can load."""
        rows = (
            struct(lit(schema_id).cast("long"), lit(avro.serialize_schema(schema)))
            for schema_id, schema in self.schemas.items()
        )
        exploded = inline(array(*rows)).alias("schema_id", "schema_json")
        return spark.range(1, numPartitions=1).select(exploded)

    def record_schema(self) -> dict:
        """Merge all registered record schemas into one that is compatible with every version.

        Fields are ordered by first appearance and use their latest doc and default.
        A field is nullable if it is missing or nullable in any version.
        """
        schema_ids = self.record_ids
        if not schema_ids:
            raise ValueError("no record schema is registered")
        field_versions: dict[str, list[dict]] = {}
        for schema_id in schema_ids:
            for field in self.schemas[schema_id]["fields"]:
                field_versions.setdefault(field["name"], []).append(field)
        merged = [
            _merge_field_versions(versions, len(versions) < len(schema_ids))
            for versions in field_versions.values()
        ]
        return {**self.schemas[schema_ids[-1]], "fields": merged}


def _merge_field_versions(versions: list[dict], missing_in_any_version: bool) -> dict:
    field = {name: value for version in versions for name, value in version.items()}
    branches = avro.get_non_null_branches(field["type"])
    if (
        len({avro.spark_type(version["type"]).simpleString() for version in versions})
        > 1
    ):
        version_types = [
            avro.get_non_null_branches(version["type"]) for version in versions
        ]
        if not all(
            len(types) == 1 and types[0] in _TYPE_PROMOTION_ORDER
            for types in version_types
        ):
            raise ValueError(
                f"the versions of field {field['name']!r} have incompatible types"
            )
        branches = max(
            version_types, key=lambda types: _TYPE_PROMOTION_ORDER.index(types[0])
        )
    if missing_in_any_version or any(
        avro.is_nullable(version["type"]) for version in versions
    ):
        # An Avro union's default value must match its first branch.
        null_branch = [{"type": "null"}]
        branches = (
            null_branch + branches
            if field.get("default") is None
            else branches + null_branch
        )
    merged_type = (
        branches[0] if len(branches) == 1 else {"type": "union", "branches": branches}
    )
    return {**field, "type": merged_type}


def select_and_rename_fields(
    record_schema: dict, name_mapping: Mapping[str, str]
) -> list[dict]:
    """Select and rename the mapped fields, preserving schema order, type, doc and default."""
    return [
        {"name": name_mapping[field["name"]]}
        | {key: field[key] for key in ("type", "doc", "default") if key in field}
        for field in record_schema["fields"]
        if field["name"] in name_mapping
    ]
