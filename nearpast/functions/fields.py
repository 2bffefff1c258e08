"""Parse, validate and project field lists such as `val as reading, key2 as series`."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def parse_field_list(field_list: str) -> dict[str, str]:
    """Parse a field list into a mapping from source field to alias.

    Extra whitespace and the case of `as` are ignored; field names are case-sensitive.
    """
    pairs = []
    for item in field_list.split(","):
        tokens = item.split()
        if len(tokens) != 3 or tokens[1].lower() != "as":
            raise ValueError(f"expected '<field> as <name>', found {item.strip()!r}")
        pairs.append((tokens[0], tokens[2]))
    refuse_repeats("source field", (source for source, _ in pairs))
    refuse_repeats("output name", (alias for _, alias in pairs))
    return dict(pairs)


def refuse_repeats(label: str, names: Iterable[str]) -> None:
    """Raise ValueError if `names` contains duplicates."""
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"repeated {label}: {', '.join(duplicates)}")


def require_fields(
    df: DataFrame, names: Iterable[str], source: str = "the input"
) -> None:
    """Raise ValueError if any of the fields is missing from the schema (case-sensitive)."""
    columns = df.columns
    missing = [name for name in dict.fromkeys(names) if name not in columns]
    if missing:
        raise ValueError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(columns)}"
        )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def projection(df: DataFrame, field_list: str) -> list[Column]:
    """Return aliased columns for the listed fields, in source schema order."""
    aliases = parse_field_list(field_list)
    require_fields(df, aliases)
    return [
        col(quoted(field.name)).alias(
            aliases[field.name], metadata=field.metadata or None
        )
        for field in df.schema
        if field.name in aliases
    ]


def project(df: DataFrame, field_list: str) -> DataFrame:
    """Select and rename the listed fields, regardless of data type."""
    return df.select(*projection(df, field_list))
