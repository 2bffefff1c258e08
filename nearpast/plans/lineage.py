"""Materialization and caching helpers that tolerate executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from nearpast.session import PARQUET_SETTINGS, default_settings, new_workspace_path
from nearpast.sources.files import HadoopDirectory

Store = Callable[[DataFrame], DataFrame]

_STORE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared workspace as Parquet, and return a DataFrame that reads it.

    Unlike `checkpoint()`, the copy is columnar, so column pruning and predicate pushdown still work.
    """
    return _stored(rows, new_workspace_path(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like `materialize`, whose files are deleted when the context exits."""
    temp_dir = HadoopDirectory(spark, new_workspace_path(spark, label))
    step_counter = itertools.count()
    temp_dir.create()
    try:
        yield lambda rows: _stored(rows, temp_dir.child(f"step-{next(step_counter)}"))
    finally:
        temp_dir.remove(".")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that later filters don't re-evaluate them."""
    aliased = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*aliased))))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _STORE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
