"""Stored topics: logs of keyed records, read as tables or as streams.

A topic is a Parquet file, a directory of Parquet files, or a `Table`. Each row has the log
metadata `partition_id`, `log_offset` and `ingest_time`, the record key `rowkey`, and the fields
of the record's value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import StructType

from nearpast.functions.arrival import INGEST_TIME, RECORD_KEY
from nearpast.functions.fields import quoted, require_fields
from nearpast.functions.times import event_timestamp
from nearpast.session import new_workspace_path
from nearpast.sources.files import HadoopDirectory
from nearpast.sources.tables import KeyedTable, Table

RECORD_TIME = "rowtime"


class StreamSource(NamedTuple):
    """A topic used as the input of a streaming job.

    Attributes:
        stream: a streaming DataFrame of the topic's records.
        stored: returns a batch snapshot of the topic. Jobs fall back to it when a late record
            arrives after the state for its event time has been evicted.
    """

    stream: DataFrame
    stored: Callable[[], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> StreamSource:
        """Apply a projection or filter to both the stream and the batch snapshot."""
        return StreamSource(func(self.stream), lambda: func(self.stored()))

    def declared(self, name: str, time_field: str) -> StreamSource:
        """Register the stream with `declare_stream` and transform the snapshot to match."""
        stream = declare_stream(name, self.stream, time_field)
        return StreamSource(
            stream, lambda: _filter_timestamped_records(self.stored(), time_field)
        )


class Topics:
    """A catalog of topics and tables under a root directory, looked up by name or full path.

    Args:
        schemas: explicit schemas by topic name; other topics use their stored schema.
        stream_options: file source options, such as `maxBytesPerTrigger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str | StructType] | None = None,
        **stream_options: object,
    ) -> None:
        self.spark = spark
        self._root = HadoopDirectory(spark, root)
        self._schemas = schemas or {}
        self._stream_options = stream_options

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Topics:
        """Create an empty catalog in the cluster's shared storage for the outputs of one run."""
        return cls(spark, new_workspace_path(spark, purpose))

    def path(self, name: str) -> str:
        """Resolve a topic name to its storage path, which may not exist yet."""
        if name.startswith("/") or ":/" in name:
            return HadoopDirectory(self.spark, name).path
        file_name = f"{name}.parquet"
        return self._root.child(file_name if self._root.exists(file_name) else name)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Open a topic as a `Table`, or as a `KeyedTable` if it was stored with a key."""
        table = Table(self.spark, self.path(name), partition_by=partition_by)
        return self.keyed_table(name, table.key) if table.key else table

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Open a table that is upserted by `key`."""
        return KeyedTable(self.spark, self.path(name), key)

    def read(self, name: str) -> DataFrame:
        """Read all records of a topic, or the current rows of a keyed table."""
        table = self.table(name)
        if table.exists:
            return table.read()
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(table.path)

    def stream(self, name: str) -> DataFrame:
        """Stream a topic, or the changelog of a keyed table, from its earliest record."""
        table = self.table(name)
        if table.exists:
            return table.stream(**self._stream_options)
        schema = self._schemas.get(name) or self.spark.read.parquet(table.path).schema
        reader = self.spark.readStream.schema(schema).options(**self._stream_options)
        if HadoopDirectory(self.spark, table.path).is_file():
            # The file source only accepts directories and globs, so match the file with a glob.
            return reader.parquet(f"{table.path[:-1]}[{table.path[-1]}]")
        return reader.parquet(table.path)

    def source(self, name: str) -> StreamSource:
        """Return a topic as the input of a streaming job."""
        return StreamSource(self.stream(name), lambda: self.read(name))


def with_record_time(df: DataFrame, time_field: str = INGEST_TIME) -> DataFrame:
    """Put the pseudocolumns `rowtime` (`time_field` in epoch milliseconds) and `rowkey` first."""
    require_fields(df, [time_field], "the stream")
    key_cols = [RECORD_KEY] if RECORD_KEY in df.columns else []
    other_cols = [
        quoted(name) for name in df.columns if name not in (RECORD_TIME, RECORD_KEY)
    ]
    rowtime = unix_millis(event_timestamp(df, time_field)).alias(RECORD_TIME)
    return df.select(rowtime, *key_cols, *other_cols)


def declare_stream(
    name: str, df: DataFrame, time_field: str = INGEST_TIME
) -> DataFrame:
    """Register a streaming or batch DataFrame as the temporary view `name`.

    Records with a null `time_field` are dropped because they cannot be ordered by time.
    """
    _filter_timestamped_records(df, time_field).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def union_topics(topics: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several topics, prepending a `topic` name column."""
    topic_dfs = (
        df.select(lit(name).alias("topic"), *columns) for name, df in topics.items()
    )
    return reduce(lambda a, b: a.unionByName(b), topic_dfs)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the binary topic schema."""
    return df.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias(INGEST_TIME),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Map binary records to the columns that Spark's Kafka sink expects."""
    return df.select(col("key_bytes").alias("key"), col("value_bytes").alias("value"))


def _filter_timestamped_records(df: DataFrame, time_field: str) -> DataFrame:
    return with_record_time(df, time_field).where(col(quoted(time_field)).isNotNull())
