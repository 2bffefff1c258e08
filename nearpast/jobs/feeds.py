"""Ingest keyed text files into topics."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, xxhash64
from pyspark.sql.types import StructType

from nearpast.functions.arrival import EVENT_TIME
from nearpast.functions.times import Duration
from nearpast.jobs.join import JoinJob
from nearpast.sources.tables import MicroBatchId
from nearpast.sources.text import (
    LINE_POSITION,
    OK,
    READING_SCHEMA,
    numbered_lines,
    parse_lines,
    read_text,
)
from nearpast.sources.topics import Topics, union_topics
from nearpast.streaming.runner import get_checkpoint_dir, run_stream


class FeedLoader:
    """Appends valid lines from text files to their topics and quarantines invalid lines.

    Each file becomes a partition of its topic, with line numbers as offsets.

    Args:
        sources: the file, directory or glob pattern to read for each topic. The topic names,
            joined by hyphens, form the `<name>` prefix of the loader's own tables.

    Attributes:
        rejected: `<name>.rejected`, the invalid lines with their `status`.
        ledger: `<name>.ledger`, load statistics for each file ingested by `follow`.
    """

    def __init__(
        self,
        topics: Topics,
        sources: Mapping[str, str],
        value_schema: StructType = READING_SCHEMA,
    ) -> None:
        self._spark = topics.spark
        self._sources = sources
        self._schema = value_schema
        self._tables = {topic: topics.table(topic) for topic in sources}
        self.rejected = topics.table(f"{'-'.join(sources)}.rejected")
        self.ledger = topics.table(f"{'-'.join(sources)}.ledger")

    def load(self) -> None:
        """Load all files, including any that were loaded before."""
        raw_dfs = {
            topic: read_text(self._spark.read, path)
            for topic, path in self._sources.items()
        }
        with self._parsed(union_topics(raw_dfs, "*")) as lines:
            self._store(lines)

    def follow(self, every: Duration | None = None) -> None:
        """Load each new file in the source directories once. Files must appear atomically."""

        def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
            with self._parsed(batch_df) as lines:
                self._store(lines, batch_id)
                self.ledger.append(_summarize_file_loads(lines), batch_id)

        sources = self._sources
        raw_dfs = {
            topic: read_text(self._spark.readStream, path)
            for topic, path in sources.items()
        }
        checkpoint = get_checkpoint_dir(self.ledger, *sources.values())
        run_stream(union_topics(raw_dfs, "*"), checkpoint, process_batch, every)

    def _parsed(self, raw_df: DataFrame) -> AbstractContextManager[DataFrame]:
        # Only quarantined lines need their raw text, so avoid caching it for valid lines.
        line_if_invalid = when(col("status") != OK, col("line"))
        lines = parse_lines(raw_df, self._schema).withColumn("line", line_if_invalid)
        return numbered_lines(lines, "topic")

    def _store(self, lines: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        is_valid = col("status") == OK
        position_cols = {
            "partition_id": xxhash64("file_name"),
            "log_offset": col("line_no"),
        }
        for topic, table in self._tables.items():
            valid_df = lines.where(is_valid & (col("topic") == topic)).withColumns(
                position_cols
            )
            table.append(valid_df.drop("topic", "status", "line"), batch_id)
        invalid_df = lines.where(~is_valid).select(
            "topic", *LINE_POSITION, "status", "line"
        )
        self.rejected.append(invalid_df, batch_id)


def join_feed_files(
    job: JoinJob, topics: Topics, left_files: str, right_files: str
) -> DataFrame:
    """Load text files into the job's two topics, then backfill and return its output.

    Ties are broken by file path, then line number, keeping the last.
    """
    FeedLoader(
        topics, {job.left_topic: left_files, job.right_topic: right_files}
    ).load()
    return replace(job, arrival=LINE_POSITION).backfill(topics)


def _summarize_file_loads(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name", "topic").agg(
        count("*").alias("n_lines"),
        count_if(col("status") == OK).alias("n_loaded"),
        count_if(col("status") != OK).alias("n_rejected"),
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
    )
