"""Run Spark SQL over topics as batch queries, or as streaming queries into a new stream or table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nearpast.functions.times import HOUR, Duration, event_timestamp, truncate
from nearpast.plans.lineage import persisted
from nearpast.plans.lookups import among, lookup_join
from nearpast.sources.tables import DELETED, MicroBatchId
from nearpast.sources.topics import Topics, declare_stream
from nearpast.streaming.recent import HourFilter
from nearpast.streaming.retention import Retention
from nearpast.streaming.runner import (
    append_stream,
    get_checkpoint_dir,
    run_stream,
    upsert_stream,
)

HOUR_START = "hour_start"


def select(topics: Topics, statement: str, time_fields: Mapping[str, str]) -> DataFrame:
    """Run a batch query over entire topics; `time_fields` maps each topic to its time column."""
    for name, time_field in time_fields.items():
        declare_stream(name, topics.read(name), time_field)
    return topics.spark.sql(statement)


def persist(
    topics: Topics,
    statement: str,
    time_fields: Mapping[str, str],
    output: str,
    *,
    key: Sequence[str] = (),
    retention: Retention | None = None,
    every: Duration | None = None,
) -> DataFrame:
    """Run a streaming query over the topics from its last checkpoint and return `output`.

    Args:
        key: the grouping columns of an aggregation, used as the upsert key.
            If empty, rows are appended.
        retention: sets a watermark on each time field so that Spark can evict state for
            windows and time-range joins. Without it, state is retained indefinitely.
    """
    for name, time_field in time_fields.items():
        if key and topics.table(name).key:
            raise ValueError(
                f"{name} is a table, whose corrections would be counted twice"
            )
        stream_df = topics.stream(name)
        if retention is not None:
            stream_df = retention.watermarked(stream_df, time_field)
        declare_stream(name, stream_df, time_field)
    result_df = topics.spark.sql(statement)
    if key:
        upsert_stream(result_df, topics.keyed_table(output, key), every)
    else:
        append_stream(result_df, topics.table(output), every)
    return topics.read(output)


def persist_hourly(
    topics: Topics,
    statement: str,
    table: str,
    time_field: str,
    output: str,
    every: Duration | None = None,
) -> DataFrame:
    """Maintain `output` as an hourly aggregate of a keyed table, handling updates and deletes.

    Streams the table's changes and recomputes each affected UTC hour from the current rows.
    Those rows get an extra `hour_start` column, which the statement must group by.
    A key's `time_field` must never change.
    """
    summary_table = topics.keyed_table(output, [HOUR_START])
    changes = declare_stream(table, topics.stream(table), time_field)
    event_time = event_timestamp(changes, time_field)
    hour_start = truncate(event_time, HOUR).alias(HOUR_START)

    def recompute_hours(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with persisted(batch_df.distinct()) as hours:
            df = topics.table(table).read(
                among=HourFilter.around(hours, HOUR_START).hold(event_time)
            )
            declare_stream(table, among(df.select("*", hour_start), hours), time_field)
            with persisted(topics.spark.sql(statement)) as updates:
                empty_hours = lookup_join(hours, updates, [HOUR_START], "left_anti")
                deletions = empty_hours.withColumn(DELETED, lit(True))
                summary_table.upsert(
                    updates.unionByName(deletions, allowMissingColumns=True), batch_id
                )

    run_stream(
        changes.select(hour_start),
        get_checkpoint_dir(summary_table),
        recompute_hours,
        every,
    )
    return summary_table.read()
