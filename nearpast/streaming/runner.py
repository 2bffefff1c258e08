"""Write streams to tables with exactly-once semantics across restarts.

All streaming jobs take an optional trigger interval. Without it they process the available data
and return, and the next call resumes from the checkpoint. With it they run until stopped, and
poll for new records at that interval.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from nearpast.functions.times import Duration, instant, parse_duration
from nearpast.plans.lineage import persisted
from nearpast.session import default_settings, is_local
from nearpast.sources.files import HadoopDirectory
from nearpast.sources.tables import KeyedTable, MicroBatchId, Table
from nearpast.streaming.retention import OutOfOrderError

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_INTERVAL_SECONDS = 10
_MISSING_RECORDS_MARKER = "_lacks_records"


def get_checkpoint_dir(output: Table, *inputs: str) -> str:
    """Return the checkpoint directory of the job that reads `inputs` and writes `output`.

    It is hidden inside the output, so the two cannot be moved or dropped separately.
    """
    job_id = hashlib.sha256("\0".join(inputs).encode()).hexdigest()[:16]
    return f"{output.path}/_jobs/{job_id}"


def run_stream(
    stream_df: DataFrame,
    checkpoint: str,
    write_fn: Callable[[DataFrame, MicroBatchId], None],
    trigger_interval: Duration | None = None,
    output_mode: str = "append",
    recovers_dropped: bool = False,
) -> None:
    """Call `write_fn` on each micro-batch. An interrupted batch is replayed on restart.

    Raises if a watermark drops rows, unless `recovers_dropped` indicates that `write_fn` recovers
    them. Every restart then raises too, as the rows are still missing from the output.
    """
    sc = stream_df.sparkSession.sparkContext
    checkpoint_dir = HadoopDirectory(stream_df.sparkSession, checkpoint)
    if checkpoint_dir.exists(_MISSING_RECORDS_MARKER):
        raise OutOfOrderError

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        write_fn(
            batch_df,
            MicroBatchId(sc.getLocalProperty("sql.streaming.queryId"), batch_number),
        )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        millis = parse_duration(trigger_interval) // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{millis} milliseconds")
    with default_settings(
        stream_df.sparkSession,
        _get_stream_settings(stream_df.sparkSession, output_mode),
    ):
        query = writer.foreachBatch(write_batch).start()
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            if not recovers_dropped and _has_dropped_rows(query):
                checkpoint_dir.create(_MISSING_RECORDS_MARKER)
                raise OutOfOrderError
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    output: Table,
    trigger_interval: Duration | None = None,
    output_mode: str = "append",
) -> None:
    """Append a stream's rows to a table."""
    run_stream(
        stream_df,
        get_checkpoint_dir(output),
        _make_idempotent(output, output.append),
        trigger_interval,
        output_mode,
    )


def upsert_stream(
    stream_df: DataFrame,
    output: KeyedTable,
    trigger_interval: Duration | None = None,
    deleted: Column | None = None,
) -> None:
    """Upsert a streaming aggregation into a table, deleting the rows that match `deleted`."""
    write_fn = _make_idempotent(
        output,
        lambda updates_df, batch_id: output.upsert(updates_df, batch_id, deleted),
    )
    run_stream(
        stream_df, get_checkpoint_dir(output), write_fn, trigger_interval, "update"
    )


def update_and_recover(
    aggregated_df: DataFrame,
    group_keys_df: DataFrame,
    recover: Callable[[DataFrame], DataFrame],
    output: Table,
    trigger_interval: Duration | None = None,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write the updates of a watermarked aggregation, recovering those that the watermark dropped.

    Args:
        aggregated_df: the streaming aggregation.
        group_keys_df: the grouping columns of each input record, with the group's time first.
        recover: recomputes the output rows for the given group keys without Spark's state store.
        postprocess: converts rows of `aggregated_df` into output rows.
    """
    time_col = col(group_keys_df.columns[0])
    is_update = isnull("_is_touch")

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with persisted(batch_df):
            min_time_exprs = F.min(time_col), F.min(when(is_update, time_col))
            min_input_time, min_update_time = batch_df.agg(
                *map(unix_micros, min_time_exprs)
            ).first()
            updates_df = postprocess(batch_df.where(is_update).drop("_is_touch"))
            if min_input_time != min_update_time:
                # A watermark drops all groups before some cutoff time, and no others.
                dropped_df = batch_df.where(
                    coalesce(time_col < instant(min_update_time), lit(True))
                )
                updates_df = updates_df.unionByName(
                    recover(dropped_df.select(*group_keys_df.columns).distinct())
                )
            output.append(updates_df, batch_id)

    markers_df = group_keys_df.withColumn("_is_touch", lit(True))
    combined_df = aggregated_df.unionByName(markers_df, allowMissingColumns=True)
    run_stream(
        combined_df,
        get_checkpoint_dir(output),
        write_batch,
        trigger_interval,
        "update",
        recovers_dropped=True,
    )


def _get_stream_settings(spark: SparkSession, output_mode: str) -> dict[str, str]:
    settings = dict(_ROCKSDB_SETTINGS)
    if output_mode == "update":
        # Updates don't wait for the watermark, and the next batch with data evicts state anyway.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def _make_idempotent(
    output: Table, write_fn: Callable[[DataFrame, MicroBatchId], None]
) -> Callable[[DataFrame, MicroBatchId], None]:
    def write_if_uncommitted(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if output.has(batch_id):
            # Stateful operators save their state only when their rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, batch_id)

    return write_if_uncommitted


def _has_dropped_rows(query: StreamingQuery) -> bool:
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return any(op.numRowsDroppedByWatermark for op in state_operators)
