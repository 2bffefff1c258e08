"""Streaming deduplication and late-record routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, lit

from nearpast.functions.arrival import EVENT_TIME, POSITION
from nearpast.functions.times import Duration, parse_duration, shifted
from nearpast.operators.ordering import STREAM_TIME, with_stream_time
from nearpast.plans.lineage import persisted
from nearpast.plans.lookups import among, lookup_join
from nearpast.sources.tables import KeyedTable, MicroBatchId, Table
from nearpast.streaming.retention import Retention
from nearpast.streaming.runner import get_checkpoint_dir, run_stream, update_and_recover

_IS_NEW = "_is_new"


def deduplicate_stream(
    stream_df: DataFrame,
    output: Table,
    fields: Sequence[str],
    retention: Retention,
    trigger_interval: Duration | None = None,
) -> None:
    """Append each distinct combination of `fields` once; `fields` must include the event time.

    `dropDuplicates` would shuffle all duplicates of a record to one task. An aggregation combines
    them before the shuffle, and a record is new if it has only appeared in the current micro-batch.
    Records that arrive after their state has been evicted are deduplicated against the output.
    """
    if EVENT_TIME not in fields:
        raise ValueError(
            f"without {EVENT_TIME} among the fields, no record could be forgotten"
        )
    timestamped_df = retention.watermarked(stream_df).withColumn(
        "_seen", current_timestamp()
    )
    aggregated_df = timestamped_df.groupBy(*fields).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_first")
    )

    def drop_existing_records(late_df: DataFrame) -> DataFrame:
        return lookup_join(late_df, among(output.read(), late_df), fields, "left_anti")

    def select_first_occurrences(updates_df: DataFrame) -> DataFrame:
        return updates_df.where("_is_first").select(*fields)

    affected_keys_df = retention.admit(stream_df).select(
        *dict.fromkeys([EVENT_TIME, *fields])
    )
    update_and_recover(
        aggregated_df,
        affected_keys_df,
        drop_existing_records,
        output,
        trigger_interval,
        select_first_occurrences,
    )


def divert_late_records(
    stream_df: DataFrame,
    on_time_table: Table,
    late_table: KeyedTable,
    allowed_lateness: Duration,
    trigger_interval: Duration | None = None,
) -> None:
    """Split a stream into on-time and late records.

    A record is late if it lags its partition's stream time, the maximum event time at any lower
    offset, by more than `allowed_lateness`. Late records are stored with their `stream_time`,
    keyed by log position.

    If a micro-batch has out-of-order offsets, its partitions are re-evaluated from both outputs,
    so `late_table` is correct regardless of read order. Appended records cannot be retracted:
    a record that is reclassified as late also remains in `on_time_table`.
    """
    checkpoint_dir = get_checkpoint_dir(on_time_table)
    progress_table = Table(on_time_table.spark, f"{checkpoint_dir}/stream_times")
    is_late = shifted(EVENT_TIME, parse_duration(allowed_lateness)) < col(STREAM_TIME)
    is_new_on_time = col(_IS_NEW) & ~is_late.eqNullSafe(True)

    def assign_stream_times(batch_df: DataFrame) -> DataFrame:
        new_df = batch_df.withColumn(_IS_NEW, lit(True))
        if not progress_table.exists:
            return with_stream_time(new_df)
        is_out_of_order = col("log_offset") < col("_offset")
        if lookup_join(
            batch_df,
            progress_table.read(),
            ["partition_id"],
            "left_semi",
            is_out_of_order,
        ).isEmpty():
            return _carry_forward_stream_time(
                with_stream_time(new_df), progress_table.read()
            )
        return _recompute_stream_times(new_df, on_time_table.read(), late_table.read())

    def route_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if progress_table.has(batch_id):
            return
        with persisted(assign_stream_times(batch_df)) as stream_time_df:
            on_time_table.append(
                stream_time_df.where(is_new_on_time).drop(STREAM_TIME, _IS_NEW),
                batch_id,
            )
            late_table.upsert(stream_time_df.where(is_late).drop(_IS_NEW), batch_id)
        progress_df = batch_df.selectExpr(
            "partition_id", f"{EVENT_TIME} AS _time", "log_offset AS _offset"
        )
        if progress_table.exists:
            progress_df = progress_df.unionByName(progress_table.read())
        max_exprs = (F.max(name).alias(name) for name in ("_time", "_offset"))
        progress_table.replace(
            progress_df.groupBy("partition_id").agg(*max_exprs), batch_id
        )
        progress_table.vacuum()

    run_stream(stream_df, checkpoint_dir, route_batch, trigger_interval)


def _carry_forward_stream_time(df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Advance each stream time to at least its partition's maximum from earlier micro-batches."""
    joined_df = lookup_join(df, progress_df.drop("_offset"), ["partition_id"])
    return joined_df.withColumn(STREAM_TIME, greatest(STREAM_TIME, "_time")).drop(
        "_time"
    )


def _recompute_stream_times(
    new_df: DataFrame, on_time_df: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Recompute stream times in `new_df`'s partitions, omitting rows whose stored value is current."""
    history_df = lookup_join(on_time_df, late_df, POSITION, "left_anti").unionByName(
        late_df.withColumnRenamed(STREAM_TIME, "_stored"), allowMissingColumns=True
    )
    # After a crash, the outputs may already contain the new records.
    history_df = lookup_join(
        among(history_df, new_df.select("partition_id")), new_df, POSITION, "left_anti"
    )
    stream_time_df = with_stream_time(
        new_df.unionByName(history_df, allowMissingColumns=True)
    )
    return stream_time_df.where(f"_stored IS NULL OR _stored < {STREAM_TIME}").drop(
        "_stored"
    )
