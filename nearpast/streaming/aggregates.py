"""Incrementally maintained aggregate tables over streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
)

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME, delay_ms, later_than
from nearpast.functions.times import HOUR, Duration, micros, truncate
from nearpast.operators.changelog import PAYLOAD, get_latest_changes
from nearpast.operators.sessions import (
    SESSION_START,
    assign_sessions,
    merge_partial_sessions,
    build_partial_sessions,
    sessionize,
)
from nearpast.operators.summaries import summarize_windows
from nearpast.plans.lineage import persisted
from nearpast.plans.lookups import among
from nearpast.sources.tables import DELETED, KeyedTable, MicroBatchId
from nearpast.sources.topics import StreamSource, union_topics
from nearpast.streaming.increments import IS_NEW
from nearpast.streaming.recent import is_at_or_after
from nearpast.streaming.retention import Retention
from nearpast.streaming.runner import (
    get_checkpoint_dir,
    run_stream,
    update_and_recover,
    upsert_stream,
)


def compute_hourly_lag(
    topics: Mapping[str, DataFrame], late_after: Duration, expired_after: Duration
) -> DataFrame:
    """Compute event-time lag metrics per topic and UTC ingest hour, in batch or streaming mode."""
    df = union_topics(topics, INGEST_TIME, EVENT_TIME)
    return df.groupBy("topic", truncate(INGEST_TIME, HOUR).alias("hour_start")).agg(
        count("*").alias("n_records"),
        count_if(isnull(EVENT_TIME)).alias("n_no_time"),
        count_if(delay_ms() < 0).alias("n_ahead"),
        count_if(later_than(late_after)).alias("n_late"),
        count_if(later_than(expired_after)).alias("n_expired"),
        F.max(delay_ms()).alias("max_delay_ms"),
        F.max(EVENT_TIME).alias("newest_event_time"),
    )


def apply_changelog(
    changelog_df: DataFrame,
    output: KeyedTable,
    trigger_interval: Duration | None = None,
) -> None:
    """Apply a changelog stream's inserts, updates and deletes to a table.

    The latest record per key is kept in state, including tombstones, so an older record that
    arrives out of order never overwrites a newer value or restores a deleted key.
    """
    upsert_stream(
        get_latest_changes(changelog_df),
        output,
        trigger_interval,
        deleted=isnull(PAYLOAD),
    )


def stream_windows(
    source: StreamSource,
    output: KeyedTable,
    keys: Sequence[str],
    value_col: str,
    window_size: Duration,
    retention: Retention,
    trigger_interval: Duration | None = None,
) -> None:
    """Maintain tumbling `summarize_windows` results in a table keyed by `window_start` and `keys`.

    Spark evicts a window's state once the retention period has passed. If a record for that
    window arrives later, the window is recomputed from the stored topic.
    """
    window_start = truncate(EVENT_TIME, window_size).alias("window_start")

    def recompute_windows(window_keys_df: DataFrame) -> DataFrame:
        stored_df = retention.admit(source.stored()).select("*", window_start)
        return summarize_windows(
            among(stored_df, window_keys_df).drop("window_start"),
            keys,
            value_col,
            window_size,
        )

    windows_df = summarize_windows(
        retention.watermarked(source.stream), keys, value_col, window_size
    )
    affected_keys_df = retention.admit(source.stream).select(window_start, *keys)
    update_and_recover(
        windows_df, affected_keys_df, recompute_windows, output, trigger_interval
    )


def stream_sessions(
    stream_df: DataFrame,
    output: KeyedTable,
    keys: Sequence[str],
    value_col: str,
    gap: Duration,
    trigger_interval: Duration | None = None,
) -> None:
    """Maintain the stream's `sessionize` results in a table keyed by `keys` and `first_time`.

    The table is the only state, so open sessions are visible immediately. When a late record
    merges two sessions or moves a session's start, the superseded rows are deleted.
    """

    def upsert_sessions(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        if not output.exists:
            output.upsert(sessionize(batch_df, keys, value_col, gap), batch_id)
            return
        with persisted(
            build_partial_sessions(batch_df, keys, value_col, gap)
        ) as partial_sessions_df:
            min_start_micros = partial_sessions_df.agg(
                unix_micros(F.min("first_time"))
            ).first()[0]
            if min_start_micros is not None:
                candidates_df = output.read(
                    among=is_at_or_after(
                        min_start_micros, micros(gap), col("last_time")
                    )
                )
                output.upsert(
                    _compute_session_changes(
                        candidates_df, partial_sessions_df, keys, gap
                    ),
                    batch_id,
                )

    run_stream(stream_df, get_checkpoint_dir(output), upsert_sessions, trigger_interval)


def _compute_session_changes(
    stored_df: DataFrame,
    partial_sessions_df: DataFrame,
    keys: Sequence[str],
    gap: Duration,
) -> DataFrame:
    old_df = stored_df.withColumn(IS_NEW, lit(False))
    new_df = partial_sessions_df.withColumn(IS_NEW, lit(True))
    assigned_df = assign_sessions(old_df.unionByName(new_df), keys, gap)
    upserts_df = merge_partial_sessions(
        assigned_df, keys, bool_or(IS_NEW).alias(IS_NEW)
    ).where(IS_NEW)
    deletes_df = assigned_df.where(
        ~col(IS_NEW) & (col("first_time") > col(SESSION_START))
    )
    changes_df = upserts_df.unionByName(deletes_df.drop(SESSION_START))
    return changes_df.withColumn(DELETED, ~col(IS_NEW)).drop(IS_NEW)
