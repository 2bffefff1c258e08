"""Sessionization using partial sessions that can be merged incrementally as records arrive.

A *partial session* aggregates records of one session into `first_time`, `last_time`, `n_records`
and `newest`. Records in the same gap-sized interval always share a session, so they are
pre-aggregated before the shuffle. Even a hot key has at most one partial session per interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME
from nearpast.functions.times import Duration, micros, truncate

SESSION_START = "_session_start"


def sessionize(
    df: DataFrame, keys: Sequence[str], value_col: str, gap: Duration
) -> DataFrame:
    """Return one row per session; inactivity longer than `gap` starts a new session.

    The struct `newest` holds the latest record's event time, arrival columns and `value_col`.
    """
    partial_sessions = build_partial_sessions(df, keys, value_col, gap)
    return merge_partial_sessions(assign_sessions(partial_sessions, keys, gap), keys)


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], value_col: str, gap: Duration
) -> DataFrame:
    """Aggregate records with a non-null event time by key and gap-sized interval."""
    timestamped = df.where(col(EVENT_TIME).isNotNull())
    partial_sessions = timestamped.groupBy(
        truncate(EVENT_TIME, gap).alias("_interval"), *keys
    ).agg(
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
        count("*").alias("n_records"),
        F.max(struct(EVENT_TIME, *ARRIVAL, value_col)).alias("newest"),
    )
    return partial_sessions.drop("_interval")


def assign_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: Duration
) -> DataFrame:
    """Add `SESSION_START`, the start time of the full session. Partial sessions may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_time") - unix_micros(previous_end)
    session_start = when(idle_micros <= micros(gap), None).otherwise(col("first_time"))
    with_starts = partial_sessions.withColumn(SESSION_START, session_start)
    return with_starts.withColumn(SESSION_START, F.max(SESSION_START).over(window))


def merge_partial_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial sessions into one row per session, also computing `extra_aggs`."""
    sessions = partial_sessions.groupBy(SESSION_START, *keys).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_records").alias("n_records"),
        F.max("newest").alias("newest"),
        *extra_aggs,
    )
    return sessions.drop(SESSION_START)
