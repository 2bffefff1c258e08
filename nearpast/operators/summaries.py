"""Latest records and value summaries per key or time window, for both batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME
from nearpast.functions.latest import latest, newest
from nearpast.functions.times import Duration, interval_text


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """Return `fields` from each key's last record in `order`, including nulls, and `n_records`."""
    latest_record = latest(struct(*fields), *order).alias("_last")
    grouped = df.groupBy(*keys).agg(latest_record, F.count("*").alias("n_records"))
    return grouped.select(*keys, "_last.*", "n_records")


def summarize_keys(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count, maximum value, latest time and latest value per key, skipping null times."""
    count, max_value, latest_value = _summary_aggregates(value_col)
    timestamped = df.where(col(EVENT_TIME).isNotNull())
    return timestamped.groupBy(*keys).agg(
        count, max_value, F.max(EVENT_TIME).alias("latest_time"), latest_value
    )


def summarize_windows(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size: Duration,
    slide: Duration | None = None,
) -> DataFrame:
    """Return the count, maximum value and latest value per key and epoch-aligned window.

    Windows are tumbling by default, or sliding if `slide` is given. The window end is exclusive.
    """
    window = F.window(EVENT_TIME, interval_text(size), interval_text(slide or size))
    grouped = df.groupBy(*keys, window).agg(*_summary_aggregates(value_col))
    return grouped.select(
        col("window.start").alias("window_start"),
        *keys,
        col("window.end").alias("window_end"),
        *grouped.drop("window", *keys).columns,
    )


def _summary_aggregates(value_col: str) -> tuple[Column, Column, Column]:
    return (
        F.count("*").alias("n_records"),
        F.max(value_col).alias(f"max_{value_col}"),
        newest(value_col).alias(f"latest_{value_col}"),
    )
