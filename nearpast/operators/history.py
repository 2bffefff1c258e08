"""Point-in-time history of a series, as validity intervals or resampled to a regular grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from nearpast.functions.latest import latest
from nearpast.functions.times import Duration, floor_to, micros
from nearpast.operators.match import Match
from nearpast.operators.running import with_next_time
from nearpast.operators.summaries import get_latest_per_key
from nearpast.operators.timeline import SLICE, slice_length, slices_between


def build_validity_intervals(
    df: DataFrame, series: Match, fields: Sequence[str]
) -> DataFrame:
    """Return one row per series and timestamp, valid until the next timestamp (SCD Type 2).

    `valid_to` is exclusive, and null for the current version. Among records with the same
    timestamp, the tiebreakers decide which supplies `fields`; `n_versions` counts them all.
    """
    version_keys = [series.time, *series.keys]
    versions = get_latest_per_key(
        series.matchable(df), version_keys, fields, series.ties
    )
    return with_next_time(versions, series.keys, series.time, "valid_to").select(
        *series.keys,
        col(series.time).alias("valid_from"),
        "valid_to",
        *fields,
        col("n_records").alias("n_versions"),
    )


def forward_fill(
    df: DataFrame, series: Match, fields: Sequence[str], step: Duration
) -> DataFrame:
    """Resample each series at multiples of `step`, using the latest record as of each point.

    Records are forward-filled for at most `series.within` and never backfilled. `is_filled`
    is true when `source_time` is at least one full step before `grid_time`.
    """
    step_micros = micros(step)
    first_point = -floor_to(-unix_micros(series.time), step_micros)
    source = struct(col(series.time).alias("source_time"), *fields)
    grouped = series.matchable(df).groupBy(first_point.alias("_first"), *series.keys)
    sources = grouped.agg(latest(source, series.time, *series.ties).alias("_source"))

    # Replicate each source record to the slices it covers, so no task sorts an entire series.
    start = col("_first")
    source_time = unix_micros("_source.source_time")
    expiry = source_time + micros(series.window)
    slice_micros = step_micros * (slice_length(series.window) // step_micros + 1)
    sliced = sources.where(start <= expiry).withColumn(
        SLICE, slices_between(start, expiry, slice_micros)
    )
    next_start = lead(start).over(
        Window.partitionBy(SLICE, *series.keys).orderBy(start)
    )
    intervals = sliced.withColumns(
        {
            "_from": greatest(start, SLICE),
            "_to": least(expiry, next_start - 1, col(SLICE) + (slice_micros - 1)),
        }
    )
    grid_point = explode(sequence("_from", "_to", lit(step_micros)))
    resampled = intervals.where("_from <= _to").withColumn("_point", grid_point)
    return resampled.select(
        *series.keys,
        timestamp_micros("_point").alias("grid_time"),
        "_source.*",
        (col("_point") - source_time >= step_micros).alias("is_filled"),
    )
