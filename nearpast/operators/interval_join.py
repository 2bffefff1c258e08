"""Interval join: return all pairs of records within a time window of each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, when, xxhash64

from nearpast.functions.fields import quoted, refuse_repeats
from nearpast.functions.times import (
    SECOND,
    Duration,
    epoch_micros,
    floor_to,
    interval_text,
    micros,
)
from nearpast.operators.latest_join import RIGHT
from nearpast.operators.match import Match, check_join_type
from nearpast.operators.timeline import SLICE, TIME, slices_between
from nearpast.plans.skew import SALTS, find_skewed_groups, assign_salts, with_salt_count

_CELL = "_cell_of_row"
_SALT = "_salt"


def interval_join(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    *,
    after: Duration = "PT0S",
    how: str = "inner",
    fields: Sequence[str] | None = None,
    alias: str = RIGHT,
) -> DataFrame:
    """Join each left record at time `t` to the right records in `[t - match.within, t + after]`.

    Each output row is a left record with its match in the struct `alias`. With how="left",
    an unmatched left record appears once, with a null struct. Both sides may be streams.

    The join key includes a time slice as long as the window. This spreads a hot key across
    many tasks and compares each record only with records close in time. In batch mode, a
    slice that is still skewed (e.g. due to a stuck clock) is salted, and the other side's
    records are replicated to every salt. A left join only handles skew on the left side.
    """
    check_join_type(how)
    refuse_repeats("column", [*left.columns, alias])
    fields = fields or right.columns
    lookback = micros(match.window)
    lookahead = micros(after)
    slice_micros = max(lookback + lookahead, micros(SECOND))
    left_time = epoch_micros(left, match.time)
    right_time = epoch_micros(right, match.time)

    required_cols = dict.fromkeys([*match.keys, match.time, *fields])
    right_aliases = {
        name: f"_right_{position}" for position, name in enumerate(required_cols)
    }
    right_df = match.matchable(right).select(
        right_time.alias(TIME),
        _salt(right, match).alias(_SALT),
        slices_between(
            right_time - lookahead, right_time + lookback, slice_micros
        ).alias(SLICE),
        *(col(quoted(name)).alias(renamed) for name, renamed in right_aliases.items()),
    )

    in_window = col(TIME).between(left_time - lookback, left_time + lookahead)
    condition = (floor_to(left_time, slice_micros) == col(SLICE)) & in_window
    for key in match.on:
        condition &= col(key) == col(right_aliases[key])
    for key in match.where:
        condition &= col(key).eqNullSafe(col(right_aliases[key]))
    if left.isStreaming:
        # Spark can only evict join state if the condition bounds the watermarked columns.
        lower_bound = col(match.time) - expr(f"INTERVAL {interval_text(match.window)}")
        upper_bound = col(match.time) + expr(f"INTERVAL {interval_text(after)}")
        condition &= col(right_aliases[match.time]).between(lower_bound, upper_bound)
        left_df = left
    else:
        right_keys = (
            col(right_aliases[key]).try_cast(left.schema[key].dataType)
            for key in match.keys
        )
        join_key_hash = xxhash64(floor_to(left_time, slice_micros), *match.keys)
        left_df = left.withColumns({_CELL: join_key_hash, _SALT: _salt(left, match)})
        right_df = right_df.withColumn(_CELL, xxhash64(SLICE, *right_keys))
        for side, df in enumerate(
            (left_df, right_df) if how == "inner" else (left_df,)
        ):
            if skewed_groups := find_skewed_groups([df], [_CELL])[0]:
                left_df = _salt_rows(
                    left_df, f"_left_lane_{side}", skewed_groups, is_dealt=side == 0
                )
                right_df = _salt_rows(
                    right_df, f"_right_lane_{side}", skewed_groups, is_dealt=side == 1
                )
                condition &= expr(f"_left_lane_{side} = _right_lane_{side}")

    right_struct = struct(*(col(right_aliases[name]).alias(name) for name in fields))
    if how == "left":
        right_struct = when(col(TIME).isNotNull(), right_struct)
    joined = left_df.join(right_df, condition, how)
    return joined.select(*map(quoted, left.columns), right_struct.alias(alias))


def _salt(df: DataFrame, match: Match) -> Column:
    return xxhash64(match.time, *(name for name in match.ties if name in df.columns))


def _salt_rows(
    df: DataFrame, salt_col: str, skewed_groups: Mapping[int, int], is_dealt: bool
) -> DataFrame:
    with_counts = with_salt_count(df, [_CELL], skewed_groups)
    with_salts = with_counts.withColumn(SALTS, assign_salts(lit(is_dealt), [_SALT]))
    return with_salts.withColumn(salt_col, explode(SALTS)).drop(SALTS)
