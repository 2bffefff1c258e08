"""Finding the rows of a stored result that new or corrected records change.

A stored join is the result of `join_to_latest` with how="left", whose struct `right`
includes the match's time and tie columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from nearpast.functions.times import epoch_micros, floor_to, micros
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.timeline import SLICE, slice_length, slices_between
from nearpast.plans.lookups import among

PREVIOUS = "previous"


def near(rows: DataFrame, changed: DataFrame, match: Match) -> DataFrame:
    """The rows that `changed` records may concern, at any size of either table.

    They have such a record's keys, and lie in a slice that its window reaches into, either way.
    """
    keys = [
        col(key).try_cast(rows.schema[key].dataType).alias(key) for key in match.keys
    ]
    if match.within is None:
        own_slice = slices = lit(0)
    else:
        window = micros(match.window)
        length = slice_length(match.window)
        time = epoch_micros(changed, match.time)
        own_slice = floor_to(epoch_micros(rows, match.time), length)
        slices = slices_between(time - window, time + window, length)
    cells = changed.select(*keys, slices.alias(SLICE))
    return among(rows.withColumn(SLICE, own_slice), cells).drop(SLICE)


def reach(match: Match) -> timedelta | None:
    """How far from a changed record the partners of the rows `near` it can lie."""
    if match.within is None:
        return None
    return 2 * match.window + timedelta(microseconds=slice_length(match.window))


def improved_matches(stored: DataFrame, added: DataFrame, match: Match) -> DataFrame:
    """The stored rows that `added` right records take over; the old match is `previous`.

    The right records that the stored join already knows aren't needed.
    """

    def rank(record: str) -> Column:
        return struct(*(f"{record}.{name}" for name in (match.time, *match.ties)))

    offers = _matched_again(near(stored, added, match), added, match, "inner")
    return offers.where(col(PREVIOUS).isNull() | (rank(RIGHT) > rank(PREVIOUS)))


def changed_matches(
    stored: DataFrame, right: DataFrame, changed: DataFrame, match: Match
) -> DataFrame:
    """The stored rows whose match in `right` now differs; the old match is `previous`.

    `changed` holds the keys and times at which right records were added or withdrawn.
    """
    candidates = near(right, changed, replace(match, within=reach(match)))
    current = _matched_again(near(stored, changed, match), candidates, match, "left")
    return current.where(~col(RIGHT).eqNullSafe(col(PREVIOUS)))


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys whose row differs between two tables that have one row per key.

    The structs `old` and `new` hold the other columns. `change` is `insert` without an
    old row, `delete` without a new one, and else `update`.
    """
    values = struct(*new.drop(*key).columns)
    before = old.select(struct(*key).alias("_key"), values.alias("old"))
    after = new.select(struct(*key).alias("_key"), values.alias("new"))
    # A number at the front of the join key makes the sort much cheaper than a struct alone.
    before, after = (
        side.withColumn("_hash", xxhash64("_key")) for side in (before, after)
    )
    change = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = before.join(after, ["_hash", "_key"], "full").where("NOT (old <=> new)")
    return changed.select("_key.*", change.alias("change"), "old", "new")


def _matched_again(
    stored: DataFrame, right: DataFrame, match: Match, how: str
) -> DataFrame:
    fields = stored.schema[RIGHT].dataType.names
    left = stored.withColumnRenamed(RIGHT, PREVIOUS)
    return join_to_latest(left, right, match, how=how, fields=fields)
