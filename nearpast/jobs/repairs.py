"""Jobs that bring stored tables up to date by writing only the rows that change.

Each compares with what is stored, so running it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from nearpast.functions.arrival import EVENT_TIME, RECORD_KEY
from nearpast.operators.entries import all_readings, feed_readings, readings_in_force
from nearpast.operators.latest_join import join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.patches import pending_sections
from nearpast.operators.repair import (
    PREVIOUS,
    changed_matches,
    differences,
    improved_matches,
)
from nearpast.plans.lineage import materialize
from nearpast.plans.lookups import lookup
from nearpast.sources.tables import DELETED, KeyedTable, Table


@dataclass(frozen=True)
class StoredJoin:
    """A left join to latest, kept in a table whose key identifies a left record."""

    table: KeyedTable
    match: Match

    def build(self, left: DataFrame, right: DataFrame, fields: Sequence[str]) -> None:
        """Store the join afresh, with `fields` of each match in the struct `right`."""
        kept = list(dict.fromkeys([self.match.time, *self.match.ties, *fields]))
        self.table.replace(
            join_to_latest(left, right, self.match, how="left", fields=kept)
        )

    def add_right(self, added: DataFrame) -> DataFrame:
        """Take in further right records; returns the changed rows with their `previous` match."""
        return self._apply(improved_matches(self.table.read(), added, self.match))

    def correct_right(self, right: DataFrame, changed: DataFrame) -> DataFrame:
        """Like `add_right`, where records may also have been withdrawn.

        `right` is the whole right side as it is now, and `changed` holds the keys and times
        at which it may differ from before.
        """
        return self._apply(
            changed_matches(self.table.read(), right, changed, self.match)
        )

    def _apply(self, changes: DataFrame) -> DataFrame:
        changes = materialize(changes, "changes")
        self.table.upsert(changes.drop(PREVIOUS))
        return changes


@dataclass(frozen=True)
class StoredReadings:
    """The reading in force for each series and time, kept in a table with that key."""

    table: KeyedTable
    series: Match
    values: Sequence[str]

    def build(self, feed: DataFrame) -> None:
        """Store the readings of a topic afresh."""
        readings = feed_readings(feed, [*self.table.key, *self.values])
        self.table.replace(readings_in_force(readings, self.series, self.values))

    def apply_entries(
        self, feed: DataFrame, entries: DataFrame, quarantine: Table
    ) -> None:
        """Upsert the live hand-typed entries, and undo those that have been replaced since."""
        quarantine.replace(_unplaced(entries))
        key = self.table.key
        touched = entries.select(*key).distinct()
        fed = lookup(feed, touched, key, "left_semi")
        readings = all_readings(fed, entries, [*key, *self.values])
        due = readings_in_force(readings, self.series, self.values)
        stored = lookup(self.table.read(), touched, key, "left_semi")
        _merge(self.table, differences(stored, due, key))


def reprocess(table: KeyedTable, recalculated: DataFrame) -> DataFrame:
    """Make a table equal to a recalculated result; returns the `differences` that it merged."""
    changes = materialize(differences(table.read(), recalculated, table.key), "changes")
    _merge(table, changes)
    return changes


def apply_archive(
    table: KeyedTable,
    archive: DataFrame,
    quarantine: Table,
    derive: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> None:
    """Rewrite those sections of a table, keyed by section, for which there is a newer patch.

    `derive` turns a section's records into the table's rows, for instance by joining them.
    """
    quarantine.replace(_unplaced(archive))
    table.upsert(derive(pending_sections(archive, table.read())))


def _unplaced(records: DataFrame) -> DataFrame:
    return records.where(isnull(RECORD_KEY) | isnull(EVENT_TIME))


def _merge(table: KeyedTable, changes: DataFrame) -> None:
    table.upsert(changes.select(*table.key, "new.*", isnull("new").alias(DELETED)))
