"""Streaming joins, which differ in when they emit a row and whether they update it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from nearpast.functions.arrival import EVENT_TIME
from nearpast.functions.latest import latest
from nearpast.functions.times import Duration, micros
from nearpast.operators.interval_join import interval_join
from nearpast.operators.keyed_join import OUT_KEY, RANK, WITHDRAWN, KeyedJoin
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.operators.repair import near
from nearpast.plans.lineage import persisted
from nearpast.plans.lookups import among, lookup_join
from nearpast.plans.skew import estimate_skew
from nearpast.sources.tables import COMMIT, DELETED, KeyedTable, Table
from nearpast.sources.topics import StreamSource
from nearpast.streaming.increments import (
    IS_NEW,
    JoinMicroBatch,
    JoinInputs,
    StreamingJoin,
)
from nearpast.streaming.recent import HourFilter, is_at_or_after
from nearpast.streaming.retention import Retention

# A batch operator that takes the left records, the right records and the match.
JoinFunction = Callable[[DataFrame, DataFrame, Match], DataFrame]


class StreamingIntervalJoin(StreamingJoin):
    """Appends each pair of an inner `interval_join` as soon as both its records have arrived."""

    def write(self, micro_batch: JoinMicroBatch) -> None:
        with self.affected(micro_batch) as (left, right):
            fields = right.drop(*self.match.keys).columns
            pairs_df = interval_join(
                left, right, self.match, after=self.after, fields=fields
            )
            pairs_df = _filter_new_pairs(pairs_df)
            if micro_batch.is_overdue:
                # A pair completed from the stored topics is produced again when its file is read.
                tie_cols = self.match.ties
                in_hours = micro_batch.hours.hold(col(EVENT_TIME))
                pair_id = struct(
                    *tie_cols, struct(*(f"{RIGHT}.{name}" for name in tie_cols))
                )
                pairs_df = _exclude_written_rows(
                    pairs_df, self.output, in_hours, pair_id
                )
            self.output.append(pairs_df, micro_batch.batch)


class UpsertJoin(StreamingJoin):
    """Upserts a left record once it has a match, and whenever a late record replaces that match.

    The output is a `KeyedTable` keyed by left record, with the match in the `right` column.
    """

    def write(self, micro_batch: JoinMicroBatch) -> None:
        with self.affected(micro_batch) as (left, right):
            fields = right.drop(*self.match.keys).columns
            joined_df = join_to_latest(left, right, self.match, fields=fields)
            self.output.append(_filter_new_pairs(joined_df), micro_batch.batch)


class FinalizedJoin(StreamingJoin):
    """Appends the rows that `join_fn` returns for a left record once they are final.

    Files may be read in any order. However, a file that *lands* more than the retention's
    `disorder` after its records' ingest times may arrive after their matches were written.
    The corrected rows are then written to the `overdue` table.
    """

    in_arrival_order = True

    def __init__(
        self,
        output: Table,
        match: Match,
        retention: Retention,
        join_fn: JoinFunction,
        after: Duration = "PT0S",
    ) -> None:
        super().__init__(output, match, retention, after=after)
        self.overdue = Table(output.spark, f"{output.path}.overdue")
        self._join = join_fn

    def write(self, micro_batch: JoinMicroBatch) -> None:
        metadata = self.output.notes
        batch_id = micro_batch.batch
        prev_watermark = self._horizon(metadata.get("clocks", {}))
        watermark = self._horizon(micro_batch.clocks)
        unpruned_batch = replace(
            micro_batch, held=self.recent.read(micro_batch.new.schema, HourFilter())
        )
        known_df = (
            self.once_each(self.known(unpruned_batch))
            if batch_id.number
            else micro_batch.new
        )
        left, right = JoinInputs.unpacked(
            known_df.where(~is_at_or_after(watermark, -micros(self.after)))
        )
        ready_df = self._unless_drained(
            left.where(is_at_or_after(prev_watermark) & ~is_at_or_after(watermark)),
            prev_watermark,
        )

        late_df = micro_batch.new.where(
            ~is_at_or_after(prev_watermark, -micros(self.after))
        )
        if not late_df.isEmpty():
            affected_df = near(
                left.where(~is_at_or_after(prev_watermark)), late_df, self._either_way
            )
            in_hours = micro_batch.hours.hold(col(EVENT_TIME))
            record_id = struct(*self.match.ties)
            missing_df = _exclude_written_rows(
                affected_df, self.output, in_hours, record_id
            )
            recomputed_df = self._join(
                affected_df.exceptAll(missing_df), right, self.match
            )
            self.overdue.append(
                recomputed_df.exceptAll(self.output.read().where(in_hours)), batch_id
            )
            ready_df = ready_df.unionByName(missing_df)
        self.output.append(
            self._join(ready_df, right, self.match),
            batch_id,
            {"clocks": micro_batch.clocks},
        )

    def drain(self, left: StreamSource, right: StreamSource) -> None:
        """Mark the input as complete and flush the pending left records.

        The job can continue afterwards, but later right records won't match the flushed ones.
        """
        watermark = self._horizon(self.output.notes.get("clocks", {}))
        recent_df = self.recent.read(
            self.admit(left.stream, right.stream).schema, HourFilter()
        )
        pending_df, right_df = JoinInputs.unpacked(
            self.once_each(recent_df.withColumn(IS_NEW, lit(False)))
        )
        pending_df = self._unless_drained(
            pending_df.where(is_at_or_after(watermark)), watermark
        )
        self.output.append(
            self._join(pending_df, right_df, self.match), notes={"drained": True}
        )

    def needed_from(self, clocks: Mapping[str, int]) -> int | None:
        """Return the earliest event time still needed, or None until both sides have data."""
        return None if self._horizon(clocks) is None else super().needed_from(clocks)

    def _horizon(self, clocks: Mapping[str, int]) -> int | None:
        """Return the watermark before which left records have all their matching right records."""
        if len(clocks) < len(JoinInputs._fields):
            return None
        return min(clocks.values()) - micros(self.retention.lag + self.after)

    def _unless_drained(self, left: DataFrame, watermark: int | None) -> DataFrame:
        if not self.output.notes.get("drained"):
            return left
        return _exclude_written_rows(
            left, self.output, is_at_or_after(watermark), struct(*self.match.ties)
        )


class GroupedJoin(StreamingJoin):
    """Maintains a table with the result of `join_fn`, which has one row per left time and series.

    Groups near new records on either side are recomputed and upserted.
    """

    def __init__(
        self,
        output: KeyedTable,
        match: Match,
        retention: Retention | None,
        join_fn: JoinFunction,
    ) -> None:
        super().__init__(output, match, retention)
        self._join = join_fn

    def write(self, micro_batch: JoinMicroBatch) -> None:
        with self.affected(micro_batch) as join_inputs:
            self.output.append(self._join(*join_inputs, self.match), micro_batch.batch)


class ChangelogJoin(StreamingJoin):
    """Maintains a table of groups like `GroupedJoin`, and appends each change to `changelog`.

    `changes_fn` takes both inputs, the match and the changes published so far, if any. It returns
    the new changes, numbered by `revision` within their group; see `greatest_value_changes`.
    """

    in_arrival_order = True

    def __init__(
        self,
        output: KeyedTable,
        changelog: Table,
        match: Match,
        changes_fn: Callable[..., DataFrame],
    ) -> None:
        super().__init__(output, match, None)
        self._changelog = changelog
        self._changes = changes_fn

    def write(self, micro_batch: JoinMicroBatch) -> None:
        changelog, published_df = self._changelog, None
        if changelog.exists:
            pruned_df = changelog.read().where(micro_batch.hours.hold(col(EVENT_TIME)))
            published_df = near(pruned_df, micro_batch.new, self.match)
        with self.affected(micro_batch) as join_inputs:
            changelog.append(
                self._changes(*join_inputs, self.match, published_df), micro_batch.batch
            )
        changes_df = changelog.last_written()
        key_cols = self.output.key
        skew = estimate_skew([changes_df], key_cols)
        # Unless there are hot keys, partial aggregation before the shuffle only causes spills.
        grouped = (
            changes_df if any(skew.crowded) else skew.deal(changes_df, *key_cols)
        ).groupBy(*key_cols)
        latest_df = grouped.agg(latest(struct("*"), "revision").alias("last")).select(
            "last.*"
        )
        self.output.append(latest_df, micro_batch.batch, {"clocks": micro_batch.clocks})


class KeyedOutputJoin(StreamingJoin):
    """Writes an output key of a `KeyedJoin` whenever a micro-batch yields a higher-ranked pair.

    The inputs must come from `KeyedJoin.prepare`.

    Args:
        postprocess: applied to the rows before they are written; it must preserve the key, the
            rank and the grouping time.
        rejected_table: if given, the output gets only the pairs that their group window accepts,
            and this table gets the key and rank of a best pair that arrived after its window closed.
    """

    def __init__(
        self,
        output: Table,
        join: KeyedJoin,
        retention: Retention,
        inputs: Sequence[str] = (),
        postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
        rejected_table: KeyedTable | None = None,
    ) -> None:
        super().__init__(output, join.match, retention, inputs=inputs)
        self._join = join
        self._finish = postprocess
        self._refused = rejected_table

    def write(self, micro_batch: JoinMicroBatch) -> None:
        with self.affected(micro_batch) as join_inputs:
            if self._refused is None:
                candidates_df = self._join.winners(*join_inputs)
            else:
                candidates_df = self._join.accepted_winners(*join_inputs)
                self._improve(
                    self._refused, self._join.refused_winners(*join_inputs), micro_batch
                )
            candidates_df = candidates_df.withColumnRenamed(WITHDRAWN, DELETED)
            self._improve(self.output, self._finish(candidates_df), micro_batch)

    def _improve(
        self, table: Table, candidates_df: DataFrame, micro_batch: JoinMicroBatch
    ) -> None:
        """Write the candidates whose key is new or that outrank the table's current row for it."""
        if not table.exists:
            table.append(candidates_df, micro_batch.batch)
            return
        with persisted(candidates_df):
            existing_df = among(
                self._published(table, micro_batch), candidates_df.select(OUT_KEY)
            )
            best_df = existing_df.groupBy(OUT_KEY).agg(
                max_by(RANK, COMMIT).alias("_best")
            )
            updates_df = lookup_join(
                candidates_df,
                best_df,
                [OUT_KEY],
                "left_anti",
                col(RANK) <= col("_best"),
            )
            table.append(updates_df, micro_batch.batch)

    def _published(self, table: Table, micro_batch: JoinMicroBatch) -> DataFrame:
        """Return the rows written so far, pruned to the micro-batch's hours where possible."""
        log_df = table.log()
        time_col = self._join.event_time_of(log_df)
        return (
            log_df
            if time_col is None
            else log_df.where(micro_batch.hours.hold(time_col))
        )


class LiveUpdatesJoin(KeyedOutputJoin):
    """Appends every update to an output key, including intermediate ones within a micro-batch.

    `revision` numbers a key's values from 1, so the highest revision is the current value.
    """

    in_arrival_order = True

    def write(self, micro_batch: JoinMicroBatch) -> None:
        published_df = (
            self._published(self.output, micro_batch) if self.output.exists else None
        )
        with self.affected(micro_batch) as join_inputs:
            updates_df = self._join.updates(*join_inputs, published_df)
            self.output.append(
                updates_df, micro_batch.batch, {"clocks": micro_batch.clocks}
            )


def _filter_new_pairs(pairs_df: DataFrame) -> DataFrame:
    new_df = pairs_df.where(col(IS_NEW) | col(RIGHT)[IS_NEW]).drop(IS_NEW)
    return new_df.withColumn(RIGHT, col(RIGHT).dropFields(IS_NEW))


def _exclude_written_rows(
    df: DataFrame, output: Table, output_filter: Column, row_id: Column
) -> DataFrame:
    """Drop rows whose `row_id` already appears in the output rows matching `output_filter`."""
    written_df = output.read().where(output_filter).select(row_id.alias("_identity"))
    return df.join(written_df, row_id == col("_identity"), "left_anti")
