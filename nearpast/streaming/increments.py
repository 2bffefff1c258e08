"""Base class for streaming joins that recompute the time ranges affected by each micro-batch.

Spark's built-in stream-stream join enumerates every pair, which is quadratic in the rows per key.
It also cannot update an emitted row, and drops records behind its watermark. These joins instead
apply the batch operators to the records near the new ones. Those are read from `RecentRecords`
or, if a file is read far out of order, from the stored topics, so no read order loses a record.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
)

from nearpast.functions.arrival import EVENT_TIME, INGEST_TIME
from nearpast.functions.latest import latest
from nearpast.functions.times import Duration, instant, micros, parse_duration
from nearpast.operators.match import Match
from nearpast.operators.repair import near, max_match_distance
from nearpast.plans.lineage import persisted
from nearpast.sources.tables import KeyedTable, MicroBatchId, Table
from nearpast.sources.topics import StreamSource
from nearpast.streaming.recent import HourFilter, RecentRecords, is_at_or_after
from nearpast.streaming.retention import Retention
from nearpast.streaming.runner import get_checkpoint_dir, run_stream

IS_NEW = "_is_new"


class JoinInputs(NamedTuple):
    """The left and right inputs of a join."""

    left: DataFrame
    right: DataFrame

    def packed(self, *common_cols: str) -> DataFrame:
        """Union both sides, keeping `common_cols` and nesting each row in a struct for its side."""
        left, right = (
            df.select(*common_cols, struct("*").alias(side))
            for side, df in self._asdict().items()
        )
        return left.unionByName(right, allowMissingColumns=True)

    @classmethod
    def unpacked(cls, df: DataFrame, *extra_cols: str) -> JoinInputs:
        """Split the result of `packed` back into its sides, keeping `extra_cols` on both."""
        return cls(
            *(
                df.where(isnotnull(side)).select(f"{side}.*", *extra_cols)
                for side in cls._fields
            )
        )


@dataclass(frozen=True)
class JoinMicroBatch:
    """One micro-batch of a join. Times are in microseconds since the epoch.

    Attributes:
        new: the records of this micro-batch, packed.
        held: the buffered recent records within `hours`, packed.
        stored: returns all records stored in the topics, packed, including unread ones.
        clocks: the latest known ingest time of each side.
        hours: the hours that the new records can affect.
        is_overdue: whether the new records need records already evicted from the buffer.
    """

    batch: MicroBatchId
    new: DataFrame
    held: DataFrame
    stored: Callable[[], DataFrame]
    clocks: Mapping[str, int]
    hours: HourFilter
    is_overdue: bool


class StreamingJoin(ABC):
    """Joins two streams by event time into a table, resuming from its checkpoint on restart.

    Records need an `ingest_time`, and the match's tie-breaker columns must uniquely identify
    them within their side.

    Args:
        retention: if None, every record with an event time is accepted and none is evicted.
        inputs: input names; jobs with different names use separate checkpoints.
        after: how much later than a left record its matching right records may be.
    """

    # Whether a micro-batch must also include all unread records that were ingested earlier.
    in_arrival_order = False

    def __init__(
        self,
        output: Table,
        match: Match,
        retention: Retention | None,
        *,
        inputs: Sequence[str] = (),
        after: Duration = "PT0S",
    ) -> None:
        if match.time != EVENT_TIME:
            raise ValueError(
                f"streams are joined by {EVENT_TIME}; rename {match.time} to that"
            )
        if not match.ties:
            raise ValueError(
                "streams need ties that identify a record, such as its arrival"
            )
        self.output = output
        self.match = match
        self.retention = retention
        self.after = parse_duration(after)
        self.checkpoint = get_checkpoint_dir(output, *inputs)
        self.recent = RecentRecords(output.spark, f"{self.checkpoint}/recent")
        max_window = max(match.window, self.after) if self.after else match.within
        self._either_way = replace(match, within=max_window)
        self._reach = micros(max_match_distance(self._either_way) or "PT0S")
        # Without a window, each series also needs its latest evicted right record.
        self._last_released = KeyedTable(
            output.spark, f"{self.checkpoint}/released", ["series"]
        )

    @abstractmethod
    def write(self, micro_batch: JoinMicroBatch) -> None:
        """Write the changes from a micro-batch. The output table must be written last."""

    def follow(
        self,
        left: StreamSource,
        right: StreamSource,
        trigger_interval: Duration | None = None,
    ) -> None:
        """Run the join on two topics."""

        def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
            self.process(
                batch_df, batch_id, lambda: self.admit(left.stored(), right.stored())
            )

        run_stream(
            self.admit(left.stream, right.stream),
            self.checkpoint,
            process_batch,
            trigger_interval,
        )

    def admit(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pack both sides for `process`, dropping records that are too late or lack an event time."""
        common_cols = dict.fromkeys([EVENT_TIME, INGEST_TIME, *self.match.keys])
        packed_df = (
            JoinInputs(left, right).packed(*common_cols).where(isnotnull(EVENT_TIME))
        )
        return self.retention.admit(packed_df) if self.retention else packed_df

    def process(
        self,
        new_df: DataFrame,
        batch_id: MicroBatchId,
        read_stored: Callable[[], DataFrame],
    ) -> None:
        """Process one micro-batch. This is idempotent, even after a partial run."""
        if self.in_arrival_order:
            new_df = self._with_overtaken(new_df, read_stored())
        max_ingest_exprs = (
            F.max(f"{side}.{INGEST_TIME}") for side in JoinInputs._fields
        )
        min_event_time, *ingest_times = new_df.agg(
            *map(unix_micros, (F.min(EVENT_TIME), *max_ingest_exprs))
        ).first()
        clocks = dict(self.output.notes.get("clocks", {}))
        for side, ingest_time in zip(JoinInputs._fields, ingest_times):
            if ingest_time is not None:
                clocks[side] = max(ingest_time, clocks.get(side, ingest_time))

        buffer_start = self.recent.start
        retain_from = self.needed_from(clocks)
        is_overdue = (
            None not in (min_event_time, buffer_start)
            and min_event_time - self._reach < buffer_start
        )
        can_prune = batch_id.number > 0 and self.match.within is not None
        hours = (
            HourFilter.around(new_df, EVENT_TIME, self._reach)
            if can_prune
            else HourFilter()
        )
        buffered_df = self.recent.read(new_df.schema, hours)
        if min_event_time is not None:
            self.recent.add(new_df, max(clocks.values()), retain_from)
        if not self.output.has(batch_id):
            self.write(
                JoinMicroBatch(
                    batch_id,
                    new_df,
                    buffered_df,
                    read_stored,
                    clocks,
                    hours,
                    is_overdue,
                )
            )
        if self.match.within is None and retain_from is not None:
            self._remember_last(new_df, batch_id, self.recent.start_after(retain_from))
        self.recent.release(retain_from)

    def needed_from(self, clocks: Mapping[str, int]) -> int | None:
        """Return the earliest event time that records read in order can still need."""
        if self.retention is None or not clocks:
            return None
        return min(clocks.values()) - micros(self.retention.lag) - self._reach

    def known(self, micro_batch: JoinMicroBatch) -> DataFrame:
        """Return the new records and all others relevant to them, packed with an `IS_NEW` flag.

        The result may contain duplicates; see `once_each`.
        """
        df = micro_batch.new.withColumn(IS_NEW, lit(True))
        history_dfs = [micro_batch.held]
        if micro_batch.is_overdue:
            needs_reload = ~is_at_or_after(self.recent.start) & micro_batch.hours.hold(
                col(EVENT_TIME)
            )
            history_dfs.append(micro_batch.stored().where(needs_reload))
        elif self._last_released.exists:
            history_dfs.append(self._last_released.read().select("record.*"))
        for history_df in history_dfs:
            df = df.unionByName(history_df.withColumn(IS_NEW, lit(False)))
        return df

    def once_each(self, packed_df: DataFrame) -> DataFrame:
        """Deduplicate packed records, preferring the copy flagged as new."""
        id_cols = [
            f"{side}.{name}" for side in JoinInputs._fields for name in self.match.ties
        ]
        record = max_by(struct("*"), IS_NEW).alias("record")
        return packed_df.groupBy(*id_cols).agg(record).select("record.*")

    @contextmanager
    def affected(self, micro_batch: JoinMicroBatch) -> Iterator[JoinInputs]:
        """Yield the left records near any new record, and the right records they may match.

        Adds the `IS_NEW` column to both sides.
        """
        if micro_batch.batch.number == 0:
            yield JoinInputs.unpacked(
                micro_batch.new.withColumn(IS_NEW, lit(True)), IS_NEW
            )
            return
        known_df = self.known(micro_batch)
        wider_match = replace(self.match, within=max_match_distance(self._either_way))
        left = near(
            known_df.where(isnotnull("left")), micro_batch.new, self._either_way
        )
        right = near(known_df.where(isnull("left")), micro_batch.new, wider_match)
        with persisted(self.once_each(left.union(right))) as affected_df:
            yield JoinInputs.unpacked(affected_df, IS_NEW)

    def _with_overtaken(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Add records from unread files that were ingested no later than the latest new record."""
        processed_until = max(
            self.output.notes.get("clocks", {}).values(), default=None
        )
        is_unprocessed = is_at_or_after(processed_until, -1, col(INGEST_TIME))
        max_ingest_expr = unix_micros(F.max(INGEST_TIME))
        new_count, max_ingest_time = (
            new_df.where(is_unprocessed).agg(count("*"), max_ingest_expr).first()
        )
        pending_df = stored_df.where(
            is_unprocessed & (col(INGEST_TIME) <= instant(max_ingest_time))
        )
        return (
            pending_df.unionByName(new_df.where(~is_unprocessed))
            if pending_df.count() > new_count
            else new_df
        )

    def _remember_last(
        self, new_df: DataFrame, batch_id: MicroBatchId, cutoff: int
    ) -> None:
        df = new_df.unionByName(self.recent.read(new_df.schema, HourFilter()))
        df = self.match.matchable(
            df.where(isnotnull("right") & ~is_at_or_after(cutoff))
        )
        if self._last_released.exists:
            evicted_df = self._last_released.read().select("record.*")
            df = df.unionByName(near(evicted_df, df, self.match))
        latest_record = latest(
            struct("*"), EVENT_TIME, *(f"right.{name}" for name in self.match.ties)
        )
        series_key = struct(lit(0), *self.match.keys).alias("series")
        self._last_released.upsert(
            df.groupBy(series_key).agg(latest_record.alias("record")), batch_id
        )
