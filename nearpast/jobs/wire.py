"""Jobs that decode, encode and join Avro-encoded binary topics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.types import StructType

from nearpast.functions.arrival import RECORD_KEY
from nearpast.functions.times import Duration
from nearpast.jobs.join import JoinJob
from nearpast.operators.keyed_join import OUT_KEY, RANK
from nearpast.plans.lineage import persisted, scratch
from nearpast.sources.avro_schemas import spark_type
from nearpast.sources.registry import Registry, select_and_rename_fields
from nearpast.sources.tables import MicroBatchId, Table
from nearpast.sources.topics import StreamSource, Topics
from nearpast.sources.wire import (
    BINARY_COLUMNS,
    decode_records,
    encode_records,
    is_undecodable,
    schema_id,
)
from nearpast.streaming.increments import JoinInputs
from nearpast.streaming.joins import KeyedOutputJoin
from nearpast.streaming.runner import run_stream

QUARANTINED = "quarantined"


def get_schemas_in_use(
    records: DataFrame, registry: Registry, time_fields: Mapping[str, str]
) -> dict[str, Registry]:
    """Map each topic in `time_fields` to a registry limited to the record schemas it references.

    A topic that references none falls back to the oldest schema containing its time field.
    """
    ids_df = records.select("topic", schema_id("value_bytes").alias("number"))
    ids_df = ids_df.where(
        col("topic").isin(*time_fields) & ids_df.number.isin(registry.record_ids)
    )
    ids_by_topic = dict(
        ids_df.groupBy("topic").agg(collect_set("number")).take(len(time_fields))
    )
    return {
        topic: registry.with_records(
            ids_by_topic.get(topic) or registry.ids_with_field(time_field)[:1]
        )
        for topic, time_field in time_fields.items()
    }


def decode_topics(
    records: DataFrame,
    registry: Registry,
    fields: StructType,
    topics: Topics,
    name: str,
) -> Table:
    """Decode records and write them in a single pass to a table partitioned by `topic`.

    Records with an undecodable key or value keep their raw bytes in the `quarantined` partition.
    """
    decoded = decode_records(records, registry, fields).withColumn(
        QUARANTINED, is_undecodable()
    )
    output = topics.table(name, partition_by=[QUARANTINED, "topic"])
    output.replace(
        decoded.withColumns({c: when(col(QUARANTINED), col(c)) for c in BINARY_COLUMNS})
    )
    return output


def encode_topic(
    records: DataFrame,
    registry: Registry,
    schema_ids: tuple[int, int],
    topics: Topics,
    name: str,
) -> DataFrame:
    """Write and return a topic serialized with the given key and value schemas.

    Records that do not conform to the value schema are quarantined in `<name>.rejected`.
    """
    fields = spark_type(registry.schemas[schema_ids[1]]).names
    output = topics.table(name)
    with scratch(records.sparkSession, "encoding") as store:
        # Stage to files: unlike cached partitions, they are splittable and allow column pruning.
        encoded = store(encode_records(records, registry, *schema_ids))
        topics.table(f"{name}.rejected").replace(
            encoded.where("value_bytes IS NULL").drop(*BINARY_COLUMNS)
        )
        output.replace(
            encoded.where("value_bytes IS NOT NULL").drop(RECORD_KEY, *fields)
        )
    return output.read()


class WireJoin:
    """A `JoinJob` whose inputs and output are binary records.

    Both inputs come from a single table or stream, filtered by the job's left and right `topic`.
    The output schema inherits each field's type, doc and default from its source and is
    stored in `<output>.schemas`. Undecodable records are quarantined in `<output>.rejected`.

    Args:
        topic_registries: per-topic schemas, needed if they aren't all versions of one record type.
    """

    def __init__(
        self,
        job: JoinJob,
        registry: Registry,
        topics: Topics,
        topic_registries: Mapping[str, Registry] | None = None,
    ) -> None:
        self._job = job
        self._output = job.output_table(topics)
        self._refused = job.refused_table(topics)
        self._rejected = topics.table(f"{job.output}.rejected")
        self._schemas = topics.table(f"{job.output}.schemas")
        self._registry = registry
        self._names = [job.left_topic, job.right_topic]
        left, right = (
            (topic_registries or {}).get(topic, registry).record_schema()
            for topic in self._names
        )
        self._fields = [spark_type(left), spark_type(right)]
        fields = select_and_rename_fields(
            left, job.left_names
        ) + select_and_rename_fields(right, job.right_names)
        self.output_schema = {"type": "record", "name": "joined", "fields": fields}

    def backfill(self, records: DataFrame) -> None:
        """Recompute the output from all stored records, including late arrivals."""
        encode = self._encoder()
        left, right = self._decoded(records)
        with persisted(left), persisted(right):
            self._rejected.replace(
                _get_undecodable_records(left, right, records.columns)
            )
            self._output.replace(encode(self._job.recalculate(left, right)))

    def follow(self, source: StreamSource, every: Duration | None = None) -> None:
        """Process records added since the last run and upsert the changes into the output."""
        job, encode = self._job, self._encoder()
        join = KeyedOutputJoin(
            self._output, job, job.limits, self._names, encode, self._refused
        )

        def read_stored_inputs() -> DataFrame:
            return join.admit(*job.prepare(*self._decoded(source.stored())))

        def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
            left, right = self._decoded(batch_df)
            with persisted(left), persisted(right):
                self._rejected.append(
                    _get_undecodable_records(left, right, batch_df.columns), batch_id
                )
                join.process(
                    join.admit(*job.prepare(left, right)), batch_id, read_stored_inputs
                )

        run_stream(source.stream, join.checkpoint, process_batch, every)

    def read(self) -> DataFrame:
        """Read the output and decode it with its stored schemas, as a consumer would."""
        registry = Registry.read(self._schemas.read())
        fields = spark_type(self.output_schema)
        decoded = decode_records(
            self._output.read().select(*BINARY_COLUMNS), registry, fields
        )
        return decoded.select(col(RECORD_KEY).alias(OUT_KEY), *fields.names)

    def _decoded(self, records: DataFrame) -> JoinInputs:
        def decode_side(topic: str, fields: StructType) -> DataFrame:
            return decode_records(
                records.where(col("topic") == topic), self._registry, fields
            )

        return JoinInputs(*map(decode_side, self._names, self._fields))

    def _encoder(self) -> Callable[[DataFrame], DataFrame]:
        """Register the output schemas and return a function that encodes rows with them."""
        stored_registry = (
            Registry.read(self._schemas.read())
            if self._schemas.exists
            else Registry({})
        )
        input_schemas = self._registry.schemas
        registry, key_id = stored_registry.register({"type": "string"}, input_schemas)
        registry, value_id = registry.register(self.output_schema, input_schemas)
        if registry != stored_registry:
            self._schemas.replace(registry.as_table(self._output.spark))
        output_cols = [OUT_KEY, self._job.group_time, RANK, *BINARY_COLUMNS]
        return lambda df: encode_records(
            df, registry, key_id, value_id, OUT_KEY
        ).select(*output_cols)


def _get_undecodable_records(
    left: DataFrame, right: DataFrame, columns: Collection[str]
) -> DataFrame:
    invalid_dfs = [
        df.where(is_undecodable()).select(*columns, "status") for df in (left, right)
    ]
    return invalid_dfs[0].unionByName(invalid_dfs[1])
