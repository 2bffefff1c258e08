"""Topic maintenance jobs: retention, key expiry and repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, unix_micros, when

from nearpast.functions.arrival import INGEST_TIME
from nearpast.functions.times import Duration, instant, micros, parse_duration, shifted
from nearpast.operators.changelog import build_expiry_tombstones
from nearpast.operators.ordering import rekey
from nearpast.plans.lineage import materialize
from nearpast.sources.tables import Table
from nearpast.sources.topics import Topics


def purge_topic(topic: Table, retention: Duration) -> DataFrame:
    """Delete records ingested more than `retention` before the topic's latest ingestion time.

    Returns the deleted and retained counts, start offset and cutoff for each partition.
    Streams reading the topic are unaffected. `Table.leftovers` lists the files that are now
    safe to delete.
    """
    max_ingest_us = topic.read().agg(unix_micros(F.max(INGEST_TIME))).first()[0]
    cutoff = shifted(instant(max_ingest_us), -parse_duration(retention))
    is_expired = col(INGEST_TIME) < cutoff
    partition_stats = (
        topic.read()
        .groupBy("partition_id")
        .agg(
            count_if(is_expired).alias("n_deleted"),
            count_if(~is_expired).alias("n_kept"),
            F.min(when(~is_expired, col("log_offset"))).alias("start_offset"),
        )
    )
    report = materialize(partition_stats.withColumn("cutoff", cutoff), "purge")
    if max_ingest_us is not None:
        topic.expire(max_ingest_us - micros(retention))
    return report


def expire_keys(changelog: Table, max_age: Duration) -> DataFrame:
    """Append and return a tombstone for each changelog key older than `max_age`."""
    tombstones = materialize(
        build_expiry_tombstones(changelog.read(), max_age), "tombstones"
    )
    changelog.append(tombstones.drop("last_time"))
    return tombstones


def write_rekeyed_topic(
    records: DataFrame, key_field: str, num_partitions: int, topics: Topics, name: str
) -> DataFrame:
    """Write and return a topic re-keyed by `key_field`, with one directory per new partition.

    Records with a null `key_field` are quarantined in `<name>.unkeyed`.
    """
    topics.table(f"{name}.unkeyed").replace(records.where(isnull(key_field)))
    output = topics.table(name, partition_by=["new_partition"])
    output.replace(rekey(records, key_field, num_partitions))
    return output.read()
