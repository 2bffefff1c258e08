"""Pack document pieces into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from nearpast.llm.packing_plan import Pattern, plan_sequences
from nearpast.llm.tokens import tokenize_and_split
from nearpast.plans.lineage import materialize

_MIN_SALT_BUCKETS = 32
_PIECES_PER_LANE = 1 << 20
_SLOT_COLUMNS = ("length", "first", "end", "each", "first_sequence", "first_offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and an `offset` in that sequence.

    Only documents longer than `capacity` are split. The pieces of a sequence are contiguous from
    offset 0. See `plan_sequences` for the packing algorithm, and `tokenize_and_split` for null
    texts, duplicate IDs and empty input. Pieces of equal length are assigned in deterministic order.
    """
    pieces = materialize(
        tokenize_and_split(docs, tokenizer_file, capacity, eos_token_id, with_ids),
        "pieces",
    )
    counts = dict(pieces.groupBy("length").count().take(capacity))
    slots = _build_slots(docs.sparkSession, plan_sequences(counts, capacity))
    salt_buckets = (
        _MIN_SALT_BUCKETS + max(counts.values(), default=0) // _PIECES_PER_LANE
    )
    # Safe to broadcast: both tables have a few rows per length up to `capacity`, at any data volume.
    return (
        _number_pieces_by_length(pieces, salt_buckets)
        .join(broadcast(slots.select("length", "step").distinct()), "length")
        .withColumn("block", expr("number DIV step"))
        .join(broadcast(slots), ["length", "block"])
        .where("number >= first AND number < end")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (number - first) DIV each AS sequence_id",
            "first_offset + (number - first) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with token IDs into `ids`, `doc_ids` and `lengths` per `sequence_id`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _number_pieces_by_length(pieces: DataFrame, salt_buckets: int) -> DataFrame:
    """Assign a 0-based `number` within each length, salting the window as lengths may be skewed."""
    pieces = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "piece"), lit(salt_buckets))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offset = (running_count - col("count")).alias("before")
    bucket_offsets = (
        pieces.groupBy("length", "lane").count().select("length", "lane", offset)
    )
    row_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    number = col("before") + row_in_bucket - 1
    return pieces.join(bucket_offsets, ["length", "lane"]).withColumn("number", number)


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Map the pieces of a `length` numbered [`first`, `end`) to sequences, `each` per sequence.

    Each slot is repeated for every `block` of `step` numbers that it overlaps, so the range join
    compares a piece with only a few slots.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            start = assigned_counts[length]
            assigned_counts[length] += per_sequence * repeats
            rows.append(
                (
                    length,
                    start,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    table = pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema
    )
    block_size = ceil(avg(expr("end - first")).over(Window.partitionBy("length")))
    blocks = explode(expr("sequence(first DIV step, (end - 1) DIV step)"))
    return (
        spark.createDataFrame(table)
        .withColumn("step", block_size)
        .withColumn("block", blocks)
    )
