"""Exact Jaccard similarity join on word shingles, returning near-duplicate groups or pairs.

Identical shingle sets are deduplicated first. Sets that share a signature (see `prefixes`) are
grouped under a *pivot*, the set with the lowest token rarity among those that index the signature.
Each set is first verified against two candidates, which resolves most near-duplicate groups in
linear time. Only sets still outside their group's main component (*unresolved* sets) are verified
against the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from nearpast.llm.prefixes import compute_signatures
from nearpast.llm.shingles import FIRST_COARSE_LEVEL, TOKEN_BITS, build_shingle_sets
from nearpast.llm.support import arrays
from nearpast.llm.support.components import connected_components, find_spanning_links
from nearpast.llm.support.frames import get_document_texts
from nearpast.plans.lineage import Store, materialize, scratch
from nearpast.plans.lookups import lookup_join

_SIGNATURES_SCHEMA = "doc_id long, rarity double, signature long, indexed boolean"
_SETS_PER_BATCH = 256
_TOKENS_PER_BATCH = 2048
# Fixed overhead per set, in tokens, to limit how many short sets land in one bucket.
_TOKENS_PER_SET = 256


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, lane_tokens: int = 1 << 18
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of `width` words; a shorter document forms a single shingle. Two documents are
    connected if their Jaccard similarity is at least `percent` percent. Shingles are compared by
    56-bit hashes. Candidates are not capped, so no edge is missed; each task verifies two hash
    buckets (lanes) of about `lane_tokens` tokens at a time.

    Null, empty or blank texts have no shingles and never match. Rows with a null id are dropped,
    and the rest are deduplicated by id. Other columns are ignored. Empty input gives empty output.
    """
    with scratch(docs.sparkSession, "jaccard") as store:
        doc_sets, sets = _build_distinct_sets(docs, width, percent, store)
        members = store(_group_by_pivot(sets, percent, store))
        roots = connected_components(
            _verify_top_candidates(members, sets, percent, lane_tokens), store
        )
        blocks = _group_unresolved_candidates(
            store(_with_component(members, roots)), sets, lane_tokens
        )
        extra_edges = blocks.applyInArrow(
            lambda block: _connect_components(block, percent), "a long, b long"
        )
        roots = connected_components(roots.toDF("a", "b").union(extra_edges), store)

        by_digest = _with_component(sets, roots).select("digest", "component")
        component = coalesce("component", "doc_id").alias("component_id")
        groups = doc_sets.join(by_digest, "digest", "left")
        return materialize(
            groups.select("doc_id", "n_shingles", component), "near-duplicates"
        )


def similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75, lane_tokens: int = 1 << 18
) -> DataFrame:
    """Return the edges behind `find_near_duplicate_groups`: ids `a` < `b` and their `jaccard`.

    Documents with identical sets are represented by their minimum id, which is paired with each of
    its duplicates and with every similar set. Unlike the groups, the number of pairs can grow
    quadratically with the input.
    """
    with scratch(docs.sparkSession, "jaccard") as store:
        doc_sets, sets = _build_distinct_sets(docs, width, percent, store)
        singletons = store(
            _group_by_pivot(sets, percent, store).withColumn("component", col("doc_id"))
        )
        edges = _group_unresolved_candidates(
            singletons, sets, lane_tokens
        ).applyInArrow(
            lambda block: _verify_pairs(block, percent),
            "a long, b long, jaccard double",
        )
        duplicates = doc_sets.join(sets.selectExpr("digest", "doc_id AS a"), "digest")
        duplicates = duplicates.where("a < doc_id").select("a", "doc_id", lit(1.0))
        return materialize(edges.distinct().union(duplicates), "similar-pairs")


def _build_distinct_sets(
    docs: DataFrame, width: int, percent: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return per-document shingle sets, and distinct candidate sets with their `copies` count."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    doc_sets = store(build_shingle_sets(get_document_texts(docs), width, percent))
    by_digest = doc_sets.where(F.size("shared") > 0).groupBy("digest", "n_shingles")
    min_id = F.min("doc_id").alias("doc_id")
    copies = count("*").alias("copies")
    return doc_sets, store(
        by_digest.agg(min_id, copies, first("shared").alias("shared"))
    )


def _group_by_pivot(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return each pivot's members, with the `count` of signatures mapping them to that pivot."""
    signatures = store(
        sets.drop("digest").mapInArrow(
            partial(_generate_signatures, percent=percent), _SIGNATURES_SCHEMA
        )
    )
    pivot_order = when(col("indexed"), struct("rarity", "doc_id"))
    pivots = (
        signatures.groupBy("signature")
        .agg(F.min(pivot_order)["doc_id"].alias("pivot"), count("*").alias("holders"))
        .where("holders > 1 AND pivot IS NOT NULL")
    )
    return (
        lookup_join(signatures, pivots, ["signature"], "inner")
        .groupBy("pivot", "doc_id")
        .count()
    )


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def build_signature_columns(
        doc_id: int, size: int, copies: int, shared: np.ndarray
    ) -> tuple:
        # Tokens that occur only in this set's exact duplicates cannot match another set.
        shared = shared[shared >> TOKEN_BITS > min(copies, FIRST_COARSE_LEVEL - 1)]
        hashes, indexed = compute_signatures(shared, size, percent)
        rarity = -float((shared >> TOKEN_BITS).sum()) / size
        return (
            np.full(len(hashes), doc_id),
            np.full(len(hashes), rarity),
            hashes,
            indexed,
        )

    for batch in batches:
        for offset in range(0, len(batch), _SETS_PER_BATCH):
            sets = batch.slice(offset, _SETS_PER_BATCH)
            tokens, bounds = arrays.from_lists(sets["shared"])
            columns = (
                sets[name].to_pylist() for name in ("doc_id", "n_shingles", "copies")
            )
            signatures = zip(
                *map(build_signature_columns, *columns, np.split(tokens, bounds[1:-1]))
            )
            names = ["doc_id", "rarity", "signature", "indexed"]
            yield pa.record_batch(list(map(np.concatenate, signatures)), names)


def _verify_top_candidates(
    members: DataFrame, sets: DataFrame, percent: int, lane: int
) -> DataFrame:
    """Verify each set against its top pivot by signature count, and one peer with the same pivot.

    Each pivot's sets are salted into buckets, and the pivot and peer are replicated to each bucket.
    """

    def with_set(df: DataFrame, side: str) -> DataFrame:
        side_sets = sets.selectExpr(
            f"doc_id AS {side}", f"n_shingles AS n_{side}", f"shared AS set_{side}"
        )
        return df.join(side_sets, side)

    top_pivots = (
        members.where("pivot != doc_id")
        .groupBy(col("doc_id").alias("a"))
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("pivot"))
    )
    groups = top_pivots.groupBy("pivot").agg(
        min_by("a", xxhash64("a")).alias("peer"),
        ceil(count("*") * _TOKENS_PER_SET / max(lane, _TOKENS_PER_SET)).alias("lanes"),
    )
    salted = lookup_join(top_pivots, groups, ["pivot"], "inner")
    salted = salted.selectExpr("a", "pivot", "pmod(xxhash64(a), lanes) AS lane")
    candidates = groups.selectExpr("pivot", "lanes", "explode(array(pivot, peer)) AS b")
    replicated = with_set(candidates, "b").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    pairs = with_set(salted, "a").join(replicated, ["pivot", "lane"]).where("a != b")
    overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
    return pairs.where(
        _meets_jaccard_threshold(overlap, col("n_a") + col("n_b"), percent)
    ).select("a", "b")


def _group_unresolved_candidates(
    members: DataFrame, sets: DataFrame, lane: int
) -> GroupedData:
    """Group into blocks pairing each bucket of a pivot's unresolved sets with each member bucket."""
    weights = sets.select(
        "doc_id", (col("n_shingles") + _TOKENS_PER_SET).alias("weight")
    )
    unresolved_groups = (
        members.join(weights, "doc_id")
        .groupBy("pivot", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            ceil(F.sum("weight") / lane).alias("lanes"),
            ceil((F.sum("weight") - F.max("weight")) / lane).alias("stray_lanes"),
        )
        .where("stray_lanes > 0")
    )

    def build_block_keys(
        own_count_col: str, other_count_col: str, is_unresolved: bool
    ) -> Column:
        own_bucket = pmod(xxhash64("doc_id"), own_count_col)
        return transform(
            sequence(lit(0), col(other_count_col) - 1),
            lambda other_bucket: struct(
                (own_bucket if is_unresolved else other_bucket).alias("stray_lane"),
                (other_bucket if is_unresolved else own_bucket).alias("lane"),
                lit(is_unresolved).alias("is_stray"),
            ),
        )

    member_keys = build_block_keys("lanes", "stray_lanes", False)
    unresolved_keys = build_block_keys("stray_lanes", "lanes", True)
    block_keys = when(expr("component = main"), member_keys).otherwise(
        concat(member_keys, unresolved_keys)
    )
    return (
        lookup_join(members, unresolved_groups, ["pivot"], "inner")
        .join(sets, "doc_id")
        .select("pivot", inline(block_keys), "component", "n_shingles", "shared")
        .groupBy("pivot", "stray_lane", "lane")
    )


def _connect_components(block: pa.Table, percent: int) -> pa.Table:
    """Reduce a block's similar pairs to spanning edges that preserve their connectivity."""
    pairs = _verify_pairs(block, percent)
    return pa.table(
        list(find_spanning_links(pairs["a"].to_numpy(), pairs["b"].to_numpy())),
        ["a", "b"],
    )


def _verify_pairs(block: pa.Table, percent: int) -> pa.Table:
    """Match unresolved sets to members of other components; return component ids and `jaccard`."""
    is_unresolved, sizes, components = (
        block[name].to_numpy() for name in ("is_stray", "n_shingles", "component")
    )
    tokens, bounds = arrays.from_lists(block["shared"])
    order = np.argsort(tokens)
    set_indices = arrays.parent_indices(np.diff(bounds))[order]
    runs = arrays.run_bounds(tokens[order])

    overlap = np.zeros((is_unresolved.sum(), (~is_unresolved).sum()))
    for offset in range(0, len(runs) - 1, _TOKENS_PER_BATCH):
        batch_runs = runs[offset : offset + _TOKENS_PER_BATCH + 1]
        incidence = np.zeros((len(block), len(batch_runs) - 1), np.float32)
        incidence[
            set_indices[batch_runs[0] : batch_runs[-1]],
            arrays.parent_indices(np.diff(batch_runs)),
        ] = 1
        overlap += incidence[is_unresolved] @ incidence[~is_unresolved].T
    size_sum = sizes[is_unresolved, None] + sizes[~is_unresolved]
    left, right = np.broadcast_arrays(
        components[is_unresolved, None], components[~is_unresolved]
    )
    is_match = _meets_jaccard_threshold(overlap, size_sum, percent) & (left != right)
    endpoints = np.stack([left[is_match], right[is_match]])
    jaccard = overlap[is_match] / (size_sum - overlap)[is_match]
    return pa.table(
        {"a": endpoints.min(axis=0), "b": endpoints.max(axis=0), "jaccard": jaccard}
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
):
    return overlap * (100 + percent) >= size_sum * percent


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")
