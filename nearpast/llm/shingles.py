"""Per-document shingle sets, with each shingle tagged by its document frequency.

Documents are hash-partitioned into *shards* of a few megabytes. Each shard sends one count per
distinct shingle to the shingle's *bucket* and receives the totals of those that occur more than
once. As in a partial aggregation, even a shingle in every document costs one record per shard.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from nearpast.llm.support import arrays
from nearpast.llm.support.frames import choose_group_count, total
from nearpast.llm.support.texts import (
    LOWER_AND_SPLIT_AT_SPACE,
    iter_chunks,
    split_words,
)

# A token is a shingle hash. The higher bits hold its frequency level, so rare tokens sort first.
TOKEN_BITS = 56
# Levels below this equal the document frequency. From here on, each doubling adds one level.
FIRST_COARSE_LEVEL = 32

_SHARD_BYTES = 4 << 20
# Shingles that collide on bucket and key share a counter, which only overestimates their frequency.
_COUNT_DTYPE = np.dtype([("key", "<u4"), ("amount", "u1")])
_BLOCKS_SCHEMA = "shard long, bucket long, block binary"
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shared array<long>"


def build_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's `n_shingles`, set `digest` and `shared` tokens, rarest first.

    Shared tokens are those that may also occur in another document. The list is left empty if they
    make up less than `percent` of the set, since no other set can then reach that similarity.
    """
    n_shards = choose_group_count(
        texts.sparkSession, total(texts, octet_length("text")), _SHARD_BYTES
    )
    shards = texts.withColumn("home", pmod(xxhash64("doc_id"), lit(n_shards))).groupBy(
        "home"
    )
    counts = shards.applyInArrow(
        lambda docs: _count_tokens(docs, width, n_shards), _BLOCKS_SCHEMA
    )
    levels = counts.groupBy("bucket").applyInArrow(
        lambda blocks: _merge_counts(blocks), _BLOCKS_SCHEMA
    )
    return shards.cogroup(levels.groupBy("shard")).applyInArrow(
        lambda docs, blocks: _build_set_table(docs, blocks, width, n_shards, percent),
        _SETS_SCHEMA,
    )


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens of each text as one flat array, and the token count per text."""
    words = split_words(texts, LOWER_AND_SPLIT_AT_SPACE)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `width` words yields a single, shorter shingle.
    offsets = arrays.sizes_to_bounds(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], n_words)] = words.hashes
    factors = arrays.mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    hashes = sum(
        padded[i : i + offsets[-1]] * factor for i, factor in enumerate(factors)
    )

    sizes = np.maximum(n_words - width + 1, n_words > 0)
    tokens = arrays.mix64(hashes[arrays.concat_ranges(offsets[:-1], sizes)]) >> (
        64 - TOKEN_BITS
    )
    bounds = arrays.sizes_to_bounds(sizes)
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_new = np.ones(len(tokens) + 1, bool)
    is_new[1:-1] = tokens[1:] != tokens[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return tokens[unique_indices].view(np.int64), np.diff(
        np.searchsorted(unique_indices, bounds)
    )


def _shingle_documents(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    results = [
        distinct_shingles(chunk["text"], width)
        for chunk in iter_chunks(docs.to_batches())
    ]
    tokens, sizes = map(np.concatenate, zip(*results))
    return tokens, sizes


def _counter_keys(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each token's bucket into the high 32 bits and its key into the low 32 bits."""
    return (tokens % n_buckets) << 32 | tokens >> (TOKEN_BITS - 32)


def _count_tokens(docs: pa.Table, width: int, n_buckets: int) -> pa.Table:
    keys = np.sort(_counter_keys(_shingle_documents(docs, width)[0], n_buckets))
    bounds = arrays.run_bounds(keys)
    keys = keys[bounds[:-1]]
    counts = np.rec.fromarrays([keys, np.minimum(np.diff(bounds), 255)], _COUNT_DTYPE)
    bucket_ids, blocks = arrays.pack(counts, keys >> 32)
    shard_ids = np.full(len(bucket_ids), docs["home"][0].as_py())
    return pa.table({"shard": shard_ids, "bucket": bucket_ids, "block": blocks})


def _merge_counts(blocks: pa.Table) -> pa.Table:
    counts, sizes = arrays.unpack(blocks["block"], _COUNT_DTYPE)
    sort_keys = np.sort(counts["key"].astype(np.int64) << 31 | np.arange(len(counts)))
    order = sort_keys & 0x7FFFFFFF
    bounds = arrays.run_bounds(sort_keys >> 31)
    totals = arrays.segment_sums(
        counts["amount"][order].astype(np.int64), bounds
    ).repeat(np.diff(bounds))
    order = order[totals > 1]
    totals = totals[totals > 1]
    doublings = np.log2(np.maximum(totals // FIRST_COARSE_LEVEL, 1)).astype(np.int64)
    levels = np.minimum(totals, FIRST_COARSE_LEVEL) + doublings

    level_records = np.rec.fromarrays([counts["key"][order], levels], _COUNT_DTYPE)
    shard_ids, packed = arrays.pack(
        level_records, blocks["shard"].to_numpy().repeat(sizes)[order]
    )
    bucket_ids = np.full(len(shard_ids), blocks["bucket"][0].as_py())
    return pa.table({"shard": shard_ids, "bucket": bucket_ids, "block": packed})


def _build_set_table(
    docs: pa.Table, blocks: pa.Table, width: int, n_buckets: int, percent: int
) -> pa.Table:
    level_records, sizes = arrays.unpack(blocks["block"], _COUNT_DTYPE)
    keys = blocks["bucket"].to_numpy().repeat(sizes) << 32 | level_records["key"]
    order = np.argsort(keys)
    level_lookup = np.append(level_records["amount"][order], 0).astype(np.int64)

    tokens, sizes = _shingle_documents(docs, width)
    bounds = arrays.sizes_to_bounds(sizes)
    levels = level_lookup[
        arrays.find_in_sorted(keys[order], _counter_keys(tokens, n_buckets))
    ]
    n_shared = arrays.segment_sums(np.sign(levels), bounds)
    is_candidate = 100 * n_shared >= percent * sizes
    shared_tokens = (levels << TOKEN_BITS | tokens)[
        (levels > 0) & is_candidate.repeat(sizes)
    ]
    shared_bounds = arrays.sizes_to_bounds(n_shared * is_candidate)
    for start, end in pairwise(shared_bounds.tolist()):
        shared_tokens[start:end].sort()

    hashes = arrays.mix64(tokens.view(np.uint64))
    digests = np.stack(
        [arrays.segment_sums(half, bounds) for half in (hashes, arrays.mix64(hashes))],
        1,
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(map(bytes, digests), pa.binary()),
            "shared": arrays.to_lists(shared_tokens, shared_bounds),
        }
    )
