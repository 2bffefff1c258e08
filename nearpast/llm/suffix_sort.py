"""A distributed suffix sort that computes the longest common prefix (LCP) of adjacent suffixes.

A suffix is a NumPy record of `tokens`, a few big-endian 64-bit integers, followed by its position
in the corpus. Records are range-partitioned on their raw bytes using sampled splitters. The
position breaks ties, so copies of a frequent string spread across buckets instead of causing skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from nearpast.llm.support import arrays
from nearpast.llm.support.frames import choose_group_count

SuffixGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

# Caps the number of splitters sent to every task. Past this limit, the bucket size grows instead.
MAX_BUCKETS = 1 << 19
_SAMPLES_PER_BUCKET = 8
_SUFFIXES_PER_MESSAGE = 1 << 18


def compare_neighbours(
    rows: DataFrame,
    iter_suffixes: SuffixGenerator,
    record: np.dtype,
    expected: float,
    bucket_size: int,
    report: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort the suffixes that `iter_suffixes` generates from `rows` and call `report` per bucket.

    `expected` is the estimated number of suffixes. `report` receives a bucket's sorted records and
    its LCP array: the number of leading tokens each record shares with the previous one, plus a
    trailing zero. Each splitter is replicated to both adjacent buckets so that neighbours are also
    compared across boundaries, which means a splitter may be reported twice.
    """
    splitters = _sample_splitters(rows, iter_suffixes, record, expected, bucket_size)

    def range_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _coalesce_batches(
            suffixes.view(splitters.dtype) for suffixes in iter_suffixes(batches)
        ):
            bucket_ids = np.searchsorted(splitters, keys)
            bounded_indices = np.flatnonzero(bucket_ids < len(splitters))
            replica_indices = bounded_indices[
                splitters[bucket_ids[bounded_indices]] == keys[bounded_indices]
            ]
            packed = arrays.pack(
                np.append(keys, keys[replica_indices]),
                np.append(bucket_ids, bucket_ids[replica_indices] + 1),
            )
            yield pa.record_batch(list(packed), ["bucket", "block"])

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        suffixes, _ = arrays.unpack(blocks["block"], record)
        tokens = suffixes["tokens"].astype(np.uint64)
        order = multikey_quicksort(tokens)
        tokens = tokens[order]
        lcp = np.logical_and.accumulate(tokens[1:] == tokens[:-1], axis=1).sum(axis=1)
        return report(suffixes.take(order), np.pad(lcp, 1))

    partitioned = rows.mapInArrow(range_partition, "bucket long, block binary")
    return partitioned.groupBy("bucket").applyInArrow(sort_bucket, schema)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `tokens` (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one token, and only rows equal to the pivot advance to the
    next token. All active partitions are split in one step, so NumPy vectorizes the per-row work.
    """
    n_rows, width = tokens.shape
    flat_tokens = tokens.ravel()
    order = np.empty(n_rows, np.int64)
    rng = np.random.default_rng(0)
    rows, starts, sizes, depths = (
        np.arange(n_rows),
        np.array([0]),
        np.array([n_rows]),
        np.array([0]),
    )
    while len(rows):
        keys = flat_tokens[rows * width + depths.repeat(sizes)]
        offsets = arrays.sizes_to_bounds(sizes)[:-1]
        a, b, c = keys[offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)]
        pivots = np.clip(a, np.minimum(b, c), np.maximum(b, c)).repeat(sizes)
        masks = keys < pivots, keys == pivots, keys > pivots
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )

        rows = np.concatenate([rows.compress(mask) for mask in masks])
        starts = np.concatenate([starts, starts + n_less, starts + n_less + n_equal])
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 1, depths])

        is_active = (sizes > 1) & (depths < width)
        is_active_row = is_active.repeat(sizes)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        order[arrays.concat_ranges(starts[finished], sizes[finished])] = rows.compress(
            ~is_active_row
        )
        rows = rows.compress(is_active_row)
        starts, sizes, depths = (
            values.compress(is_active) for values in (starts, sizes, depths)
        )
    return order


def _sample_splitters(
    rows: DataFrame,
    iter_suffixes: SuffixGenerator,
    record: np.dtype,
    expected: float,
    bucket_size: int,
) -> np.ndarray:
    n_buckets = min(
        choose_group_count(rows.sparkSession, expected, bucket_size), MAX_BUCKETS
    )
    sample_interval = max(1, round(expected / (n_buckets * _SAMPLES_PER_BUCKET)))

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_suffixes(batches):
            position_keys = (
                arrays.mix64(suffixes["doc_id"].astype(np.uint64)) + suffixes["start"]
            )
            samples = suffixes[arrays.mix64(position_keys) % sample_interval == 0]
            yield pa.record_batch({"key": pa.array(map(bytes, samples), pa.binary())})

    samples = rows.mapInArrow(sample_suffixes, "key binary").orderBy(xxhash64("key"))
    max_samples = min(64 * n_buckets, MAX_BUCKETS) * _SAMPLES_PER_BUCKET
    keys, _ = arrays.unpack(
        samples.limit(max_samples).toArrow()["key"], np.dtype(f"S{record.itemsize}")
    )
    return np.sort(keys)[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET].copy()


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _SUFFIXES_PER_MESSAGE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
