"""Substring deduplication across a corpus, based on suffix sorting.

A *window* is a substring of `min_bytes` bytes. Sorting the suffix at every byte would shuffle 28
times the corpus size, so a sparse suffix array is built first, and a full one only for the
regions it leaves unresolved:

1. Each window has a content-defined *anchor* (a minimizer) in its first quarter, so equal windows
   have equal suffixes there. The windows that share an anchor form its *context*. If an adjacent
   anchor in sort order has the same context, all these windows are duplicates. If not even the
   three quarters of a window after the anchor match, none of them is.
2. The remaining contexts contain the start or end of a duplicate. All their suffixes are sorted.

The first token of a suffix is its leading eight bytes. The other tokens are 64-bit fingerprints of
the longer substrings to compare, so shuffled records stay small regardless of `min_bytes`.

Offsets and windows are measured in *symbols* of `width` bytes: either text bytes or word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    sequence,
    substring,
    zip_with,
)

from nearpast.llm.suffix_sort import compare_neighbours
from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import (
    SPLIT_AT_SPACE,
    iter_chunks,
    concat_texts,
    sliding_uint64,
    split_words,
)
from nearpast.plans.lineage import materialize, scratch

# Tokens: leading bytes, fingerprint of the substring common to the anchor's windows, and
# context fingerprint.
_ANCHOR_DTYPE = np.dtype(
    [("tokens", ">u8", 3), ("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4")]
)
# Tokens: leading bytes and window fingerprint.
_WINDOW_DTYPE = np.dtype([("tokens", ">u8", 2), ("doc_id", "<i8"), ("start", "<u4")])
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
_FINDINGS_SCHEMA = "shard long, block binary, certain boolean"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C13
_SEGMENT_BYTES = 1 << 17
_SHARD_WINDOWS = 2 << 20


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, bucket_size: int = 1 << 17
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and
    exclusive `end` in UTF-8 bytes) and the `kept` bytes, which may be split mid-character. All
    occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross document boundaries. Each task sorts about `bucket_size` suffixes at a time.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces
    empty output.
    """
    if min_bytes < 12:
        raise ValueError("min_bytes must be at least 12")
    texts = frames.get_document_texts(docs).withColumn(
        "text", col("text").cast("binary")
    )
    repeated_spans = _find_repeated_spans(texts, min_bytes, bucket_size, width=1)
    annotated = texts.join(
        frames.broadcast_if_small(repeated_spans, 2 * F.size("spans")), "doc_id", "left"
    )
    annotated = annotated.withColumn("spans", coalesce("spans", array()))

    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", length("text"))
    retained_slices = zip_with(
        starts, ends, lambda start, end: _slice_text(start, end).cast("string")
    )
    return annotated.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        array_join(retained_slices, "").cast("binary").alias("kept"),
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 51, bucket_size: int = 1 << 17
) -> DataFrame:
    """Find every passage of at least `min_words` words that occurs more than once.

    Returns `doc_id` and the maximal `spans` (`start` and exclusive `end` in words) for documents
    with at least one span. Words are split on any run of ASCII whitespace; matching is sensitive to
    case and punctuation. Occurrences and input edge cases are handled as in
    `remove_repeated_strings`.
    """
    if min_words < 4:
        raise ValueError("min_words must be at least 4")
    with scratch(docs.sparkSession, "words") as store:
        word_hashes = store(
            frames.get_document_texts(docs).mapInArrow(
                _hash_words, "doc_id long, text binary"
            )
        )
        return _find_repeated_spans(word_hashes, min_words, bucket_size, width=8)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"], SPLIT_AT_SPACE)
        hashes = pa.array(
            (words.of(row).tobytes() for row in range(len(chunk))), pa.binary()
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "text": hashes})


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_size: int, width: int
) -> DataFrame:
    spark, reach = texts.sparkSession, window // 4
    n_windows = (length("text") / width).cast("int") - window + 1
    texts = texts.where(n_windows > 0)
    total_windows = frames.total(texts, n_windows)
    n_shards = frames.choose_group_count(spark, total_windows, _SHARD_WINDOWS)

    def report_anchor_matches(anchors: np.ndarray, lcp: np.ndarray) -> pa.Table:
        def select_spans(n_tokens: int) -> list[np.ndarray]:
            matches = anchors[(lcp[:-1] == n_tokens) | (lcp[1:] == n_tokens)]
            return [matches["doc_id"], matches["start"], matches["end"]]

        confirmed = _pack_findings(select_spans(3), n_shards, certain=True)
        candidates = _pack_findings(select_spans(2), n_shards, certain=False)
        return pa.concat_tables([confirmed, candidates])

    def report_window_matches(windows: np.ndarray, lcp: np.ndarray) -> pa.Table:
        matches = windows[(lcp[:-1] == 2) | (lcp[1:] == 2)]
        return _pack_findings(
            [matches["doc_id"], matches["start"], matches["start"] + window],
            n_shards,
            True,
        )

    start = col("start")
    end = col("end")
    step = _SEGMENT_BYTES // width
    segments = texts.withColumn(
        "start", explode(sequence(lit(0), n_windows - 1, lit(step)))
    ).withColumn(
        "text", _slice_text(start * width, (start + step + window - 1) * width)
    )

    with scratch(spark, "suffixes") as store:
        sort = partial(
            compare_neighbours, bucket_size=bucket_size, schema=_FINDINGS_SCHEMA
        )
        iter_anchors = partial(
            _anchor_suffixes, window=window, reach=reach, width=width
        )
        anchor_matches = store(
            sort(
                segments,
                iter_anchors,
                _ANCHOR_DTYPE,
                2 * total_windows / reach,
                report=report_anchor_matches,
            )
        )

        candidates = store(
            _collect_document_spans(anchor_matches.where("NOT certain"), merge=False)
        )
        contexts = store(
            texts.join(
                frames.broadcast_if_small(candidates, 2 * F.size("spans")), "doc_id"
            )
            .select("doc_id", "text", inline("spans"))
            .select(
                "doc_id", "start", _slice_text(start * width, end * width).alias("text")
            )
        )
        iter_windows = partial(_all_suffixes, window=window, width=width)
        n_candidate_windows = frames.total(contexts, n_windows)
        window_matches = sort(
            contexts,
            iter_windows,
            _WINDOW_DTYPE,
            n_candidate_windows,
            report=report_window_matches,
        )
        confirmed = anchor_matches.where("certain").union(window_matches)
        return materialize(_collect_document_spans(confirmed, merge=True), "repeats")


class _Segments:
    """Concatenated document segments that support fingerprinting any substring."""

    def __init__(self, chunk: pa.RecordBatch, window: int, width: int) -> None:
        data, bounds = concat_texts(chunk["text"])
        self._chunk = chunk
        self._octets = sliding_uint64(data)[::width]
        self._bounds = bounds // width
        self._overlap = 8 // width - 1
        self.windows = arrays.concat_ranges(
            self._bounds[:-1], np.diff(self._bounds) - window + 1
        )
        self.hashes = arrays.mix64(self._octets.copy())
        self._powers = np.full(len(self.hashes), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.pad((self.hashes * self._powers).cumsum(), (1, 0))

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each substring's hashed byte 8-grams."""
        size = len(self._powers)
        inverse_powers = self._powers[size - 1 - starts] * np.uint64(
            pow(_HASH_BASE, -size, 1 << 64)
        )
        return (self._sums[ends - self._overlap] - self._sums[starts]) * inverse_powers

    def suffixes(
        self, dtype: np.dtype, offsets: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Build suffix records at `offsets` with their first token and document-relative start."""
        rows = np.searchsorted(self._bounds, starts, "right") - 1
        records = np.zeros(len(offsets), dtype)
        records["tokens"][:, 0] = self._octets[offsets].byteswap()
        records["doc_id"] = self._chunk["doc_id"].to_numpy()[rows]
        records["start"] = (
            self._chunk["start"].to_numpy()[rows] + starts - self._bounds[rows]
        )
        return records


def _anchor_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, reach: int, width: int
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, _SEGMENT_BYTES):
        segments = _Segments(chunk, window, width)
        minimizers = _sliding_argmin(segments.hashes, reach)[segments.windows]
        bounds = arrays.run_bounds(minimizers)
        anchors = minimizers[bounds[:-1]].astype(np.int64)
        starts = segments.windows[bounds[:-1]]
        ends = segments.windows[bounds[1:] - 1] + window
        lengths = (ends - starts).view(np.uint64)

        records = segments.suffixes(_ANCHOR_DTYPE, anchors, starts)
        records["tokens"][:, 1] = segments.fingerprints(
            anchors, anchors + window - reach + 1
        )
        records["tokens"][:, 2] = segments.fingerprints(starts, ends) + lengths
        records["end"] = records["start"] + lengths
        yield records


def _all_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, _SEGMENT_BYTES):
        segments = _Segments(chunk, window, width)
        records = segments.suffixes(_WINDOW_DTYPE, segments.windows, segments.windows)
        records["tokens"][:, 1] = segments.fingerprints(
            segments.windows, segments.windows + window
        )
        yield records


def _sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `reach` hashes."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while n_covered < reach:
        step = min(n_covered, reach - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima.astype(np.uint32)


def _pack_findings(columns: list[np.ndarray], n_shards: int, certain: bool) -> pa.Table:
    spans = np.rec.fromarrays(columns, _SPAN_DTYPE)
    shard_ids, blocks = arrays.pack(
        spans, arrays.mix64(columns[0].astype(np.uint64)) % n_shards
    )
    return pa.table(
        {"shard": shard_ids, "block": blocks, "certain": np.full(len(blocks), certain)}
    )


def _collect_document_spans(findings: DataFrame, merge: bool) -> DataFrame:
    """Collect sorted, distinct spans per document; `merge` combines overlapping or adjacent ones."""

    def collect_spans(blocks: pa.Table) -> pa.Table:
        spans, _ = arrays.unpack(blocks["block"], _SPAN_DTYPE)
        doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
        starts, ends = (
            np.sort(doc_indices << 32 | spans[field]) for field in ("start", "end")
        )
        is_gap = starts[1:] > (ends if merge else starts)[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = ends[np.append(is_gap, True)]
        endpoints = [starts.astype(np.int32), ends.astype(np.int32)]
        span_structs = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        span_lists = arrays.to_lists(span_structs, arrays.run_bounds(starts >> 32))
        return pa.table({"doc_id": doc_ids, "spans": span_lists})

    return findings.groupBy("shard").applyInArrow(collect_spans, _SPANS_SCHEMA)


def _slice_text(start: Column, end: Column) -> Column:
    return substring("text", start + 1, end - start)
