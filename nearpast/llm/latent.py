"""Latent semantic analysis of passages: TF-IDF reduced by a distributed randomised SVD.

Each text is split into *strips* of 16 words, and each pair of consecutive strips forms a passage.
The vocabulary is limited to words in the query texts, since no other word can increase a
passage's similarity to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import Words, iter_chunks, split_cjk_words
from nearpast.plans.lineage import Store, scratch

STRIP = 16

# Words beyond this limit share term IDs. Term 0 marks out-of-vocabulary words and has zero weight.
_MAX_TERMS = 1 << 15
_SLOT_BITS = 21
_OVERSAMPLING, _POWER_STEPS = 16, 2
_ROWS_AT_ONCE = 256
# Largest vocabulary for which a task can hold half the Gram matrix in memory (about 100 MB).
_MAX_GRAM_TERMS = 5000
_PASSAGES_PER_GRAM = 1 << 21
# Total weight of the corpus passages in the SVD, relative to that of the query passages.
_CORPUS_WEIGHT = 0.5


class Passages(NamedTuple):
    """Term IDs of all `strips`, and each passage's `first` strip, `text` index and `start` word."""

    strips: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @property
    def terms(self) -> np.ndarray:
        """Matrix of term IDs with one row per passage."""
        return np.hstack([self.strips[self.first], self.strips[self.first + 1]])


@dataclass(frozen=True)
class LatentSpace:
    """A mapping from hash slot to term ID, with each term's IDF and IDF-weighted latent vector."""

    slots: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a unit vector for each passage, or a zero vector if it has no known terms."""
        strip_vectors = np.zeros(
            (len(passages.strips), self.vectors.shape[1]), np.float32
        )
        for start in range(0, len(strip_vectors), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            for terms in passages.strips[batch].T:
                strip_vectors[batch] += self.vectors.take(terms, axis=0)
        return _normalize_rows(
            strip_vectors[passages.first] + strip_vectors[passages.first + 1]
        )


def lookup_terms(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the term ID for each word hash."""
    return slots.take((hashes >> 64 - _SLOT_BITS).view(np.int64))


def split_passages(words: Words, slots: np.ndarray) -> Passages:
    """Split texts into overlapping passages. An empty text still produces one passage."""
    n_words = np.diff(words.bounds)
    n_strips = np.maximum(-(-n_words // STRIP), 2)
    bounds = arrays.sizes_to_bounds(n_strips)
    strips = np.zeros((bounds[-1], STRIP), np.int32)
    strips.ravel()[arrays.concat_ranges(STRIP * bounds[:-1], n_words)] = lookup_terms(
        words.hashes, slots
    )
    counts = n_strips - 1
    first = arrays.concat_ranges(bounds[:-1], counts)
    start = STRIP * arrays.concat_ranges(0, counts)
    return Passages(strips, first, arrays.parent_indices(counts), start)


def fit_space(
    texts: DataFrame, query_words: Words, rank: int, sample: int | None = None
) -> LatentSpace:
    """Compute IDF weights over all passages of `texts` and fit the top `rank` SVD components.

    The SVD (Halko et al., 2011) uses the passages of `query_words` and of the corpus, which is
    downsampled if a `sample` size is given. The corpus stays on the executors, which return only
    tall-and-skinny matrices.
    """
    used_slots = np.unique(query_words.hashes >> 64 - _SLOT_BITS)
    slots = np.zeros(1 << _SLOT_BITS, np.uint16)
    slots[used_slots] = 1 + np.arange(len(used_slots)) % _MAX_TERMS
    n_terms = int(slots.max()) + 1

    def count_passage_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            terms = np.sort(split_passages(split_cjk_words(chunk["text"]), slots).terms)
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            yield np.append(
                len(terms), np.bincount(terms.ravel(), minlength=n_terms)[1:]
            )

    frequencies = _sum_task_arrays(texts, count_passage_frequencies, (n_terms,))
    n_passages = max(frequencies[0], 1)
    idf = np.log((n_passages + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0

    if sample is not None and sample < n_passages:
        texts = texts.where(frames.uniform_hash("doc_id") < sample / n_passages)
        n_passages = sample
    query_terms = split_passages(query_words, slots).terms
    corpus_weight = (
        _CORPUS_WEIGHT * len(query_terms) / max(n_passages, len(query_terms))
    )
    with scratch(texts.sparkSession, "latent") as store:
        if n_terms <= _MAX_GRAM_TERMS:
            apply_corpus_gram = _build_cached_gram_product(
                texts, slots, idf, n_passages, store
            )
        else:
            apply_corpus_gram = partial(_distributed_gram_product, texts, slots, idf)

        def apply_gram(basis: np.ndarray) -> np.ndarray:
            return _gram_product(
                query_terms, idf, basis
            ) + corpus_weight * apply_corpus_gram(basis)

        basis_size = min(rank + _OVERSAMPLING, n_terms)
        basis = np.random.default_rng(0).standard_normal(
            (n_terms, basis_size), np.float32
        )
        for _ in range(_POWER_STEPS):
            basis = np.linalg.qr(apply_gram(basis))[0].astype(np.float32)
        _, eigenvectors = np.linalg.eigh(basis.T @ apply_gram(basis))
    components = basis @ eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(slots, idf, (idf[:, None] * components).astype(np.float32))


def _distributed_gram_product(
    texts: DataFrame, slots: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `_gram_product` over all passages of `texts`, scanning them on every call."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            terms = split_passages(split_cjk_words(chunk["text"]), slots).terms
            yield _gram_product(terms, idf, basis)

    return _sum_task_arrays(texts, multiply, basis.shape)


def _build_cached_gram_product(
    texts: DataFrame,
    slots: np.ndarray,
    idf: np.ndarray,
    n_passages: float,
    store: Store,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return `_distributed_gram_product` as a function of the basis, scanning `texts` only once.

    Each task stores a lower triangular matrix L in row blocks, such that its A'A equals L + L'.
    """
    block_bounds = np.append(np.arange(0, len(idf), _ROWS_AT_ONCE), len(idf))
    row_starts = arrays.sizes_to_bounds(block_bounds[1:].repeat(np.diff(block_bounds)))

    def build_gram_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros(row_starts[-1])
        for chunk in iter_chunks(batches):
            terms = split_passages(split_cjk_words(chunk["text"]), slots).terms
            _add_term_pairs(triangle, row_starts, terms, idf)
        for start, end in pairwise(block_bounds):
            block = triangle[row_starts[start] : row_starts[end]].astype(np.float32)
            yield pa.record_batch({"end": [end], "block": [block.tobytes()]})

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, int(n_passages // _PASSAGES_PER_GRAM))
    blocks = store(
        texts.coalesce(n_partitions).mapInArrow(
            build_gram_blocks, "end long, block binary"
        )
    )

    def apply_gram(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                product = np.zeros_like(basis)
                for end, data in zip(batch["end"].to_pylist(), batch["block"]):
                    block = np.frombuffer(data.as_buffer(), np.float32).reshape(-1, end)
                    rows = slice(end - len(block), end)
                    product[rows] += block @ basis[:end]
                    product[:end] += block.T @ basis[rows]
                yield product

        return _sum_task_arrays(blocks, multiply, basis.shape)

    return apply_gram


def _add_term_pairs(
    triangle: np.ndarray, row_starts: np.ndarray, terms: np.ndarray, idf: np.ndarray
) -> None:
    """Add each passage's pairwise word weight products to `triangle`, halving the squared ones."""
    by_term_count_desc = np.argsort(-np.count_nonzero(terms, axis=1))
    sorted_terms = np.ascontiguousarray(np.sort(terms[by_term_count_desc]).T)
    weights = idf.astype(np.float64).take(sorted_terms)
    starts = row_starts.take(sorted_terms)
    repeats = np.zeros(sorted_terms.shape, np.uint8)
    for pos in range(1, len(sorted_terms)):
        repeats[pos] = (sorted_terms[pos] == sorted_terms[pos - 1]) * (
            repeats[pos - 1] + 1
        )
    # Square each term count using the identity n^2 = sum of the first n odd numbers.
    weights /= np.sqrt((weights * weights * (2 * repeats + 1)).sum(axis=0) + 1e-12)
    for pos, n_nonzero in enumerate(np.count_nonzero(sorted_terms, axis=1)):
        products = weights[pos:, :n_nonzero] * weights[pos, :n_nonzero]
        products[0] /= 2
        flat_indices = starts[pos:, :n_nonzero] + sorted_terms[pos, :n_nonzero]
        np.add.at(triangle, flat_indices.ravel(), products.ravel())


def _gram_product(terms: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return A'A @ `basis`, where the rows of A are the passages' L2-normalised TF-IDF vectors."""
    product = np.zeros_like(basis)
    for batch in np.split(terms, range(_ROWS_AT_ONCE, len(terms), _ROWS_AT_ONCE)):
        unique_terms, columns = np.unique(batch, return_inverse=True)
        tfidf = np.zeros((len(batch), len(unique_terms)), np.float32)
        np.add.at(tfidf, (np.arange(len(batch))[:, None], columns), idf[batch])
        tfidf = _normalize_rows(tfidf)
        product[unique_terms] += tfidf.T @ (tfidf @ basis[unique_terms])
    return product


def _sum_task_arrays(
    df: DataFrame, map_partition: Callable[..., Iterable], shape: tuple
) -> np.ndarray:
    """Sum the arrays from `map_partition`, aggregating by slice so only the total is collected."""
    size, slice_size = int(np.prod(shape)), 1 << 16

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map_partition(batches), np.zeros(shape)).ravel()
        if partial_sum.any():
            bounds = np.append(np.arange(0, size, slice_size), size)
            yield pa.record_batch(
                {"start": bounds[:-1], "values": arrays.to_lists(partial_sum, bounds)}
            )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        values = arrays.from_lists(partial_sums["values"])[0].reshape(
            len(partial_sums), -1
        )
        return pa.table(
            {"start": partial_sums["start"][:1], "values": [values.sum(axis=0)]}
        )

    schema = "start long, values array<double>"
    slices = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
    )
    values, _ = arrays.from_lists(slices.toArrow().sort_by("start")["values"])
    return values.reshape(shape) if len(values) else np.zeros(shape)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows) + 1e-12)[:, None]
