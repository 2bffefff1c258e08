"""Detect verbatim or paraphrased benchmark items in a corpus.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space (see `latent`). Each candidate passage is then verified against its item, together with the
surrounding words. Because surrounding text can lower a leak's similarity, every region with enough
word overlap to be a leak is also verified (see `overlap`).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, octet_length, pmod, xxhash64

from nearpast.llm.latent import (
    STRIP,
    LatentSpace,
    fit_space,
    split_passages,
    lookup_terms,
)
from nearpast.llm.overlap import OverlapIndex
from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import Words, iter_chunks, split_cjk_words
from nearpast.plans.lineage import materialize

_LEAKS = (
    "doc_id long, item_id long, cosine double, lcs_share double, answer_found boolean"
)
_PASSAGES_AT_ONCE = 2048
_MIN_ANSWER_WORDS = 5


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Attributes:
        rank: number of latent dimensions, fitted on all corpus passages by default.
        fit_passages: if set, fit on a sample of approximately this many passages.
        min_cosine: cosine similarity that makes a passage a candidate, regardless of word overlap.
        min_lcs: a candidate is a leak if its longest common subsequence (LCS) with the item covers
            at least this fraction of the item's words.
        min_paraphrase_lcs, min_paraphrase_words, min_answer: a candidate is also a leak if the LCS
            reaches this lower fraction and this word count, and the candidate contains this
            IDF-weighted fraction of the answer's words, in any order.
        min_quoted_words: a candidate is also a leak if it shares this many consecutive words.
        min_words: shorter texts must match verbatim, with the answer verbatim nearby. If text and
            answer combined are still shorter, they can match by chance; see `too_short_items`.
        block_bytes: approximate size of the benchmark block sent to the tasks at a time.
    """

    rank: int = 128
    fit_passages: int | None = None
    min_cosine: float = 0.5
    min_lcs: float = 0.75
    min_paraphrase_lcs: float = 0.5
    min_paraphrase_words: int = 12
    min_answer: float = 0.6
    min_quoted_words: int = 13
    min_words: int = 8
    block_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, how: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `cosine`, `lcs_share` and `answer_found` for each matching pair.

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the last quarter
    of the text. Matching ignores case and ASCII, Chinese and Japanese punctuation. Warns if any
    items are too short to check (see `too_short_items`).

    Null and empty texts never match, and long texts are not truncated. Documents and items with a
    null id are dropped. Documents are deduplicated by id; items that share an id are all searched
    for. Other columns are ignored. If either input is empty, the result is empty.
    """
    texts = frames.get_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    items = _normalize_benchmark(benchmark)
    total_bytes = frames.total(items, octet_length("text") + octet_length("answer"))
    n_blocks = math.ceil(total_bytes / how.block_bytes)

    results = [docs.sparkSession.createDataFrame([], _LEAKS).limit(0)]
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        table = block_items.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        if len(table):
            # Materialize eagerly so only one block's items and vectors are in memory at a time.
            leaks = _search(texts, table.combine_chunks().to_batches()[0], how)
            results.append(materialize(leaks, "leaks"))
    max_metrics = (
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    )
    return (
        reduce(DataFrame.union, results).groupBy("doc_id", "item_id").agg(*max_metrics)
    )


def too_short_items(
    benchmark: DataFrame, how: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each `item_id` with no words in its text, or under `min_words` including its answer."""

    def filter_short_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            item_words = split_cjk_words(chunk["text"])
            answers = split_cjk_words(chunk["answer"])
            yield chunk.select(["item_id"]).filter(
                _is_too_short(item_words, answers, how)
            )

    return (
        _normalize_benchmark(benchmark)
        .mapInArrow(filter_short_items, "item_id long")
        .distinct()
    )


def build_word_masks(words: list) -> dict:
    """Map each distinct word to a bitmask of its positions."""
    masks: dict = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def lcs_length(masks: dict, length: int, other: list) -> int:
    """Compute the bit-parallel LCS length of `other` and the `length` words encoded in `masks`."""
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(masks.get, other)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


class _BenchmarkItem:
    """A benchmark item preprocessed for matching against tokenized documents."""

    def __init__(
        self,
        words: np.ndarray,
        answer: np.ndarray,
        space: LatentSpace,
        how: LeakSearchConfig,
    ) -> None:
        self._how = how
        self._masks = build_word_masks(words.tolist())
        self._length = len(words)
        self._quotes = set(_ngrams(words.tolist(), how.min_quoted_words))
        self._verbatim = [tuple(part.tolist()) for part in (words, answer)]
        self._before, self._after = _comparison_window(len(words), len(answer))
        answer = (
            answer if len(answer) else words[-max(_MIN_ANSWER_WORDS, len(words) // 4) :]
        )
        terms = lookup_terms(answer, space.slots)
        idf_weights = np.where(terms > 0, space.idf[terms], space.idf.max())
        self._answer = dict(zip(answer.tolist(), idf_weights.tolist()))

    def region(self, start: int) -> slice:
        """Return the slice of document words to compare for a match beginning near `start`."""
        return slice(max(start - self._before, 0), max(start + self._after, 0))

    def verify(self, words: np.ndarray, start: int) -> tuple[float, bool] | None:
        """Return the fraction of the item matched near `start`, and whether its answer was found.

        Returns None if that region of `words` does not meet the leak thresholds.
        """
        config = self._how
        region = words[self.region(start)].tolist()
        if self._length < config.min_words:
            is_verbatim = all(
                part in _ngrams(region, len(part)) for part in self._verbatim
            )
            return (1.0, True) if is_verbatim else None
        lcs = lcs_length(self._masks, self._length, region)
        is_close_match = lcs >= config.min_lcs * self._length
        if not is_close_match and lcs < min(
            config.min_paraphrase_words, config.min_quoted_words
        ):
            return None
        matched_weight = sum(
            self._answer[word] for word in self._answer.keys() & region
        )
        has_answer = matched_weight >= config.min_answer * sum(self._answer.values())
        is_paraphrase = lcs >= max(
            config.min_paraphrase_lcs * self._length, config.min_paraphrase_words
        )
        is_quoted = not self._quotes.isdisjoint(
            _ngrams(region, config.min_quoted_words)
        )
        is_leak = is_close_match or is_quoted or (is_paraphrase and has_answer)
        return (lcs / self._length, has_answer) if is_leak else None


def _normalize_benchmark(benchmark: DataFrame) -> DataFrame:
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    return benchmark.selectExpr(
        "CAST(item_id AS long)",
        "make_valid_utf8(coalesce(text, '')) AS text",
        f"make_valid_utf8(coalesce(CAST({answer_expr} AS string), '')) AS answer",
    ).dropna()


def _is_too_short(
    item_words: Words, answers: Words, how: LeakSearchConfig
) -> np.ndarray:
    lengths = np.diff(item_words.bounds)
    return (lengths == 0) | (lengths + np.diff(answers.bounds) < how.min_words)


def _ngrams(words: list, length: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(length)))


def _comparison_window(n_words: int | np.ndarray, n_answer: int | np.ndarray) -> tuple:
    """Return the number of words to compare before and after an item's estimated start."""
    margin = STRIP + n_words // 4
    return margin, STRIP + n_words + n_answer + margin


def _build_overlap_index(
    item_words: Words, answers: Words, space: LatentSpace, how: LeakSearchConfig
) -> OverlapIndex:
    """Build an index whose candidates include every region `_BenchmarkItem.verify` accepts."""
    lengths = np.diff(item_words.bounds)
    n_answer = np.diff(answers.bounds)
    min_paraphrase = np.maximum(
        how.min_paraphrase_lcs * lengths, how.min_paraphrase_words
    )
    min_overlap = (
        np.ceil(np.minimum(how.min_lcs * lengths, min_paraphrase))
        .clip(1, lengths)
        .astype(np.int64)
    )
    min_overlap = np.where(lengths < how.min_words, lengths, min_overlap)
    min_overlap[_is_too_short(item_words, answers, how)] = 0
    frequency = np.exp(-space.idf[lookup_terms(item_words.hashes, space.slots)]) / (
        2 * STRIP
    )
    before, after = _comparison_window(lengths, n_answer)
    return OverlapIndex(
        item_words, frequency, min_overlap, how.min_quoted_words, before, after
    )


def _search(
    texts: DataFrame, items: pa.RecordBatch, how: LeakSearchConfig
) -> DataFrame:
    item_ids = items["item_id"].to_pylist()
    item_words = split_cjk_words(items["text"])
    answers = split_cjk_words(items["answer"])
    lengths = np.diff(item_words.bounds)
    too_short = _is_too_short(item_words, answers, how)
    if too_short.any():
        warnings.warn(
            f"items too short to judge: {too_short.sum()}; too_short_items lists them"
        )
    space = fit_space(texts, item_words, how.rank, how.fit_passages)
    item_passages = split_passages(item_words, space.slots)
    targets = space.embed(item_passages)
    # Lower the threshold for items under STRIP words, which cover only a small part of any passage.
    thresholds = how.min_cosine * np.sqrt(np.minimum(lengths / STRIP, 1))
    thresholds = np.where(too_short, np.inf, thresholds)
    thresholds = thresholds[item_passages.text].astype(np.float32)
    index = _build_overlap_index(item_words, answers, space, how)
    target_bounds = arrays.run_bounds(item_passages.text)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_item = cache(
            lambda item: _BenchmarkItem(
                item_words.of(item), answers.of(item), space, how
            )
        )
        for chunk in iter_chunks(batches, 1 << 18):
            words = split_cjk_words(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            passages = split_passages(words, space.slots)
            vectors = space.embed(passages)
            doc_bounds = arrays.run_bounds(passages.text)
            passage_idx, target_idx, cosines = _find_similar_pairs(
                vectors, targets, thresholds
            )
            docs, items = passages.text[passage_idx], item_passages.text[target_idx]
            starts = passages.start[passage_idx] - item_passages.start[target_idx]
            start_bins = starts // np.maximum(lengths[items] // 4, STRIP)

            # Verify only the most similar pair per document, item and start position bin.
            order = np.lexsort((start_bins, items, docs))
            is_first = np.diff(
                np.stack([docs, items, start_bins])[:, order], prepend=-1
            ).any(axis=0)
            candidates = order[is_first]
            candidates = candidates[
                index.may_qualify(
                    words, docs[candidates], items[candidates], starts[candidates]
                )
            ]

            leaks = []
            for doc, item, start, cosine in zip(
                *(
                    column[candidates].tolist()
                    for column in (docs, items, starts, cosines)
                )
            ):
                if result := get_item(item).verify(words.of(doc), start):
                    leaks.append((doc_ids[doc], item_ids[item], cosine, *result))
            for doc, item, start in index.regions(words):
                if result := get_item(item).verify(words.of(doc), start):
                    cosine = _best_cosine(
                        vectors[doc_bounds[doc] : doc_bounds[doc + 1]],
                        get_item(item).region(start),
                        targets[target_bounds[item] : target_bounds[item + 1]],
                    )
                    leaks.append((doc_ids[doc], item_ids[item], cosine, *result))
            if leaks:
                names = ["doc_id", "item_id", "cosine", "lcs_share", "answer_found"]
                yield pa.record_batch(list(map(pa.array, zip(*leaks))), names)

    return texts.mapInArrow(search_partition, _LEAKS)


def _best_cosine(vectors: np.ndarray, region: slice, targets: np.ndarray) -> float:
    """Return the maximum cosine similarity between a target and a passage overlapping `region`."""
    overlapping = vectors[max(region.start // STRIP - 1, 0) : -(-region.stop // STRIP)]
    return float((overlapping @ targets.T).max())


def _find_similar_pairs(
    vectors: np.ndarray, targets: np.ndarray, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Return vector indices, target indices and cosines of pairs meeting the target's threshold.

    Pairs are sorted by descending cosine similarity.
    """
    matches = []
    for offset in range(0, len(targets), _PASSAGES_AT_ONCE):
        batch = slice(offset, offset + _PASSAGES_AT_ONCE)
        cosines = vectors @ targets[batch].T
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= thresholds[batch]), cosines.shape[1]
        )
        matches.append((rows, offset + columns, cosines[rows, columns]))
    pairs = list(map(np.concatenate, zip(*matches)))
    order = np.argsort(-pairs[-1])
    return [column[order] for column in pairs]
