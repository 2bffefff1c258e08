"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model (based on Joulin et al., 2016) is trained by stochastic gradient descent on excerpts from
a bounded sample. One fifth of the sample is held out to calibrate scores and rejection thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
)

from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import (
    SPACE_BYTE,
    SPLIT_AT_PUNCTUATION,
    iter_chunks,
    concat_texts,
    sliding_uint64,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_LETTER = r"\p{L}"
_LETTERS_ONLY = SPLIT_AT_PUNCTUATION.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
# This byte never occurs in valid UTF-8.
_TEXT_SEPARATOR = 0xFF
_SUBWORD_BYTES = (2, 3, 5)
_BUCKET_BITS = 17
_BYTES_PER_BATCH = 1 << 16
_EXCERPT_CHARACTERS = (16, 48, 128, 256)
_BATCH = 32
_MIN_STEPS = 400
_EMBEDDING_RATE = 8.0
_WEIGHT_RATE = 0.02
_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Logits for a text of n bytes are scaled by `sharpness * n / (n + half_length)`. A text is
    rejected if it scores below `min_score`, or if the fraction of its subwords `seen` in training
    is below `min_familiar`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    min_score: float = 0.5
    min_familiar: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, fraction of known subwords, and number of bytes scored."""
        table, projection = self._lookup
        totals = n_seen = sizes = 0
        for buckets, bounds in _hash_subwords(texts, _BYTES_PER_BATCH):
            position_vectors = sum(
                table.take(ngram_buckets, axis=0) for ngram_buckets in buckets
            )
            totals += arrays.segment_sums(position_vectors, bounds).astype(np.float64)
            n_seen += arrays.segment_sums(
                self.seen.take(buckets).sum(axis=0, dtype=np.int32), bounds
            )
            sizes += np.diff(bounds)
        counts = np.maximum(sizes * len(_SUBWORD_BYTES), 1)
        return totals / counts[:, None] @ projection, n_seen / counts, sizes

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities."""
        scales = self.sharpness * sizes / (sizes + self.half_length)
        return arrays.softmax(logits * scales[:, None])

    @cached_property
    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings projected onto the weights' QR basis, and the matrix mapping them to logits."""
        basis, projection = np.linalg.qr(self.weights)
        return self.embeddings @ basis, projection


def train_language_model(
    labelled: DataFrame,
    max_docs: int = 5000,
    dimensions: int = 16,
    epochs: int = 3,
    precision: float = 0.99,
    max_false_rejections: float = 0.01,
) -> LanguageModel | None:
    """Train on `text` and `lang` from at most `max_docs` rows, roughly balanced across languages.

    The score threshold is chosen to reach `precision` on the accepted calibration excerpts, capped
    to reject at most `max_false_rejections` of the correct predictions, and is never below 0.5.
    Rows with a null language or no letters are skipped. Returns None if no rows remain.
    """
    labelled = labelled.select(make_valid_utf8("text").alias("text"), "lang")
    sample = _sample_excerpts(labelled.where(isnotnull("lang")), max_docs)
    if sample is None or not len(sample):
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rank_in_class = np.empty(len(labels), np.int64)
    rank_in_class[np.argsort(labels, kind="stable")] = arrays.concat_ranges(
        0, np.bincount(labels)
    )
    labels, is_holdout = (
        values.repeat(len(_EXCERPT_CHARACTERS))
        for values in (labels, rank_in_class % 5 == 4)
    )
    excerpts = sample["excerpts"].combine_chunks().flatten()

    params = _train_sgd(
        excerpts.filter(~is_holdout),
        labels[~is_holdout],
        len(languages),
        dimensions,
        epochs,
    )
    model = LanguageModel(tuple(languages), *params)
    if not is_holdout.any():
        return model
    return _calibrate_model(
        model,
        excerpts.filter(is_holdout),
        labels[is_holdout],
        precision,
        max_false_rejections,
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each document's `doc_id`, predicted language `lang_pred`, `score` and `rejected` flag.

    Predictions use only the text, without truncation. Rejected texts keep their top prediction, and
    ties are broken by language name. Texts that are null or have no letters are labelled `und`,
    score 0 and are rejected. If `model` is None, every text is `und` and only those with no letters
    are rejected. Rows with a null id are dropped, and the rest are deduplicated by id. Empty input
    gives empty output.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            accepted = chunk["has_letter"].to_numpy(zero_copy_only=False)
            predictions = np.full(len(chunk), UNDETERMINED)
            scores = np.zeros(len(chunk))
            if model:
                logits, coverage, sizes = model.evidence(chunk["text"])
                probs = model.probabilities(logits, sizes)
                predictions = np.where(
                    accepted,
                    np.array(model.languages)[probs.argmax(axis=1)],
                    predictions,
                )
                scores = probs.max(axis=1) * accepted
                accepted = (scores >= model.min_score) & (
                    coverage >= model.min_familiar
                )
            columns = {"lang_pred": predictions, "score": scores, "rejected": ~accepted}
            yield pa.record_batch({"doc_id": chunk["doc_id"]} | columns)

    texts = frames.get_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    texts = texts.withColumn("has_letter", col("text").rlike(_LETTER))
    return texts.mapInArrow(predict, _PREDICTIONS_SCHEMA)


def _sample_excerpts(labelled: DataFrame, max_docs: int) -> pa.Table | None:
    """Return `lang` and `excerpts` at random offsets for a stratified sample of distinct rows."""
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    if not counts:
        return None
    class_size = create_map(*(lit(value) for pair in counts for value in pair))[
        col("lang")
    ]
    excerpts = (
        f"substring(text, 1 + pmod(xxhash64(draw, {n}), greatest(length(text) - {n}, 1)), {n})"
        for n in _EXCERPT_CHARACTERS
    )
    return (
        labelled.withColumn("draw", frames.uniform_hash("text") * class_size)
        .where((col("draw") < 2 * max_docs / len(counts)) & col("text").rlike(_LETTER))
        .select("draw", "lang", array(*map(expr, excerpts)).alias("excerpts"))
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_docs)
        .toArrow()
    )


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as lowercase, space-delimited words, padded so no subword spans two texts."""
    padding = bytes([_TEXT_SEPARATOR]) * max(_SUBWORD_BYTES)
    data, bounds = concat_texts(pc.utf8_lower(texts), b" ", b" " + padding)
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    is_space = letters == SPACE_BYTE
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    return np.delete(letters, extra_spaces).tobytes(), bounds - np.searchsorted(
        extra_spaces, bounds
    )


def _hash_subwords(
    texts: pa.Array, batch_bytes: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets per subword length for each byte in or before a word, with text bounds.

    Processes `batch_bytes` bytes at a time regardless of text length, or all at once if unset.
    """
    data, bounds = _normalize_texts(texts)
    all_windows = sliding_uint64(data)
    batch_bytes = batch_bytes or len(data)
    multipliers = arrays.mix64(np.array(_SUBWORD_BYTES, np.uint64)) | 1
    for offset in range(0, len(data), batch_bytes):
        windows = all_windows[offset : offset + batch_bytes].copy()
        positions = np.flatnonzero(
            (windows & 0xFF != _TEXT_SEPARATOR)
            & (windows >> 8 & 0xFF != _TEXT_SEPARATOR)
        )
        windows = windows.take(positions)
        buckets = np.empty((len(_SUBWORD_BYTES), len(positions)), np.uint64)
        for row, length, multiplier in zip(buckets, _SUBWORD_BYTES, multipliers):
            subwords = windows & ((1 << 8 * length) - 1)
            np.right_shift(subwords * multiplier, 64 - _BUCKET_BITS, out=row)
        yield buckets.view(np.int64), np.searchsorted(positions, bounds - offset)


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, n_languages: int, dimensions: int, epochs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train with mini-batch SGD and linear learning rate decay.

    Returns the embeddings, the softmax weights and a mask of the buckets seen in training.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_languages)).astype(
        np.float32
    )
    seen = np.zeros(len(embeddings), bool)
    steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH)
    for step in range(steps):
        batch = rng.integers(len(labels), size=_BATCH)
        buckets, bounds = next(_hash_subwords(texts.take(batch)))
        seen[buckets] = True
        sizes = np.diff(bounds)
        counts = np.maximum(sizes * len(buckets), 1).astype(np.float32)[:, None]
        averages = (
            arrays.segment_sums(embeddings.take(buckets, axis=0).sum(axis=0), bounds)
            / counts
        )

        errors = arrays.softmax(averages @ weights)
        errors[np.arange(_BATCH), labels[batch]] -= 1
        errors *= 1 - step / steps
        updates = (
            (_EMBEDDING_RATE * errors @ weights.T / counts)
            .repeat(sizes, axis=0)
            .ravel()
        )
        for row in buckets:
            flat_indices = row[:, None] * dimensions + np.arange(dimensions)
            np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates)
        weights -= _WEIGHT_RATE * averages.T @ errors
    return embeddings, weights, seen


def _calibrate_model(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    precision: float,
    max_false_rejections: float,
) -> LanguageModel:
    logits, coverage, sizes = model.evidence(texts)

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, sizes)[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-4).mean()

    grid = product(np.geomspace(0.25, 8, 16), (1, 4, 16, 64, 256))
    model = min(
        (replace(model, sharpness=a, half_length=b) for a, b in grid), key=log_loss
    )

    probs = model.probabilities(logits, sizes)
    order = np.argsort(-probs.max(axis=1))
    scores = probs.max(axis=1)[order]
    is_correct = (probs.argmax(axis=1) == labels)[order]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
    )
    precision_threshold = np.append(scores, 0)[valid_cutoffs.max(initial=-1) + 1]
    max_threshold = (
        np.quantile(scores[is_correct], max_false_rejections) if is_correct.any() else 0
    )
    return replace(
        model,
        min_score=max(model.min_score, float(min(precision_threshold, max_threshold))),
        min_familiar=float(np.quantile(coverage, max_false_rejections)) * 2 / 3,
    )
