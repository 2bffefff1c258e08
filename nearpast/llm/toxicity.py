"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression over the words of a text and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models weight them by how
well they generalize to unseen text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, xxhash64

from nearpast.functions.fields import quoted
from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import iter_chunks, sliding_uint64, split_plain_words
from nearpast.plans.lineage import materialize, scratch

# Keywords for assigning categories when only a binary toxicity label is available.
SEED_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
}

_STEM_BYTES = 4
_SCREEN_BITS = 20
# Feature selection: the G-test threshold, and the minimum and maximum features per model.
_MIN_G = 20.0
_MIN_FEATURES = 16
_MAX_FEATURES = 4096
_PENALTY, _STEPS = 0.2, 300


class CategoryModel(NamedTuple):
    """One category's model: weights for its `features`, the preceding categories, and a bias."""

    features: np.ndarray
    weights: np.ndarray

    def predict(
        self, rows: np.ndarray, features: np.ndarray, prev_probs: np.ndarray
    ) -> np.ndarray:
        """Predict probabilities from distinct (row, feature) pairs and preceding model outputs."""
        feature_weights, chain_weights = np.split(self.weights, [len(self.features)])
        scores = np.append(feature_weights, 0)[
            arrays.find_in_sorted(self.features, features)
        ]
        return _sigmoid(
            np.bincount(rows, scores, len(prev_probs))
            + _with_bias(prev_probs) @ chain_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models in prediction order."""

    links: dict[str, CategoryModel]


def with_seeded_categories(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Add category flags to `labels` (`doc_id`, `toxic`) by matching seed words in toxic texts.

    Use this when category labels are unavailable. Rows with a null id or label are dropped, as are
    toxic rows with no matching document.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    toxic = frames.broadcast_if_small(labels.where("toxic != 0"))
    patterns = {
        name: "|".join(map(re.escape, words)) for name, words in seed_words.items()
    }
    matches = {
        name: col("text").rlike(rf"(?iU)\b({words})\b")
        for name, words in patterns.items()
    }
    categorized = (
        frames.get_document_texts(docs).join(toxic, "doc_id").withColumns(matches)
    )
    flags = (col(quoted(name)).cast("int") for name in seed_words)
    categorized = materialize(
        categorized.select("doc_id", "toxic", *flags), "categories"
    )
    return categorized.union(
        labels.where("toxic = 0").withColumns(dict.fromkeys(seed_words, lit(0)))
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_docs: int = 20_000,
    max_features: int = 4_000_000,
) -> ClassifierChain:
    """Train one model per category, in order. `labels` has `doc_id` and a 0/1 column for each.

    Training uses a random sample of at most `max_docs` labelled documents, whose counts of distinct
    words and stems sum to at most `max_features`. A null label excludes a row from that category
    only, and conflicting labels resolve to 1. A category with no positive rows is never predicted.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs a category, and at least two folds")
    sample = _sample_labelled_docs(docs, labels, categories, max_docs, max_features)
    hashes, offsets = arrays.from_lists(sample["features"])
    encoded = pa.array(hashes.view(np.uint64)).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    rows = arrays.parent_indices(np.diff(offsets)).astype(np.int32)
    fold_ids = sample["text_hash"].to_numpy() % num_folds

    models = {}
    prev_probs = np.empty((len(sample), 0))
    for i, category in enumerate(categories):
        targets = sample[f"label_{i}"].to_numpy()
        out_of_fold = np.zeros(len(sample))
        for held_out in (fold_ids == fold for fold in range(num_folds)):
            model = _fit_category_model(
                rows, columns, prev_probs, np.where(held_out, np.nan, targets)
            )
            mask = np.isin(columns, model.features, kind="table")
            out_of_fold[held_out] = model.predict(
                rows[mask], columns[mask], prev_probs
            )[held_out]
        model = _fit_category_model(rows, columns, prev_probs, targets)
        order = np.argsort(vocabulary[model.features])
        weights = np.append(model.weights[order], model.weights[len(order) :])
        models[category] = CategoryModel(vocabulary[model.features][order], weights)
        prev_probs = np.column_stack([prev_probs, out_of_fold])
    return ClassifierChain(models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each document, returning `doc_id` and a `p_<category>` probability per category.

    Each word counts once regardless of frequency, so document length can't dilute the score. Null
    or empty text scores the same as text with no known words. Rows are deduplicated by `doc_id`,
    null ids are dropped, and other columns are ignored. Empty input yields an empty result.
    """
    prob_cols = [f"p_{category}" for category in chain.links]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.unique(
            np.concatenate([model.features for model in chain.links.values()])
        )
        prefilter = np.zeros(1 << _SCREEN_BITS, bool)
        prefilter[vocabulary >> 64 - _SCREEN_BITS] = True
        for chunk in iter_chunks(batches):
            features, offsets = _extract_features(chunk["text"])
            candidate_idx = np.flatnonzero(prefilter[features >> 64 - _SCREEN_BITS])
            columns = arrays.find_in_sorted(vocabulary, features[candidate_idx])
            rows = np.searchsorted(offsets, candidate_idx, "right") - 1
            pairs = np.unique((rows << 32 | columns)[columns >= 0])
            probs = np.empty((len(chunk), 0))
            for model in chain.links.values():
                category_probs = model.predict(
                    pairs >> 32, vocabulary[pairs & 0xFFFFFFFF], probs
                )
                probs = np.column_stack([probs, category_probs])
            yield pa.record_batch([chunk["doc_id"], *probs.T], ["doc_id", *prob_cols])

    schema = ", ".join(
        ["doc_id long", *(f"{quoted(name)} double" for name in prob_cols)]
    )
    return _get_valid_utf8_texts(docs).mapInArrow(predict, schema)


def _get_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return frames.get_document_texts(docs).withColumn("text", make_valid_utf8("text"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleaved word and stem hashes, and the per-text offsets."""
    words = split_plain_words(texts)
    stems = arrays.mix64(
        sliding_uint64(words.data)[words.starts] << 64 - 8 * _STEM_BYTES
    )
    stems = np.where(words.ends - words.starts > _STEM_BYTES, stems, words.hashes)
    return np.column_stack([words.hashes, stems]).ravel(), 2 * words.bounds


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_docs: int,
    max_features: int,
) -> pa.Table:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, offsets = _extract_features(chunk["text"])
            per_doc = (
                np.sort(hashes[start:end].view(np.int64))
                for start, end in pairwise(offsets)
            )
            distinct = [values[arrays.run_bounds(values)[:-1]] for values in per_doc]
            yield chunk.drop_columns("text").append_column(
                "features", pa.array(distinct)
            )

    targets = (
        F.max(col(quoted(name)).cast("boolean")).cast("double").alias(f"label_{i}")
        for i, name in enumerate(categories)
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(*targets)
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = frames.sample_by_id(labelled, "doc_id", max_docs)
    # Folds are assigned by text hash so that duplicate texts can't leak across folds.
    texts = _get_valid_utf8_texts(docs).join(broadcast(sampled), "doc_id")
    texts = texts.withColumns(
        {"draw": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    )
    with scratch(docs.sparkSession, "toxicity") as store:
        featurized = store(
            texts.mapInArrow(featurize, f"{schema}, features array<long>")
        )
        sizes = (
            featurized.select("draw", F.size("features").alias("n"))
            .toArrow()
            .sort_by("draw")
        )
        over_limit = sizes["draw"].to_numpy()[
            sizes["n"].to_numpy().cumsum() > max_features
        ]
        if len(over_limit):
            featurized = featurized.where(col("draw") < int(over_limit[0]))
        return featurized.toArrow().sort_by("draw")


def _fit_category_model(
    rows: np.ndarray, columns: np.ndarray, prev_probs: np.ndarray, targets: np.ndarray
) -> CategoryModel:
    """Fit a sparse logistic regression by projected gradient descent, ignoring NaN targets.

    Word weights are non-negative, so surrounding benign text can't mask toxic words.
    """
    is_labelled = ~np.isnan(targets)
    if not (targets == 1).any():
        return CategoryModel(
            np.empty(0, np.int64), np.append(np.zeros(prev_probs.shape[1]), -np.inf)
        )
    features = _select_features(targets[rows], columns, targets[is_labelled])
    mask = np.isin(columns, features, kind="table") & is_labelled[rows]
    rows, columns = rows[mask], np.searchsorted(features, columns[mask])
    dense = _with_bias(prev_probs) * is_labelled[:, None]

    def forward(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, weights[columns], len(is_labelled))
            + dense @ weights[len(features) :]
        )

    def backward(row_grads: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, row_grads[rows], len(features)), row_grads @ dense
        )

    # A diagonal bound on the curvature gives each weight a step size that can't overshoot.
    weights = lookahead = np.zeros(len(features) + dense.shape[1])
    curvature = backward(forward(weights + 1)) / 4 + 1e-9
    for step in range(_STEPS):
        gradient = backward(np.nan_to_num(_sigmoid(forward(lookahead)) - targets))
        updated = lookahead - gradient / curvature
        updated[:-1] = np.maximum(updated[:-1] - _PENALTY / curvature[:-1], 0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return CategoryModel(features, weights)


def _select_features(
    pair_targets: np.ndarray, columns: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Select the most significant features, by G-test, that occur mostly in positive rows."""
    size = columns.max(initial=-1) + 1
    positive, negative = (
        np.bincount(columns[pair_targets == label], minlength=size) for label in (1, 0)
    )
    features = np.flatnonzero(positive > negative)
    counts = np.stack([positive[features], negative[features]])
    expected = np.outer([targets.mean(), 1 - targets.mean()], counts.sum(axis=0))
    g = 2 * (
        counts * np.log(np.maximum(counts, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    num_selected = np.clip((g >= _MIN_G).sum(), _MIN_FEATURES, _MAX_FEATURES)
    return np.sort(features[np.argsort(-g, kind="stable")[:num_selected]])


def _with_bias(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([inputs, np.ones(len(inputs))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
