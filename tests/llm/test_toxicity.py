"""Tests for the toxicity classifier chain: held-out predictions and label dependencies."""

import random

import pyarrow.parquet as pq
import pytest

from nearpast.llm import queries
from nearpast.llm.toxicity import score_toxicity, train_chain, with_seeded_categories
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

# Made-up words that stand in for toxic ones.
TOXIC_WORDS = {
    "insult": ["grobnik", "zwatt", "flurp"],
    "threat": ["skewerate", "bonkify", "smoosh"],
}
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def corpus(num_docs):
    rng, texts, labels = random.Random(0), {}, []
    for doc_id in range(num_docs):
        flags = [int(rng.random() < 0.12) for _ in TOXIC_WORDS]
        injected_words = [
            rng.choice(words)
            for words, flag in zip(TOXIC_WORDS.values(), flags)
            if flag
        ]
        texts[doc_id] = " ".join(
            [generate_text(doc_id, rng.randrange(5, 300)), *injected_words]
        )
        labels.append((doc_id, *flags, max(flags)))
    return texts, labels


def predict_flags(spark, texts, chain):
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts), chain), *(f"p_{c}" for c in CATEGORIES)
    )
    assert all(0 <= p <= 1 for probabilities in scores.values() for p in probabilities)
    return sorted(
        (doc_id, *(int(p >= 0.5) for p in probabilities))
        for doc_id, probabilities in scores.items()
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = corpus(900)
    edge_case_labels = [
        labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (10**12, 1, 1, 1),
        (-1, 0, 0, 0),
    ]
    labels_df = spark.createDataFrame(labels[:600] + edge_case_labels, LABELS_SCHEMA)
    return train_chain(documents(spark, texts | {-1: None}), labels_df, CATEGORIES)


def test_predicts_categories_for_unlabelled_documents(spark, chain):
    texts, labels = corpus(900)
    assert predict_flags(spark, texts, chain)[600:] == labels[600:]


def test_last_classifier_depends_on_earlier_categories(chain):
    assert (chain.links["toxic"].weights[-3:-1] > 1).all()


def test_flags_long_toxic_text_but_not_edge_case_texts(spark, chain):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 30_000),
                generate_text(0, 30_000) + " GROBNIKS, Zwatt!",
            ]
        )
    )
    *clean_flags, toxic_flags = (
        flags for _, *flags in predict_flags(spark, texts, chain)
    )
    assert clean_flags == [[0, 0, 0]] * len(clean_flags) and toxic_flags == [1, 0, 1]


def test_training_respects_max_features(spark):
    texts, labels = corpus(60)
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    chain = train_chain(docs_df, labels_df, CATEGORIES, max_features=0)
    assert not any(len(classifier.features) for classifier in chain.links.values())


def test_empty_training_set_predicts_non_toxic(spark):
    chain = train_chain(
        documents(spark, {}), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert predict_flags(spark, {1: "grobnik"}, chain) == [(1, 0, 0, 0)]
    assert predict_flags(spark, {}, chain) == []


def test_seed_words_categorize_only_toxic_documents(spark):
    docs_df = documents(
        spark, {1: "You Zwatt.", 2: "zwatt", 3: "zwatté smoosh", 4: None}
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (3, 1), (4, 1), (5, None)], "doc_id long, toxic int"
    )
    actual = collect_by_doc_id(
        with_seeded_categories(docs_df, labels_df, TOXIC_WORDS), *CATEGORIES
    )
    assert actual == {1: (1, 0, 1), 2: (0, 0, 0), 3: (0, 1, 1), 4: (0, 0, 1)}


def test_query_meets_accuracy_threshold_on_stored_labels(spark, fleet_dir):
    predictions = collect_by_doc_id(
        queries.compute_toxicity_scores(spark, fleet_dir), "toxic"
    )
    labels = pq.read_table(f"{fleet_dir}/labels.parquet").to_pylist()
    assert sum(
        predictions[row["doc_id"]] == row["toxic"] for row in labels
    ) >= 0.93 * len(labels)
