"""Tests that language identification is accurate on unseen text and rejects unknown languages."""

import zlib

import pyarrow.parquet as pq
import pytest

from nearpast.llm import queries
from nearpast.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta an el",
    "bb": "sch ung ei tz ü ber an el",
    "cc": "eau oi é que ment ç ne ta",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 60, SYLLABLES[lang]), lang)
        for n in range(120)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("1 2", "digits"),
        ("no label", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)
        )
    )


def collect_predictions(spark, model, texts):
    result = identify_languages(documents(spark, assign_doc_ids(texts)), model)
    return [
        row
        for _, row in sorted(
            collect_by_doc_id(result, "lang_pred", "score", "rejected").items()
        )
    ]


def test_unseen_texts_are_recognized_and_accepted(spark, model):
    labels = list(SYLLABLES) * 50
    texts = [
        generate_text(-n - 1, 6 + n, SYLLABLES[lang]) for n, lang in enumerate(labels)
    ]
    predictions = collect_predictions(spark, model, [*texts, texts[-1].upper()])
    assert [lang for lang, _, _ in predictions] == [*labels, labels[-1]]
    assert sum(rejected for *_, rejected in predictions) <= 1


def test_single_word_scores_are_calibrated(spark, model):
    labels = list(SYLLABLES) * 300
    predictions = collect_predictions(
        spark,
        model,
        [generate_text(n / 3, 1, SYLLABLES[label]) for n, label in enumerate(labels)],
    )
    n_correct = sum(lang == label for (lang, _, _), label in zip(predictions, labels))
    assert abs(sum(score for _, score, _ in predictions) - n_correct) < 0.1 * len(
        labels
    )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(0, 3000, SYLLABLES["aa"])
        + " "
        + generate_text(0, 30_000, SYLLABLES["bb"])
    )
    assert collect_predictions(spark, model, [text])[0][0] == "bb"


def test_unknown_languages_get_a_prediction_but_are_rejected(spark, model):
    texts = [
        generate_text(0, 50, "да не ко ри му"),
        generate_text(0, 50, "中 文 字 山"),
        generate_text(0, 50, "xy wq vv jp"),
    ]
    assert all(
        lang in SYLLABLES and rejected
        for lang, _, rejected in collect_predictions(spark, model, texts)
    )


def test_only_texts_without_a_letter_are_undetermined(spark, model):
    for text, (lang, score, rejected) in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)


def test_handles_empty_training_and_prediction_inputs(spark, model):
    assert train_language_model(spark.createDataFrame([], LABELLED_SCHEMA)) is None
    assert (
        train_language_model(spark.createDataFrame([("1", "aa")], LABELLED_SCHEMA))
        is None
    )
    assert collect_predictions(spark, None, ["a", "1"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert collect_predictions(spark, model, []) == []


def test_trains_on_single_row(spark):
    model = train_language_model(
        spark.createDataFrame([("kalo mine", "aa")], LABELLED_SCHEMA)
    )
    assert collect_predictions(spark, model, ["lo"]) == [("aa", 1, False)]


def test_query_is_accurate_on_held_out_documents(spark, fleet_dir):
    rows = pq.read_table(f"{fleet_dir}/documents.parquet").to_pylist()
    held_out = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    predictions = collect_by_doc_id(
        queries.language_id(spark, fleet_dir).where("held_out"), "lang_pred"
    )
    assert predictions.keys() == held_out.keys()
    assert len(predictions.items() & held_out.items()) >= 0.97 * len(held_out)
