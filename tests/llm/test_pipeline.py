"""Tests that each stage drops the bad documents it targets and clean documents reach packing."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nearpast.llm import decontamination
from nearpast.llm.queries import END_OF_DOCUMENT, TOKENIZER
from nearpast.plans.lineage import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 40)
FOOTER = "kalo mine\nsuta ripo"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
    60: f"{generate_text(60, 150)}\n{FOOTER}",
    61: generate_text("long", 20_000),
}
TRIMMED_DOCS = {70: f"{generate_text(70, 150)}\n{FOOTER}"}
BAD_DOCS_BY_STAGE = {
    "language_id": {
        100: None,
        101: "",
        102: "1 2 3",
        103: generate_text(0, 50, "да не ко ри му"),
    },
    "line_dedup": {200: CLEAN_DOCS[1]},
    "jaccard_join": {
        300: replace_random_words(CLEAN_DOCS[2], 0, 2),
        301: replace_random_words(CLEAN_DOCS[2], 1, 2),
    },
    "decontamination": {
        400: f"{generate_text(400, 70)} {ITEM} {generate_text(401, 70)}"
    },
}


def write_tables(spark, data_dir, texts):
    rows = [
        (i, text, "aa" if i in CLEAN_DOCS else None, None, None)
        for i, text in texts.items()
    ]
    docs = spark.createDataFrame(
        rows + rows[:2] + [(None, *row[1:]) for row in rows[:1]], DOCUMENTS_SCHEMA
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | TRIMMED_DOCS
        | {
            i: text
            for bad_docs in BAD_DOCS_BY_STAGE.values()
            for i, text in bad_docs.items()
        }
    )
    write_tables(spark, tmp_path, texts)
    docs, remaining_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), set(
        texts
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, str(tmp_path)), name
        )
        remaining_ids -= BAD_DOCS_BY_STAGE[name].keys()
        assert (
            docs.dtypes == input_dtypes
            and collect_by_doc_id(docs, "text").keys() == remaining_ids
        ), name

    expected = CLEAN_DOCS | {70: generate_text(70, 150)}
    assert collect_by_doc_id(docs, "text", "n_chars") == {
        i: (text, len(text)) for i, text in expected.items()
    }
    assert {
        row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()
    } == remaining_ids


@pytest.mark.parametrize("texts", [{}, {1: CLEAN_DOCS[1]}])
def test_handles_empty_or_single_document_corpus(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts)
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [row.doc_id for row in chunks] == list(texts)


def test_failed_job_resumes_and_writes_token_ids_of_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise OSError("a crash made up for the test")

    def run_with_failing_stages(*names):
        patched = [
            (name, failing_stage if name in names else stage) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched)
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    write_tables(spark, tmp_path, {60: CLEAN_DOCS[60], 100: None} | TRIMMED_DOCS)
    with pytest.raises(OSError, match="made up"):
        run_with_failing_stages("jaccard_join")
    run_with_failing_stages("language_id", "line_dedup")

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/out/sequences").collect()
    cleaned = {60: CLEAN_DOCS[60], 70: generate_text(70, 150)}
    expected = []
    for doc_id in sequence.doc_ids:
        expected += tokenizer.encode(cleaned.pop(doc_id), add_special_tokens=False).ids
        expected.append(END_OF_DOCUMENT)
    assert sequence.ids == expected and not cleaned


def test_drop_repeated_lines_does_not_broadcast_line_tables(spark, broadcast_keys):
    rows = [(n, f"own {n}\n{FOOTER}", "en", "web", 0) for n in range(3)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    result = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert collect_by_doc_id(result, "text") == {
        0: f"own 0\n{FOOTER}",
        1: "own 1",
        2: "own 2",
    }
    assert broadcast_keys - {"kind"} == {"_range"}


def test_drop_benchmark_leaks_fits_latent_space_on_full_corpus(
    spark, tmp_path, monkeypatch
):
    sample_args = []
    original_fit_space = decontamination.fit_space

    def fit_space_spy(texts, item_words, rank, sample):
        sample_args.append(sample)
        return original_fit_space(texts, item_words, rank, sample)

    monkeypatch.setattr(decontamination, "fit_space", fit_space_spy)
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(
        [(0, CLEAN_DOCS[0]), (1, ITEM)], "doc_id long, text string"
    )
    result = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert collect_by_doc_id(result, "text") == {0: CLEAN_DOCS[0]} and sample_args == [
        None
    ]
