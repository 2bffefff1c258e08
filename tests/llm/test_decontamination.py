"""Tests that injected benchmark items are detected and clean documents are not flagged."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nearpast.llm import latent, queries
from nearpast.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    lcs_length,
    too_short_items,
    build_word_masks,
)
from nearpast.llm.latent import fit_space, split_passages
from nearpast.llm.overlap import OverlapIndex
from nearpast.llm.support.frames import get_document_texts
from nearpast.llm.support.texts import split_plain_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    load_texts,
)

ITEMS_SCHEMA = "item_id long, text string"


def embed_passage(seed, passage, words=90):
    before = generate_text((seed, "before"), seed % 37 + words)
    after = generate_text((seed, "after"), seed % 50)
    return f"{before} {passage} {after}"


def collect_pairs(leaks):
    return set(leaks.select("doc_id", "item_id").collect())


@pytest.mark.parametrize(("n_items", "block_bytes"), [(60, 8000), (1500, 1 << 22)])
def test_detects_copies_and_paraphrases(spark, n_items, block_bytes):
    items = {
        item_id: generate_text(("item", item_id), 12 + item_id % 60)
        for item_id in range(n_items)
    }
    texts = {
        n: embed_passage(n, items[n].upper().replace(" ", ", ")) for n in range(60)
    }
    texts |= {
        100 + n: embed_passage(n, replace_random_words(items[n], n, (12 + n) // 6))
        for n in range(60)
    }
    expected = {(doc_id, doc_id % 100) for doc_id in texts} | {(200, 1), (200, 2)}
    texts[200] = embed_passage(0, f"{items[1]} {items[2]}", words=30_000)
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 300) for n in range(200))], 300)
    )

    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "ka lo"),
        (None, generate_text(0, 40)),
        (1, items[1]),
    ]
    benchmark = spark.createDataFrame([*items.items(), *edge_cases], ITEMS_SCHEMA)
    actual = collect_pairs(
        find_leaks(
            documents(spark, texts),
            benchmark,
            LeakSearchConfig(block_bytes=block_bytes),
        )
    )
    assert actual <= expected
    assert all(100 <= doc_id < 200 for doc_id, _ in expected - actual)
    assert len(actual) >= 0.95 * len(expected)


def test_detects_all_leaks_with_large_benchmark(spark):
    items = {
        item_id: generate_text(("item", item_id), 15 + item_id % 45)
        for item_id in range(10_000)
    }
    texts = {n: embed_passage(n, items[n], 0) for n in range(100)}
    texts |= {
        n: embed_passage(n, " ".join(items[n].split()[1:14]), 0)
        for n in range(100, 300)
    }
    texts |= {
        n: embed_passage(n, replace_random_words(items[n], n, (15 + n % 45) // 4), 0)
        for n in range(300, 400)
    }
    benchmark = spark.createDataFrame(list(items.items()), ITEMS_SCHEMA)
    assert collect_pairs(find_leaks(documents(spark, texts), benchmark)) == {
        (n, n) for n in texts
    }


def test_cosine_search_has_high_recall_against_exhaustive_search(spark):
    items = {
        item_id: generate_text(("item", item_id), 15 + item_id % 40)
        for item_id in range(300)
    }
    texts = {
        n: embed_passage(
            n, replace_random_words(items[n], n, (15 + n % 40) * (n % 5) // 12), 0
        )
        for n in range(150)
    }
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(items.items()), ITEMS_SCHEMA)
    actual = collect_pairs(find_leaks(docs, benchmark))
    exhaustive = collect_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(min_cosine=-2))
    )
    assert len(exhaustive) > 120 and len(actual & exhaustive) >= 0.95 * len(exhaustive)


def test_detects_all_paraphrases_and_quotes_with_small_fit_sample(spark):
    items = {
        item_id: generate_text(("item", item_id), 16 + item_id % 8)
        for item_id in range(3000)
    }
    texts = {
        n: embed_passage(n, replace_random_words(items[n], n, (16 + n % 8) // 4), 0)
        for n in range(300)
    }
    texts |= {
        n: embed_passage(n, " ".join(items[n].split()[1:14]), 0)
        for n in range(300, 600)
    }
    benchmark = spark.createDataFrame(list(items.items()), ITEMS_SCHEMA)
    leaks = find_leaks(
        documents(spark, texts), benchmark, LeakSearchConfig(fit_passages=20)
    )
    assert collect_pairs(leaks) == {(n, n) for n in texts}


def test_partial_match_requires_answer_or_verbatim_quote(spark):
    question = generate_text("question", 40)
    partial = " ".join(word for i, word in enumerate(question.split()) if i % 3)
    texts = {
        1: embed_passage(1, f"{partial} so it is forty two"),
        2: embed_passage(2, partial),
        3: "forty two",
    }
    texts[4] = embed_passage(4, " ".join(question.split()[9:23]))
    texts |= {n: generate_text(n, 200) for n in range(10, 60)}
    benchmark = spark.createDataFrame(
        [(7, question, "Forty-two")], f"{ITEMS_SCHEMA}, answer string"
    )
    assert collect_pairs(find_leaks(documents(spark, texts), benchmark)) == {
        (1, 7),
        (4, 7),
    }


def test_short_and_cjk_items_are_matched_or_reported_as_too_short(spark):
    # Synthetic questions and answers.
    items = [
        (1, "Who built the Kalo bridge?", "Mine Suta of Ripo"),
        (2, "小明有三个苹果，又买了五个，现在一共有几个？", None),
        (3, "たろうは赤いリンゴを三つ買いました。残りはいくつですか。", None),
        (4, "Is it?", "Yes"),
        (5, None, None),
    ]
    texts = {
        1: embed_passage(1, "WHO built the Kalo bridge? Answer: Mine Suta, of Ripo."),
        2: f"今天的练习是{items[1][1].replace('，', ', ')}请写出过程",
        3: f"今日の問題{items[2][1]}答えを書きなさい",
        4: embed_passage(4, "Is it? Yes"),
        5: embed_passage(5, "Who built the Kalo bridge? Nobody of Ripo knows."),
        6: "小明今天没有买苹果，他在家里看书。",
    }
    benchmark = spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    with pytest.warns(UserWarning, match="too short to judge: 2"):
        assert collect_pairs(find_leaks(documents(spark, texts), benchmark)) == {
            (1, 1),
            (2, 2),
            (3, 3),
        }
    assert sorted(too_short_items(benchmark).collect()) == [(4,), (5,)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b " * 9]), (["a b"], []), (["a b"], ["?"])]
)
def test_returns_no_leaks_without_documents_or_usable_items(spark, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    assert find_leaks(documents(spark, assign_doc_ids(texts)), benchmark).isEmpty()


def test_query_flags_verbatim_leaks_in_stored_documents(spark, fleet_dir):
    items = load_texts(fleet_dir, "benchmark")
    verbatim = {
        doc_id: [item_id for item_id, item in sorted(items.items()) if item in text]
        for doc_id, text in load_texts(fleet_dir).items()
    }
    actual = collect_by_doc_id(
        queries.decontamination(spark, fleet_dir), "contaminated", "item_ids"
    )
    assert actual == {
        doc_id: (bool(item_ids), item_ids) for doc_id, item_ids in verbatim.items()
    }


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [
        generate_text(seed % 7, 32) + " " + generate_text(seed, 16)
        for seed in range(100)
    ]
    words = split_plain_words(pa.array(texts))
    space = fit_space(
        get_document_texts(documents(spark, assign_doc_ids(texts))),
        words,
        rank=10,
        sample=1000,
    )
    terms = split_passages(words, space.slots).terms
    matrix = np.array(
        [np.bincount(row, minlength=len(space.idf)) * space.idf for row in terms]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    components = space.vectors[1:] / space.idf[1:, None]
    optimal_norm = np.linalg.norm(np.linalg.svd(matrix, compute_uv=False)[:10])
    assert np.linalg.norm(matrix[:, 1:] @ components) > 0.98 * optimal_norm


@pytest.mark.parametrize("max_gram_terms", [0, 5000])
def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch, max_gram_terms):
    monkeypatch.setattr(latent, "_MAX_GRAM_TERMS", max_gram_terms)
    monkeypatch.setattr(latent, "_ROWS_AT_ONCE", 100)
    items = [generate_text(seed, 40, "ka lo mi ne") for seed in range(30)]
    texts = [*items, "ka lo lo " * 600_000]
    item_words = split_plain_words(pa.array(items))
    docs = get_document_texts(documents(spark, assign_doc_ids(texts)))
    space = fit_space(
        docs, item_words, rank=400, sample=LeakSearchConfig().fit_passages
    )

    def mean_gram_matrix(words):
        terms, counts = np.unique(
            split_passages(words, space.slots).terms, axis=0, return_counts=True
        )
        rows = np.array(
            [np.bincount(row, minlength=len(space.idf)) * space.idf for row in terms]
        )
        rows = rows[:, 1:] / np.linalg.norm(rows, axis=1, keepdims=True)
        return (rows.T * counts) @ rows / counts.sum()

    gram = mean_gram_matrix(item_words) + 0.5 * mean_gram_matrix(
        split_plain_words(pa.array(texts))
    )
    components = (space.vectors[1:] / space.idf[1:, None])[:, :20]
    top_eigenvalues = np.linalg.eigvalsh(gram)[::-1][:20]
    assert np.allclose(gram @ components, components * top_eigenvalues, atol=1e-5)


@pytest.mark.parametrize("length", [40, 100])
def test_overlap_filter_prunes_only_regions_that_cannot_match(length):
    item = [f"w{i}" for i in range(length)]
    item_words = split_plain_words(pa.array([" ".join(item)]))
    ones = np.ones(1, np.int64)
    index = OverlapIndex(
        item_words, np.zeros(length), length // 2 * ones, 13, 0 * ones, 200 * ones
    )
    texts = [item[::2], item[-13:], [*item[:3], "other"] * 30, ["other"] * 50, []]
    words = split_plain_words(pa.array(map(" ".join, texts)))
    zeros = np.zeros(len(texts), np.int64)
    is_candidate = index.may_qualify(words, np.arange(len(texts)), zeros, zeros)
    assert is_candidate.tolist() == [True, True, False, False, False]


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices("abcd", k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for word in left:
            prev_row, row = row, [0]
            for j, other in enumerate(right):
                row.append(
                    prev_row[j] + 1 if word == other else max(prev_row[j + 1], row[-1])
                )
        assert lcs_length(build_word_masks(left), len(left), right) == row[-1]
