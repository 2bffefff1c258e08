"""Suffix-sort deduplication removes the same bytes as brute-force substring counting."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from nearpast.llm import queries
from nearpast.llm.suffix_dedup import find_repeated_passages, remove_repeated_strings
from nearpast.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    load_texts,
)


def brute_force(texts, size):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + size]
        for data in encoded_texts.values()
        for i in range(len(data) - size + 1)
    )
    result = {}
    for doc_id, data in encoded_texts.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            kept_bytes,
        )
    return result


def brute_force_passages(texts, size):
    tokenized_texts = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    counts = Counter(
        words[i : i + size]
        for words in tokenized_texts.values()
        for i in range(len(words) - size + 1)
    )
    result = {}
    for doc_id, words in tokenized_texts.items():
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - size + 1):
            if counts[words[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        if any(duplicate_mask):
            result[doc_id] = [
                match.span() for match in re.finditer(b"\1+", duplicate_mask)
            ]
    return result


def repeats(size):
    """Generate texts with near-threshold repeats, self-overlaps, duplicates and binary alphabets."""
    rng = random.Random(size)
    source = generate_text("source", 3 * size)
    texts = [*EDGE_CASE_TEXTS, "y" * size, "z" * (size + 1), "ab" * size, "é😀" * size]
    for i in range(60):
        shared = generate_text(i, size)[: size - 2 + i % 5]
        texts += [
            f"{generate_text(-i, i)}<{shared}>",
            f"[{shared}]{generate_text(i / 7, i)}",
        ]
    for i in range(80):
        start = rng.randrange(len(source))
        texts.append(f"{i}{source[start : start + rng.randrange(size, 2 * size)]}{i}")
    texts += [f"{i} {generate_text('hot', size // 3)} {i}" for i in range(150)]
    texts += [generate_text("copy", size)] * 40 + [
        replace_random_words(generate_text("near", 2 * size), n, 8) for n in range(4)
    ]
    texts.append("".join(rng.choices("01", k=900)))
    texts.append("".join("pq"[n.bit_count() % 2] for n in range(1400)))
    long_text = generate_text("long", 50_000)
    text_to_split = generate_text("halves", size)[: size + 2]
    texts += [
        long_text,
        long_text[(1 << 17) - size : (1 << 17) + size],
        text_to_split,
        text_to_split[:9],
        text_to_split[9:],
    ]
    return assign_doc_ids(texts)


@pytest.mark.parametrize(
    ("size", "bucket_size"), [(400, 1 << 17), (13, 400), (50, 100)]
)
def test_removed_bytes_match_brute_force(spark, without_broadcasts, size, bucket_size):
    texts = repeats(size)
    result_df = remove_repeated_strings(documents(spark, texts), size, bucket_size)
    assert collect_by_doc_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, size
    )


def test_query_matches_brute_force_on_stored_documents(spark, fleet_dir):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force(
            load_texts(fleet_dir), 400
        ).items()
    }
    result_df = queries.run_suffix_dedup(spark, fleet_dir)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_removal_threshold_counts_bytes_not_words(spark):
    short_text, long_text = (
        " ".join(f"{n:0{digits}}" for n in range(60)) for digits in (5, 6)
    )
    result_df = remove_repeated_strings(
        documents(spark, dict(enumerate([short_text, long_text] * 2))), 400
    )
    expected = [(359, short_text.encode()), (419, b"")] * 2
    assert collect_by_doc_id(result_df, "n_bytes", "kept") == dict(enumerate(expected))


@pytest.mark.parametrize(("size", "bucket_size"), [(51, 1 << 17), (4, 400), (13, 100)])
def test_repeated_passages_match_brute_force(
    spark, without_broadcasts, size, bucket_size
):
    texts = [
        *repeats(6 * size).values(),
        "y " * size,
        "z " * (size + 1),
        "é 😀 " * size,
    ]
    for i in range(60):
        shared = generate_text(f"shared {i}", size - 2 + i % 5)
        texts += [
            f"{generate_text(-i, i)} {shared}",
            shared.replace(" ", " \n"),
            shared.upper(),
        ]
    words = generate_text("many words", 20_000).split()
    texts += [" ".join(words), " ".join(words[(1 << 14) - size : (1 << 14) + size])]
    texts = assign_doc_ids(texts)
    result_df = find_repeated_passages(documents(spark, texts), size, bucket_size)
    assert collect_by_doc_id(result_df, "spans") == brute_force_passages(texts, size)


@pytest.mark.parametrize(
    "texts", [[], [None, "", " \n"], [generate_text("alone", 200)]]
)
def test_no_repeated_passages(spark, texts):
    assert find_repeated_passages(documents(spark, assign_doc_ids(texts))).isEmpty()


def test_query_reports_repeated_passages_below_removal_threshold(spark, tmp_path):
    passage_50, passage_51 = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in [("a", 50), ("b", 51)]
    )
    texts = [
        f"one {passage_51} two",
        f"{passage_51} three",
        f"four {passage_50}",
        f"{passage_50} five",
        None,
    ]
    documents(spark, dict(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.run_suffix_dedup(spark, str(tmp_path))
    expected = [(0, 51), (0, 51), (0, 0), (0, 0), (0, 0)]
    assert collect_by_doc_id(result_df, "n_removed", "n_repeated_words") == dict(
        enumerate(expected)
    )


def test_no_documents(spark):
    assert remove_repeated_strings(documents(spark, {})).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_sorts_rows_with_many_ties(count):
    tokens = (
        np.random.default_rng(count).integers(5, size=(count, 4)).astype(np.uint64)
        << 61
    )
    sorted_indices = multikey_quicksort(tokens)
    assert sorted(sorted_indices) == list(range(count))
    assert tokens[sorted_indices].tolist() == sorted(tokens.tolist())
