"""Tests that the Jaccard join yields the same connected components as an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from nearpast.llm import jaccard_join, queries
from nearpast.llm.jaccard_join import find_near_duplicate_groups, similar_pairs
from nearpast.llm.prefixes import compute_signatures
from nearpast.llm.shingles import TOKEN_BITS
from nearpast.llm.support.components import connected_components
from nearpast.plans.lineage import scratch
from nearpast.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    load_texts,
)


def build_shingle_sets(texts, width=5):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return sets


def brute_force(texts, width=5, percent=75):
    sets, roots = build_shingle_sets(texts, width), {doc_id: doc_id for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        low, high = sorted((roots[a], roots[b]))
        if (
            low != high
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {doc_id: (len(sets[doc_id]), roots[doc_id]) for doc_id in texts}


def make_near_duplicate_corpus():
    """Build borderline and chained near-duplicates, shared passages, short and repetitive texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b C",
        "a\tB  c\n",
        "a b c d",
        "É a",
        "é a",
    ]
    texts += ["a " * 9, "a " * 5]
    for size in (12, 35, 68, 140, 400):
        base = generate_text(size, size)
        texts += [
            replace_random_words(base, (size, i), i % (3 + size // 40))
            for i in range(45)
        ]
    words = generate_text("chain", 300).split()
    texts += [" ".join(words[start : start + 74]) for start in range(0, 220, 10)]
    texts += [" ".join(words[:length]) for length in range(5, 24)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, 8 + seed % 25)}"
        for seed in range(60)
    ]
    texts += [
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 0, 500),
    ]
    random.Random(0).shuffle(texts)
    return assign_doc_ids(texts)


@pytest.mark.parametrize(
    ("width", "percent", "lane"), [(5, 75, 4000), (2, 90, 1 << 18)]
)
def test_groups_match_brute_force(spark, without_broadcasts, width, percent, lane):
    texts = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(documents(spark, texts), width, percent, lane)
    assert collect_by_doc_id(groups, "n_shingles", "component_id") == brute_force(
        texts, width, percent
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_corpus()
    first_doc_ids = {}
    expected = []
    for doc_id, shingles in sorted(build_shingle_sets(texts).items()):
        if (
            shingles
            and (first := first_doc_ids.setdefault(frozenset(shingles), doc_id))
            != doc_id
        ):
            expected.append((first, doc_id, 1.0))
    for (set_a, a), (set_b, b) in combinations(first_doc_ids.items(), 2):
        if 4 * (overlap := len(set_a & set_b)) >= 3 * (
            union := len(set_a) + len(set_b) - overlap
        ):
            expected.append((a, b, overlap / union))
    pairs = similar_pairs(documents(spark, texts), lane_tokens=8000)
    assert sorted(pairs.collect()) == sorted(expected)


def test_query_matches_brute_force_on_stored_documents(spark, fleet_dir):
    actual = collect_by_doc_id(
        queries.jaccard_join(spark, fleet_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force(load_texts(fleet_dir))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, {})).isEmpty()


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_similar_sets_share_a_signature_in_every_token_class(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        n_shared = int(rng.integers(1, 150))
        n_extra = n_shared * 100 // percent - n_shared
        levels = rng.choice(
            [2, 9, 32, 35, 37, 44], n_shared + n_extra, p=rng.dirichlet([0.3] * 6)
        )
        tokens = levels << TOKEN_BITS | rng.integers(1 << TOKEN_BITS, size=len(levels))
        if rng.random() < 0.5:
            tokens = np.sort(tokens)[::-1]
        split = n_shared + int(rng.integers(n_extra // 2 + 1))
        smaller = tokens[:split]
        larger = np.append(tokens[:n_shared], tokens[split:])
        hashes, indexed = compute_signatures(np.sort(smaller), len(smaller), percent)
        assert set(hashes[indexed]) & set(
            compute_signatures(np.sort(larger), len(larger), percent)[0]
        )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with scratch(spark, "test") as store:
        roots = connected_components(edges_df, store).collect()
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 400), 500], 200
    )
    assert sorted(roots) == sorted(expected.items())


def test_verification_of_skewed_pivot_is_spread_across_partitions(
    spark, without_broadcasts
):
    sets = spark.range(8000).selectExpr(
        "id AS doc_id", "9 AS n_shingles", "sequence(1, 8) shared"
    )
    members = sets.selectExpr("doc_id DIV 8000 AS pivot", "doc_id", "1 AS count")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges = jaccard_join._verify_top_candidates(
            members, sets, percent=75, lane=1 << 15
        )
        sizes = [
            size for _, size in edges.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2 * 7999 - 1 and max(sizes) < sum(sizes) / 4
