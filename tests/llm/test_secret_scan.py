"""Tests that trigram index filtering produces no false negatives for any rule."""

import hashlib
import random
import re

import pytest

from nearpast.llm import queries
from nearpast.llm.secret_scan import (
    RULES,
    Rule,
    candidates,
    find_secrets,
    build_trigram_index,
)
from nearpast.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    generate_text,
    load_texts,
)

# All of these credentials are fake test data.
FRAGMENTS = [
    *(
        "password=hunter22",
        "API_KEY' : 'abc/def+1",
        "token=token:abcdefg",
        "Secret = short",
    ),
    *(
        "paſſword=abcdefgh",
        "toKen=abcdefgh",
        "apikey:" + "0f" * 15,
        "ab" * 12,
        "c" * 23,
    ),
    *(
        "AKIA" + "EXAMPLE0" * 2,
        "AKIAAKIA" + "X" * 11,
        "ghp_" + "x" * 36,
        "xoxb-made-up-token",
    ),
    *(
        "-----BEGIN FAKE PRIVATE KEY-----",
        "db://me:nothing@host",
        "sk_live_" + "z" * 16,
    ),
    *("eyJmadeupaa.eyJmadeupbb.madeupcc", "AIza" + "y" * 35, " ", " ", "\n", "é😀İ"),
]
BASE_DEFINITIONS = [
    Rule("assign", RULES[0].pattern, 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text, rules):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def corpus():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(7))) for _ in range(200)]
    return assign_doc_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "é" + generate_text(0, 30_000) + " token=abcdef" * 3000,
        ]
    )


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def test_query_matches_full_scan(spark, fleet_dir, tmp_path):
    texts = corpus() | {
        doc_id + 1: text for doc_id, text in load_texts(fleet_dir).items()
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {}
    for doc_id, text in texts.items():
        base_spans, all_spans = (
            ",".join(
                f"{kind}:{start}:{end}" for kind, start, end in brute_force(text, rules)
            )
            for rules in (BASE_DEFINITIONS, RULES)
        )
        counts = (base_spans.count(rule.kind) for rule in BASE_DEFINITIONS)
        expected[doc_id] = (
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )
    result = queries.run_secret_scan(spark, str(tmp_path))
    assert (
        collect_by_doc_id(
            result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )


def test_stored_index_supports_arbitrary_rules(spark, without_broadcasts, tmp_path):
    texts = corpus()
    docs = documents(spark, texts)
    build_trigram_index(docs).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    rules = [*RULES[3:], Rule("hunter", r"hunt(er|ing)\d+")]
    expected = {
        (i, *span) for i, text in texts.items() for span in brute_force(text, rules)
    }
    assert set(find_secrets(docs, rules, index).collect()) == expected

    candidate_docs = collect_by_doc_id(
        candidates(index, {"hunter": build_trigram_query(rules[-1].pattern)}), "kinds"
    )
    assert set(candidate_docs) == {
        doc_id for doc_id, text in texts.items() if "hunter" in (text or "")
    }


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, {})).isEmpty()


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigrams_in(build_trigram_query(RULES[1].pattern)) == {"aki", "kia"}


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|x", "(abc)?", r"\p{L}abc", "[a[b]]cd", "(?iu)secret"]
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives_on_random_patterns():
    rng = random.Random(0)

    def generate_pattern(depth):
        atoms = [
            "a",
            "b",
            "ab",
            "Ba",
            "cab",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            "(?=a)",
        ]
        if depth:
            atoms += [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"
            ] * 3
        quantifiers = ["", "", "", "", "?", "+", "{2}", "{0,2}", "{0}"]
        return "".join(
            f"(?:{a}){rng.choice(quantifiers)}" for a in rng.choices(atoms, k=3)
        )

    texts = ["".join(rng.choices("aabbcB ", k=rng.randrange(12))) for _ in range(400)]
    for regex in (generate_pattern(1) for _ in range(600)):
        query = build_trigram_query(regex)
        assert all(
            holds(query, text) for text in filter(re.compile(regex).search, texts)
        ), regex
