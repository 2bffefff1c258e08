"""Regex-based secret scanning, with a trigram index to prefilter candidate documents.

All document processing uses DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from nearpast.llm.support import frames
from nearpast.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from nearpast.plans.lineage import with_columns_computed_once, materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex whose `group` must capture at least `min_length` characters.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Other keys and tokens with publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: `doc_id`, `kind`, and `start` and exclusive `end` in code points.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short.
    Secrets of different kinds may overlap. A rule runs only on documents that satisfy its trigram
    query; a rule with no required trigrams scans all documents. `index` is a stored result of
    `build_trigram_index` for the same documents. If it is omitted, postings are built only for the
    queried trigrams.

    Null or empty texts have no secrets, and long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces
    empty output.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    texts = frames.get_document_texts(docs)
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index_queries:
        candidate_docs = candidates(
            _build_postings(texts) if index is None else index, index_queries
        )
        candidate_docs = frames.broadcast_if_small(
            materialize(candidate_docs, "candidates"), size("kinds")
        )
        texts = texts.join(candidate_docs, "doc_id", "left")

    def apply_rule(rule: Rule) -> Column:
        is_candidate = (
            array_contains("kinds", rule.kind)
            if rule.kind in index_queries
            else lit(True)
        )
        matches = when(
            is_candidate & col("text").rlike(rule.pattern), _find_matches(rule)
        )
        return struct(lit(rule.kind).alias("kind"), matches.alias("matches"))

    rule_results = texts.select("doc_id", inline(array(*map(apply_rule, rules))))
    matches = rule_results.select(
        "doc_id", "kind", posexplode("matches").alias("number", "match")
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    return (
        matches.withColumn(
            "end", F.sum(expr("match.gap + match.length")).over(match_window)
        )
        .where("match.is_long_enough")
        .selectExpr("doc_id", "kind", "end - match.length AS start", "end")
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of all lowercased byte trigrams, to be stored for repeated scans.

    Each row holds a `trigram` and its postings bitmap for a block of 64 ids: bit `n` of `docs`
    represents document `64 * block + n`. This bounds the row size even for very frequent trigrams.
    """
    return _build_postings(frames.get_document_texts(docs))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each `doc_id` that matches any query, with the matching query names as `kinds`."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    column_names = {trigram: f"docs_{i}" for i, trigram in enumerate(trigrams)}

    def compile_query(query: Query) -> Column:
        if isinstance(query, str):
            return col(column_names[query])
        operator = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda a, b: getattr(a, operator)(b), map(compile_query, query.terms)
        )

    postings = (
        bit_or(when(col("trigram") == trigram, col("docs")).otherwise(0)).alias(name)
        for trigram, name in column_names.items()
    )
    query_results = (
        struct(lit(kind).alias("kind"), compile_query(query).alias("docs"))
        for kind, query in queries.items()
    )
    return (
        index.where(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(*postings)
        .select("block", inline(array(*query_results)))
        .where("docs != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .where("bit_get(docs, bit) = 1")
        .groupBy(expr("64 * block + bit").alias("doc_id"))
        .agg(collect_list("kind").alias("kinds"))
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    # Unlike a string, a binary value can be sliced at any offset without scanning from the start.
    lowercased = with_columns_computed_once(texts, bytes=lower("text").cast("binary"))
    return (
        lowercased.withColumn(
            "at", explode(expr("sequence(1, greatest(length(bytes) - 2, 1))"))
        )
        .groupBy(
            expr("CAST(substring(bytes, at, 3) AS string)").alias("trigram"),
            shiftright("doc_id", 6).alias("block"),
        )
        .agg(expr("bit_or(shiftleft(1L, CAST(doc_id & 63 AS int)))").alias("docs"))
    )


def _find_matches(rule: Rule) -> Column:
    """Return each match's preceding `gap` and `length`, whose running sum gives its end offset."""
    pattern = lit(rule.pattern)
    matches, captures = (
        regexp_extract_all("text", pattern, group) for group in (0, rule.group)
    )
    return arrays_zip(
        transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        transform(matches, lambda match: length(match)).alias("length"),
        transform(captures, lambda capture: length(capture) >= rule.min_length).alias(
            "is_long_enough"
        ),
    )
