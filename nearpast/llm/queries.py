"""Predefined queries that run the operators with production settings on a Parquet directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    isnotnull,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from nearpast.llm import neighbours, toxicity
from nearpast.llm.chat import rotate_perspectives
from nearpast.llm.decontamination import find_leaks
from nearpast.llm.jaccard_join import find_near_duplicate_groups
from nearpast.llm.language_id import identify_languages, train_language_model
from nearpast.llm.line_dedup import remove_repeated_lines
from nearpast.llm.packing import pack_documents
from nearpast.llm.secret_scan import BASE_RULES, RULES, find_secrets
from nearpast.llm.suffix_dedup import find_repeated_passages, remove_repeated_strings

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents with the standard tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, with_ids
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    n_probes = neighbours.estimate_probes_for_recall(index, recall=0.98, k=10)
    return neighbours.search(
        index, embeddings.where("vec_id % 100 = 0"), k=10, probes=n_probes
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain: insult, contempt, then overall toxicity."""
    docs = read_table(spark, data_dir, "documents")
    labels = toxicity.with_seeded_categories(
        docs, read_table(spark, data_dir, "labels")
    )
    chain = toxicity.train_chain(docs, labels, [*toxicity.SEED_WORDS, "toxic"])
    return toxicity.score_toxicity(docs, chain).withColumn(
        "toxic", col("p_toxic") >= 0.5
    )


def render_chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per speaker, with a mask of that speaker's messages."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, count_column="n_lines_removed")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have at least 75% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=5, percent=75
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, without exposing their values."""
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]
    rule_order = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    span = struct(
        "start", rule_order, concat_ws(":", "kind", "start", "end").alias("name")
    )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["name"], ",")

    secrets = _ids(docs).unionByName(find_secrets(docs), allowMissingColumns=True)
    return secrets.groupBy("doc_id").agg(
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(when(col("kind").isin(base_kinds), span)), 256).alias(
            "base_sha256"
        ),
        format_spans(when(isnotnull("kind"), span)).alias("spans"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 400-byte substrings.

    A duplicated paragraph of short words can fall below that threshold, so `n_repeated_words`
    counts the input words in repeated passages of over 50 words, whether removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    removal_stats = remove_repeated_strings(docs, min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    passage_stats = find_repeated_passages(docs, min_words=51).selectExpr(
        "doc_id",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_repeated_words",
    )
    report = removal_stats.join(passage_stats.hint("shuffle_merge"), "doc_id", "left")
    return report.fillna(0, "n_repeated_words")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum LCS share."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return (
        _ids(docs)
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("item_id") > 0).alias("contaminated"),
            sort_array(collect_list("item_id")).alias("item_ids"),
            coalesce(F.max("lcs_share"), lit(0.0)).alias("lcs_share"),
        )
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4096-token sequences as possible."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long")).dropna()
