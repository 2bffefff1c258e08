"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input table directory.
All stages except the last preserve the input columns, regardless of their names.

Every stage processes texts without truncation, drops rows with a null `doc_id`, deduplicates by
`doc_id` keeping the maximum text, passes through nulls in other columns, and returns an empty
result for empty input.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from nearpast.llm.decontamination import find_leaks
from nearpast.llm.jaccard_join import find_near_duplicate_groups
from nearpast.llm.language_id import identify_languages, train_language_model
from nearpast.llm.line_dedup import has_content, remove_repeated_lines
from nearpast.llm.packing import assemble_sequences
from nearpast.llm.queries import pack_for_training, read_table
from nearpast.llm.support.frames import without
from nearpast.plans.lineage import materialize, scratch
from nearpast.session import build_session
from nearpast.sources.files import HadoopDirectory


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects.

    Null texts and texts with no letters are always dropped. If no row has a `lang`, all other
    documents are kept.
    """
    return without(
        docs, identify_languages(docs, train_language_model(docs)).where("rejected")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines and drop documents that end up empty.

    The occurrence with the lowest `doc_id` is kept. Null and blank texts are dropped, and
    `n_chars` is recomputed.
    """
    cleaned = remove_repeated_lines(docs).where(has_content(col("text")))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Null and blank texts are never treated as duplicates, so they are kept.
    """
    return without(
        docs, find_near_duplicate_groups(docs).where("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`.

    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into 4096-token sequences.

    A null or empty text contributes only its end-of-document token.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging intermediate Parquet in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "pipeline") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), final_name)


def write_training_data(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the pipeline, saving each stage's output, and return the token IDs of each sequence.

    Writes one table per cleaning stage to `output`, named after the stage, then `sequences`.
    Tables are published only when complete and existing tables are skipped, so an interrupted job
    resumes at the unfinished stage. Use a new `output` for new input.
    """
    output_dir = HadoopDirectory(spark, output)
    df = read_table(spark, data_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", _build_sequences)]:
        if not output_dir.exists(name):
            temp_name = f"_draft-{uuid.uuid4().hex}"
            stage(spark, df, data_dir).write.parquet(
                output_dir.child(temp_name), compression="zstd"
            )
            output_dir.publish(temp_name, name)
        df = spark.read.parquet(output_dir.child(name))
    return df


def _build_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return assemble_sequences(pack_for_training(docs, with_ids=True))


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write it as sequences of token IDs. Rerun to resume an interrupted job."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    sequences = write_training_data(
        build_session("corpus pipeline"), args.tables, args.output
    )
    print(f"{sequences.count()} sequences in {args.output}/sequences")


if __name__ == "__main__":
    main()
