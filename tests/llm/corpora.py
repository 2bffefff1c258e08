"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "a",
    "12 34",
    "é😀 中文 İß x\0y",
    "x" * 70_000,
]

# Column names that the operators use internally, and one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "count",
        "rank",
        "row",
        "doc",
        "place",
        "places",
        "lines",
        "start",
        "end",
        "length",
        "score",
    ),
    *(
        "spans",
        "kind",
        "kinds",
        "part",
        "position",
        "partition",
        "component_id",
        "toxic",
        "a.b",
    ),
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po an el us or"
) -> str:
    """Generate synthetic words, of which a few are frequent and most are rare."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by increasing ids that start negative and grow beyond 32 bits."""
    return {(index - 3) * 1_000_000_007: text for index, text in enumerate(texts)}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a non-comparable type; results must not change."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit(1), lit(2)))
    )


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a DataFrame of texts with conflicting columns, duplicate rows and ids, and a null id."""
    rows = list(texts.items())
    rows += (
        rows[:3]
        + [(doc_id, None) for doc_id, _ in rows[:2]]
        + [(None, t) for _, t in rows[:1]]
    )
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[doc_id for doc_id, _ in rows], [text for _, text in rows]], schema=schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def load_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    """Load the texts of a Parquet table, keyed by the id in its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` as values or tuples keyed by `doc_id`, asserting one row per document."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
