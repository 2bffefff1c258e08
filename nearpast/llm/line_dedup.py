"""Deduplicate repeated runs of lines using a suffix array over line IDs.

Only lines that occur more than once can be part of a repeat, so a *suffix* here extends from a
duplicate line to the end of its segment of consecutive duplicate lines. Suffixes are ranked by
prefix doubling. The ranks of the shorter prefixes then give the longest common prefix (LCP) of
adjacent suffixes, and each interval of suffixes with a long enough LCP is one repeated run. All
steps are DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nearpast.functions.fields import quoted
from nearpast.llm.support import frames
from nearpast.plans.lineage import (
    Store,
    with_columns_computed_once,
    materialize,
    scratch,
)
from nearpast.plans.lookups import lookup_join

_END = -1
_POSITIONS_PER_BLOCK = 1 << 14


class _PrefixLevel(NamedTuple):
    """Distinct prefixes of one length, with their `rank` and those of their `width`-line `parts`."""

    prefixes: DataFrame
    parts: list[str]
    width: int


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    long_line_chars: int = 200,
    doublings: int = 2,
    count_column: str | None = None,
) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, preserving all document columns.

    See `repeated_runs` for the parameters. The first occurrence by `doc_id` and position is kept,
    as are blank lines. By default a single line counts as a run, so every duplicate line is removed
    regardless of length. If given, `count_column` is set to the number of lines removed.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Rows
    with a null ID are dropped and the rest are deduplicated by ID. Empty input gives empty output.
    """
    docs = frames.deduplicate_by_key(docs)
    with scratch(docs.sparkSession, "lines") as store:
        runs = _find_repeated_runs(
            docs, min_lines, long_line_chars, doublings, store
        ).where("NOT is_first")
        end = col("place") + col("n_lines")
        max_prev_end = F.max(end).over(
            _document_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        deletions = materialize(
            runs.select(
                "doc_id",
                greatest("place", max_prev_end).alias("start"),
                end.alias("end"),
            )
            .where("start < end")
            .groupBy("doc_id")
            .agg(
                flatten(collect_list(expr("sequence(start, end - 1)"))).alias("places")
            ),
            "repeated-lines",
        )

    df = docs.select("doc_id", struct("*").alias("doc"))
    df = df.join(_prevent_broadcast(deletions), "doc_id", "left")
    df = with_columns_computed_once(
        df, lines=when(isnotnull("places"), split("doc.text", "\n"))
    )
    lines = col("lines")
    line_indices = transform("lines", lambda _, i: i)
    df = with_columns_computed_once(
        df, filled=F.filter(line_indices, lambda i: has_content(lines[i]))
    )
    keep_indices = array_except(
        line_indices, transform("places", lambda pos: col("filled")[pos])
    )
    text = coalesce(
        array_join(transform(keep_indices, lambda i: lines[i]), "\n"), "doc.text"
    )

    columns = {name: col(f"doc.{quoted(name)}") for name in docs.columns} | {
        "text": text
    }
    if count_column:
        columns[count_column] = coalesce(array_size("places"), lit(0)).cast("long")
    return df.select(*(column.alias(name) for name, column in columns.items()))


def repeated_runs(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 200, doublings: int = 2
) -> DataFrame:
    """Return one row per occurrence of each repeated run of lines.

    A run starts with a repeated sequence of `min_lines` lines, or with a repeated line of at least
    `long_line_chars` characters, and extends as long as all its occurrences match. Lines must match
    exactly; blank lines are skipped. Each shuffle doubles the ranked prefix length `doublings` times.

    Returns the run's `run_id`, `n_lines`, `n_copies` and `is_maximal` (false for a suffix of a
    longer run with the same occurrences), and the occurrence's `doc_id`, `place` (number of
    preceding non-blank lines) and `is_first`.
    """
    with scratch(docs.sparkSession, "lines") as store:
        runs = _find_repeated_runs(
            frames.get_document_texts(docs),
            min_lines,
            long_line_chars,
            doublings,
            store,
        )
        return materialize(runs, "repeated-runs")


def has_content(text: Column) -> Column:
    """Return whether a text or line contains a non-whitespace character."""
    return text.rlike(r"\S")


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, long_line_chars: int, doublings: int, store: Store
) -> DataFrame:
    if min_lines < 1 or doublings < 1:
        raise ValueError("min_lines and doublings must be positive")
    suffixes = store(_build_suffixes(docs, min_lines, long_line_chars, store))
    suffixes, levels = _rank_by_doubling(suffixes, 1 << doublings, store)
    intervals = store(_assign_lcp_intervals(store(_with_lcp(levels)), min_lines))
    occurrences = store(
        suffixes.select("doc_id", "place", "before", *levels[-1].parts)
        .join(_prevent_broadcast(intervals), levels[-1].parts)
        .drop(*levels[-1].parts)
    )

    location = struct("doc_id", "place")
    runs = occurrences.groupBy("run_id").agg(
        F.min("agreed").alias("n_lines"),
        count("*").alias("n_copies"),
        expr(f"min(before) = {_END} OR min(before) < max(before)").alias("is_maximal"),
        F.min(location).alias("first"),
    )
    # Avoid emitting a run twice when it starts with a long line and also spans `min_lines` lines.
    runs = runs.where(f"n_copies > 1 AND (run_id % 2 = 0 OR n_lines < {min_lines})")
    return lookup_join(
        occurrences, _prevent_broadcast(runs), ["run_id"], "inner"
    ).select(
        *("run_id", "n_lines", "n_copies", "is_maximal", "doc_id", "place"),
        (location == col("first")).alias("is_first"),
    )


def _build_suffixes(
    docs: DataFrame, min_lines: int, long_line_chars: int, store: Store
) -> DataFrame:
    """Return duplicate lines with `line_id`, previous ID (`before`), `is_long` and suffix `length`."""
    non_blank_lines = F.filter(split("text", "\n"), has_content)
    lines = store(
        docs.select(
            "doc_id", posexplode(non_blank_lines).alias("place", "line")
        ).select(
            "doc_id",
            "place",
            xxhash64("line").alias("hash"),
            crc32("line").alias("checksum"),
            (length("line") >= long_line_chars).alias("is_long"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    line_ids = (
        lines.groupBy("hash", "checksum")
        .agg(F.min("serial").alias("line_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(
        lines, _prevent_broadcast(line_ids), ["hash", "checksum"], "inner"
    )
    segment_id = col("place") - row_number().over(_document_window())
    reverse_window = Window.partitionBy("doc_id", "stretch").orderBy(desc("place"))
    return (
        duplicates.withColumn("stretch", segment_id)
        .select(
            *("doc_id", "place", "line_id", "is_long"),
            lead("line_id", 1, _END).over(reverse_window).alias("before"),
            row_number().over(reverse_window).alias("length"),
        )
        .where(f"length >= {min(min_lines, 2)} OR is_long OR before != {_END}")
    )


def _rank_by_doubling(
    suffixes: DataFrame, factor: int, store: Store
) -> tuple[DataFrame, list[_PrefixLevel]]:
    """Rank successively longer prefixes by the ranks of their parts until they span whole suffixes.

    Only distinct prefixes are sorted, so a run with millions of occurrences enters the sort once.
    """
    max_length = suffixes.agg(F.max("length")).first()[0] or 1
    parts = [f"part_{i}" for i in range(factor)]
    suffixes, levels, width = suffixes.withColumn("rank", col("line_id")), [], 1
    while True:
        part_ranks = {
            part: when(
                col("length") > offset, lead("rank", offset).over(_document_window())
            )
            for part, offset in zip(parts, range(0, factor * width, width))
        }
        suffixes = store(
            suffixes.withColumns(part_ranks).fillna(_END, parts).drop("rank")
        )
        is_last_level = factor * width >= max_length
        prefixes = suffixes.select(
            *parts, *["line_id", "is_long", "length"] * is_last_level
        ).distinct()
        levels.append(
            _PrefixLevel(store(frames.with_rank(prefixes, *parts)), parts, width)
        )
        if is_last_level:
            return suffixes, levels
        suffixes = suffixes.join(_prevent_broadcast(levels[-1].prefixes), parts).drop(
            *parts
        )
        width *= factor


def _with_lcp(levels: list[_PrefixLevel]) -> DataFrame:
    """Build the suffix array: each distinct suffix, its `position` and `lcp` with its predecessor.

    At each level, count the leading parts that match, then look up the first mismatched pair in
    the level below.
    """
    suffix_array = frames.with_position(levels[-1].prefixes)
    parts = array(*levels[-1].parts)
    previous = suffix_array.select(
        (col("position") + 1).alias("position"), "line_id", parts.alias("a")
    )
    pairs = suffix_array.select(
        "position", "line_id", parts.alias("b"), lit(0).alias("lcp")
    )
    pairs = pairs.join(_prevent_broadcast(previous), ["position", "line_id"])
    for level in reversed(levels):
        if level is not levels[-1]:
            for side in "ab":
                parts_by_rank = level.prefixes.select("rank", parts).toDF(
                    f"rank_{side}", side
                )
                pairs = pairs.join(
                    _prevent_broadcast(parts_by_rank), f"rank_{side}", "left"
                )
        mismatches = (
            expr(f"if(a[{i}] != b[{i}], {i}, NULL)") for i in range(len(level.parts))
        )
        pairs = pairs.withColumn("equal", coalesce(*mismatches)).selectExpr(
            "position",
            f"lcp + {level.width} * coalesce(equal, 0) AS lcp",
            "a[equal] AS rank_a",
            "b[equal] AS rank_b",
        )
    lcp_by_position = _prevent_broadcast(pairs.select("position", "lcp"))
    return suffix_array.join(lcp_by_position, "position", "left").fillna(0, "lcp")


def _assign_lcp_intervals(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Assign each suffix an even `run_id` identifying its interval with LCP >= `min_lines`.

    A suffix that starts with a long line also gets an odd `run_id` for its interval with LCP >= 1.
    The minimum of `agreed` over an interval is the number of lines that all its suffixes share.
    """
    thresholds = (
        f"if(is_long AND {min_lines} > 1, array({min_lines}, 1), array({min_lines}))"
    )
    df = suffix_array.select(
        "*", posexplode(expr(thresholds)).alias("kind", "needed")
    ).selectExpr(
        "*",
        f"position DIV {_POSITIONS_PER_BLOCK} AS block",
        "if(lcp < needed, 2 * position + kind, NULL) AS opening",
        "if(lcp < needed, length, lcp) AS agreed",
    )
    running_max = F.max("last").over(Window.partitionBy("kind").orderBy("block"))
    prev_block_run_ids = (
        df.groupBy("kind", (col("block") + 1).alias("block"))
        .agg(F.max("opening").alias("last"))
        .select("kind", "block", running_max.alias("carried"))
    )
    run_id_in_block = F.max("opening").over(
        Window.partitionBy("kind", "block").orderBy("position")
    )
    return (
        df.join(_prevent_broadcast(prev_block_run_ids), ["kind", "block"], "left")
        .withColumn("run_id", coalesce(run_id_in_block, "carried"))
        .where("length >= needed")
        .select("run_id", "agreed", suffix_array.colRegex("`part_.*`"))
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast, for tables that grow with the corpus.

    Spark estimates table size from file size, and ranks are far smaller on disk than in memory.
    """
    return df.hint("shuffle_merge")


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("place")
