"""Tests that suffix-array line deduplication matches a brute-force reference."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from nearpast.llm import line_dedup, queries
from nearpast.llm.line_dedup import remove_repeated_lines, repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    assign_doc_ids,
    load_texts,
)


def get_non_blank_lines(text):
    return [
        (i, line)
        for i, line in enumerate((text or "").split("\n"))
        if line.encode().strip()
    ]


def iter_line_windows(lines, min_lines, long_line_chars):
    for start, line in enumerate(lines):
        for window_size in {
            min_lines,
            1 if len(line) >= long_line_chars else min_lines,
        }:
            if start + window_size <= len(lines):
                yield start, tuple(lines[start : start + window_size])


def brute_force(texts, min_lines=1, long_line_chars=200):
    groups = defaultdict(list)
    removed = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        non_blank = get_non_blank_lines(text)
        for start, window in iter_line_windows(
            [line for _, line in non_blank], min_lines, long_line_chars
        ):
            groups[window].append((doc_id, *zip(*non_blank[start : start + min_lines])))
    for occurrences in groups.values():
        prefix_length = len(commonprefix([lines for *_, lines in occurrences]))
        for doc_id, line_numbers, _ in occurrences[1:]:
            removed[doc_id].update(line_numbers[:prefix_length])

    def deduplicate(doc_id, text):
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed[doc_id]
        )

    return {
        i: (text and deduplicate(i, text), len(removed[i])) for i, text in texts.items()
    }


def corpus():
    rng = random.Random(0)
    lines = [*"abcdefgh", "", " ", "a\r", "a long line", "another long one"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(70)]
    block = [f"line {i}" for i in range(40)]
    texts += [
        "\n".join([*block[offset:], "a", *block[:offset]]) for offset in (0, 0, 7, 23)
    ]
    texts += [f"own {i}\nhead\nfoot\nown too {i}" for i in range(60)]
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("min_lines", "doublings", "longest"), [(2, 1, 50), (3, 4, 30_000)]
)
def test_keeps_only_first_occurrence(
    spark, without_broadcasts, monkeypatch, min_lines, doublings, longest
):
    monkeypatch.setattr(line_dedup, "_POSITIONS_PER_BLOCK", 8)
    texts = assign_doc_ids([*corpus(), "again\n" * longest])
    docs = documents(spark, texts)
    result = remove_repeated_lines(
        docs, min_lines, 11, doublings, count_column="n_gone"
    )
    assert result.columns == [*docs.columns, "n_gone"]
    assert collect_by_doc_id(result, "text", "n_gone") == brute_force(
        texts, min_lines, 11
    )


def test_run_length_is_longest_common_prefix_of_all_occurrences(spark):
    texts = assign_doc_ids(corpus())
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        lines = [line for _, line in get_non_blank_lines(text)]
        for start, run in iter_line_windows(lines, 2, 11):
            groups[run].append(
                (doc_id, start, lines[start:], lines[start - 1] if start else doc_id)
            )
    expected = set()
    for occurrences in (
        occurrences for occurrences in groups.values() if len(occurrences) > 1
    ):
        n_lines = len(commonprefix([suffix for _, _, suffix, _ in occurrences]))
        is_maximal = len({prev_line for *_, prev_line in occurrences}) > 1
        for i, (doc_id, start, *_) in enumerate(occurrences):
            expected.add((n_lines, len(occurrences), is_maximal, doc_id, start, i == 0))
    result = repeated_runs(documents(spark, texts), 2, 11).drop("run_id")
    assert sorted(result.collect()) == sorted(expected)


def test_removes_isolated_short_duplicate_lines(spark):
    unique_lines = {i: f"own {i}" for i in range(30)}
    texts = unique_lines | {
        i: f"{unique_lines[i]}\nShare this" for i in range(0, 30, 3)
    }
    texts |= {1: f"twice\n{unique_lines[1]}", 2: f"twice\n{unique_lines[2]}"}
    actual = collect_by_doc_id(remove_repeated_lines(documents(spark, texts)), "text")
    assert actual == unique_lines | {0: texts[0], 1: texts[1]}


def test_suffix_array_levels_are_not_broadcast(spark, broadcast_keys):
    block = [f"line {i}" for i in range(9)]
    texts = assign_doc_ids(["\n".join(block[offset:]) for offset in (0, 0, 3)])
    result = remove_repeated_lines(documents(spark, texts), count_column="n_gone")
    assert collect_by_doc_id(result, "text", "n_gone") == brute_force(texts)
    # The allowed broadcasts have only one row per shuffle partition or per block of positions.
    assert broadcast_keys - {"kind"} == {"_range"}


def test_removed_line_positions_are_not_broadcast(spark, capsys, broadcast_keys):
    result = remove_repeated_lines(
        documents(spark, {0: "own 0\nfooter", 1: "own 1\nfooter"})
    )
    assert collect_by_doc_id(result, "text") == {0: "own 0\nfooter", 1: "own 1"}
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out and broadcast_keys == {"_range"}


def test_query_matches_brute_force_on_stored_documents(spark, fleet_dir):
    actual = collect_by_doc_id(
        queries.line_dedup(spark, fleet_dir), "text", "n_lines_removed"
    )
    assert actual == brute_force(load_texts(fleet_dir))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, {})).isEmpty()
