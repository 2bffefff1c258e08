"""Tests that sequence packing preserves every document's tokens with little unused capacity."""

import math
import os
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nearpast.llm import queries, tokens
from nearpast.llm.packing import assemble_sequences, pack_documents
from nearpast.llm.packing_plan import plan_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_texts,
)


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_into_chunks(texts, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunks[doc_id, chunk_index, start] = ids[start : start + capacity]
    return chunks


def assert_packed(rows, texts, capacity):
    expected = [
        (*chunk_key, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for chunk_key, ids in split_into_chunks(texts, capacity).items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.03 * math.ceil(sequence_lengths.total() / capacity) + 1
    )


def test_sequences_contain_every_token_exactly_once(spark, monkeypatch):
    monkeypatch.setattr("nearpast.llm.packing._PIECES_PER_LANE", 50)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, n % 45) for n in range(200)),
            *[generate_text(0, 9)] * 100,
        ]
    )
    packed = pack_documents(
        documents(spark, texts), get_tokenizer_path(), 64, 1, with_ids=True
    )
    assert_packed(packed.collect(), texts, 64)

    unpacked = []
    for _, ids, doc_ids, lengths in assemble_sequences(packed).collect():
        for doc_id, length in zip(doc_ids, lengths):
            unpacked.append((doc_id, ids[:length]))
            ids = ids[length:]
    assert sorted(unpacked) == sorted(
        (chunk_key[0], ids) for chunk_key, ids in split_into_chunks(texts, 64).items()
    )


def test_query_packs_stored_documents(spark, fleet_dir):
    assert_packed(
        queries.packing(spark, fleet_dir).collect(), load_texts(fleet_dir), 4096
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, {}), get_tokenizer_path(), 64, 1).isEmpty()


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 5000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    parts = [
        *"aB1'. \t\n\v\f\r\x1c\x85\xa0　́\0Σİ😀",
        "'s",
        "<|endoftext|>",
        "word",
        "  ",
    ]
    encoder = tokens.Encoder(tokenizer)
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(50)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_plan_uses_each_chunk_exactly_once():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        counts = {
            rng.randint(1, capacity): rng.choice([1, 2, 5, 10**9]) for _ in range(8)
        }
        used = Counter()
        for lengths, repeats in plan_sequences(counts, capacity):
            assert 0 < sum(lengths) <= capacity and repeats > 0
            used.update(
                {length: count * repeats for length, count in Counter(lengths).items()}
            )
        assert used == counts


@pytest.mark.parametrize(
    ("counts", "sequences"),
    [
        ({60: 7, 40: 7}, 7),
        ({51: 6, 27: 6, 26: 6, 23: 12}, 9),
        ({40: 3, 22: 3, 20: 3, 18: 3}, 3),
        ({70: 2, 45: 2, 29: 2, 9: 1}, 3),
    ],
)
def test_plan_fills_gaps_with_up_to_three_chunks_then_uses_best_fit(counts, sequences):
    assert sum(repeats for _, repeats in plan_sequences(counts, 100)) == sequences
