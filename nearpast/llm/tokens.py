"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nearpast.llm.support import arrays, frames
from nearpast.llm.support.texts import SPLIT_AT_SPACE, iter_chunks, split_words

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_MAX_REMEMBERED_IDS = 1 << 23
_WORDS_PER_CALL = 256
# Probe text for detecting whether a tokenizer treats whitespace as more than a word delimiter.
_SPACING_PROBE = " One two,  2 3\tit 's\n\né ́. .\r\nΣ 中 文\v-\f- "


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of up to `max_length` tokens.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, the `start` token offset in
    the document, `length`, `ids_crc32` (the checksum of its ids as little-endian int32), and `ids`
    if `with_ids` is set. `tokenizer_file` is a `tokenizers` JSON file, needed only on the driver.

    Null or empty text yields one piece containing only `eos_id`. Rows are deduplicated by `doc_id`,
    null ids are dropped, and other columns are ignored. Empty input yields an empty result.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    config = json.loads(Path(tokenizer_file).read_bytes())
    definition = json.dumps(config | {"truncation": None, "padding": None})
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        for chunk in iter_chunks(batches, 2 << 20):
            ids, offsets = worker_state["encoder"].encode(chunk["text"])
            ids, sizes = (
                np.insert(ids, offsets[1:], eos_id).astype("<i4"),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-sizes // max_length)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            lengths = np.minimum(
                sizes.repeat(piece_counts) - piece_idx * max_length, max_length
            )
            offsets = arrays.sizes_to_bounds(lengths)
            pieces = {
                "doc_id": chunk["doc_id"].to_numpy().repeat(piece_counts),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)
                ],
            }
            if with_ids:
                pieces["ids"] = arrays.to_lists(ids, offsets)
            yield pa.record_batch(pieces)

    return frames.get_document_texts(docs).mapInArrow(
        tokenize_batches, _PIECES + ", ids array<int>" * with_ids
    )


class Encoder:
    """Encodes batches of texts to token ids without adding special tokens.

    If the tokenizer treats whitespace only as a delimiter, each distinct word is encoded once and
    cached by its hash, up to a fixed cache size. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        by_text = self._whole([_SPACING_PROBE])
        by_word = self._words(_SPACING_PROBE.split())
        self._goes_by_word = np.array_equal(by_text[0], by_word[0])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._goes_by_word:
            raw = texts.cast(pa.binary()).to_pylist()
            ids, sizes = self._whole([text.decode(errors="replace") for text in raw])
            return ids, arrays.sizes_to_bounds(sizes)
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()

        words = split_words(texts, SPLIT_AT_SPACE)
        encoded = pa.array(words.hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        order = np.argsort(unique_hashes)
        word_idx = np.empty(len(unique_hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        misses = word_idx[
            order[arrays.find_in_sorted(self._hashes, unique_hashes[order]) < 0]
        ]
        spans = zip(words.starts[misses].tolist(), words.ends[misses].tolist())
        self._learn(
            words.hashes[misses],
            [words.data[a:b].decode(errors="replace") for a, b in spans],
        )

        entries = np.empty(len(unique_hashes), np.int64)
        entries[order] = self._entries[
            np.searchsorted(self._hashes, unique_hashes[order])
        ]
        entries = entries.take(codes)
        starts = entries >> 32
        sizes = entries & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, np.int32).take(
            arrays.concat_ranges(starts, sizes)
        )
        return ids, arrays.sizes_to_bounds(sizes)[words.bounds]

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), array("i")
        # One cache entry per sorted hash: offset into `_ids` (high 32 bits) and token count (low).
        self._entries = np.empty(0, np.int64)

    def _learn(self, sorted_hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._words(words)
        starts = len(self._ids) + arrays.sizes_to_bounds(sizes)[:-1]
        insert_idx = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_idx, sorted_hashes)
        self._entries = np.insert(self._entries, insert_idx, starts << 32 | sizes)
        self._ids.frombytes(ids.tobytes())

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(sizes, start + np.array(encoding.word_ids, np.int64), 1)
        return np.array(ids, np.int32), sizes

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain(*id_lists), np.int32), np.fromiter(
            map(len, id_lists), np.int64
        )
