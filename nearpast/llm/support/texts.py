"""Finding and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearpast.llm.support.arrays import (
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
    mix64,
    segment_sums,
)

SPACE_BYTE = ord(" ")

# Tables for `bytes.translate`, which turn whatever separates words into a blank.
SPLIT_AT_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_AND_SPLIT_AT_SPACE = SPLIT_AT_SPACE.lower()
SPLIT_AT_PUNCTUATION = SPLIT_AT_SPACE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_UNSPACED_WORD = r"\p{Han}|\p{Hiragana}+|[\p{Katakana}ー]+"
_WIDE_PUNCTUATION = r"[\x{3000}-〃〈-】〔-〟・！-／：-＠［-｀｛-･]"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of several texts: where they lie in `data`, their hashes, and each text's share."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """The hashes of the words of one text."""
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to about `size` bytes of `text`, which bounds a task's arrays."""
    for batch in batches:
        weights = pc.binary_length(batch["text"]).to_numpy() + 64
        for first, end in pairwise(run_bounds(sizes_to_bounds(weights)[:-1] // size)):
            yield batch.slice(first, end - first)


def concat_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, each between two marks, and their bounds."""
    marked = [
        b"".join((before, text, after)) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return b"".join(marked), sizes_to_bounds(
        np.fromiter(map(len, marked), np.int64, len(marked))
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """At each place of `data`, the next eight bytes as a number; the first is the lowest."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Translate the texts by `table`, cut them at blanks, and hash each whole word to 64 bits."""
    data, text_bounds = concat_texts(texts, after=b" ")
    data = data.translate(table)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE_BYTE, prepend=False)
    )
    starts, ends = edges[::2].copy(), edges[1::2]
    lengths = ends - starts
    eights = sliding_uint64(data)
    hashes = eights[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(1, further)
    left = np.minimum(np.repeat(lengths[long], further) - skipped, 8)
    tails = (
        eights[np.repeat(starts[long], further) + skipped] & _PREFIX_BYTE_MASKS[left]
    )
    hashes[long] += segment_sums(
        mix64(mix64(tails) + skipped.view(np.uint64)), sizes_to_bounds(further)
    )

    hashes = mix64(mix64(hashes) + lengths.view(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_bounds))


def split_plain_words(texts: pa.Array) -> Words:
    """The words of valid UTF-8 texts, without regard to case and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), SPLIT_AT_PUNCTUATION)


def split_cjk_words(texts: pa.Array) -> Words:
    """Like `plain_words`, but each Chinese character and each run of kana is a word too."""
    data = np.frombuffer(concat_texts(texts)[0], np.uint8)
    leads = np.flatnonzero(data >= 0xE2)
    # These scripts lie above U+2E7F, so most texts can be spared the patterns.
    if ((data[leads] > 0xE2) | (data[leads + 1] >= 0xBA)).any():
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_WORD, r" \0 ")
    return split_plain_words(texts)
