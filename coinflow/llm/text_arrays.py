"""Texts of an Arrow batch as numpy arrays: words, their hashes, and ragged helpers.

Everything works on UTF-8 bytes.  The word classes used in this package are
unions of ASCII ranges and "every byte from 0x80", so cutting bytes cuts
whole characters.  Hashes are 64 bits wide; two different words share one
with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words [^\x20\x09-\x0D]+
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (
    (_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODE = _BYTE_CODE[LOWER]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(BLOCK_BYTES + 1)


@dataclass
class Chunk:
    """Some consecutive rows of a batch: their bytes, and where each text begins.

    ``bounds`` has one entry more than there are texts.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts (null as empty) in chunks of about ``limit`` bytes, whole texts each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Chunk(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and don't overlap.

    Polynomial hashes are read off prefix sums, a block of bytes at a time,
    so the working memory doesn't grow with a text.
    """
    code = _LOWER_CODE if lower else _BYTE_CODE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = int(np.searchsorted(ends, begin + BLOCK_BYTES, "right"))
        if j <= i:  # one span longer than a block
            total = np.uint64(0)
            for at in range(begin, ends[i], BLOCK_BYTES):
                part = code[data[at:min(at + BLOCK_BYTES, ends[i])]]
                total = mix(np.array([total + (part * _POWERS[:len(part)]).sum(dtype=np.uint64)]))[0]
            out[i] = total
            i += 1
            continue
        part = code[data[begin:ends[j - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        a, b = starts[i:j] - begin, ends[i:j] - begin
        out[i:j] = (sums[b] - sums[a]) * _POWERS[BLOCK_BYTES - a]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of a chunk.  ``first`` gives each text's first word, and the total last."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(chunk: Chunk, is_word: np.ndarray) -> Words:
    """Longest runs of word bytes; a word never reaches across two texts."""
    inside = is_word[chunk.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[chunk.bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive ragged rows begins, and the total last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def ngram_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words inside a text, and each text's first of them.

    A text of fewer words, but not none, gives its whole sequence as one.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = ranges(first[:-1], sizes)
    room = np.repeat(np.minimum(counts, n), sizes)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        total = total * _BASE + np.where(room > k, padded[at + k], np.uint64(k + 1))
    return mix(total), offsets(sizes)


class Seen:
    """What was worked out for spans of text met before, by their hash.

    Lets go of everything once it holds ``most`` spans, so memory is bounded
    and results never depend on it.
    """

    def __init__(self, most: int = 1 << 21):
        self.most = most
        self.keys, self.values = np.empty(0, np.uint64), np.empty(0, np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of ascending keys, and which of the keys are new."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[at], self.keys[at] != keys

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if len(self.keys) + len(keys) > self.most:
            self.keys, self.values = keys, values
            return
        at = np.searchsorted(self.keys, keys)
        self.keys, self.values = np.insert(self.keys, at, keys), np.insert(self.values, at, values)
