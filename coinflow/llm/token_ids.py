"""Token ids of whole texts from the tokenizers library, as flat numpy arrays.

Text is cut where the library's own split always falls: before a single
space between other characters, between a letter and the punctuation after
it, and after a line break.  Each distinct piece of a chunk is encoded
once, and the ids are then put together for every text.  The result equals
encoding each text by itself.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from .text_arrays import Chunk, Seen, hash_spans, offsets, ranges

PIECES_AT_ONCE = 2000
_BYTES = np.arange(256)
#: Bytes that Unicode's white space may begin with, and those before its last byte.
_MAY_BE_SPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3]) | (_BYTES <= 32)
_MAY_END_SPACE = np.isin(_BYTES, [0xC2, 0x9A, 0x80, 0x81])
_ASCII_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?%*#$&()"))


class TextEncoder:
    """Encodes chunks of texts with one tokenizer; keep one for each task.

    Its memory of pieces is bounded.  ``marker`` is a special token of the
    vocabulary, put between pieces so that their ids can be told apart.
    """

    def __init__(self, tokenizer_json: str, marker: str = "<|endoftext|>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.marker, self.marker_id = marker, self.tokenizer.token_to_id(marker)
        # Tokens that show where a word begins (with a space) or ends, by the kind of vocabulary.
        ends = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        edge = [i for t, i in self.tokenizer.get_vocab().items() if (t.endswith("</w>") if ends else t.startswith("Ġ"))]
        self.is_edge, self.edge_is_end = np.zeros(self.tokenizer.get_vocab_size() + 1, bool), ends
        self.is_edge[edge] = True
        self.seen = Seen(1 << 21)
        self.ids, self.first = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, each with a space before it, and how many each has."""
        found = self._ids("".join(words))
        edges = np.flatnonzero(self.is_edge[found])
        bounds = np.append(0, edges + 1) if self.edge_is_end else np.append(edges, len(found))
        return found, np.diff(bounds)

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any pieces, and how many each has."""
        if any("<|" in p for p in pieces):
            each = [self._ids(p) for p in pieces]
            return np.concatenate(each), np.array([len(e) for e in each])
        found = self._ids(self.marker.join(pieces))
        marks = np.flatnonzero(found == self.marker_id)
        return np.delete(found, marks), np.diff(np.concatenate([[-1], marks, [len(found)]])) - 1

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, end to end, how many each has, and the order in which they are."""
        # Letters below U+0130 stay single letters when normalised and lower-cased.
        plain = np.array([p[0] == " " and p[1:].isalpha() and (p.isascii() or max(p) < "\u0130") for p in pieces])
        order, ids, sizes = [], [], []
        for encode, which in ((self._words, np.flatnonzero(plain)), (self._pieces, np.flatnonzero(~plain))):
            for at in range(0, len(which), PIECES_AT_ONCE):
                part = which[at:at + PIECES_AT_ONCE]
                found, size = encode([pieces[i] for i in part])
                ids.append(found)
                sizes.append(size)
                order.append(part)
        return np.concatenate(ids), np.concatenate(sizes), np.concatenate(order)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts, and where each text's begin (and the total)."""
        data = chunk.data
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(chunk.bounds), np.int64)
        cut = np.zeros(len(data), bool)
        at = np.flatnonzero(data[2:-1] == 32) + 2
        before, after = data[at - 1], data[at + 1]
        cut[at] = (before > 32) & ~((before >= 128) & _MAY_END_SPACE[data[at - 2]]) & ~_MAY_BE_SPACE[after]
        cut[1:] |= _PUNCTUATION[data[1:]] & _ASCII_LETTER[data[:-1]]
        cut[2:] |= (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 128) & ~_MAY_BE_SPACE[data[2:]]
        cut[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, one, each = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        places, new = self.seen.find(keys)
        if new.any():
            text = data.tobytes()
            ids, sizes, order = self._learn([text[a:b].decode() for a, b in zip(starts[one[new]], ends[one[new]])])
            fresh = np.flatnonzero(new)[order]
            if len(self.seen.keys) + len(fresh) > self.seen.most:
                # Start afresh with this chunk's pieces.
                old = np.flatnonzero(~new)
                kept = self.first[places[old] + 1] - self.first[places[old]]
                ids = np.concatenate([self.ids[ranges(self.first[places[old]], kept)], ids])
                self.ids, self.first = ids, offsets(np.concatenate([kept, sizes]))
                places[np.concatenate([old, fresh])] = np.arange(len(places))
                self.seen = Seen(self.seen.most)
                self.seen.add(keys, places)
            else:
                places[fresh] = len(self.first) - 1 + np.arange(len(sizes))
                self.ids = np.concatenate([self.ids, ids])
                self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
                self.seen.add(keys[new], places[new])
        places = places[each]
        sizes = self.first[places + 1] - self.first[places]
        return self.ids[ranges(self.first[places], sizes)], offsets(sizes)[np.searchsorted(starts, chunk.bounds)]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, kept from one task to the next."""
    return TextEncoder(tokenizer_json)
