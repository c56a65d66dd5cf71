"""Counting a sentencepiece BPE model's tokens without building them.

A text falls apart into pre-tokens (a run of spaces with the word after it)
that no piece of the vocabulary reaches across.  The distinct pre-tokens of
a few megabytes of text lie end to end in one numpy array.  In each pass,
every pre-token merges the occurrences of its own best-ranked pair, all
pre-tokens at once, until none has a pair left; the symbols that survive are
the tokens.  Counts equal the library's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text_arrays import Seen, chunks, hash_spans, offsets, ranges

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
COUNT_BYTES = 1 << 22


@dataclass
class MergeTable:
    """A vocabulary as arrays.

    Pairs of symbols are sorted by ``left * n_symbols + right``.  ``tied``
    marks ranks that several pieces share, ``early`` those whose pieces may
    be part of a better-ranked one.
    """

    symbol_of: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    tied: np.ndarray
    early: np.ndarray

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a ``.model`` file; ValueError if its kind of model isn't covered."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" ﬁ  x ") != f"{SPACE * 2}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError(f"{path}: only models that leave the text as it is are supported")
        if not any(model.is_byte(i) for i in range(len(model))):
            raise ValueError(f"{path}: only models that fall back to bytes are supported")
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(len(model))
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError(f"{path}: a piece reaches across words")
        # Symbols 0 to 3 stand for unknown characters of 1 to 4 bytes.
        symbols = {s: i for i, s in enumerate(sorted(set(scores) | {c for p in scores for c in p}), 4)}
        size = len(symbols) + 4
        rank = {s: i for i, s in enumerate(sorted({-x for x in scores.values()}))}
        rank = {piece: rank[-score] for piece, score in scores.items()}
        rows = sorted((symbols[p[:k]] * size + symbols[p[k:]], symbols[p], rank[p], p[:k], p[k:])
                      for p in scores for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        tied = np.bincount(list(rank.values())) > 1
        early = np.zeros(len(tied), bool)
        early[[rank[part] for *_, r, left, right in rows for part in (left, right)
               if part in rank and rank[part] >= r]] = True
        symbol_of = np.zeros(0x110000, np.int32)
        symbol_of[0x80:], symbol_of[0x800:], symbol_of[0x10000:] = 1, 2, 3
        weights = np.ones(size, np.int64)
        weights[:4] = 1, 2, 3, 4
        for s, i in symbols.items():
            if len(s) == 1:
                symbol_of[ord(s)] = i
                if s not in scores:
                    weights[i] = len(s.encode())
        symbol_of[32] = symbols[SPACE]
        return cls(symbol_of, weights, np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.int32),
                   np.array([r[2] for r in rows], np.int32), tied, early)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of pairs; NO_PAIR where the vocabulary has none."""
        key = left.astype(np.int64) * len(self.weights) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]


def _merge_from_left(table: MergeTable, symbols: np.ndarray, rank: int) -> np.ndarray:
    """One pre-token's merges of a rank whose results can merge again at once.

    Goes from left to right and stops where a better pair has come up.
    """
    done: list[int] = []
    rest = symbols.tolist()[::-1]
    look = lambda a, b: [int(x[0]) for x in table.look_up(np.array([a]), np.array([b]))]
    while len(rest) > 1:
        found, merged = look(rest[-1], rest[-2])
        if found != rank:
            done.append(rest.pop())
            continue
        rest[-2:] = [merged]
        if done and look(done[-1], merged)[0] <= rank or len(rest) > 1 and look(merged, rest[-2])[0] < rank:
            break
    return np.array(done + rest[::-1], np.int32)


def _after_better(table: MergeTable, symbols: np.ndarray, merged: np.ndarray, hit: np.ndarray, early: np.ndarray,
                  best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions that have to wait: a merge further left in the pre-token brings up a better pair."""
    at = np.flatnonzero(hit & early)
    better = np.zeros(len(hit) + 1, np.int64)
    if at.size:
        before = np.where((at - 2 >= first[at]) & hit[at - 2], merged[at - 2], symbols[at - 1])
        after = np.minimum(at + 2, len(symbols) - 1)
        better[at + 1] = ((table.look_up(before, merged[at])[0] <= best[at]) & (at > first[at])) | (
            (table.look_up(merged[at], symbols[after])[0] <= best[at]) & (first[after] == first[at]) & (after == at + 2))
    seen = np.cumsum(better)
    return seen[:-1] > seen[first]


def count_symbols(table: MergeTable, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each pre-token, given the symbols of its characters; no size is 0."""
    out = np.zeros(len(sizes), np.int64)
    if not len(sizes):
        return out
    owner = np.arange(len(sizes))
    first = offsets(sizes)[:-1]
    ranks, merged = table.look_up(symbols, np.append(symbols[1:], 0))
    ranks[np.append(first[1:], len(symbols)) - 1] = NO_PAIR
    while True:
        best = np.minimum.reduceat(ranks, first)
        ready = best == NO_PAIR
        out[owner[ready]] = np.add.reduceat(table.weights[symbols], first)[ready]
        if ready.all():
            return out
        going = np.repeat(~ready, sizes)
        owner, sizes, best = owner[~ready], sizes[~ready], best[~ready]
        symbols, ranks, merged = symbols[going], ranks[going], merged[going]
        first = offsets(sizes)[:-1]
        if (tied := np.flatnonzero(table.tied[best])).size:
            parts = np.split(symbols, first[1:])
            for k in tied:
                parts[k] = _merge_from_left(table, parts[k], best[k])
            done = np.repeat(table.tied[best], [len(p) for p in parts])
            sizes, symbols = np.array([len(p) for p in parts]), np.concatenate(parts)
            first = offsets(sizes)[:-1]
            ranks, merged = table.look_up(symbols, np.append(symbols[1:], 0))
            ranks[np.append(first[1:], len(symbols)) - 1] = NO_PAIR
            hit = (ranks == np.repeat(best, sizes)) & ~done
        else:
            hit = ranks == np.repeat(best, sizes)
        # Of overlapping occurrences, as in "aaa", every other one merges, from the left.
        at = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), at, 0))
        hit &= (at - run) % 2 == 0
        hit &= ~_after_better(table, symbols, merged, hit, np.repeat(table.early[best], sizes), np.repeat(best, sizes),
                              np.repeat(first, sizes))
        symbols = np.where(hit, merged, symbols)
        stays = ~np.append(False, hit[:-1])
        sizes = np.add.reduceat(stays.astype(np.int64), first)
        changed = hit | np.append(hit[1:], False) | np.append(False, hit[:-1])
        changed |= np.append(changed[1:], False)
        # The pair after a merged symbol ends where the pair of the dropped symbol did.
        ranks[:-1] = np.where(hit[:-1], ranks[1:], ranks[:-1])
        symbols, ranks, merged, changed = symbols[stays], ranks[stays], merged[stays], changed[stays]
        first = offsets(sizes)[:-1]
        last = np.zeros(len(symbols), bool)
        last[np.append(first[1:], len(symbols)) - 1] = True
        ranks[last] = NO_PAIR
        new = np.flatnonzero(changed & ~last)
        ranks[new], merged[new] = table.look_up(symbols[new], symbols[new + 1])


def count_batch(table: MergeTable, texts: pa.Array, seen: Seen) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of every text; null counts as empty.  ``seen`` keeps pre-tokens' counts."""
    n_bytes, n_tokens = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for chunk in chunks(texts, COUNT_BYTES):
        size = np.diff(chunk.bounds)
        rows = np.flatnonzero(size)
        n_bytes[chunk.first_row:chunk.first_row + len(chunk)] = size
        if not len(rows):
            continue
        # The library puts a space before each text.
        data = np.insert(chunk.data, chunk.bounds[rows], 32)
        bounds = chunk.bounds[rows] + np.arange(len(rows))
        cut = data == 32
        cut[1:] &= (data[:-1] != 32) & (data[:-1] != SPACE.encode()[-1])
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, one, each = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True,
                                    return_inverse=True)
        counts, new = seen.find(keys)
        one = one[new]
        lengths = (ends - starts)[one]
        own = data[ranges(starts[one], lengths)]
        sizes = np.diff(np.append(0, np.cumsum((own & 0xC0) != 0x80))[offsets(lengths)])
        points = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
        counts[new] = count_symbols(table, table.symbol_of[points], sizes)
        seen.add(keys[new], counts[new])
        n_tokens[chunk.first_row + rows] = np.add.reduceat(counts[each], np.searchsorted(starts, bounds))
    return n_bytes, n_tokens


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text in bytes and tokens, and whether it has more than ``limit`` tokens.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit``, a row for
    each input row.  Null and empty texts have 0 of both.  Ids may be null
    or repeat, and other columns are ignored.  The vocabulary, a few
    megabytes whatever the input, is broadcast.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.load(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen()
        for batch in batches:
            n_bytes, n_tokens = count_batch(table.value, batch.column(1), seen)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
