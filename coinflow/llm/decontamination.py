"""Finding benchmark text in training documents with an FM-index for each shard.

A shard is one Arrow batch of documents.  Words that no benchmark item uses
can't be part of a match, so they only separate runs of words that can, and
runs shorter than the shortest phrase are left out.  The runs' suffixes are
sorted, and a wavelet matrix over the Burrows-Wheeler transform answers how
often a word occurs before a place.  Backward search then narrows down all
phrases at once, and sampled suffix positions locate their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .excision import cut_words
from .text_arrays import ALPHANUMERIC, CHUNK_BYTES, chunks, hash_spans, offsets, ranges, split_words

SAMPLE_EVERY = 8
#: Benchmark text searched for at once; more is taken in several passes.
PHRASE_BYTES = 1 << 25


class BitRanks:
    """Bits with a directory that counts those set before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def rank(self, places: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[places >> 6] + np.bitwise_count(self.words[places >> 6] & mask)


class FmIndex:
    """An index over symbols from 1; 0 separates runs, and no match reaches across it."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.size = n = len(symbols)
        # Every separator ranks below all words and in the order of its place, so suffixes differ within their run.
        ranks = np.where(symbols == 0, np.cumsum(symbols == 0), symbols + np.int64(n))
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step] = ranks[step:]
            order = np.lexsort((after, ranks)) if step == 1 else np.argsort(ranks * np.int64(n + 1) + after, kind="stable")
            new = np.append(0, (np.diff(ranks[order]) != 0) | (np.diff(after[order]) != 0))
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(new) + 1
            if ranks[order[-1]] == n:
                break
            step *= 2
        self.last = symbols[order - 1]
        self.starts = np.searchsorted(symbols[order], np.arange(alphabet + 1))
        self.levels, part = [], self.last
        for bit in reversed(range(int(alphabet).bit_length())):
            ones = (part >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), int((~ones).sum())))
            part = np.concatenate([part[~ones], part[ones]])
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.positions = BitRanks(sampled), order[sampled]
        self.is_sampled = sampled

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place in the transform."""
        begin, end = np.zeros(len(places), np.int64), places.astype(np.int64)
        for bit, ones, zeros in self.levels:
            on = (symbols >> bit & 1).astype(bool)
            first, last = ones.rank(begin), ones.rank(end)
            begin, end = np.where(on, zeros + first, begin - first), np.where(on, zeros + last, end - last)
        return end - begin

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase (a row each, padded at the end)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for k in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((lengths > k) & (low < high))
            symbols = phrases[at, k]
            low[at] = self.starts[symbols] + self.rank(symbols, low[at])
            high[at] = self.starts[symbols] + self.rank(symbols, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place in the text of each suffix, by stepping back to a sampled one."""
        rows, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            known = self.is_sampled[rows]
            out[open_[known]] = self.positions[self.sampled.rank(rows[known])] + steps
            open_, rows, steps = open_[~known], rows[~known], steps + 1
            rows = self.starts[self.last[rows]] + self.rank(self.last[rows], rows)
        return out


@dataclass
class Phrases:
    """Benchmark phrases as rows of word numbers (from 1), and the items that contain each."""

    words: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def build(cls, items: list[tuple[str | None, str]], window: int) -> Phrases:
        found: dict[tuple[int, ...], set[str]] = {}
        for chunk in chunks(pa.array([text for _, text in items], pa.string())):
            words = split_words(chunk, ALPHANUMERIC)
            hashes = hash_spans(chunk.data, words.starts, words.ends).tolist()
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                for k in range(a, max(a + 1, b - window + 1) if b > a else a):
                    found.setdefault(tuple(hashes[k:min(k + window, b)]), set()).add(items[chunk.first_row + i][0])
        vocabulary = np.unique(np.array([w for phrase in found for w in phrase], np.uint64))
        rows = np.zeros((len(found), window), np.int64)
        for i, phrase in enumerate(found):
            rows[i, :len(phrase)] = np.searchsorted(vocabulary, np.array(phrase, np.uint64)) + 1
        return cls(vocabulary, rows, np.array([len(p) for p in found], np.int64),
                   [sorted(x for x in ids if x is not None) for ids in found.values()])

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
        """Word counts, and the words hit and the items found in each text."""
        counts, symbols, places = [np.zeros(0, np.int64)], [], []
        for chunk in chunks(texts, CHUNK_BYTES):
            words = split_words(chunk, ALPHANUMERIC)
            total = sum(map(len, symbols))
            if len(words.starts) and len(self.words):
                hashes = hash_spans(chunk.data, words.starts, words.ends)
                at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                known = self.words[at] == hashes
                edge = np.zeros(len(known) + 1, bool)
                edge[words.first] = True
                begins = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
                ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
                long = ends - begins >= self.lengths.min()
                begins, sizes = begins[long], (ends - begins)[long]
                # A separator follows each run.
                within = ranges(begins, sizes + 1)
                last = np.cumsum(sizes + 1) - 1
                part = at[np.minimum(within, len(at) - 1)] + 1
                part[last] = 0
                symbols.append(part)
                places.append(within + sum(int(c.sum()) for c in counts))
            counts.append(words.counts)
        counts = np.concatenate(counts)
        hits, items = [np.empty(0, np.int64)] * len(counts), [set() for _ in counts]
        if sum(map(len, symbols)):
            symbols, places = np.concatenate(symbols), np.concatenate(places)
            index = FmIndex(symbols, len(self.words))
            low, high = index.search(self.rows, self.lengths)
            phrase = np.repeat(np.arange(len(low)), high - low)
            at = places[index.locate(ranges(low, high - low))]
            first = offsets(counts)
            doc = np.searchsorted(first, at, "right") - 1
            for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0):
                items[d].update(self.items[p])
            hit = np.unique(ranges(at, self.lengths[phrase]))
            bounds = np.searchsorted(hit, first)
            for d in np.unique(doc):
                hits[d] = hit[bounds[d]:bounds[d + 1]] - first[d]
        return counts, hits, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", cut: bool = False) -> DataFrame:
    """Words of every document that belong to an occurrence of a benchmark phrase.

    A phrase is ``window`` consecutive words of an item (A-Z lower-cased), or
    a shorter item as a whole.  Returns the id, ``text``, ``n_words``,
    ``hit`` (numbers of the words hit, ascending) and ``items`` (sorted ids
    of the items found), a row for each input row.  Null texts have no words;
    items without text are never found, and those without an id aren't named.
    With ``cut``, ``text`` comes without the words hit.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text")).where("text is not null").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PHRASE_BYTES + 1
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = "id {}, text string, n_words long, hit array<int>, items array<string>".format(id_type)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))

    def searching(phrases, cut):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, names = phrases.value.find(batch.column("text"))
                hits = [np.union1d(new, old).astype(np.int32) if old else new.astype(np.int32)
                        for new, old in zip(hits, batch.column("hit").to_pylist())]
                names = [sorted(new | set(old)) for new, old in zip(names, batch.column("items").to_pylist())]
                hits = pa.array(hits, pa.list_(pa.int32()))
                texts = cut_words(batch.column("text"), hits, ALPHANUMERIC) if cut else batch.column("text")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), texts, pa.array(counts), hits, pa.array(names, pa.list_(pa.string()))],
                    ["id", "text", "n_words", "hit", "items"])
        return search

    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        phrases = Phrases.build([(r.item, r.text) for r in part], window)
        found = found.mapInArrow(searching(spark.sparkContext.broadcast(phrases), cut and k == passes - 1), schema)
    return found.withColumnRenamed("id", id_col)
