"""Which tokens of two tokenizers cover the same bytes, and how often over the whole corpus.

Vocabulary A is byte-level BPE, B a sentencepiece model.  A link is a pair of
an A token and a B token of one text whose bytes overlap.  Links are counted
with inverted bitmaps:

1. Every task encodes its texts and numbers them within blocks of bounded
   size.  A block holds, for each pair of ids, a compressed bitmap of the
   texts with that pair.  Where a text has the pair more than once, further
   bitmaps (planes) hold the binary digits of the count beyond one.
2. Blocks have different texts, so OR-merging a pair's bitmaps puts them side
   by side, and their popcounts add up: to the pair's number of texts and,
   weighted by plane, to its number of links.
3. Each block gets the totals of its pairs, and its bitmaps return them to the
   texts as scores.  The bitmaps cross the network once, and no step holds
   more than a block of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from .components import stored
from .text_arrays import Chunk, Seen, chunks, hash_spans, offsets, ranges

SPACE = "▁"
#: A block ends once it holds so many texts, or postings; texts are numbered in 16 bits.
BLOCK_TEXTS = 1 << 16
BLOCK_POSTINGS = 1 << 22
TEXT_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes that Unicode's white space may begin with, and those before its last byte.
_MAY_BE_SPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3]) | (_BYTES <= 32)
_MAY_END_SPACE = np.isin(_BYTES, [0xC2, 0x9A, 0x80, 0x81, 0x96])


class PairEncoder:
    """Encodes pieces of text with both tokenizers, and lines up their tokens.

    A piece is a space with what follows up to the next safe cut.  Neither
    tokenizer has a token across a cut, so what is worked out for a piece
    holds wherever it stands.
    """

    def __init__(self, byte_bpe: bytes, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_b = len(self.b)
        letters = _byte_letters()
        a = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
             for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [a.get(i, b"") for i in range(max(a) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i in range(self.n_b) for p in [self.b.id_to_piece(i)]]
        self.a_size, self.b_size = (np.array([len(x) for x in xs]) for xs in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.seen = Seen(1 << 20)
        self.links, self.first = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.sizes = np.empty((0, 4), np.int64)
        self.groups = pa.array([], pa.string())

    def _learn(self, pieces: list[str]) -> None:
        """Add what is known of new pieces: their links, sizes and groups of ids."""
        # A piece has a space before it, and the model adds one itself.
        a = [e.ids for e in self.a.encode_batch(pieces, add_special_tokens=False)]
        b = self.b.encode([p[1:] for p in pieces], num_threads=1)
        good = np.array([b"".join([self.a_bytes[i] for i in x]) == (text := p.encode()) and
                         b"".join([self.b_bytes[i] for i in y]) == text for p, x, y in zip(pieces, a, b)])
        a, b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (a, b))
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a, b))
        flat_a, flat_b = (np.array([i for x in ids for i in x], np.int64) for ids in (a, b))
        # With the pieces laid end to end, every stretch between two token ends is one link.
        ends_a, ends_b = np.cumsum(self.a_size[flat_a]), np.cumsum(self.b_size[flat_b])
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        piece = np.repeat(np.arange(len(pieces)), n_a)[at_a]
        both = np.intersect1d(ends_a, ends_b)
        closes_a, closes_b = np.isin(ends_a, both), np.isin(ends_b, both)
        n_links = np.bincount(piece, minlength=len(pieces))
        n_groups = np.bincount(np.repeat(np.arange(len(pieces)), n_a)[closes_a], minlength=len(pieces))
        joined = [_joined(flat, closes) for flat, closes in ((flat_a, closes_a), (flat_b, closes_b))]
        groups = pc.binary_join_element_wise(*joined, "|")
        groups = pc.binary_join(pa.LargeListArray.from_arrays(offsets(n_groups), groups), ";")
        self.links = np.concatenate([self.links, flat_a[at_a] * self.n_b + flat_b[at_b]])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_links)])
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, np.where(good, 0, 1)], 1)])
        self.groups = pa.concat_arrays([self.groups, groups.cast(pa.string())])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the chunk's texts, none of them empty, and where each text's begin.

        Pieces are given by their place in ``links``, ``sizes`` and ``groups``.
        """
        data = np.insert(chunk.data, chunk.bounds[:-1], 32)
        bounds = chunk.bounds + np.arange(len(chunk.bounds))
        cut = np.zeros(len(data), bool)
        at = np.flatnonzero(data[2:-1] == 32) + 2
        before, after = data[at - 1], data[at + 1]
        cut[at] = (before > 32) & ~((before >= 128) & _MAY_END_SPACE[data[at - 2]]) & ~_MAY_BE_SPACE[after]
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, one, each = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        places, new = self.seen.find(keys)
        if new.any() and len(self.seen.keys) + new.sum() > self.seen.most:
            self._forget()
            places, new = self.seen.find(keys)
        if new.any():
            text = data.tobytes()
            places[new] = len(self.sizes) + np.arange(new.sum())
            self._learn([text[a:b].decode() for a, b in zip(starts[one[new]], ends[one[new]])])
            self.seen.add(keys[new], places[new])
        return places[each], np.searchsorted(starts, bounds)


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(other)}


def _joined(ids: np.ndarray, closes: np.ndarray) -> pa.Array:
    """Ids in decimal, with commas between those of one group."""
    firsts = np.append(0, np.flatnonzero(closes) + 1)
    return pc.binary_join(pa.LargeListArray.from_arrays(firsts, pa.array(ids).cast(pa.string())), ",")


_KEPT: dict[str, PairEncoder] = {}


def _encoder(files) -> PairEncoder:
    """The encoder of this process, kept from one task to the next."""
    if files.value[0] not in _KEPT:
        _KEPT.clear()
        _KEPT[files.value[0]] = PairEncoder(*files.value[1:])
    return _KEPT[files.value[0]]


ROWS = "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, plane int, n int, bits binary"


def _bitmaps(block: int, pairs: np.ndarray, texts: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """The bitmaps of a block's postings, which are in order of pair and text.

    A bitmap is a list of 16-bit numbers, or plain bits where those are shorter.
    """
    size = -(-(int(texts.max()) + 1) // 8) if len(texts) else 0
    for plane in range(-1, int(counts.max(initial=1) - 1).bit_length()):
        chosen = slice(None) if plane < 0 else np.flatnonzero((counts - 1) >> plane & 1)
        own, place = pairs[chosen], texts[chosen].astype("<u2")
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
        n = np.diff(np.append(firsts, len(own)))
        for dense in (False, True):
            which = np.flatnonzero((n * 2 > size) == dense)
            places = place[ranges(firsts[which], n[which])]
            if dense:
                bits = np.zeros((len(which), size * 8), bool)
                bits[np.repeat(np.arange(len(which)), n[which]), places] = True
                content, widths = np.packbits(bits, axis=1, bitorder="little").ravel(), np.full(len(which), size)
            else:
                content, widths = places, n[which] * 2
            bits = pa.Array.from_buffers(pa.binary(), len(which), [
                None, pa.py_buffer(offsets(widths).astype(np.int32).tobytes()), pa.py_buffer(content.tobytes())])
            if len(which):
                yield {"block": np.full(len(which), block), "pair": own[firsts[which]], "plane": np.full(len(which), plane, np.int32),
                       "n": n[which].astype(np.int32), "bits": bits}


def _places(bits: pa.ChunkedArray, n: np.ndarray) -> np.ndarray:
    """The text numbers in bitmaps, one bitmap after the other; ``n`` has their popcounts."""
    bits = bits.combine_chunks() if isinstance(bits, pa.ChunkedArray) else bits
    _, bounds, data = bits.buffers()
    bounds = np.frombuffer(bounds, np.int32)[bits.offset:bits.offset + len(bits) + 1].astype(np.int64)
    data, widths = np.frombuffer(data, np.uint8), np.diff(bounds)
    first = offsets(n)
    out = np.empty(first[-1], np.int64)
    listed = widths == n * 2
    out[ranges(first[:-1][listed], n[listed])] = data[ranges(bounds[:-1][listed], widths[listed])].view("<u2")
    for k in np.flatnonzero(~listed):
        out[first[k]:first[k + 1]] = np.flatnonzero(np.unpackbits(data[bounds[k]:bounds[k + 1]], bitorder="little"))
    return out


def align_tokens(docs: DataFrame, byte_bpe_path: str, model_path: str, keep_groups=None,
                 id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Line up the tokens that two tokenizers give for every text, with a space before it.

    ``byte_bpe_path`` is a tokenizers file (A), ``model_path`` a sentencepiece
    model (B).  Their special strings are plain text.  Returns two tables:

    * a row for each text: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
      ``groups``, ``n_best`` and ``count_sum``.  A group ends where both have a
      token's end; ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  ``n_best`` counts the
      links whose pair has the most links of all pairs of its B id, and
      ``count_sum`` adds up the pairs' links over the text's links;
    * a row for each pair of linked ids: ``a``, ``b``, ``n_texts``, ``n_links``.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have zeros and empty groups.  Ids may be null or repeat; each row counts.
    An empty table gives empty tables.  Other columns are ignored.
    ``keep_groups`` maps the column ``groups`` to what is stored of it, such as a digest.
    """
    sc = docs.sparkSession.sparkContext
    with open(byte_bpe_path, "rb") as a, open(model_path, "rb") as b:
        files = sc.broadcast((f"{byte_bpe_path}|{model_path}", a.read(), b.read()))
    id_type = docs.select(id_col).schema[0].dataType
    kind = id_type.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"id {kind}, {ROWS}"))

    def as_batch(columns: dict) -> pa.RecordBatch:
        size = len(columns["block"])
        return pa.RecordBatch.from_arrays([
            pa.nulls(size, f.type) if f.name not in columns else columns[f.name].cast(f.type)
            if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(files)
        block, texts, held = TaskContext.get().partitionId() << 32, 0, []
        for rows in (batch.slice(at, BLOCK_TEXTS) for batch in batches for at in range(0, batch.num_rows, BLOCK_TEXTS)):
            for chunk in chunks(rows.column(1), TEXT_BYTES):
                # A chunk goes to the open block, as far as that has room.
                if held and (texts + len(chunk) > BLOCK_TEXTS or sum(len(h[0]) for h in held) > BLOCK_POSTINGS):
                    yield from map(as_batch, _bitmaps(block, *_merged(held)))
                    block, texts, held = block + 1, 0, []
                numbers, groups, postings = _encoded(encoder, chunk)
                place = texts + np.arange(len(chunk))
                held.append((postings[0], postings[1] + texts, postings[2]))
                texts += len(chunk)
                yield as_batch({"id": rows.column(0).slice(chunk.first_row, len(chunk)), "block": np.full(len(chunk), block),
                             "place": place.astype(np.int32), "n_a": numbers[:, 0], "n_b": numbers[:, 1],
                             "n_groups": numbers[:, 2], "n_links": numbers[:, 3], "groups": groups})
        if held:
            yield from map(as_batch, _bitmaps(block, *_merged(held)))

    groups: Column = F.col("groups")
    encoded = stored(docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, {ROWS}").withColumn(
        "groups", F.when(F.col("place").isNotNull(), keep_groups(groups) if keep_groups else groups)), "token-pairs")
    bitmaps = encoded.where("pair is not null").select("block", "pair", "plane", "n")

    links = F.expr("n * if(plane < 0, 1L, shiftleft(1L, plane))")
    totals = bitmaps.groupBy("pair").agg(F.sum(F.when(F.col("plane") < 0, F.col("n"))).alias("n_texts"), F.sum(links).alias("total"))
    b_ids = _encoder(files).n_b
    totals = stored(totals.withColumn("b", F.col("pair") % b_ids), "pair-links")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    scored = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    scores = bitmaps.where("plane < 0").select(F.col("block").alias("own_block"), "pair").join(scored, "pair").select(
        "own_block", F.col("pair").alias("own_pair"), "total", "best")
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups"]

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        is_text = pc.is_null(rows["pair"])
        maps, rows = rows.filter(pc.invert(is_text)), rows.filter(is_text)
        best, total = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        if maps.num_rows:
            n, plane = maps["n"].to_numpy().astype(np.int64), maps["plane"].to_numpy().astype(np.int64)
            weight = np.where(plane < 0, 1, 1 << np.maximum(plane, 0))
            found = found.sort_by("own_pair")
            at = np.searchsorted(found["own_pair"].to_numpy(), maps["pair"].to_numpy())
            place = _places(maps["bits"], n)
            np.add.at(total, place, np.repeat(weight * found["total"].to_numpy()[at], n))
            np.add.at(best, place, np.repeat(weight * found["best"].to_numpy()[at], n))
        place = rows["place"].to_numpy()
        return pa.table([rows["id"], *[rows[c] for c in columns], pa.array(best[place]), pa.array(total[place])],
                        schema=pa.schema([("id", to_arrow_type(id_type)), *[(c, rows.schema.field(c).type) for c in columns],
                                          ("n_best", pa.int64()), ("count_sum", pa.int64())]))

    text_rows = encoded.groupBy("block").cogroup(scores.groupBy("own_block")).applyInArrow(
        score, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")
    pairs = totals.select(F.floor(F.col("pair") / b_ids).alias("a"), "b", "n_texts", F.col("total").alias("n_links"))
    return text_rows.withColumnRenamed("id", id_col), pairs


def _encoded(encoder: PairEncoder, chunk: Chunk) -> tuple[np.ndarray, pa.Array, tuple]:
    """Sizes and groups of the chunk's texts, and their postings: pair, text and how often."""
    pieces, first = encoder.encode(chunk)
    sizes = np.add.reduceat(encoder.sizes[pieces], first[:-1])
    whole = (sizes[:, 3] == 0) & (np.diff(chunk.bounds) > 0)
    kept = np.repeat(whole, np.diff(first))
    own = pieces[kept]
    n_links = encoder.first[own + 1] - encoder.first[own]
    counts = np.where(whole, np.diff(first), 0)
    groups = pc.binary_join(pa.LargeListArray.from_arrays(offsets(counts), encoder.groups.take(pa.array(own))), ";")
    text = np.repeat(np.repeat(np.arange(len(chunk)), counts), n_links)
    keys, n = np.unique(encoder.links[ranges(encoder.first[own], n_links)] << 21 | text, return_counts=True)
    links = np.bincount(text, minlength=len(chunk))
    return np.column_stack([sizes[:, :3] * whole[:, None], links]), groups, (keys >> 21, keys & (1 << 21) - 1, n)


def _merged(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings of several chunks in order of pair, then text."""
    pairs, texts, counts = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(pairs, kind="stable")
    return pairs[order], texts[order], counts[order]
