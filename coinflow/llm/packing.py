"""Packing documents into token sequences of one length with bounded memory.

Each partition keeps a fixed number of open sequences.  A piece goes to the
open sequence that it fills best.  If it fits none, the fullest one is
topped up with the piece's beginning and emitted, and the rest of the piece
is placed in the same way.  What the partitions leave open is merged group
by group, and each group's last tokens are cut into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .text_arrays import chunks
from .token_ids import text_encoder

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
MERGED_TOGETHER = 32


@dataclass
class Packer:
    """Open sequences as lists of pieces ``(doc_id, start, doc_tokens, ids)``."""

    length: int
    most_open: int
    sequences: list[list[tuple]] = field(default_factory=list)
    filled: list[int] = field(default_factory=list)

    def add(self, doc_id: object, start: int, doc_tokens: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place one document's ids, and yield each sequence that becomes full."""
        while len(ids):
            if len(ids) >= self.length:
                at = None
            else:
                fits = [i for i, used in enumerate(self.filled) if used + len(ids) <= self.length]
                at = max(fits, key=self.filled.__getitem__, default=None)
                if at is None and len(self.filled) < self.most_open:
                    at = len(self.filled)
                    self.sequences.append([])
                    self.filled.append(0)
                elif at is None:
                    at = max(range(len(self.filled)), key=self.filled.__getitem__)
            used = 0 if at is None else self.filled[at]
            part, ids = ids[:self.length - used], ids[self.length - used:]
            piece = (doc_id, start, doc_tokens, part)
            start += len(part)
            if at is None:
                yield [piece]
                continue
            self.sequences[at].append(piece)
            self.filled[at] += len(part)
            if self.filled[at] == self.length:
                self.filled.pop(at)
                yield self.sequences.pop(at)

    def left(self) -> Iterator[tuple]:
        for sequence in self.sequences:
            yield from sequence


def _rows(sequence: list[tuple], number: int) -> Iterator[tuple]:
    at = 0
    for doc_id, start, doc_tokens, ids in sequence:
        yield doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes()), doc_tokens, number, at
        at += len(ids)


def _powers_of_two(pieces: list[tuple], total: int) -> Iterator[list[tuple]]:
    """Cut pieces of fewer tokens than a full sequence into sequences of 2^k tokens, longest first."""
    packer = None
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            packer, rest = Packer(1 << bit, 1), []
            for doc_id, start, doc_tokens, ids in pieces:
                room = (1 << bit) - sum(packer.filled) if packer else 0
                if room:
                    for full in packer.add(doc_id, start, doc_tokens, ids[:room]):
                        yield full
                        packer = None
                if len(ids) > room:
                    rest.append((doc_id, start + room, doc_tokens, ids[room:]))
            pieces = rest


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, most_open: int = 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document's tokens into sequences of ``length``, a power of two.

    A document is the ids of its text, without special tokens, and
    ``end_id``; null and empty texts are ``end_id`` alone.  Returns a row for
    each piece: the id, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Ids may
    be null or repeat.  All but a few sequences of every ``MERGED_TOGETHER``
    partitions have exactly ``length`` tokens, and those are powers of two.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECE}, part long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, packer, number = text_encoder(vocabulary.value), Packer(length, most_open), part << 32
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            names = batch.column(0).to_pylist()
            for chunk in chunks(batch.column(1)):
                ids, first = encoder.encode(chunk)
                rows = []
                for i in range(len(chunk)):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(end_id))
                    for full in packer.add(names[chunk.first_row + i], 0, len(own), own):
                        rows.extend((*row, None, None) for row in _rows(full, number))
                        number += 1
                yield _batch(rows, kind)
        if kind is not None:
            yield _batch([(doc_id, start, len(ids), None, doc_tokens, None, None, part, ids.astype("<u4").tobytes())
                          for doc_id, start, doc_tokens, ids in packer.left()], kind)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 7, pa.binary()]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "part", "ids"]
        columns = zip(*rows) if rows else [[]] * 9
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("part", "ascending"), ("place", "ascending")])
        number, packer, rows = -1 - (group["part"][0].as_py() // MERGED_TOGETHER << 32), Packer(length, 1), []
        for doc_id, start, doc_tokens, ids in zip(*(group[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
            for full in packer.add(doc_id, start, doc_tokens, np.frombuffer(ids, "<u4")):
                rows.extend(_rows(full, number))
                number -= 1
        for last in _powers_of_two(list(packer.left()), sum(packer.filled)):
            rows.extend(_rows(last, number))
            number -= 1
        batch = _batch([(*row, None, None) for row in rows], group.schema.field("doc_id").type)
        return pa.Table.from_batches([batch]).drop_columns(["part", "ids"])

    packed = stored(docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(pack, schema), "packed")
    full = packed.where("part is null").drop("part", "ids")
    merged = (packed.where("part is not null").withColumn("place", F.monotonically_increasing_id())
              .groupBy(F.floor(F.col("part") / MERGED_TOGETHER)).applyInArrow(merge, f"doc_id {id_type}, {PIECE}"))
    return full.unionByName(merged).withColumnRenamed("doc_id", id_col)
