"""Token ids of a corpus in directly addressable codes.

An id is split into chunks of eight bits.  Level 0 holds every id's lowest
chunk, level 1 the next chunk of those ids that have more, and so on.  A
bitmap on each level says which ids go on, and its rank directory counts
them, so that any token is read with a few look-ups and without decoding its
neighbours.

The store is a folder of Parquet files with one row for a run of documents:
the bytes of the codes, and the documents' ids and sizes.  Spark's writer
commits them, so a lost executor leaves no half-written run, and any file
system that Spark reads will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text_arrays import chunks
from .token_ids import text_encoder

WORD = 64


class DirectCodes:
    """An array of unsigned 32-bit ids that can be read at any place from its bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype(np.uint32)
        while True:
            more = rest > 255
            bits = np.zeros(-(-len(rest) // WORD) * WORD, bool)
            bits[:len(rest)] = more
            ranks = np.append(0, np.cumsum(bits.reshape(-1, WORD).sum(axis=1))).astype("<u4")
            levels.append(((rest & 255).astype(np.uint8), np.packbits(bits, bitorder="little"), ranks))
            if not more.any():
                return cls(levels)
            rest = rest[more] >> 8

    def to_bytes(self) -> bytes:
        """The number of levels, each level's size, then chunks, bitmap and ranks of every level."""
        sizes = np.array([len(self.levels), *[len(chunk) for chunk, _, _ in self.levels]], "<u4")
        return b"".join([sizes.tobytes(), *[x.tobytes() for level in self.levels for x in level]])

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        count = int(np.frombuffer(data, "<u4", 1)[0])
        levels, at = [], 4 * (count + 1)
        for n in np.frombuffer(data, "<u4", count, 4).astype(int):
            words = -(-n // WORD)
            chunk, bits = np.frombuffer(data, np.uint8, n, at), np.frombuffer(data, np.uint8, words * 8, at + n)
            levels.append((chunk, bits, np.frombuffer(data, "<u4", words + 1, at + n + words * 8)))
            at += n + words * 8 + 4 * (words + 1)
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places."""
        places = np.asarray(places, np.int64)
        out, going = np.zeros(len(places), np.uint32), np.arange(len(places))
        for depth, (chunk, bits, ranks) in enumerate(self.levels):
            out[going] |= chunk[places].astype(np.uint32) << np.uint32(8 * depth)
            on = (bits[places >> 3] >> (places & 7) & 1).astype(bool)
            places, going = places[on], going[on]
            if not len(places):
                break
            words = bits.view("<u8")[places // WORD] & ((np.uint64(1) << (places % WORD).astype(np.uint64)) - np.uint64(1))
            places = ranks[places // WORD].astype(np.int64) + np.bitwise_count(words)
        return out


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write every document's ids and ``end_id`` to a new store at ``path``, in ascending order of document id.

    Null and empty texts are ``end_id`` alone.  Rows without an id come
    first, and rows with equal ids in the order of their texts.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, run = text_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, first = encoder.encode(chunk)
                ids = np.insert(ids, first[1:], np.uint32(end_id))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([run]), pa.array([len(ids)]),
                     pa.array([batch.column(0).slice(chunk.first_row, len(chunk)).to_pylist()], pa.list_(batch.schema.field(0).type)),
                     pa.array([(np.diff(first) + 1).tolist()], pa.list_(pa.int64())),
                     pa.array([DirectCodes.encode(ids).to_bytes()])],
                    ["part", "run", "n_tokens", "doc_ids", "sizes", "codes"])
                run += 1

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, f"part long, run long, n_tokens long, doc_ids array<{id_type}>, sizes array<long>, codes binary")
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Each stored document: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    store = spark.read.parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = store.select("part", "run", "n_tokens").join(parts.select("part", before.alias("before")), "part")
    before = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("part", "run", (F.col("before") + before).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                codes = DirectCodes.from_bytes(batch.column("codes")[i].as_py())
                sizes = batch.column("sizes")[i].values.to_numpy()
                ids, ends = codes.take(np.arange(len(codes))).astype("<u4"), np.cumsum(sizes)
                sums = [crc32(ids[b - n:b].tobytes()) for n, b in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays([batch.column("part")[i:i + 1].take(pa.array([0] * len(sizes))),
                                                  batch.column("run")[i:i + 1].take(pa.array([0] * len(sizes))),
                                                  batch.column("doc_ids")[i].values, pa.array(ends - sizes),
                                                  pa.array(sizes), pa.array(sums, pa.int64())],
                                                 ["part", "run", id_col, "at", "n_tokens", "ids_crc32"])

    id_type = store.schema["doc_ids"].dataType.elementType.simpleString()
    found = store.select("part", "run", "doc_ids", "sizes", "codes").mapInArrow(
        read, f"part long, run long, `{id_col}` {id_type}, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "run"]).select(
        id_col, (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
