"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word stems, word pairs and skip pairs (one word
between), each counted once a text.  FTRL-proximal gives every weight its
own learning rate and leaves most of them at exactly zero, so the model that
executors receive is a short list of buckets and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_arrays import ALPHANUMERIC, Chunk, chunks, hash_spans, mix, split_words

BITS = 20
STEM_BYTES = 4


def features(chunk: Chunk) -> Iterator[np.ndarray]:
    """The distinct buckets of each text of a chunk, ascending."""
    words = split_words(chunk, ALPHANUMERIC)
    hashes = hash_spans(chunk.data, words.starts, words.ends)
    stems = hash_spans(chunk.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES))
    shift = np.uint64(64 - BITS)
    single, stem = hashes >> shift, mix(stems + np.uint64(1)) >> shift
    pair = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> shift
    skip = mix(hashes[:-2] * np.uint64(5) + hashes[2:]) >> shift
    for a, b in zip(words.first[:-1], words.first[1:]):
        found = np.concatenate([single[a:b], stem[a:b], pair[a:max(a, b - 1)], skip[a:max(a, b - 2)]])
        found = np.sort(found.astype(np.int32))
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


@dataclass
class ToxicityModel:
    """Buckets with a weight other than zero, ascending, their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.buckets] = self.weights
        totals = [dense[x].sum() for chunk in chunks(texts) for x in features(chunk)]
        return 1 / (1 + np.exp(-np.clip(np.array(totals, float) + self.bias, -30, 30)))


def train(rows: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0,
          passes: int = 3, toxic_weight: float = 4.0) -> ToxicityModel:
    """FTRL-proximal over texts in the given order: bucket arrays with labels 0 or 1.

    Toxic texts, the rarer kind, count ``toxic_weight`` times.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0.0  # the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.abs(z[at]) > penalty[at]
        return np.where(beyond, (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for found, label in rows:
            at = np.append(found, 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            gradient *= toxic_weight if label else 1.0
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept, w[kept], float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from about ``sample`` labelled texts at most, chosen and ordered by a hash of their id.

    Rows without an id or a label of 0 or 1 teach nothing; without any such
    row every text scores 0.5.  The driver receives the chosen texts'
    buckets, 4 bytes for each distinct one.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    count = known.count()
    order = F.xxhash64("id", F.lit(7))
    if count > sample:
        known = known.where(F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * sample / count))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for chunk in chunks(batch.column("text")) for x in features(chunk)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), pa.array(found, pa.binary())],
                                             ["place", "label", "buckets"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")
            .select(order.alias("place"), "label", "text").mapInArrow(extract, "place long, label int, buckets binary"))
    rows = sorted((r.place, r.label, bytes(r.buckets)) for r in rows.toLocalIterator())
    return train([(np.frombuffer(buckets, np.int32), label) for _, label, buckets in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The model's score of each whole text, 0 to 1; a null text has no words."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0).

    A row for each input row.  Null and empty texts get the score of a text
    without words.
    """
    return docs.select(id_col, toxicity_score(F.col(text_col), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
