"""Language identification by nearest centroid.

A text becomes a vector of hashed letter 1-grams and 3-grams, weighted by
TF-IDF and normalised.  Each language has several centroids, found by
clustering labelled texts, since one language may come in several styles.
A text takes the language of the centroid with the greatest cosine, and is
rejected when it lies further from that centroid than nearly all labelled
texts of the cluster did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
ROWS, CHARACTERS = 256, 1 << 19
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """A row of bucket counts for each text; all zero if it has no letter."""
    texts = [f" {(text or '').lower()} " for text in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    out = np.zeros(len(texts) * BUCKETS)
    for at in range(0, len(points), CHARACTERS):
        part = points[at:at + CHARACTERS + 2]
        part = np.where(_letters()[part], part, 0).astype(np.uint64)
        middle = np.flatnonzero(part[1:-1]) + 1
        rows = owner[at + middle].astype(np.int64) * BUCKETS
        for gram in (part[middle], (part[middle - 1] << np.uint64(42)) + (part[middle] << np.uint64(21)) + part[middle + 1]):
            bucket = ((gram + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
            out += np.bincount(rows + bucket.astype(np.int64), minlength=len(out))
    return out.reshape(len(texts), BUCKETS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids, and each vector's cluster."""
    centroids = _unit(vectors.mean(axis=0))[None]
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        centroids = np.vstack([centroids, vectors[nearest.argmin()]])
    for _ in range(steps):
        cluster = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([_unit(vectors[cluster == j].mean(axis=0)) if (cluster == j).any() else centroids[j]
                              for j in range(len(centroids))])
    return centroids, (vectors @ centroids.T).argmax(axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    language_of: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray, clusters: int = 4, outside: float = 0.005) -> LanguageModel:
        """``outside``: the share of a cluster's own texts that lie beyond its reach."""
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        vectors, names = _unit(counts * idf), sorted(set(languages))
        labels = np.array([names.index(x) for x in languages], int)
        centroids, language_of, reach = [np.empty((0, BUCKETS))], [], []
        for i in range(len(names)):
            own = vectors[labels == i]
            found, cluster = _cluster(own, clusters)
            centroids.append(found)
            for j, centroid in enumerate(found):
                near = own[cluster == j] @ centroid
                reach.append(np.quantile(near, outside) if len(near) else 1.0)
                language_of.append(i)
        return cls(names, np.array(language_of, int), np.vstack(centroids), np.array(reach), idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine, and whether the text lies within the centroid's reach."""
        counts = gram_counts(texts)
        known = counts.any(axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = _unit(counts * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(known, cosines[np.arange(len(texts)), best].clip(0, 1), 0.0)
        names = [self.languages[self.language_of[b]] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, score, known & (score >= self.reach[best])


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language, chosen by a hash of their id.

    Rows without a language, or whose text has no letter, teach nothing.
    The driver receives 16 KB for each chosen text.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = (rows.where("lang is not null and id is not null and text is not null").select("id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                counts = gram_counts(part.column("text").to_pylist()).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([c.tobytes() for c in counts])],
                                                 ["lang", "counts"])

    found = (rows.where("lang is not null").join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")
             .mapInArrow(count, "lang string, counts binary").collect())
    found = sorted((r.lang, bytes(r.counts)) for r in found)
    counts = np.frombuffer(b"".join(c for _, c in found), np.float32).reshape(-1, BUCKETS).astype(float)
    taught = counts.any(axis=1)
    return LanguageModel.fit([lang for (lang, _), t in zip(found, taught) if t], counts[taught], clusters)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns the id, ``lang_pred``, ``score`` (the cosine, 0 to 1) and
    ``accepted`` (false for a text unlike any labelled one), a row for each
    input row.  A text that is null or has no letter gets ``und``, 0 and
    false; so does every text when the model has learnt no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                names, score, accepted = shared.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                                                 [id_col, "lang_pred", "score", "accepted"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double, accepted boolean")
