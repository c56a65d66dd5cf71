"""Quality rules and a likelihood ratio between trusted and raw text.

Words and word pairs are hashed into buckets.  Two multinomials over the
buckets are estimated, one from trusted documents and one from the whole
corpus.  A document's score is the mean logarithm of their ratio over its
n-grams, so length doesn't matter, and one threshold decides for all.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
BUCKETS = 1 << 14


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _bucket(*hashes: Column) -> Column:
    return F.pmod(F.xxhash64(*hashes), F.lit(BUCKETS)).cast("int")


def for_each_ngram(hashes: Column, both) -> Column:
    """``both`` of each word's bucket and the bucket of the word with its successor.

    The last word is paired with the end of the text.  ``hashes`` must be a
    stored column, since it is read at every word.
    """
    return F.transform(hashes, lambda h, i: both(_bucket(h), _bucket(h, F.coalesce(F.get(hashes, i + 1), F.lit(0)))))


def three_word_windows(hashes: Column) -> Column:
    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Windows are sorted with their places only where some are equal.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.lit(None).cast("struct<h:bigint,i:int>")
    last = F.slice(placed, 1, F.greatest(F.size(placed) - 1, F.lit(0)))
    again = F.zip_with(placed, F.concat(F.array(none), last), lambda x, before: F.when(x.h == before.h, F.array(before.i, x.i)))
    places = F.flatten(F.filter(again, lambda x: x.isNotNull()))
    words = F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(words)


def some_of(ids: DataFrame, most: int) -> DataFrame:
    """All of the distinct ``id``, or about ``most`` of them, chosen by their hash."""
    share = most / max(ids.distinct().count(), most)
    return ids.distinct().where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int, id_col: str, text_col: str) -> list[float]:
    """For each bucket, the logarithm of its share in trusted text over its share in all text."""
    chosen = some_of(trusted.select(F.col(id_col).alias("id")), most_trusted).withColumn("trusted", F.lit(1))
    # With a broadcast of bounded size, no text crosses the network.
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id", "left")
    hashed = marked.select("trusted", word_hashes(F.col("text")).alias("hashes"))
    buckets = F.flatten(for_each_ngram(F.col("hashes"), F.array))
    counts = (hashed.select("trusted", F.explode(buckets).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")))
    found = {r.bucket: (r.raw, r.trusted) for r in counts.collect()}  # at most BUCKETS rows
    from math import log

    raw, target = (sum(v[k] for v in found.values()) for k in (0, 1))
    return [log((found.get(b, (0, 0))[1] + 1) / (target + BUCKETS)) - log((found.get(b, (0, 0))[0] + 1) / (raw + BUCKETS))
            for b in range(BUCKETS)]


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.06, most_trusted: int = 200_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, base rules and verdict for every document.

    ``trusted`` holds the ids of trusted documents, of which about
    ``most_trusted`` are learnt from; raw text is counted whole.  Returns the id,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them
    in repeated windows), ``score`` and ``kept``.  Null texts have no words;
    a text without words scores 0 and fails the base rules.  Without trusted
    text every score is near 0.  A row for each input row.
    """
    ratios = ",".join(f"{r:.6g}" for r in bucket_ratios(docs, trusted, most_trusted, id_col, text_col))
    ratios = F.split(F.lit(ratios), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", word_hashes(F.col("text")).alias("hashes"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    total = F.aggregate(for_each_ngram(F.col("hashes"), lambda one, two: F.get(ratios, one) + F.get(ratios, two)),
                        F.lit(0.0), lambda total, ratio: total + ratio)
    scored = split.withColumn("windows", three_word_windows(F.col("hashes"))).select(
        "id", F.size("hashes").cast("long").alias("n_words"), *[F.col(c).cast("long") for c in ("word_chars", "n_symbols", "n_dup_lines")],
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.coalesce(total / F.nullif(2 * F.size("hashes"), F.lit(0)), F.lit(0.0)).alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
