"""The corpus operators as queries over a folder of tables.

Each takes ``(spark, folder)`` with ``documents.parquet`` and, where needed,
``labels.parquet``, ``pages.parquet`` or ``benchmark.parquet`` in it, and
runs one operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_folder
from . import (centroids, decontamination, language_id, near_dedup, packing, personal_data, quality,
               token_alignment, token_counts, token_store, toxicity, url_rules)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~_fold(4, 2)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", _fold(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~_fold(3, 1)))
    return toxicity.score_toxicity(docs, model).select("doc_id", _fold(3, 1).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, for budgeting a training mix."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in packed sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a store, and read back where each lies, with a checksum."""
    path = fresh_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_store.read_documents(spark, path)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's address, by the list of rules and by what is mined from it."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and a verdict for every document; those labelled good are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return quality.judge_quality(table(spark, folder, "documents"), trusted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is benchmark text, and a digest of the items found."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight the cluster and the whole clustering are."""
    assigned, clusters = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    facts = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"),
                            centroids.centroid_digest(F.col("centroid")).alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster").select(  # 16 rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups they form."""
    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    texts, _ = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"), keep_groups=digest)
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many identifiers of a known form every document has, and where these and those learnt from context stand."""
    found, _ = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    spans = F.flatten(F.array(*[F.array_sort(F.filter(F.concat("known", "learnt"), lambda s: s["kind"] == kind)) for kind in personal_data.KINDS]))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(spans).alias("spans"))
