"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``.  ``folder`` holds the tables that a stage needs besides.  Between
two stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.llm import decontamination, near_dedup, packing, substring_dedup, toxicity
from coinflow.llm.components import stored
from coinflow.llm.excision import without_words
from coinflow.llm.queries import table, tokenizer_file
from coinflow.llm.text_arrays import NOT_SPACE


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that score 0.7 or more; learnt from the labelled documents."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each id and text; without an id, one of each text."""
    return docs.dropDuplicates(["doc_id", "text"]).join(near_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


CUT = "whether words were cut"


def _left(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents after a cut, which ``CUT`` tells of; one of which nothing is left goes."""
    left = docs.where(~F.col(CUT) | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in columns:
        left = left.withColumn("n_chars", F.when(F.col(CUT), F.length("text")).otherwise(F.col("n_chars")))
    return left.select(columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each repeated passage stays only in the first document that has it; words of a document's own inside one stay."""
    found = substring_dedup.aligned_passages(docs)
    numbers = found.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("numbers of the words"))
    rows = docs.join(stored(numbers, "passages"), "doc_id", "left")
    number = F.col("numbers of the words")
    return _left(rows.withColumn("text", without_words(F.col("text"), number, NOT_SPACE)).withColumn(CUT, number.isNotNull()), docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the words that belong to a benchmark phrase."""
    # The other columns travel as the id, so each row is cut by what was found in itself.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    found = decontamination.find_contamination(rows, table(spark, folder, "benchmark"), id_col="row", cut=True)
    return _left(found.select("row.*", "text", (F.size("hit") > 0).alias(CUT)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
