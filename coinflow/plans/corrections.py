"""Batch jobs that follow up on what was published: revaluation without glitches, and repair of late windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.config import fresh_folder
from coinflow.operators import corrections, documents
from coinflow.plans import inputs, tables
from coinflow.schemas import RATE, TRANSACTION


def glitch_revaluation(spark: SparkSession, base: str) -> DataFrame:
    """Window totals and block rewards that an exchange-rate glitch distorted, with their value without glitches."""
    return corrections.glitch_revaluation(inputs.transactions(spark, base), inputs.blocks(spark, base),
                                          corrections.flag_glitches(inputs.rates(spark, base)))


def late_window_repair(spark: SparkSession, base: str, delay: str = "10 minutes", actions_path: str | None = None,
                       repairs_path: str | None = None) -> DataFrame:
    """Recompute the windows that the live job may have left wrong, and replace their index actions.

    The live job drops records that are behind their partition by more than ``delay``.
    Each window with such a record is computed over all records; its action is merged by id into the
    table at ``actions_path``, so a rerun changes nothing.  Returns the repaired windows.
    """
    seconds = spark.sql(f"select unix_micros(timestamp_micros(0) + interval {delay}) / 1e6").first()[0]
    feeds = [inputs.records(spark, base, feed) for feed in (TRANSACTION, RATE)]
    late = corrections.late_windows(*feeds, seconds).persist()
    repaired = tables.merge_by_key(spark, repairs_path or fresh_folder(spark, "repaired-windows"),
                                   corrections.repaired_windows(*feeds, late), ["window_start"])
    late.unpersist()
    actions = documents.transaction_documents(repaired).select(
        "index", "type", documents.document_id(documents.TRANSACTIONS_INDEX, F.unix_micros("window_start")).alias("id"),
        "document", documents.params_column().alias("params"))
    tables.merge_buckets(spark, actions_path or fresh_folder(spark, "repair-actions"), actions, ["id"], ("index",))
    return repaired
