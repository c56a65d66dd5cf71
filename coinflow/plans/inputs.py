"""Decoded inputs of the batch jobs, read from a folder of archived feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflow.operators import decode
from coinflow.schemas import BLOCK, RATE, TRANSACTION
from coinflow.sources.feeds import feed_path, read_feed


def records(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return read_feed(spark, feed_path(base, feed))


def transactions(spark: SparkSession, base: str) -> DataFrame:
    return decode.decode_transactions(records(spark, base, TRANSACTION))


def rates(spark: SparkSession, base: str) -> DataFrame:
    return decode.decode_rates(records(spark, base, RATE))


def blocks(spark: SparkSession, base: str) -> DataFrame:
    return decode.decode_blocks(records(spark, base, BLOCK))


def all_records(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {feed: records(spark, base, feed) for feed in (TRANSACTION, RATE, BLOCK)}
