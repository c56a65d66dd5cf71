"""Feed sources: archived tables, file streams and the live broker.

Every source yields the envelope ``partition_id, seq, arrival_ts, value``
(plus ``msg_key`` where asked).  ``(partition_id, seq)`` names a record; an
archive may hold the same record twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.schemas import BLOCK, ENVELOPE, ENVELOPE_COLUMNS, FEED_TABLES, RATE, TRANSACTION


def feed_path(base: str, feed: str) -> str:
    """Location of an archived feed table below ``base``."""
    return f"{base.rstrip('/')}/{FEED_TABLES[feed]}.parquet"


def read_feed(spark: SparkSession, path: str, with_key: bool = False,
              partitions: int | None = None) -> DataFrame:
    """An archived feed as a batch DataFrame of envelope columns.

    Only the envelope columns are selected, so the parquet scan reads no
    other column.  ``partitions`` (by default the session's
    ``spark.coinflow.feedPartitions``, else none) spreads the raw messages
    over that many tasks before they are decoded.  It helps a small feed
    stored as one row group; leave it unset for large ones.
    """
    cols = list(ENVELOPE_COLUMNS) + (["msg_key"] if with_key else [])
    df = spark.read.schema(ENVELOPE).parquet(path).select(*cols)
    partitions = partitions or int(spark.conf.get("spark.coinflow.feedPartitions", "0"))
    return df.repartition(partitions) if partitions else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


@dataclass(frozen=True)
class KafkaTopic:
    """A broker topic that holds a feed; ``options`` go to Spark's Kafka reader as they are."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)


FeedSource = str | KafkaTopic

# Names of the broker's topics, by feed tag.
TOPICS = {TRANSACTION: "bitcoin-transaction", RATE: "bitcoin-rate", BLOCK: "bitcoin-block"}


def broker_feeds(servers: str, topics: Mapping[str, str] = TOPICS) -> dict[str, KafkaTopic]:
    """The three feeds as topics of one broker."""
    return {feed: KafkaTopic(servers, topics[feed]) for feed in TOPICS}


def stream_feed(spark: SparkSession, source: FeedSource, max_files_per_trigger: int | None = None,
                with_key: bool = False) -> DataFrame:
    """A feed read as a stream of envelope rows.

    ``source`` is a broker topic, a folder that parquet files are dropped
    into (each new file is picked up once), or a single parquet file.
    ``max_files_per_trigger`` bounds the size of one micro-batch of files; for
    a topic, set the option ``maxOffsetsPerTrigger``.
    """
    cols = list(ENVELOPE_COLUMNS) + (["msg_key"] if with_key else [])
    if isinstance(source, KafkaTopic):
        return kafka_feed(spark.readStream, source).select(*cols)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source).select(*cols)


def kafka_feed(reader, topic: KafkaTopic) -> DataFrame:
    """A broker topic as envelope rows, read with ``spark.readStream`` or ``spark.read``.

    Needs the Spark Kafka connector on the classpath.  A stream keeps its
    offsets in the query's checkpoint, and starts at the earliest one.
    """
    options = {"kafka.bootstrap.servers": topic.servers, "subscribe": topic.topic, "startingOffsets": "earliest",
               **topic.options}
    return reader.format("kafka").options(**options).load().select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("long").alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
        F.col("key").cast("string").alias("msg_key"),
    )


# The distinct records of a feed table, in DuckDB SQL (the table name is
# filled in): copies share every column, so DISTINCT keeps one of each.
SOURCE_SQL = "SELECT DISTINCT partition_id, seq, arrival_ts, value FROM {table}"
