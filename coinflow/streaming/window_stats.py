"""Live window statistics that wait for every partition.

Partitions of a feed are read at different speeds, so no single watermark
tells what is late.  Each micro-batch is decoded once and appended to a
table of records by hour.  A small state, written last, holds how far each
partition has come and which windows have records that are not in a result
yet.  When all partitions of both feeds are past a window's end by the delay,
its statistics are computed from its stored records.

If a partition turns up later with older records, the windows that it touches are
computed again and the newer result counts.  Only a record that is behind its
own partition by more than the delay is dropped.  All tables are append-only, and a
repeated micro-batch adds only copies, which are merged when read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflow.operators import decode, windows
from coinflow.plans.tables import path_exists
from coinflow.schemas import RATE, TRANSACTION

HOUR = 3_600_000_000
_PARTITIONS = "feed string, partition_id int, last_seq long, last_arrival long"
_STATE = ("partitions array<struct<feed: string, partition_id: int, last_seq: bigint, last_arrival: bigint>>, "
          "open array<bigint>")
_RECORDS = ("feed string, partition_id int, seq long, arrival_ts timestamp, transaction_total_amount double, "
            "transaction_hash string, transaction_timestamp string, rate double, code int, start long")
_REJECTS = "feed string, partition_id int, seq long, value string, reason string"


def _micros(spark: SparkSession, *intervals: str) -> tuple[int, ...]:
    return tuple(spark.sql("select " + ", ".join(f"unix_micros(timestamp_micros(0) + interval {i})" for i in intervals)).first())


def _last_state(spark: SparkSession, out: str, batch_id: int) -> tuple[dict, set[int]]:
    """Progress by feed and partition, and the open windows, after a micro-batch."""
    if batch_id < 0:
        return {}, set()
    row = spark.read.schema(_STATE).parquet(f"{out}/state/batch={batch_id}").first()
    return {(p.feed, p.partition_id): (p.last_seq, p.last_arrival) for p in row.partitions}, set(row.open)


def _write_windows(spark: SparkSession, out: str, starts: Iterable[int], length: str, shape: Callable,
                   version: int, deliver: Callable | None = None) -> None:
    """Compute windows from their stored records, deliver them if asked, and append them as ``version``."""
    starts = sorted(starts)
    folders = [f"{out}/records/hour={hour}" for hour in sorted({start // HOUR for start in starts})]
    wanted = spark.createDataFrame([(start,) for start in starts], "start long")
    rows = spark.read.schema(_RECORDS).parquet(*folders).join(wanted, "start", "left_semi").drop("start")
    stats = windows.stats_from_parts(windows.window_parts_from_parsed(rows, length))
    rows = shape(stats)
    if deliver:
        rows = rows.persist()
        deliver(rows, version)
    rows.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(f"{out}/windows")
    rows.unpersist()


def batch_writer(spark: SparkSession, out: str, delay: str, length: str, shape: Callable,
                 deliver: Callable[[DataFrame, int], None] | None = None) -> Callable:
    """The function that takes each micro-batch of ``windows.parsed_union`` rows.

    ``deliver`` gets the rows of every window that closes or changes, with the batch's number.
    """
    delay_us, length_us = _micros(spark, delay, length)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        progress, still_open = _last_state(session, out, batch_id - 1)
        batch = batch.persist()
        known = session.createDataFrame([(*key, *value) for key, value in progress.items()], _PARTITIONS)
        arrival = F.unix_micros("arrival_ts")
        late = (F.col("seq") > F.col("last_seq")) & (arrival < F.col("last_arrival") - delay_us)
        start = arrival - F.pmod(arrival, F.lit(length_us))
        rows = (batch.where((F.col("code") == decode.ACCEPTED) & F.col("arrival_ts").isNotNull())
                .join(known, ["feed", "partition_id"], "left").where(~F.coalesce(late, F.lit(False)))
                .drop("last_seq", "last_arrival", "value")
                .withColumn("start", start).withColumn("hour", F.floor(F.col("start") / HOUR)))
        # An hour is written by one task, or by more if it is large: not by every task that read some of it.
        rows.hint("rebalance", "hour").write.partitionBy("hour").mode("append").parquet(f"{out}/records")
        (decode.rejected_union(batch)
         .write.mode("append").parquet(f"{out}/rejects"))

        # One row for each partition, and one for each window: neither grows with the records.
        for p in (batch.where("partition_id is not null and arrival_ts is not null").groupBy("feed", "partition_id")
                  .agg(F.max("seq").alias("seq"), F.max(arrival).alias("arrival")).collect()):
            seq, last = progress.get((p.feed, p.partition_id), (p.seq, p.arrival))
            progress[p.feed, p.partition_id] = max(seq, p.seq), max(last, p.arrival)
        still_open |= {row.start for row in rows.select("start").distinct().collect()}
        due = set()
        if {feed for feed, _ in progress} == {TRANSACTION, RATE}:
            passed = min(last for _, last in progress.values()) - delay_us
            due = {first for first in still_open if first + length_us <= passed}
        if due:
            _write_windows(session, out, due, length, shape, batch_id, deliver)
        state = ([(*key, *value) for key, value in progress.items()], sorted(still_open - due))
        session.createDataFrame([state], _STATE).coalesce(1).write.mode("append").parquet(f"{out}/state/batch={batch_id}")
        batch.unpersist()

    return process


def flush(spark: SparkSession, out: str, length: str, shape: Callable, deliver: Callable | None = None) -> None:
    """At the end of the input: results for the windows that are still open.

    They stay open, so a later run can complete them.
    """
    if path_exists(spark, f"{out}/state"):
        batch_id = spark.read.schema(f"{_STATE}, batch long").parquet(f"{out}/state").agg(F.max("batch")).first()[0]
        still_open = _last_state(spark, out, batch_id)[1]
        if still_open:
            _write_windows(spark, out, still_open, length, shape, batch_id, deliver)


def read_windows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest result of each window; ``schema`` is that of the rows without their version."""
    if not path_exists(spark, f"{out}/windows"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, version long").parquet(f"{out}/windows")
    names = [name for name in rows.columns if name != "version"]
    return (rows.groupBy("window_start").agg(F.max_by(F.struct(*names), "version").alias("row"))
            .select(*[F.col("row")[name].alias(name) for name in names]))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The records that were set aside, with the reason."""
    return spark.read.schema(_REJECTS).parquet(f"{out}/rejects").distinct()
