"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import fresh_folder

SLOTS = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    Later steps then don't compute them again, and a lost executor costs
    only the tasks it was running.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with one of the ``ids``, and few others, without a shuffle of texts.

    A bit stands for each hash of an id.  The table of bits has ``SLOTS`` rows
    at most; as it fills up, more of the other documents pass.
    """
    code = F.xxhash64("id")
    slot, bit = F.pmod(code, F.lit(SLOTS)), F.shiftrightunsigned(code, 58).cast("int")
    bits = ids.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return (docs.withColumn("slot", slot).withColumn("bit", bit).join(F.broadcast(bits), "slot")
            .where(F.expr("getbit(bits, bit) = 1")).select("id", "text"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two columns ``a`` and ``b`` of one type.  Returns ``node``
    and ``component`` for every node of an edge between two different ones.
    Each pass joins nodes to the least of their neighbours (large and small
    stars in turn) until every node has either one smaller neighbour or only
    larger ones.  A node with very many edges is
    reduced before the shuffle, and its joined partition can be split.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct(), "edges")
        roles = edges.select(F.col("a").alias("node"), F.lit(1.0).alias("n")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(1.5).alias("n")).distinct())
        if roles.groupBy("node").agg(F.sum("n").alias("n")).where("n >= 2").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
