"""Near-duplicate documents by MinHash with tensored banding.

Two collections of small hashes, each made of a few minhashes, give every
document one table key for each pair of hashes, one from either collection.
So ``hashes`` squared tables need only twice ``hashes`` small hashes.  At a
similarity of 0.75 the default settings let two documents share a key with a
probability of 0.9999.

Every link is confirmed on the full shingle sets.  Documents with equal sets
are one class from the start.  In each table, members are first compared
with the table's most central document; only members still in different components
after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, likely, stored
from .text_arrays import NOT_SPACE, chunks, hash_spans, mix, ngram_hashes, ranges, split_words

HASHES, WIDTH = 12, 2
BLOCK_SHINGLES = 100_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, ascending."""
    for chunk in chunks(texts):
        found = split_words(chunk, NOT_SPACE)
        grams, first = ngram_hashes(hash_spans(chunk.data, found.starts, found.ends), found.first, words)
        for a, b in zip(first[:-1], first[1:]):
            own = np.sort(grams[a:b])
            yield own[np.append(True, own[1:] != own[:-1])] if b > a else own


def small_hashes(sets: list[np.ndarray], hashes: int, width: int) -> np.ndarray:
    """Twice ``hashes`` small hashes of each set, none of them empty, of ``width`` minhashes each."""
    flat, first = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    seeds = mix(np.arange(1, 4 * hashes * width + 1, dtype=np.uint64)).reshape(2, -1)
    out = np.zeros((len(sets), 2 * hashes), np.uint64)
    for k, (salt, factor) in enumerate(zip(*seeds)):
        least = np.minimum.reduceat((flat ^ salt) * (factor | np.uint64(1)), first)
        out[:, k // width] = mix(out[:, k // width] + least + np.uint64(k))
    return out


def _signatures(docs: DataFrame, words: int, hashes: int, width: int) -> DataFrame:
    """Id, set size, a 128-bit key of the set, and the small hashes of both collections."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), words))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                small = np.zeros((len(sets), 2 * hashes), np.uint64)
                if len(full):
                    small[full] = small_hashes([sets[i] for i in full], hashes, width)
                keys = [[int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))] for s in sets]
                key = np.array(keys, np.uint64).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(small.view(np.int64).ravel()), 2 * hashes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(key[:, 0]), pa.array(key[:, 1]), lists.cast(pa.list_(pa.int64()))],
                    ["id", "n", "key_1", "key_2", "small"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n long, key_1 long, key_2 long, small array<long>")


def _table_keys(classes: DataFrame, hashes: int) -> DataFrame:
    """``id`` and ``key`` for each table in which a document may meet another one, and how ``central`` it is.

    A document whose small hashes are frequent is like many others: the
    original that a group's copies were made from, for example.

    A small hash that no other document has can't be part of a shared key,
    so most documents drop out before pairs are formed.
    """
    each = classes.select("id", F.posexplode("small").alias("place", "hash"))
    shared = each.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    left = F.collect_list(F.when(F.col("place") < hashes, F.col("hash")))
    right = F.collect_list(F.when(F.col("place") >= hashes, F.col("hash")))
    halves = each.join(shared, "hash").groupBy("id").agg(left.alias("left"), right.alias("right"), F.sum("n").alias("central"))
    return (halves.select("id", "central", F.explode("left").alias("one"), "right")
            .select("id", "central", "one", F.explode("right").alias("two"))
            .select("id", "central", F.xxhash64("one", "two").alias("key")))


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and the bytes of the shingle set of the chosen documents, and of few others.

    The texts are not joined with the ids: Spark would do that before it looks
    at the table of bits, and shuffle every text for it.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return (likely(docs, ids)
            .mapInArrow(collect, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary").dropDuplicates(["id"]))


def _similar(one: np.ndarray, many: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of many sets are similar to one; their shingles lie sorted in ``many``, beside their set's number."""
    low, high = np.searchsorted(many, one), np.searchsorted(many, one, "right")
    both = np.bincount(owner[ranges(low, high - low)], minlength=len(sizes))
    return 100 * both >= percent * (len(one) + sizes - both)


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                near.append(bool(_similar(x, y, np.zeros(len(y), int), np.array([len(y)]), percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    kind = docs.schema["id"].dataType.simpleString()
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    sets = stored(_sets(docs, needed, words), "shingles")
    return (pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a").select("a", "b", "x", "y")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def _roots(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the document at which the links from ``b`` to ``a`` end.

    Each document links to one other at most, and never in a circle.  Every
    pass doubles the way that a document has gone.
    """
    ways = links.select(F.col("b").alias("id"), F.col("a").alias("root"))
    while True:
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            return ways.select("id", "root")


def _links_across(tables: DataFrame, found: DataFrame, homes: DataFrame, classes: DataFrame, docs: DataFrame,
                  words: int, percent: int) -> DataFrame:
    """Links between documents that share a table key but not yet a component.

    These documents form blocks of bounded size, each of documents that are
    somewhat alike (``homes``).  Two blocks that share a key meet in one task, which compares
    their members and returns only links that join two components.
    """
    placed = tables.join(found, "id", "left").select("key", "id", F.coalesce("root", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(split.select("key"), "key", "left_semi"), "open")
    members = (placed.select("id", "component").distinct().join(classes.select("id", "n"), "id").join(homes, "id", "left")
               .withColumn("home", F.coalesce("root", "id")))
    parts = members.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    members = stored(members.join(parts, "home").select(
        "id", "component", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block")), "members")
    meeting = (placed.select("key", "id").join(members, "id").groupBy("key")
               .agg(F.sort_array(F.collect_set("block")).alias("blocks")).select("blocks").distinct())
    units = (meeting.select(F.explode("blocks").alias("x"), "blocks").select("x", F.explode("blocks").alias("y"))
             .where("x <= y").distinct())
    sets = _sets(docs, members.select("id"), words).join(members, "id")
    rows = units.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")).join(sets, "block")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        others = np.flatnonzero(group["block"] == group["y"])
        sizes = np.array([len(sets[j]) for j in others])
        many, owner = np.concatenate([sets[j] for j in others]), np.repeat(np.arange(len(others)), sizes)
        order = np.argsort(many)
        many, owner = many[order], owner[order]
        component = pd.factorize(group["component"])[0]
        links = []
        for i in np.flatnonzero(group["block"] == group["x"]):
            for j in others[_similar(sets[i], many, owner, sizes, percent)]:
                if component[j] != component[i]:
                    links.append((i, j))
                    component[component == component[j]] = component[i]
        a, b = np.array(links, int).reshape(-1, 2).T
        return pd.DataFrame({"a": group["id"].to_numpy()[a], "b": group["id"].to_numpy()[b]})

    kind = docs.schema["id"].dataType.simpleString()
    return rows.groupBy("x", "y").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, hashes: int = HASHES, width: int = WIDTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of ``words``-word shingles (A-Z
    lower-cased) have ``percent`` percent of their union in common.  Returns
    the id, ``n_shingles``, ``component_id`` (the least id reachable over
    links) and ``kept`` (whether that is the document itself), a row for each
    input row.  A shorter text is one shingle.  Texts without a word, and
    null ones, have none and are linked with nothing.  Rows that share an id
    and a text are one document; a row without an id is alone, with no
    component, and kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(docs, words, hashes, width), "signatures")
    members = signed.where("n > 0 and id is not null")
    classes = stored(members.groupBy("key_1", "key_2").agg(F.min_by(F.struct("id", "n", "small"), "id").alias("c"))
                     .select("key_1", "key_2", "c.*"), "classes")
    tables = stored(_table_keys(classes, hashes), "tables")

    middle = tables.groupBy("key").agg(F.max(F.struct("central", "id")).alias("m"), F.count("*").alias("size")).where("size > 1")
    met = tables.join(middle, "key").where("id <> m.id").groupBy(F.col("id").alias("b"), "m").count()
    best = met.groupBy("b").agg(F.max(F.struct("m.central", "count", F.col("m.id").alias("a"))).alias("m")).select("m.a", "b")
    best = stored(best, "pairs")
    links = stored(_confirmed(best, docs, words, percent), "links")
    # A table's most central document is the greatest by (central, id), so these links lead ever higher.
    more = stored(_links_across(tables, _roots(links), _roots(best), classes, docs, words, percent), "links")
    found = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    groups = classes.select("key_1", "key_2", "id").join(found, "id", "left").select(
        "key_1", "key_2", F.coalesce("component", "id").alias("component_id"))
    linked = (F.col("n") > 0) & F.col("id").isNotNull()
    return (signed.select("id", "n", "key_1", "key_2").join(groups, ["key_1", "key_2"], "left")
            .withColumn("component_id", F.when(linked, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    (F.col("id").isNull() | (F.col("id") == F.col("component_id"))).alias("kept")))
