"""Stored tables that jobs merge into, kept as versioned parquet folders.

A merge reads the current version, computes the new content and writes it
as the next version folder, ``v=00000001``, ``v=00000002``...  A version may
hold several parts (sub-folders) that must change together; a ``_COMMITTED``
marker is written only after all of them, and readers take the highest
version that has it.  A failed or interrupted merge leaves no marker and is
ignored, so rerunning it is safe.

A large table can be kept in buckets by a hash of its keys.  A merge then
writes only the buckets that it touches, and the marker lists in which version
each bucket lies.  Earlier versions are kept; those that the latest marker
doesn't list can be removed by the operator.

Paths go through Hadoop's FileSystem API, so they may be local, HDFS or an
object store.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
_MARKER = "_COMMITTED"
DATA = "data"
BUCKET = "bucket"


def _path(spark: SparkSession, *parts: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path("/".join(p.rstrip("/") for p in parts))


def _fs(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; other faults of the store raise."""
    p = _path(spark, path)
    return bool(_fs(spark, p).exists(p))


def folder_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The whole numbers by which the table at ``path`` is partitioned, ascending; none if there is no table."""
    p = _path(spark, path)
    fs = _fs(spark, p)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{column}=") and name[-1].isdigit())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` that committed, ascending."""
    p = _path(spark, root)
    fs = _fs(spark, p)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(_path(spark, status.getPath().toString(), _MARKER)):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def read_current(spark: SparkSession, root: str, schema=None, part: str = DATA) -> DataFrame | None:
    """A part of the latest committed version, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    listed = _listed(spark, root, versions[-1])
    if not listed:
        return reader.parquet(f"{version_path(root, versions[-1])}/{part}")
    rows = _read_folders(spark, root, listed["folders"], schema)
    return rows if rows is not None else spark.createDataFrame([], schema)


def write_version(spark: SparkSession, root: str, parts: dict[str, DataFrame],
                  partition_by: dict[str, tuple[str, ...]] | None = None) -> str:
    """Write ``parts`` as the next version and commit it; returns its path."""
    version = _write_parts(spark, root, parts, partition_by or {})
    _commit(spark, root, version)
    return version_path(root, version)


def _commit(spark: SparkSession, root: str, version: int, text: str = "") -> None:
    path = _path(spark, version_path(root, version), _MARKER)
    stream = _fs(spark, path).create(path)
    stream.write(bytearray(text.encode()))
    stream.close()


def _write_parts(spark: SparkSession, root: str, parts: dict[str, DataFrame], partition_by: dict[str, tuple[str, ...]]) -> int:
    """Write ``parts`` below the next version's folder, not yet committed; returns its number."""
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    fs = _fs(spark, _path(spark, root))
    while fs.exists(_path(spark, version_path(root, nxt))):
        nxt += 1
    path = version_path(root, nxt)
    for name, df in parts.items():
        writer = df.write.mode("errorifexists")
        cols = partition_by.get(name, ())
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{path}/{name}")
    return nxt


def _listed(spark: SparkSession, root: str, version: int) -> dict:
    """What a version's marker says about buckets: their number, and the version of every folder; nothing if it has none."""
    path = _path(spark, version_path(root, version), _MARKER)
    stream = _fs(spark, path).open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) if text else {}


def _read_folders(spark: SparkSession, root: str, folders: dict[str, int], schema) -> DataFrame | None:
    """The rows of bucket folders that lie in different versions."""
    by_version = defaultdict(list)
    for folder, version in folders.items():
        by_version[version].append(folder)
    rows = None
    for version, names in by_version.items():
        base = f"{version_path(root, version)}/{DATA}"
        reader = spark.read.option("basePath", base)
        part = (reader.schema(schema) if schema is not None else reader).parquet(*[f"{base}/{name}" for name in names]).drop(BUCKET)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def _leaf_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Paths of the partition folders ``depth`` levels below ``path``, relative to it."""
    if not depth:
        return [""]
    p = _path(spark, path)
    names = [s.getPath().getName() for s in _fs(spark, p).listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()]
    return [f"{name}/{below}".rstrip("/") for name in names for below in _leaf_folders(spark, f"{path}/{name}", depth - 1)]


def merge_buckets(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
                  partition_by: tuple[str, ...] = (), buckets: int = 16) -> DataFrame:
    """Upsert ``updates`` by ``keys`` into a table kept in ``buckets``; returns the table read back.

    Only buckets that hold a key of ``updates`` are read and written.  A table keeps the number of
    buckets that it began with; one written without buckets gets them at its first merge.
    """
    versions = committed_versions(spark, root)
    listed = _listed(spark, root, versions[-1]) if versions else {}
    buckets, folders = listed.get("buckets", buckets), listed.get("folders", {})
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    updates = updates.withColumn(BUCKET, number).persist()
    touched = {row[0] for row in updates.select(BUCKET).distinct().collect()}
    old = {folder: version for folder, version in folders.items() if int(folder.rpartition("=")[2]) in touched}
    schema = updates.drop(BUCKET).schema
    current = _read_folders(spark, root, old, schema) if listed else read_current(spark, root, schema)
    merged = updates
    if current is not None:
        kept = current.join(updates.select(*keys), keys, "left_anti").withColumn(BUCKET, number)
        merged = kept.select(*updates.columns).unionByName(updates)
    # Adaptive execution gives a large bucket several tasks, and small ones a task together.
    merged = merged.hint("rebalance", *partition_by, BUCKET)
    version = _write_parts(spark, root, {DATA: merged}, {DATA: (*partition_by, BUCKET)})
    new = _leaf_folders(spark, f"{version_path(root, version)}/{DATA}", len(partition_by) + 1)
    folders = {folder: v for folder, v in folders.items() if folder not in old} | {folder: version for folder in new}
    _commit(spark, root, version, json.dumps({"buckets": buckets, "folders": folders}))
    updates.unpersist()
    return read_current(spark, root, schema).select(*schema.names)


def merge_by_key(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
                 partition_by: tuple[str, ...] = (), drop_where: Column | None = None
                 ) -> DataFrame:
    """Upsert ``updates`` into the table at ``root`` by ``keys``, writing the whole table anew.

    Stored rows whose keys appear in ``updates`` are replaced; when
    ``drop_where`` is given, stored rows matching it are removed as well.
    Returns the new version read back.
    """
    current = read_current(spark, root, updates.schema)
    if current is None:
        merged = updates
    else:
        kept = current if drop_where is None else current.where(~drop_where)
        kept = kept.join(updates.select(*keys), keys, "left_anti")
        merged = kept.select(*updates.columns).unionByName(updates)
    path = write_version(spark, root, {DATA: merged}, {DATA: partition_by})
    return spark.read.schema(updates.schema).parquet(f"{path}/{DATA}").select(*updates.columns)
