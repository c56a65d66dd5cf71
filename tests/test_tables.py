"""Stored tables in buckets: merges replace by key, and write only the buckets that they touch."""

from coinflow.plans import tables


def _content(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_small_merge_writes_a_small_part(spark, tmp_path):
    root, schema = str(tmp_path / "t"), "id string, kind string, n int"
    rows = {str(i): (str(i), "ab"[i % 2], i) for i in range(2000)}

    def merge(changed):
        rows.update({r[0]: r for r in changed})
        got = tables.merge_buckets(spark, root, spark.createDataFrame(changed, schema), ["id"], ("kind",), buckets=32)
        assert _content(got) == _content(tables.read_current(spark, root, schema).select("id", "kind", "n")) == sorted(rows.values())
        return spark.read.parquet(f"{root}/v={len(tables.committed_versions(spark, root)):08d}/data").count()

    assert merge(list(rows.values())) == 2000
    assert merge([("5", "a", -1), ("new", "b", 7)]) < 200  # row 5 moves to the other kind
    assert merge([("5", "a", -1)]) < 100
    assert merge(list(rows.values())) == 2001


def test_a_table_without_buckets_gets_them(spark, tmp_path):
    root, schema = str(tmp_path / "t"), "id int, n int"
    tables.merge_by_key(spark, root, spark.createDataFrame([(1, 1), (2, 2)], schema), ["id"])
    got = tables.merge_buckets(spark, root, spark.createDataFrame([(2, 3)], schema), ["id"])
    assert _content(got) == [(1, 1), (2, 3)]
    assert _content(tables.merge_buckets(spark, root, spark.createDataFrame([], schema), ["id"])) == [(1, 1), (2, 3)]
