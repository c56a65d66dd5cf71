"""The whole batch job writes actions and rejects, and reruns replace by id."""

from pyspark.sql import functions as F

from coinflow.plans import jobs


def test_rerun_and_overlap_leave_one_row_per_id(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    actions, rejects = str(tmp_path / "actions"), str(tmp_path / "rejects")
    cols = ["index", "type", "id", "document"]
    first = jobs.index_feeds(spark, base, actions, rejects).select(*cols)
    want = jobs.index_actions(spark, base).select(*cols)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    again = jobs.index_feeds(spark, base, actions, rejects)
    assert again.count() == want.count()
    assert again.select("id").distinct().count() == again.count()
    stored = spark.read.parquet(f"{rejects}/v=00000002/data")
    assert stored.count() == jobs.feed_rejects(spark, base).count()
    by_index = {r["index"] for r in spark.read.parquet(f"{actions}/v=00000002/data")
                .select("index").distinct().collect()}
    assert by_index == {"transactions", "blocks", "rates"}
    assert again.where(F.col("params").isNull()).count() == 0


def test_command_line_entry_point(spark, data_root, tmp_path, capsys):
    from coinflow.__main__ import main
    base = f"{data_root}/sf0.001"
    args = ["index-feeds", "--tx", f"{base}/tx_feed.parquet", "--rates",
            f"{base}/rate_feed.parquet", "--blocks", f"{base}/block_feed.parquet",
            "--actions", str(tmp_path / "a"), "--rejects", str(tmp_path / "r"),
            "--window", "5 minutes", "--shuffle-partitions", "4"]
    assert main(args) == 0
    assert '"actions": ' in capsys.readouterr().out
    assert main(args) == 0
    stored = spark.read.parquet(str(tmp_path / "a" / "v=00000002" / "data"))
    assert stored.count() == stored.select("id").distinct().count()
