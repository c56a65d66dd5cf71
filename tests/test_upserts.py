"""Merging transactions into the table keyed by hash: no record counts twice."""

import datetime as dt
import random

from coinflow.plans import tables, upserts


def test_overlapping_merges_count_each_record_once(spark, tmp_path):
    rng = random.Random(8)  # made-up records, at offsets around the edges of the stored bitmaps
    offsets = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 10**12, *rng.sample(range(200_000), 300)]
    start = dt.datetime(2026, 3, 1)
    rows = [(part, seq, start + dt.timedelta(seconds=seq % 9999), float(seq), f"h{seq % 5}", "t") for part in (0, 3) for seq in set(offsets)]
    schema = ("partition_id int, seq long, arrival_ts timestamp, transaction_total_amount double, transaction_hash string, "
              "transaction_timestamp string")
    whole = sorted(upserts.merge_latest_by_hash(spark, spark.createDataFrame(rows, schema), str(tmp_path / "whole")).collect())
    assert sum(r.nb_seen for r in whole) == len(rows)
    rng.shuffle(rows)
    root = str(tmp_path / "parts")
    for part in (rows[:400], rows[200:], rows, rows[::2]):  # each overlaps what was merged before
        got = upserts.merge_latest_by_hash(spark, spark.createDataFrame(part, schema), root)
    assert sorted(got.collect()) == whole
    assert tables.read_current(spark, root, part=upserts.MERGED).count() < 20
