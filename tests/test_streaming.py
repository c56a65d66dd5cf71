"""Live jobs: the final tables equal the batch jobs, across a restart.

Each feed is cut into files by arrival time, as a broker would deliver it;
the first half is streamed, the query stops, the rest arrives and the query
resumes from its checkpoint.
"""

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from coinflow.operators import windows
from coinflow.plans import jobs
from coinflow.schemas import FEED_TABLES
from coinflow.sources.feeds import KafkaTopic, feed_path, kafka_feed, read_feed
from coinflow.streaming import block_values, index_stream, live, search_service, window_stats
from tests.test_search_sink import Recorder

PARTS = 4


def _write_slices(base, folder, parts=PARTS):
    """Cut all three feeds at the same instants; returns the file names in order."""
    tables = {f: pq.read_table(f"{base}/{t}.parquet").sort_by("arrival_ts")
              for f, t in FEED_TABLES.items()}
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    step = dt.timedelta(days=14) / parts
    out = {f: [] for f in tables}
    for f, t in tables.items():
        os.makedirs(f"{folder}/{f}", exist_ok=True)
        ts = [v.as_py() for v in t.column("arrival_ts")]
        for k in range(parts):
            lo, hi = start + k * step, start + (k + 1) * step
            idx = [i for i, v in enumerate(ts) if (k == 0 or v >= lo) and (k == parts - 1 or v < hi)]
            out[f].append((f"{f}/part-{k}.parquet", t.take(idx)))
    return out


@pytest.fixture(scope="module")
def sliced(tmp_path_factory, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("slices"))
    return base, folder, _write_slices(base, folder)


def _deliver(folder, slices, upto):
    """Write the first ``upto`` slices of each feed.  The file source reads
    files in modification-time order, so each slice gets a distinct time."""
    for feed, files in slices.items():
        for k, (name, table) in enumerate(files[:upto]):
            path = f"{folder}/live/{name}"
            if not os.path.exists(path):
                os.makedirs(os.path.dirname(path), exist_ok=True)
                pq.write_table(table, path)
                stamp = 1_700_000_000 + 60 * k
                os.utime(path, (stamp, stamp))


def _same(a, b):
    extra, missing = a.exceptAll(b), b.exceptAll(a)
    if extra.count() or missing.count():
        extra.show(truncate=False)
        missing.show(truncate=False)
        return False
    return True


def test_stream_jobs_equal_batch_across_a_restart(spark, sliced, tmp_path):
    base, folder, slices = sliced
    feeds = {f: f"{folder}/live/{f}" for f in slices}
    out = str(tmp_path / "out")
    for upto in (2, PARTS):
        _deliver(folder, slices, upto)
        stats = live.transaction_stats_stream(
            spark, feeds["transaction"], feeds["rate"], f"{out}/stats", f"{out}/ck/stats",
            max_files_per_trigger=1)
        valued = live.block_stats_stream(spark, feeds["block"], feeds["rate"], f"{out}/blocks",
                                         f"{out}/ck/blocks", max_files_per_trigger=1)
        rejects = live.feed_rejects_stream(spark, feeds, f"{out}/rejects", f"{out}/ck/rejects",
                                           max_files_per_trigger=1)
        landed = live.feed_landing_stream(spark, feeds, f"{out}/landing", f"{out}/ck/landing",
                                          max_files_per_trigger=1)
        first = live.first_seen_transactions_stream(spark, feeds["transaction"], f"{out}/first",
                                                    f"{out}/ck/first", max_files_per_trigger=1)
        sessions = live.activity_sessions_stream(spark, feeds["transaction"], f"{out}/sessions",
                                                 f"{out}/ck/sessions", max_files_per_trigger=1)
    assert _same(stats, jobs.transaction_stats(spark, base))
    before = sorted(stats.collect())
    idle = live.transaction_stats_stream(
        spark, feeds["transaction"], feeds["rate"], f"{out}/stats", f"{out}/ck/stats",
        max_files_per_trigger=1)
    assert sorted(idle.collect()) == before
    assert _same(valued, jobs.block_stats(spark, base))
    assert _same(sessions, jobs.transaction_activity_sessions(spark, base))
    assert _same(rejects, jobs.feed_rejects(spark, base))
    src = (jobs.source_transactions(spark, base).count() + jobs.source_rates(spark, base).count()
           + jobs.source_blocks(spark, base).count())
    assert landed.count() == src
    hashes = jobs.transaction_latest_by_hash(spark, base).select("transaction_hash")
    assert first.count() == hashes.count()
    assert _same(first.select("transaction_hash"), hashes)


def test_index_feeds_stream_equals_batch_across_a_restart(spark, sliced, tmp_path):
    base, folder, slices = sliced
    _deliver(folder, slices, PARTS)
    feeds = {f: f"{folder}/live/{f}" for f in slices}
    want = jobs.index_actions(spark, base)
    for _ in range(2):
        got = index_stream.run(spark, feeds, str(tmp_path / "index"), max_files_per_trigger=2)
        columns = ["index", "type", "id", "document"]
        assert _same(got.select(columns), want.select(columns))


def test_partitions_that_arrive_one_after_another_lose_nothing(spark, data_root, tmp_path):
    """A file for each partition, read one at a time; half of them come after a stop."""
    base = os.path.join(data_root, "sf0.001")
    files = {}
    for feed in ("transaction", "rate"):
        table = pq.read_table(f"{base}/{FEED_TABLES[feed]}.parquet")
        os.makedirs(tmp_path / feed)
        numbers = sorted(set(table.column("partition_id").to_pylist()))
        files[feed] = [table.filter(pc.equal(table.column("partition_id"), n)) for n in numbers]
    out = str(tmp_path / "out")
    for half in (0, 1):
        for feed, tables in files.items():
            for k, table in enumerate(tables):
                if k % 2 == half:
                    pq.write_table(table, tmp_path / feed / f"p{k}.parquet")
        stats = live.transaction_stats_stream(spark, str(tmp_path / "transaction"), str(tmp_path / "rate"),
                                              f"{out}/stats", f"{out}/ck/stats", max_files_per_trigger=1)
        sessions = live.activity_sessions_stream(spark, str(tmp_path / "transaction"), f"{out}/sessions",
                                                 f"{out}/ck/sessions", max_files_per_trigger=1)
    assert _same(stats, jobs.transaction_stats(spark, base))
    assert _same(sessions, jobs.transaction_activity_sessions(spark, base))
    rejects = jobs.feed_rejects(spark, base).where("feed <> 'block'")
    assert _same(window_stats.read_rejects(spark, f"{out}/stats"), rejects)


def test_topic_options_reach_the_reader():
    class Reader:
        """Stands in for Spark's reader, and stops before a topic would be opened."""

        def format(self, name):
            self.name = name
            return self

        def options(self, **options):
            self.given = options
            return self

        def load(self):
            raise StopIteration

    reader = Reader()
    with pytest.raises(StopIteration):
        kafka_feed(reader, KafkaTopic("broker:9092", "rates", {"startingOffsets": "latest", "maxOffsetsPerTrigger": "1000"}))
    assert reader.name == "kafka"
    assert reader.given == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "rates",
                            "startingOffsets": "latest", "maxOffsetsPerTrigger": "1000"}


def test_late_record_is_dropped_and_end_of_input_is_flushed(spark, tmp_path):
    """Made-up feeds: a transaction arrives after the watermark passed its window."""
    import pyarrow as pa
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def feed(rows):
        return pa.table({
            "partition_id": pa.array([0] * len(rows), pa.int32()),
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "arrival_ts": pa.array([day + r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "msg_key": pa.array([None] * len(rows), pa.string()),
            "value": pa.array([r[2] for r in rows], pa.string())})

    def tx(amount, h):
        return ('{"transaction_total_amount": %s, "transaction_hash": "%s", '
                '"transaction_timestamp": "t"}' % (amount, h))

    m = dt.timedelta(minutes=1)
    for d in ("tx", "rate"):
        os.makedirs(tmp_path / d)
    pq.write_table(feed([(1, 1 * m, tx(1.0, "a")), (2, 21 * m, tx(2.0, "b"))]),
                   tmp_path / "tx" / "p0.parquet")
    pq.write_table(feed([(1, 2 * m, '{"rate": 10.0, "timestamp": "r"}'),
                         (2, 20 * m, '{"rate": 30.0, "timestamp": "r"}')]),
                   tmp_path / "rate" / "p0.parquet")
    out = str(tmp_path / "out")
    live.transaction_stats_stream(spark, str(tmp_path / "tx"), str(tmp_path / "rate"),
                                  out, f"{out}/ck", delay="0 seconds", flush=False)
    # Both feeds have reached 00:20, so the 00:00 window is closed; offset 3,
    # stamped 00:03, arrives after that and is dropped.
    pq.write_table(feed([(3, 3 * m, tx(5.0, "c")), (4, 22 * m, tx(1.0, "d"))]),
                   tmp_path / "tx" / "p1.parquet")
    pq.write_table(feed([(3, 22 * m, '{"rate": 20.0, "timestamp": "r"}')]),
                   tmp_path / "rate" / "p1.parquet")
    rows = live.transaction_stats_stream(spark, str(tmp_path / "tx"), str(tmp_path / "rate"),
                                         out, f"{out}/ck", delay="0 seconds")
    got = {r.window_start.strftime("%H:%M"): r for r in rows.collect()}
    assert got["00:00"].nb_transaction == 1 and got["00:00"].transaction_total_amount == 1.0
    assert got["00:00"].transaction_total_amount_euro == 10.0
    assert got["00:20"].nb_transaction == 2 and got["00:20"].transaction_total_amount_euro == 60.0


def test_late_block_never_takes_a_later_rate(spark, tmp_path):
    """Made-up records: two rates, then across a restart a block from between them."""
    schema = "partition_id int, seq long, arrival_ts timestamp, msg_key string, value string"

    def deliver(feed, rows):
        rows = [(0, seq, dt.datetime(2026, 3, 1, hour), None, value) for seq, hour, value in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{feed}")

    def block(seq, hour):
        return seq, hour, '{"block_reward": 2.0, "block_found_by": "a", "block_timestamp": "t"}'

    deliver("rate", [(0, 10, '{"rate": 100.0, "timestamp": "t"}'), (1, 12, '{"rate": 300.0, "timestamp": "t"}')])
    deliver("block", [block(0, 13)])
    run = lambda: live.block_stats_stream(spark, f"{tmp_path}/block", f"{tmp_path}/rate", f"{tmp_path}/out", f"{tmp_path}/ck")
    run()
    deliver("block", [block(1, 11), block(2, 9), block(0, 13)])
    assert sorted((r.seq, r.block_reward_euro) for r in run().collect()) == [(0, 600.0), (1, 200.0), (2, 0.0)]


def test_blocks_keep_their_rate_when_the_clocks_go_back(spark, tmp_path):
    """Made-up records: a rate, and a block 40 minutes later, in the hour that New York repeats in autumn."""
    at = dt.datetime(2026, 11, 1, 5, 40, tzinfo=dt.timezone.utc)
    schema = "partition_id int, seq long, arrival_ts timestamp, msg_key string, value string"
    spark.createDataFrame([(0, 0, at, None, '{"rate": 100.0, "timestamp": "t"}')], schema).write.parquet(f"{tmp_path}/rate")
    spark.createDataFrame([(0, 0, at + dt.timedelta(minutes=40), None,
                            '{"block_reward": 2.0, "block_found_by": "a", "block_timestamp": "t"}')], schema).write.parquet(f"{tmp_path}/block")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = live.block_stats_stream(spark, f"{tmp_path}/block", f"{tmp_path}/rate", f"{tmp_path}/out", f"{tmp_path}/ck").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.block_reward_euro for r in rows] == [200.0]


def test_search_service_across_a_restart(spark, sliced, tmp_path):
    """Requests go to a recording transport (no network), and no id is missing or new after the second run."""
    base, _, slices = sliced
    folder, sent = str(tmp_path), tmp_path / "sent"
    sent.mkdir()
    feeds = {f: f"{folder}/live/{f}" for f in slices}
    for upto in (2, PARTS):
        _deliver(folder, slices, upto)
        got = search_service.serve(spark, feeds, f"{folder}/out", until_stopped=False, make_transport=Recorder(str(sent)),
                                   max_files_per_trigger=1)
    columns = ["index", "type", "id", "document"]
    want = jobs.index_actions(spark, base)
    assert _same(got.select(columns), want.select(columns))
    posted = {json.loads(line)["index"]["_id"] for file in sent.iterdir() for line in file.read_text().splitlines()[::2]}
    assert posted == {r.id for r in want.select("id").collect()}
    assert _same(live.read_rejects(spark, f"{folder}/out/rejects"), jobs.feed_rejects(spark, base))
    # Without an end of the input, the service goes on until its queries are stopped.
    running = search_service.begin(spark, feeds, f"{folder}/out", trigger={"processingTime": "1 second"})
    assert not running[0].awaitTermination(3) and all(query.isActive for query in running)
    for query in running:
        query.stop()
    assert _same(search_service.last_requests(spark, f"{folder}/out/requests").select(columns), want.select(columns))


def test_an_hour_is_one_file_however_many_tasks_read_it(spark, data_root, tmp_path):
    tx, rates, blocks = (read_feed(spark, feed_path(f"{data_root}/sf0.001", feed), partitions=4) for feed in ("transaction", "rate", "block"))
    window_stats.batch_writer(spark, f"{tmp_path}/windows", "10 minutes", "5 minutes", lambda rows: rows)(windows.parsed_union(tx, rates), 0)
    block_values.batch_writer(f"{tmp_path}/blocks", live._block_rows)(block_values.parsed_union(blocks, rates), 0)
    for table in ("windows/records", "blocks/rates"):
        hours = list(tmp_path.glob(f"{table}/hour=*"))
        assert hours and all(len(list(hour.glob("*.parquet"))) == 1 for hour in hours)
