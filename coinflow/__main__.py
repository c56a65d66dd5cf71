"""Command-line entry point for the whole index job, batch or live.

    python -m coinflow index-feeds --tx /feeds/tx_feed.parquet \\
        --rates /feeds/rate_feed.parquet --blocks /feeds/block_feed.parquet \\
        --actions /out/actions --rejects /out/rejects --window "5 minutes"

    python -m coinflow index-feeds-live --feeds /feeds --out /out/live
    python -m coinflow index-feeds-live --servers broker:9092 --every "1 minute" --out /out/live

    python -m coinflow search-index-live --servers broker:9092 --endpoint http://search:9200 --out /out/service

Run it with ``python -m coinflow`` where ``pyspark`` can start a session, or
give this file to ``spark-submit``; ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import json
import sys

from coinflow.config import build_session
from coinflow.schemas import BLOCK, FEEDS, RATE, TRANSACTION
from coinflow.sources.feeds import TOPICS, broker_feeds, feed_path


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="coinflow", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("index-feeds", help="decode, value and format three archived feeds")
    batch.add_argument("--tx", required=True, help="transaction feed table")
    batch.add_argument("--rates", required=True, help="exchange-rate feed table")
    batch.add_argument("--blocks", required=True, help="block feed table")
    batch.add_argument("--actions", required=True, help="index actions table (merged by id)")
    batch.add_argument("--rejects", required=True, help="rejected records table")
    batch.add_argument("--window", default="5 minutes", help="window length")
    batch.add_argument("--params", default="{}", help="default request parameters, as JSON")

    live = sub.add_parser("index-feeds-live", help="the same job on feed streams")
    live.add_argument("--every", help='run until stopped, with a batch at this interval, such as "1 minute"')
    service = sub.add_parser("search-index-live", help="keep a search index current, until stopped")
    service.add_argument("--every", default="1 minute", help="interval between batches")
    service.add_argument("--endpoint", help="address of the search service; without it, requests are only kept as bulk files")
    service.add_argument("--until-used-up", action="store_true", help="end when the input is used up")
    for q in (live, service):
        source = q.add_mutually_exclusive_group(required=True)
        source.add_argument("--feeds", help="folder holding the tables tx_feed, rate_feed and block_feed")
        source.add_argument("--servers", help="addresses of the broker that has the three topics")
        q.add_argument("--topics", nargs=3, metavar=("TX", "RATES", "BLOCKS"), default=list(TOPICS.values()),
                       help="names of the topics")
        q.add_argument("--out", required=True, help="folder for outputs and checkpoints")
        q.add_argument("--delay", default="10 minutes", help="lateness delay")

    for q in (batch, live, service):
        q.add_argument("--master", default=None, help="Spark master for a local run")
        q.add_argument("--shuffle-partitions", type=int, default=200)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, "coinflow", args.shuffle_partitions)
    if args.command == "index-feeds":
        from coinflow.plans import jobs
        written = jobs.index_feeds(
            spark, None, args.actions, args.rejects, args.window, json.loads(args.params),
            feed_paths={TRANSACTION: args.tx, RATE: args.rates, BLOCK: args.blocks})
        print(json.dumps({"actions": written.count()}))
    else:
        feeds = (broker_feeds(args.servers, dict(zip(FEEDS, args.topics))) if args.servers
                 else {feed: feed_path(args.feeds, feed) for feed in FEEDS})
        trigger = {"processingTime": args.every} if args.every else None
        if args.command == "index-feeds-live":
            from coinflow.streaming import index_stream
            written = index_stream.run(spark, feeds, args.out, args.delay, trigger=trigger)
        else:
            from coinflow.streaming import search_service
            written = search_service.serve(spark, feeds, args.out, not args.until_used_up, args.endpoint, delay=args.delay, trigger=trigger)
        print(json.dumps({"actions": written.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
