"""Readers that turn a feed into the common record envelope."""

from coinflow.sources.feeds import FeedSource, KafkaTopic, feed_path, kafka_feed, read_feed, stream_feed

__all__ = ["FeedSource", "KafkaTopic", "feed_path", "kafka_feed", "read_feed", "stream_feed"]
