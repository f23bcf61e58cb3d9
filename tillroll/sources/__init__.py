"""Readers for the raw retail feeds and the inbound CSV files."""

from tillroll.sources.feeds import (
    ARRIVAL_ORDER, FEED_KEYS, FEED_TABLES, feed_path, read_feed,
)

__all__ = ["ARRIVAL_ORDER", "FEED_KEYS", "FEED_TABLES", "feed_path", "read_feed"]
