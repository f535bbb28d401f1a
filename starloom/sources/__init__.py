"""Readers and writers for the raw feeds and the warehouse's outside world."""

from starloom.sources.feeds import RawFeeds, read_feeds, read_table

__all__ = ["RawFeeds", "read_feeds", "read_table"]
