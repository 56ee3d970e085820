"""Streaming ingest of delivered cost files and a continuously updated rollup."""

from canopy.streaming.feed_stream import (
    latest_totals,
    read_feed_stream,
    start_feed_ingest,
    start_node_totals,
)

__all__ = ["latest_totals", "read_feed_stream", "start_feed_ingest", "start_node_totals"]
