"""Structured Streaming feeds of the funnel events table."""

from funnelforge.streaming.funnel_stream import (
    dedup_funnel_stream,
    drop_redelivered,
    ingest_funnel_stream,
    start_funnel_stream,
)

__all__ = ["dedup_funnel_stream", "drop_redelivered", "ingest_funnel_stream", "start_funnel_stream"]
