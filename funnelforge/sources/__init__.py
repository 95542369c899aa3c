"""Declared source schemas, readers and table writers."""

from funnelforge.sources.schemas import SCHEMAS
from funnelforge.sources.io import (
    load_source,
    publish_clustered,
    publish_table,
    read_table,
    scratch_location,
)

__all__ = [
    "SCHEMAS",
    "load_source",
    "publish_clustered",
    "publish_table",
    "read_table",
    "scratch_location",
]
