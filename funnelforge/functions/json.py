"""Reading fields out of JSON text.

Top-level keys are read with one ``json_tuple`` per payload, which parses the text
once for all keys (``from_json`` with several fields is split by the optimizer
into one parse per field). Nested paths are read with ``get_json_object``.
Invalid or truncated JSON, a missing path or a JSON null gives NULL; keys match
exactly, including case; scalar values come back as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_json_fields(df: DataFrame, payload: str, paths: Mapping[str, str]) -> DataFrame:
    """Add one text column per output name, read from a dotted path of ``payload``.

    Example: ``{'ip_city': 'headers.cf-ipcity', 'campaign': 'campaign'}``.
    Row count and all existing columns are unchanged.
    """
    top = {name: path for name, path in paths.items() if "." not in path}
    nested = {name: path for name, path in paths.items() if "." in path}
    out = df
    if top:
        tmp = [f"_json_{i}" for i in range(len(top))]
        out = out.select("*", F.json_tuple(F.col(payload), *top.values()).alias(*tmp))
        out = out.withColumnsRenamed(dict(zip(tmp, top.keys())))
    if nested:
        out = out.withColumns({name: F.get_json_object(F.col(payload), f"$.{path}") for name, path in nested.items()})
    return out
