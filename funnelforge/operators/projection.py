"""Conforming a frame to a target column list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(
    df: DataFrame,
    schema: T.StructType,
    renames: Mapping[str, str] | None = None,
    tags: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select ``schema``'s columns in order, renamed from ``renames`` (target -> source)
    and cast to the declared type. A target with no source column becomes a typed NULL;
    ``tags`` sets constant columns (e.g. the source system of the rows)."""
    renames = dict(renames or {})
    tags = dict(tags or {})
    cols = []
    for field in schema.fields:
        if field.name in tags:
            cols.append(F.lit(tags[field.name]).cast(field.dataType).alias(field.name))
            continue
        source = renames.get(field.name, field.name)
        if source in df.columns:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
