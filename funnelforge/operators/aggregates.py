"""Grouped counts written so that Spark needs no row expansion.

Several ``countDistinct`` aggregates with different conditions make Spark copy
every input row once per aggregate (an ``Expand``). ``count_distinct_where``
instead groups by (group, entity) first, keeping one 0/1 flag per condition, and
then sums the flags per group: two map-side-combined aggregations, no expansion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second-step combiners for row-level partial aggregates.
_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def count_distinct_where(
    df: DataFrame,
    by: Sequence[str],
    entity: Sequence[str],
    measures: Mapping[str, Column | None],
    row_aggregates: Mapping[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Per group, the number of distinct entities meeting each measure's condition.

    An entity is a tuple of columns and counts only when all of them are non-NULL.
    A measure with condition ``None`` counts every entity. ``row_aggregates`` maps a
    name to (first-step aggregate, combiner) for plain row-level results such as
    sums that must include repeated rows.
    """
    row_aggregates = dict(row_aggregates or {})
    flags = []
    for i, cond in enumerate(measures.values()):
        hit = F.lit(1) if cond is None else F.when(cond, 1).otherwise(0)
        flags.append(F.max(hit).alias(f"_m{i}"))
    partials = [expr.alias(f"_r_{name}") for name, (expr, _) in row_aggregates.items()]
    step1 = df.groupBy(*by, *entity).agg(*flags, *partials)

    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in entity])
    counts = [
        F.sum(F.when(present & (F.col(f"_m{i}") == 1), 1).otherwise(0)).cast("long").alias(name)
        for i, name in enumerate(measures)
    ]
    combined = [
        _COMBINE[how](F.col(f"_r_{name}")).alias(name) for name, (_, how) in row_aggregates.items()
    ]
    return step1.groupBy(*by).agg(*counts, *combined)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys occurring in more than one row, with their row count. NULL keys form a group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
