"""Numbering rows within groups without funnelling a large group into one task.

``row_number`` over ``partitionBy(group)`` sorts each group in a single task. A
group holding a large share of the table (for example all rows with a NULL key)
then becomes one huge task. Here each group is cut into hour buckets of the order
column; bucket sizes are counted by a map-side-combined aggregation, their running
offsets come from a small window over the bucket counts, and rows are numbered
within their bucket plus the bucket's offset. Rows with a NULL order value sort
last; being tied on the order column, they are spread over buckets taken from the
first two characters of the text tie-breaker, which keeps the numbering equal to
a plain sort by (order column, tie-breaker).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_POINTS = 1_114_112


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tiebreak: str,
    out: str,
    bucket: str = "hour",
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number rows 1..n within each key group by ascending ``order_col`` (NULL last).

    Rows tied on ``order_col`` are numbered in ascending ``tiebreak`` order (NULL
    last), so the numbering equals ``row_number`` over that sort. NULL keys form
    one group. Every group's numbers are exactly 1..n.

    ``previous`` maps new columns to columns whose value on the row before they take;
    each bucket's last values are carried to the bucket that follows it.
    """
    ts = F.col(order_col)
    b1 = F.date_trunc(bucket, ts).alias("_b1")
    text = F.col(tiebreak).cast("string")
    lead = F.ascii(F.substring(text, 1, 1)).cast("long") * F.lit(CODE_POINTS) + F.ascii(F.substring(text, 2, 1))
    b2 = F.when(ts.isNull(), lead).otherwise(F.lit(0)).cast("long").alias("_b2")
    tagged = df.select("*", b1, b2)
    bucket_cols = [*keys, "_b1", "_b2"]

    counted = [F.count(F.lit(1)).alias("_n")]
    carried = []
    if previous:
        values = F.struct(*[F.col(column).alias(name) for name, column in previous.items()])
        place = F.struct(ts, F.col(tiebreak).isNull(), F.col(tiebreak))
        counted.append(F.max_by(values, place).alias("_last"))
    counts = tagged.groupBy(*bucket_cols).agg(*counted)
    in_order = Window.partitionBy(*keys).orderBy(F.col("_b1").asc_nulls_last(), F.col("_b2").asc_nulls_last())
    if previous:
        carried.append(F.lag("_last").over(in_order).alias("_carried"))
    running = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_k_{c}") for c in bucket_cols],
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        *carried,
    )
    cond = reduce(
        lambda a, b: a & b, [tagged[c].eqNullSafe(offsets[f"_k_{c}"]) for c in bucket_cols]
    )
    joined = tagged.join(offsets, cond, "inner").drop(*[f"_k_{c}" for c in bucket_cols])
    within = Window.partitionBy(*bucket_cols).orderBy(ts.asc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    numbered = joined.withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("int"))
    if previous:
        numbered = numbered.withColumn("_carried", F.coalesce(F.lag(values).over(within), F.col("_carried")))
        numbered = numbered.withColumns({name: F.col("_carried").getField(name) for name in previous})
    return numbered.drop("_b1", "_b2", "_offset", "_carried")
