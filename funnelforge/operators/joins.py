"""Left joins whose key column may be NULL for a large share of rows.

In a shuffled join every row with a NULL key hashes to the same partition, so a
table where a third of the rows lack the key sends that third to one task, even
though those rows can never match. ``left_join_spreading_nulls`` replaces a NULL
left key by a deterministic spread value (a hash of other columns of the row)
used only for partitioning, and adds ``left key IS NOT NULL`` to the join
condition so that spread values never match anything. The result is exactly the
plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPREAD_BUCKETS = 4096


def _spread_key(key: Column, dtype: T.DataType, salt_cols: Sequence[str]) -> Column:
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(SPREAD_BUCKETS))
    if isinstance(dtype, T.StringType):
        filler = F.concat(F.lit("\u0000"), salt.cast("string"))
    else:
        filler = (F.lit(-1) - salt).cast(dtype)
    return F.when(key.isNull(), filler).otherwise(key)


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with NULL-key rows spread out.

    ``how`` may also be ``left_anti`` or ``left_semi``. ``right_key`` must be a
    column name of ``right`` that does not occur in ``left``.
    """
    if how not in ("left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how}")
    dtype = left.schema[left_key].dataType
    tagged = left.withColumn("_spread_key", _spread_key(F.col(left_key), dtype, salt_cols))
    cond = (tagged["_spread_key"] == right[right_key]) & tagged[left_key].isNotNull()
    return tagged.join(right, cond, how).drop("_spread_key")
