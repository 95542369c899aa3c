"""Keeping one row per key.

Top-1 per key is written as an aggregation of ``max(struct(order..., payload...))``
instead of a ranking window. The aggregate combines map-side, so a key that holds
a large share of the rows is reduced in every task before the shuffle, where a
window would send all of that key's rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], newest: bool, nulls_extreme: bool
) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    order_fields: list[Column] = []
    for i, name in enumerate(order_by):
        c = F.col(name)
        # A NULL order value sorts above every value when newest (so max picks it)
        # and below no value when oldest (so min skips it).
        order_fields.append((c.isNull() if nulls_extreme else c.isNotNull()).alias(f"_o{i}_null"))
        order_fields.append(c.alias(f"_o{i}"))
    packed = F.struct(*order_fields, *[F.col(c).alias(c) for c in payload])
    pick = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest order values per key; NULL counts as greatest.

    Ties are broken by the remaining columns, so the result is deterministic and
    exact repeats of a row never change it. NULL keys form one group.
    """
    return _pick_per_key(df, keys, order_by, newest=True, nulls_extreme=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the smallest order values per key; NULL counts as greatest (last)."""
    return _pick_per_key(df, keys, order_by, newest=False, nulls_extreme=True)


def flag_one_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    id_col: str,
    eligible: Column,
    priority: Sequence[Column],
    out: str,
) -> DataFrame:
    """Keep every row and flag (1/0) one eligible row per group, highest priority first.

    ``id_col`` must be unique. The winners are found by aggregation and joined back
    on the id, so no join or sort runs on the (possibly hot) group key.
    """
    prio = [p.alias(f"_p{i}") for i, p in enumerate(priority)]
    winners = (
        df.where(eligible)
        .groupBy(*group_keys)
        .agg(F.max(F.struct(*prio, F.col(id_col).alias("_id"))).getField("_id").alias("_winner"))
        .select(F.col("_winner"), F.lit(1).alias(out))
    )
    joined = df.join(winners, df[id_col] == winners["_winner"], "left")
    return joined.drop("_winner").withColumn(out, F.coalesce(F.col(out), F.lit(0)))
