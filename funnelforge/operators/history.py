"""Stored-state operators: high-water-mark appends, type-2 history, delete-insert, as-of lookup.

Plain Parquet tables cannot be merged into or overwritten while being read, so the
snapshot and delete-insert steps are pure functions whose result goes to a new
location. A stored history holds a version of its table for each run: all open
versions of the keys, and only those that this run closed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from funnelforge.functions.columns import ntz
from funnelforge.sources.io import complete_versions, new_version


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def high_water_mark(spark: SparkSession, path: str, ts_col: str, newest_partition: str | None = None):
    """Greatest ``ts_col`` of the table at ``path``; None when it is absent or empty.

    With ``newest_partition`` (a date partition column that never decreases as
    ``ts_col`` grows, such as the event date) only the newest partition is searched,
    and the whole table where that partition has no times.
    """
    if not table_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    if newest_partition is not None:
        newest = table.agg(F.max(newest_partition)).first()[0]
        mark = table.where(F.col(newest_partition) == F.lit(newest)).agg(F.max(ts_col)).first()[0]
        if mark is not None:
            return mark
    return table.agg(F.max(ts_col)).first()[0]


def incremental_append(
    source: DataFrame,
    target_path: str,
    ts_col: str,
    partition_by: Sequence[str] = (),
    mark_partition: str | None = None,
) -> dict:
    """Append the source rows strictly newer than the target's latest ``ts_col``.

    An absent or empty target loads everything. Rows equal to or older than the
    mark are never loaded, so repeating a run adds nothing; the write commits as a
    whole, so a failed run leaves the target as it was. ``mark_partition`` names a
    date partition column that grows with ``ts_col``, so that finding the mark reads
    only the newest partition.
    """
    spark = source.sparkSession
    mark = high_water_mark(spark, target_path, ts_col, mark_partition)
    batch = source if mark is None else source.where(F.col(ts_col) > ntz(mark))
    if partition_by:
        # One set of files per partition value, with busy dates split across tasks.
        batch = batch.hint("rebalance", *partition_by)
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
    return {"mark": mark, "full_load": mark is None}


def snapshot_scd2(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    at: datetime,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Apply the current state of each key to a type-2 history as of ``at``.

    ``current`` has one row per key. A key whose tracked values differ from its open
    version (NULL against a value differs, NULL against NULL does not) gets that
    version closed at ``at`` and a new open version from ``at``; a new key gets an
    open version; unchanged keys and keys missing from ``current`` keep theirs.
    Intervals are half-open, ``[valid_from, valid_to)``. Applying the same state
    twice changes nothing.
    """
    at_col = ntz(at)
    cols = [key, *tracked]
    cur = current.select(*cols).where(F.col(key).isNotNull())
    if history is None:
        return cur.select(*cols, at_col.alias(valid_from), F.lit(None).cast("timestamp_ntz").alias(valid_to))

    hist = history.select(*cols, valid_from, valid_to)
    closed = hist.where(F.col(valid_to).isNotNull())
    open_ = hist.where(F.col(valid_to).isNull())

    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in cols], F.col(valid_from).alias("_o_from"))
    c = cur.select(*[F.col(x).alias(f"_c_{x}") for x in cols])
    j = o.join(c, o[f"_o_{key}"] == c[f"_c_{key}"], "full_outer")
    has_old = F.col(f"_o_{key}").isNotNull()
    has_new = F.col(f"_c_{key}").isNotNull()
    differs = reduce(
        lambda a, b: a | b, [~F.col(f"_o_{t}").eqNullSafe(F.col(f"_c_{t}")) for t in tracked]
    )
    changed = has_old & has_new & differs
    no_end = F.lit(None).cast("timestamp_ntz")
    old_version = F.struct(
        *[F.col(f"_o_{x}").alias(x) for x in cols],
        F.col("_o_from").alias(valid_from),
        F.when(changed, at_col).otherwise(no_end).alias(valid_to),
    )
    new_version = F.struct(
        *[F.col(f"_c_{x}").alias(x) for x in cols],
        at_col.alias(valid_from),
        no_end.alias(valid_to),
    )
    versions = F.array(
        F.when(has_old, old_version),
        F.when(changed | (has_new & ~has_old), new_version),
    )
    touched = j.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.*")
    return closed.unionByName(touched)


def update_history(current: DataFrame, path: str, key: str, tracked: Sequence[str], at: datetime) -> None:
    """Apply the current state of each key to the history stored at ``path``, as ``snapshot_scd2`` does.

    Only open versions are read and written again. Versions closed by earlier runs stay
    in the files of those runs.
    """
    spark = current.sparkSession
    runs = complete_versions(spark, path)
    before = read_history(spark, path).where(F.col("valid_to").isNull()) if runs else None
    changed = snapshot_scd2(before, current, key, tracked, at)
    state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed").alias("state")
    changed.select("*", state).write.partitionBy("state").parquet(new_version(spark, path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of a stored history: the open ones of its last run, and those closed by any run."""
    runs = complete_versions(spark, path)
    if not runs:
        raise FileNotFoundError(f"no stored history at {path}")
    parts = [f"{runs[-1]}/state=open", *(f"{run}/state=closed" for run in runs)]
    # A run without changes, or without rows, has no folder for them.
    stored = [part for part in parts if table_exists(spark, part)]
    if not stored:
        return spark.read.parquet(runs[-1])
    return spark.read.parquet(*stored)


def version_as_of(
    history: DataFrame,
    probes: DataFrame,
    key: str,
    probe_col: str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """For each probe (key, moment), the version covering that moment, if any.

    Adds ``found`` and the tracked values; both come from the version with
    ``valid_from <= moment < valid_to`` (an open version has no end). Versions of a key do
    not overlap. They are put in time order together with the key's probes, each of which
    takes the last version before it, so that probes are not multiplied by versions.
    """
    versions = history.select(
        F.col(key).alias("_key"), F.lit(0).cast("long").alias("_spread"), F.col(valid_from).alias("_at"),
        F.struct(F.col(valid_to).alias("_end"), *[F.col(t).alias(t) for t in tracked]).alias("_version"),
    )
    # Probes without a key find nothing; they are spread so that no task gets them all.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*probes.columns)).otherwise(F.lit(0).cast("long"))
    asked = probes.select(
        F.col(key).alias("_key"), spread.alias("_spread"), F.col(probe_col).alias("_at"), F.struct("*").alias("_probe")
    )
    order = [F.col("_at"), F.col("_probe").isNotNull(), F.col("_version._end").asc_nulls_last()]
    before = Window.partitionBy("_key", "_spread").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = versions.unionByName(asked, allowMissingColumns=True).withColumn("_last", F.last("_version", ignorenulls=True).over(before))
    end = F.col("_last._end")
    found = F.col("_key").isNotNull() & F.col("_last").isNotNull() & (end.isNull() | (F.col("_at") < end))
    found = F.coalesce(found & F.col("_at").isNotNull(), F.lit(False))
    return met.where(F.col("_probe").isNotNull()).select(
        "_probe.*", found.alias("found"), *[F.when(found, F.col("_last").getField(t)).alias(t) for t in tracked]
    )


def delete_insert(
    target: DataFrame, key: str, inserts: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Remove target rows whose key is NULL or listed for deletion, then append the inserts.

    The deletion list defaults to the keys of the inserts, so re-sent rows replace
    the stored ones and applying the same batch twice gives the same table.
    """
    drop = (inserts if deletes is None else deletes).select(F.col(key).alias("_del_key")).where(
        F.col("_del_key").isNotNull()
    ).distinct()
    kept = target.where(F.col(key).isNotNull())
    kept = kept.join(drop, kept[key] == drop["_del_key"], "left_anti")
    return kept.unionByName(inserts.select(*target.columns))
