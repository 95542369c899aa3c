"""Data-quality operators.

A check is a frame of violating rows. Summaries reduce each check to one count in
a single Spark job (a union of one-row aggregates), so only a handful of summary
rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.functions.columns import ntz


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside the allowed list, with their row counts; NULL passes."""
    c = F.col(col)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def not_null_summary(model: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: NULL count over one pass of the model."""
    counts = df.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").cast("long").alias("failures"))
        for i, c in enumerate(cols)
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(model).alias("model"), "r.column", "r.failures"
    )
    return out.withColumn("status", _status(F.col("failures")))


def unique_summary(model: str, df: DataFrame, col: str) -> DataFrame:
    """Number of distinct non-NULL values of one column that repeat."""
    failures = check_unique(df, col).agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return failures.select(
        F.lit(model).alias("model"), F.lit(col).alias("column"), "failures", _status(F.col("failures")).alias("status")
    )


def accepted_values_summary(model: str, df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    bad = check_accepted_values(df, col, values)
    return bad.select(
        F.lit(model).alias("model"),
        F.lit(col).alias("column"),
        F.col(col).cast("string").alias("value"),
        F.col("rows").cast("long").alias("rows"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass(frozen=True)
class Check:
    frame: DataFrame
    severity: str = "error"


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def check_report(spark: SparkSession, checks: Mapping[str, Check], run_id: str) -> DataFrame:
    """One row per check with its failure count, severity and pass/fail status.

    All counts are computed in one job; the result is a small local frame, so it
    can be written and returned without recomputing the checks.
    """
    counts = union_all(
        [
            chk.frame.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(name).alias("check_name"), "failures"
            )
            for name, chk in checks.items()
        ]
    )
    found = {r["check_name"]: r["failures"] for r in counts.collect()}
    rows = [
        (run_id, name, found[name], chk.severity, "pass" if found[name] == 0 else "fail")
        for name, chk in checks.items()
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def append_report(report: DataFrame, results_path: str) -> DataFrame:
    """Append a report to the check results table; the caller decides whether to fail."""
    report.write.mode("append").parquet(results_path)
    return report


@dataclass(frozen=True)
class Freshness:
    frame: DataFrame
    load_column: str
    warn_after_hours: int
    error_after_hours: int


def source_freshness(sources: Mapping[str, Freshness], now: datetime) -> DataFrame:
    """Age of each source's newest row against its warn and error limits."""
    now_col = ntz(now)
    parts = []
    for name, s in sources.items():
        newest = s.frame.agg(F.max(s.load_column).alias("loaded_at"))
        parts.append(
            newest.select(
                F.lit(name).alias("source"),
                F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
                F.lit(s.warn_after_hours).alias("warn_after_hours"),
                F.lit(s.error_after_hours).alias("error_after_hours"),
            )
        )
    out = union_all(parts)
    # Wall-clock difference, independent of the session time zone.
    age = F.timestamp_diff("MICROSECOND", F.col("loaded_at"), now_col) / F.lit(3_600_000_000.0)
    out = out.withColumn("age_hours", age.cast("double"))
    status = (
        F.when(F.col("loaded_at").isNull() | (F.col("age_hours") > F.col("error_after_hours")), "error")
        .when(F.col("age_hours") > F.col("warn_after_hours"), "warn")
        .otherwise("pass")
    )
    return out.select(
        "source", "loaded_at", "age_hours",
        F.col("warn_after_hours").cast("int").alias("warn_after_hours"),
        F.col("error_after_hours").cast("int").alias("error_after_hours"),
        status.alias("status"),
    )
