"""The daily run: new events, lead history, the marts of all domains, and their checks.

The run is a list of steps. Each step that finishes is recorded under the run's id, so
that a run started again after a failure goes on where it stopped. Every step may be
repeated: loads add only what is missing, and marts are replaced in full.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.operators.history import read_history, table_exists
from funnelforge.operators.quality import (
    Check, append_report, check_accepted_values, check_not_null, check_report, check_unique,
)
from funnelforge.plans import assessments, builds, funnel_store, lead_history, quality_checks
from funnelforge.sources.io import load_source, publish_table, read_table, scratch_location, shared_folder

MARTS = (
    "leads", "opportunities", "payments", "monthly_funnel", "subscription_status", "subscription_cohorts",
    "assessment_monthly", "section_performance", "student_engagement", "net_adoption",
)


def _report_freshness(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    report = quality_checks.freshness_report(spark, root, at).withColumn("run_id", F.lit(run_id))
    report.coalesce(1).write.mode("append").parquet(f"{out}/source_freshness")


def _build_funnel(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    funnel_store.load_events(load_source(spark, root, "app_events"), out)
    funnel_store.publish_funnel(spark, out)


def _update_history(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    lead_history.update_lead_history(load_source(spark, root, "crm_leads"), at, f"{out}/lead_history")


def _build_marketing(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    builds.marketing_build(spark, root, out, run_id)


def _build_subscriptions(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    builds.subscriptions_build(spark, root, f"{out}/leads", out, run_id)


def _build_assessments(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    builds.assessments_build(spark, root, out, run_id)


def _build_adoption(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    publish_table(assessments.net_adoption_job(spark, root), f"{out}/net_adoption")


def column_checks(spark: SparkSession, out: str) -> dict[str, Check]:
    """The declared checks of single columns, over the stored marts."""
    marts = {f"mart_{name}": read_table(spark, f"{out}/{name}") for name in MARTS}
    required = quality_checks.NOT_NULL_COLUMNS | {"mart_leads": ("lead_id", "channel"), "mart_payments": ("payment_id",)}
    unique = (*quality_checks.UNIQUE_COLUMNS, ("mart_payments", "payment_id"), ("mart_net_adoption", "region"))
    listed = (*quality_checks.ACCEPTED_VALUES, *(("mart_leads", c, v) for c, v in quality_checks.LEAD_MART_VALUES.items()))
    checks = {f"not_null:{m}.{c}": Check(check_not_null(marts[m], c)) for m in marts for c in required.get(m, ())}
    checks |= {f"unique:{m}.{c}": Check(check_unique(marts[m], c)) for m, c in unique if m in marts}
    return checks | {f"accepted_values:{m}.{c}": Check(check_accepted_values(marts[m], c, v)) for m, c, v in listed if m in marts}


def _check_marts(spark: SparkSession, root: str, out: str, at: datetime, run_id: str) -> None:
    append_report(check_report(spark, column_checks(spark, out), run_id), f"{out}/check_results")


#: In this order: payments and subscribers are attributed to the leads published before them.
#: The builds of the three domains also run and store the checks of their rules.
STEPS = {
    "source_freshness": _report_freshness,
    "funnel": _build_funnel,
    "lead_history": _update_history,
    "marketing": _build_marketing,
    "subscriptions": _build_subscriptions,
    "assessments": _build_assessments,
    "net_adoption": _build_adoption,
    "column_checks": _check_marts,
}


def finished_steps(spark: SparkSession, out: str, run_id: str) -> set[str]:
    path = f"{out}/finished_steps"
    if not table_exists(spark, path):
        return set()
    return {row["step"] for row in spark.read.parquet(path).where(F.col("run_id") == run_id).select("step").collect()}


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """(table_name, row_count) of every table that the daily run keeps."""
    tables = {name: read_table(spark, f"{out}/{name}") for name in MARTS}
    tables |= {"funnel_events": funnel_store.stored_events(spark, out), "lead_history": read_history(spark, f"{out}/lead_history")}
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, row_count bigint")


def daily_run(spark: SparkSession, root: str, out: str, at: datetime, run_id: str | None = None) -> DataFrame:
    """Bring every table under ``out`` up to date with the sources as of ``at``; returns their row counts.

    ``run_id`` defaults to that time. Steps which that run has finished before are left
    out; another id repeats them all. Failed checks are stored, and stop nothing.
    """
    shared_folder(spark)
    run_id = run_id or at.isoformat()
    finished = finished_steps(spark, out, run_id)
    for name, step in STEPS.items():
        if name not in finished:
            step(spark, root, out, at, run_id)
            spark.createDataFrame([(run_id, name)], "run_id string, step string").coalesce(1).write.mode("append").parquet(
                f"{out}/finished_steps"
            )
    return stored_rows(spark, out)


FIRST_RUN = datetime(2026, 7, 1)


def daily_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The first daily run, into empty storage."""
    return daily_run(spark, root, scratch_location(spark, "daily"), FIRST_RUN)
