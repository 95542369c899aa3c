"""Scheduled builds: each replaces its marts in full and reports the rows written.

Shared intermediate results are written once (or checkpointed to the shared
folder) and read back, so each mart reads stored data instead of recomputing the
whole lineage, and a lost executor only repeats the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from funnelforge.functions.rules import SUBSCRIPTION_COHORTS
from funnelforge.operators.quality import (
    Check, append_report, check_accepted_values, check_not_null, check_report, check_unique,
)
from funnelforge.plans import assessments as A
from funnelforge.plans import funnel as F_
from funnelforge.plans import marketing as M
from funnelforge.plans import subscriptions as S
from funnelforge.sources.io import (
    publish_clustered, publish_table, read_table, scratch_location, shared_folder, store_scratch,
)

BUILD_SCHEMA = T.StructType([T.StructField("mart", T.StringType()), T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, BUILD_SCHEMA)


def publish_leads(spark: SparkSession, root: str, opportunities: DataFrame, out: str) -> int:
    """Replace the lead mart under ``out`` and return its rows."""
    leads = M.lead_mart(M.enriched_leads_job(spark, root), opportunities)
    return publish_clustered(leads, f"{out}/leads", "lead_id", ["created_date"])


def marketing_build(spark: SparkSession, root: str, out: str, run_id: str = "marketing") -> DataFrame:
    """Stage, enrich and replace the lead, opportunity and payment marts under ``out``."""
    opps = store_scratch(M.opportunities_full_job(spark, root), "opportunities")
    n_leads = publish_leads(spark, root, opps, out)
    stored_leads = read_table(spark, f"{out}/leads")

    n_opps = publish_clustered(M.opportunity_mart(opps), f"{out}/opportunities", "opportunity_id")

    staged = M.staged_payments_full_job(spark, root).checkpoint()
    payments = M.payment_mart(M.enrich_payments(staged), stored_leads)
    n_pay = publish_clustered(payments, f"{out}/payments", "payment_id", ["paid_date"])
    stored_payments = read_table(spark, f"{out}/payments")

    checks = {
        "check_lead_has_channel": Check(M.check_lead_has_channel(stored_leads)),
        "check_single_first_payment": Check(M.check_single_first_payment(staged)),
        "check_duplicate_leads": Check(M.check_duplicate_leads(stored_leads), "warn"),
        "check_orphan_payments": Check(M.check_orphan_payments(stored_payments, stored_leads), "warn"),
    }
    append_report(check_report(spark, checks, run_id), f"{out}/check_results")
    return _counts(spark, [("leads", n_leads), ("opportunities", n_opps), ("payments", n_pay)])


def subscriptions_build(
    spark: SparkSession, root: str, leads_path: str, out: str, run_id: str = "subscriptions"
) -> DataFrame:
    """Clean store events, derive lifecycles and replace the subscriber and cohort marts.

    Reads the lead mart published at ``leads_path``, so it runs after the marketing build.
    """
    leads = read_table(spark, leads_path)
    lifecycle = S.subscription_lifecycle(S.clean_subscription_events_job(spark, root)).checkpoint()
    status = S.subscription_status(lifecycle)
    subscribers = S.with_lead_attribution(status, leads)
    n_status = publish_clustered(subscribers, f"{out}/subscription_status", "app_user_id")
    n_cohorts = publish_table(S.subscription_cohorts(status), f"{out}/subscription_cohorts")
    checks = {name: Check(frame) for name, frame in S.lifecycle_checks(lifecycle).items()}
    append_report(check_report(spark, checks, run_id), f"{out}/check_results")
    return _counts(spark, [("subscription_status", n_status), ("subscription_cohorts", n_cohorts)])


def assessments_build(spark: SparkSession, root: str, out: str, run_id: str = "assessments") -> DataFrame:
    """Compute section detail and test status once, then replace the three assessment marts."""
    shared_folder(spark)
    detail = A.section_detail_job(spark, root).checkpoint()
    status = A.student_test_status(detail).checkpoint()
    n_monthly = publish_table(A.assessment_monthly(status), f"{out}/assessment_monthly")
    n_perf = publish_table(A.section_performance(detail), f"{out}/section_performance")
    n_eng = publish_clustered(A.student_engagement(status, detail), f"{out}/student_engagement", "student_id")
    checks = {name: Check(frame) for name, frame in A.assessment_checks(status, detail).items()}
    append_report(check_report(spark, checks, run_id), f"{out}/check_results")
    return _counts(
        spark,
        [("assessment_monthly", n_monthly), ("section_performance", n_perf), ("student_engagement", n_eng)],
    )


def marketing_build_job(spark: SparkSession, root: str) -> DataFrame:
    shared_folder(spark)
    return marketing_build(spark, root, scratch_location(spark, "marketing_marts"))


def subscriptions_build_job(spark: SparkSession, root: str) -> DataFrame:
    shared_folder(spark)
    marketing_out = scratch_location(spark, "marketing_marts")
    publish_leads(spark, root, M.opportunities_full_job(spark, root), marketing_out)
    return subscriptions_build(spark, root, f"{marketing_out}/leads", scratch_location(spark, "subscription_marts"))


def assessments_build_job(spark: SparkSession, root: str) -> DataFrame:
    return assessments_build(spark, root, scratch_location(spark, "assessment_marts"))


# --- Publishing single marts with their declared checks ------------------------------------------


def publish_mart(
    spark: SparkSession,
    frame: DataFrame,
    out: str,
    run_id: str,
    distribute_by: str | None = None,
    sort_by: tuple[str, ...] = (),
    not_null: tuple[str, ...] = (),
    unique: tuple[str, ...] = (),
    accepted: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Replace the mart at ``out`` in full, run its declared column checks against the
    stored rows (appending the report to ``out`` + ``_checks``) and return the stored mart."""
    if distribute_by:
        publish_clustered(frame, out, distribute_by, list(sort_by))
    else:
        publish_table(frame, out)
    stored = read_table(spark, out)
    checks = {f"not_null:{c}": Check(check_not_null(stored, c)) for c in not_null}
    checks.update({f"unique:{c}": Check(check_unique(stored, c)) for c in unique})
    checks.update(
        {f"accepted_values:{c}": Check(check_accepted_values(stored, c, v)) for c, v in (accepted or {}).items()}
    )
    if checks:
        append_report(check_report(spark, checks, run_id), f"{out}_checks")
    return stored


def _published(name: str, job, **layout):
    def run(spark: SparkSession, root: str) -> DataFrame:
        shared_folder(spark)
        return publish_mart(spark, job(spark, root), scratch_location(spark, name), name, **layout)

    run.__name__ = f"publish_{name}_job"
    run.__doc__ = f"Build, store and check the {name.replace('_', ' ')} mart."
    return run


publish_monthly_funnel_job = _published(
    "monthly_funnel", F_.monthly_funnel_job, not_null=("month", "step_1_app_opens"), unique=("month",)
)
publish_opportunity_mart_job = _published(
    "opportunities", M.opportunity_mart_job, distribute_by="opportunity_id",
    not_null=("opportunity_id",), unique=("opportunity_id",),
)
publish_assessment_monthly_job = _published(
    "assessment_monthly", A.assessment_monthly_job, not_null=("month",), unique=("month",)
)
publish_section_performance_job = _published(
    "section_performance", A.section_performance_job, not_null=("created_on_month", "section_title")
)
publish_student_engagement_job = _published(
    "student_engagement", A.student_engagement_job, distribute_by="student_id", not_null=("student_id", "month")
)
publish_subscription_status_job = _published(
    "subscription_status", S.subscription_status_job, distribute_by="app_user_id",
    not_null=("app_user_id", "subscription_cohort", "trial_start_date"), unique=("app_user_id",),
    accepted={"subscription_cohort": SUBSCRIPTION_COHORTS},
)
publish_subscription_cohorts_job = _published(
    "subscription_cohorts", S.subscription_cohorts_job, not_null=("month", "total_trials"), unique=("month",)
)
