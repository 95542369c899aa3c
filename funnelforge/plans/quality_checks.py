"""Declared column checks, source freshness and the check results report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.rules import SUBSCRIPTION_COHORTS
from funnelforge.operators.quality import (
    Check, Freshness, accepted_values_summary, append_report, check_report, not_null_summary,
    source_freshness, union_all, unique_summary,
)
from funnelforge.plans import assessments as A
from funnelforge.plans import funnel as FN
from funnelforge.plans import marketing as M
from funnelforge.plans import subscriptions as S
from funnelforge.sources.io import load_source, scratch_location, store_scratch

# Freshness limits in hours (warn, error) and the load-time column of each source.
FRESHNESS_RULES = {
    "crm_leads": ("modifiedon", 24, 48),
    "crm_lead_updates": ("modifiedon", 24, 48),
    "tracking_log": ("created_on", 24, 48),
    "parent_profiles": ("created_on", 24, 48),
    "opportunities": ("created_on", 12, 24),
    "payments": ("paid_on", 24, 48),
    "app_events": ("event_ts_ist", 24, 48),
    "subscription_events": ("created_on", 12, 24),
    "assessments": ("created_on", 24, 48),
    "assessment_sections": ("created_on", 24, 48),
    "user_nodes": ("created_on", 24, 48),
    "user_attempts": ("created_on", 24, 48),
}

FRESHNESS_CHECKED_AT = datetime(2026, 7, 1, 12, 0)


def freshness_report(spark: SparkSession, root: str, now: datetime) -> DataFrame:
    sources = {
        name: Freshness(load_source(spark, root, name), col, warn, err)
        for name, (col, warn, err) in FRESHNESS_RULES.items()
    }
    return source_freshness(sources, now)


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return freshness_report(spark, root, FRESHNESS_CHECKED_AT)


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every published model; those that others build on are stored once and read back."""
    opps = store_scratch(M.opportunities_full_job(spark, root), "opportunities")
    payments = store_scratch(M.payments_full_job(spark, root), "payments")
    clean = store_scratch(S.clean_subscription_events_job(spark, root), "subscription-events")
    lifecycle = store_scratch(S.subscription_lifecycle(clean), "lifecycles")
    status = S.subscription_status(lifecycle)
    detail = store_scratch(A.section_detail_job(spark, root), "sections")
    test_status = store_scratch(A.student_test_status(detail), "tests")
    return {
        "opportunities_enriched": opps,
        "payments_enriched": payments,
        "stage_payments": payments,
        "subscription_events_clean": clean,
        "subscription_lifecycle": lifecycle,
        "student_test_status": test_status,
        "mart_opportunities": M.opportunity_mart(opps),
        "mart_monthly_funnel": FN.monthly_funnel_job(spark, root),
        "mart_subscription_status": status,
        "mart_subscription_cohorts": S.subscription_cohorts(status),
        "mart_assessment_monthly": A.assessment_monthly(test_status),
        "mart_section_performance": A.section_performance(detail),
        "mart_student_engagement": A.student_engagement(test_status, detail),
    }


NOT_NULL_COLUMNS = {
    "opportunities_enriched": ("opportunity_id",),
    "payments_enriched": ("payment_id",),
    "subscription_events_clean": ("app_user_id",),
    "subscription_lifecycle": ("app_user_id", "subscription_cohort"),
    "student_test_status": ("student_id", "created_on_month"),
    "mart_opportunities": ("opportunity_id",),
    "mart_monthly_funnel": ("month", "step_1_app_opens"),
    "mart_subscription_status": ("app_user_id", "subscription_cohort", "trial_start_date"),
    "mart_subscription_cohorts": ("month", "total_trials"),
    "mart_assessment_monthly": ("month",),
    "mart_section_performance": ("created_on_month", "section_title"),
    "mart_student_engagement": ("student_id", "month"),
}

UNIQUE_COLUMNS = (
    ("payments_enriched", "payment_id"),
    ("subscription_lifecycle", "app_user_id"),
    ("mart_opportunities", "opportunity_id"),
    ("mart_monthly_funnel", "month"),
    ("mart_subscription_status", "app_user_id"),
    ("mart_subscription_cohorts", "month"),
    ("mart_assessment_monthly", "month"),
)

ACCEPTED_VALUES = (
    ("stage_payments", "fees_type", ("first", "renewal")),
    ("subscription_lifecycle", "subscription_cohort", SUBSCRIPTION_COHORTS),
    ("mart_subscription_status", "subscription_cohort", SUBSCRIPTION_COHORTS),
)


def not_null_checks_job(spark: SparkSession, root: str) -> DataFrame:
    models = _models(spark, root)
    return union_all([not_null_summary(m, models[m], cols) for m, cols in NOT_NULL_COLUMNS.items()])


def unique_checks_job(spark: SparkSession, root: str) -> DataFrame:
    models = _models(spark, root)
    return union_all([unique_summary(m, models[m], c) for m, c in UNIQUE_COLUMNS])


def accepted_values_checks_job(spark: SparkSession, root: str) -> DataFrame:
    models = _models(spark, root)
    return union_all([accepted_values_summary(m, models[m], c, v) for m, c, v in ACCEPTED_VALUES])


def all_checks(spark: SparkSession, root: str) -> dict[str, Check]:
    """Every error-severity data check over the models built from the stored sources."""
    leads = M.lead_mart_job(spark, root)
    staged_payments = M.staged_payments_full_job(spark, root)
    lifecycle = store_scratch(S.lifecycle_job(spark, root), "lifecycles")
    detail = store_scratch(A.section_detail_job(spark, root), "sections")
    status = store_scratch(A.student_test_status(detail), "tests")
    frames = {
        "check_lead_has_channel": M.check_lead_has_channel(leads),
        "check_single_first_payment": M.check_single_first_payment(staged_payments),
        **S.lifecycle_checks(lifecycle),
        **A.assessment_checks(status, detail),
    }
    return {name: Check(frame, "error") for name, frame in frames.items()}


def quality_report(spark: SparkSession, root: str, run_id: str, results_path: str) -> DataFrame:
    """Run every check once and append one row per check to the results table."""
    report = check_report(spark, all_checks(spark, root), run_id)
    return append_report(report, results_path)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(spark, root, "r1", scratch_location(spark, "check_results"))


#: Values that each column of the lead mart may hold.
LEAD_MART_VALUES = {
    "channel": (
        "Referrals", "Perf_google_brand", "Perf_google_other", "Perf_meta", "Perf_others", "Organic Content",
        "Organic Intent", "Organic Brand", "Organic Non-Content", "Others", "TEACHER", "Perf_google",
    ),
    "region": ("India", "US", "ROW"),
    "crm_source": ("LSQ", "Superleap"),
}


def lead_declared_checks(mart: DataFrame, enriched: DataFrame) -> DataFrame:
    """Missing ids, repeated ids and unlisted values of the lead mart and the enriched legacy leads.

    One row per check, but one per value where a column holds values outside its list.
    Repeated ids and missing service ids only warn.
    """
    results = []
    for model, df, columns in (
        ("mart_leads", mart, ("lead_id", "channel", "parent_service_id")),
        ("leads_enriched", enriched, ("lead_id", "channel_ref")),
    ):
        missing = not_null_summary(model, df, columns).withColumn("check_name", F.lit("not_null"))
        repeated = unique_summary(model, df, "lead_id").withColumn("check_name", F.lit("unique"))
        results += [missing, repeated]
    counted = union_all(results).withColumn("value", F.lit(None).cast("string"))
    columns = ["model", "column", "check_name", "value", "failures"]
    listed = []
    for column, values in LEAD_MART_VALUES.items():
        check = F.broadcast(mart.sparkSession.createDataFrame([("mart_leads", column)], "model string, column string"))
        bad = accepted_values_summary("mart_leads", mart, column, values).select("value", "rows")
        listed.append(
            check.join(bad, F.lit(True), "left").select(
                "model", "column", F.lit("accepted_values").alias("check_name"), "value",
                F.coalesce("rows", F.lit(0)).cast("long").alias("failures"),
            )
        )
    warns = (F.col("check_name") == "unique") | (F.col("column") == "parent_service_id")
    status = F.when(F.col("failures") == 0, "pass").when(warns, "warn").otherwise("fail")
    return union_all([counted.select(columns), *listed]).withColumn("status", status)


def lead_declared_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Both lead models are built once and stored for all of their checks."""
    enriched = store_scratch(M.enriched_leads_job(spark, root), "leads")
    mart = store_scratch(M.lead_mart(enriched, M.opportunities_full_job(spark, root)), "lead-mart")
    return lead_declared_checks(mart, enriched)
