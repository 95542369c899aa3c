"""Laws and hand-worked cases for the pipelines, and checks on their physical plans."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelforge.plans import assessments as A
from funnelforge.plans import funnel as FN
from funnelforge.plans import lead_history as H
from funnelforge.sources.io import load_source, scratch_location
from funnelforge.sources.schemas import APP_EVENTS, ASSESSMENT_SECTIONS, ASSESSMENTS, USER_ATTEMPTS, USER_NODES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_equals_snapshot_applied_at_each_cutoff(spark, sf001):
    leads = load_source(spark, sf001, "crm_leads")
    cuts = H.month_starts(datetime(2020, 2, 1), datetime(2026, 7, 1))[::6] + [datetime(2026, 7, 1)]
    base = scratch_location(spark, "replay_test")
    previous = None
    for i, at in enumerate(cuts):
        H.apply_snapshot(spark, leads, at, previous, f"{base}/v{i}")
        previous = f"{base}/v{i}"
    stepwise = spark.read.parquet(previous)
    direct = H.replay_history(leads, cuts)
    assert sorted(map(tuple, stepwise.collect()), key=str) == sorted(
        map(tuple, direct.select(*H.HISTORY_COLUMNS).collect()), key=str
    )


def test_replay_versions_are_contiguous_and_changing(spark, sf001):
    hist = H.lead_history_replay_job(spark, sf001)
    rows = sorted(hist.collect(), key=lambda r: (r.lead_id, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.lead_id == b.lead_id:
            assert a.valid_to == b.valid_from
            assert tuple(a[t] for t in H.TRACKED) != tuple(b[t] for t in H.TRACKED)
        else:
            assert a.valid_to is None
    assert rows[-1].valid_to is None


def test_as_of_probe_matches_at_most_one_version(spark, sf001):
    out = H.lead_state_as_of_job(spark, sf001)
    assert out.groupBy("lead_id", "probe_at").count().where("count > 1").count() == 0


def test_approximate_funnel_within_five_percent(spark, sf001):
    exact = {r.month: r for r in FN.monthly_funnel_job(spark, sf001).collect()}
    approx = {r.month: r for r in FN.monthly_funnel_approx_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for month, e in exact.items():
        for col in FN.STEP_COLUMNS:
            assert abs(approx[month][col] - e[col]) <= 0.05 * e[col]


def test_daily_actors_bound_the_monthly_counts(spark, sf001):
    monthly = FN.monthly_funnel_job(spark, sf001).collect()
    daily = FN.daily_funnel_steps_job(spark, sf001).withColumn("month", F.trunc("event_date", "month"))
    sums = {(r.month, r.step): r.s for r in daily.groupBy("month", "step").agg(F.sum("actors").alias("s")).collect()}
    for row in monthly:
        for col in FN.STEP_COLUMNS:
            assert row[col] <= sums.get((row.month, col), 0)


def test_month_with_no_app_opens_gives_zero_and_null_rates(spark):
    # Event rows made up for the test.
    rows = [(1, "app_signup_cta_clicked", 5, datetime(2026, 3, 2), '{"source_guest_id": "g1"}', "IN"),
            (2, "screen_view", 5, datetime(2026, 4, 2), '{"source_guest_id": "g1"}', "IN"),
            (3, "first_app_open", None, datetime(2026, 2, 10, 23), '{"source_guest_id": "g2"}', "IN")]
    staged = FN.stage_funnel_events(spark.createDataFrame(rows, APP_EVENTS))
    out = {r.month.month: r for r in FN.monthly_funnel(staged).collect()}
    assert sorted(out) == [3]
    assert out[3].step_1_app_opens == 0 and out[3].step_2_signup_cta_clicked == 1
    assert out[3].pct_cta_clicked is None


def test_test_status_cases(spark):
    t0 = datetime(2026, 3, 1)
    tests = spark.createDataFrame([(1, 7, Decimal(80), t0, t0, None), (2, 8, Decimal(50), t0, t0, None)], ASSESSMENTS)
    sections = spark.createDataFrame(
        [(10, 1, 100, 1, Decimal(5), t0, t0, None), (11, 1, 101, 2, None, t0, t0, None),
         (12, 2, 999, 1, None, t0, t0, None)], ASSESSMENT_SECTIONS)
    def node(i, state):
        return (i, 7, state, None, None, 60, None, None, False, None, None, None, None, t0, '{"title": "T"}')

    nodes = spark.createDataFrame([node(100, "LOCKED"), node(101, "IN_PROGRESS")], USER_NODES)
    attempts = spark.createDataFrame([], USER_ATTEMPTS)
    detail = A.section_detail(A.stage_sections(sections), A.stage_tests(tests), A.stage_nodes(nodes), A.stage_attempts(attempts))
    status = {r.test_id: r for r in A.student_test_status(detail).collect()}
    assert status[1].test_status == "PARTIAL_COMPLETION" and status[1].overall_score is None
    assert (status[2].sections_assigned, status[2].test_status) == (1, "NOT_STARTED")
    assert [r.test_id for r in A.check_section_counts(A.student_test_status(detail)).collect()] == [2]


def test_monthly_funnel_has_no_row_expansion(spark, sf001):
    assert "Expand" not in _plan(FN.monthly_funnel_job(spark, sf001))
    assert "Expand" not in _plan(A.assessment_monthly_job(spark, sf001))
    assert "Expand" not in _plan(FN.user_event_profile_job(spark, sf001))


def test_event_scan_pushes_the_launch_filter(spark, sf001):
    plan = FN.staged_events_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_ts_ist" in plan.split("PushedFilters")[1][:400]


def test_publish_mart_stores_rows_and_reports_declared_checks(spark):
    from funnelforge.plans.builds import publish_mart

    # Mart rows made up for the test: one month repeats and one month is missing.
    frame = spark.createDataFrame([("2026-03", 1), ("2026-03", 2), (None, 3)], "month string, n int")
    out = scratch_location(spark, "mart_publish_test")
    stored = publish_mart(spark, frame, out, "run-x", not_null=("month",), unique=("month",))
    assert sorted(stored.collect(), key=str) == sorted(frame.collect(), key=str)
    report = {r.check_name: (r.failures, r.status) for r in spark.read.parquet(f"{out}_checks").collect()}
    assert report == {"not_null:month": (1, "fail"), "unique:month": (1, "fail")}
