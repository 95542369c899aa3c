"""Signup and paywall funnel over the product event log.

The event log is the largest source. Staging reads it with a declared schema,
keeps funnel events from launch day on (the filter reaches the Parquet scan) and
parses the JSON attributes once per row. The monthly mart derives one (step,
actor) pair per event, since an event matches at most one step, and counts
distinct actors per (month, step) before pivoting twelve values per month. Map-
side partial aggregation collapses heavy accounts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import month_start, ntz, safe_percent
from funnelforge.functions.json import with_json_fields
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.io import load_source

STAGED_COLUMNS = (
    "event_id", "event_name", "source_guest_id", "user_id", "country", "event_ts_ist",
    "event_date", "event_month", "signup_step_name", "student_enrolment_status", "campaign",
)

GUEST, USER = "guest", "user"

# Funnel steps in order: output column, event name, further condition, whose ids count.
FUNNEL_STEPS = (
    ("step_1_app_opens", "first_app_open", None, GUEST),
    ("step_2_signup_cta_clicked", "app_signup_cta_clicked", None, GUEST),
    ("step_3_parent_created", "app_parent_created", None, GUEST),
    ("step_4_grade_selected", "app_signup_step_viewed", ("step", "select-grade"), USER),
    ("step_5_math_skills_viewed", "app_signup_step_viewed", ("step", "select-child-math-skills"), USER),
    ("step_6_goals_viewed", "app_signup_step_viewed", ("step", "select-child-goals"), USER),
    ("step_7_username_viewed", "app_signup_step_viewed", ("step", "create-username"), USER),
    ("step_8_child_account_created", "app_child_account_created", ("status_or_null", ("unenrolled", "undefined")), USER),
    ("step_9_onboarding_completed", "circle_onboarding_completed", ("status", ("unenrolled",)), USER),
    ("step_10_activity_started", "activity_started", None, USER),
    ("step_11_paywall_viewed", "practice_paywall_screen_viewed", None, USER),
    ("step_12_payment_initiated", "practice_paywall_subscription_payment_initiated", None, USER),
)
STEP_COLUMNS = tuple(s[0] for s in FUNNEL_STEPS)

# Conversion rates: output column and the step (1-based) divided by step 1.
FUNNEL_RATES = (
    ("pct_cta_clicked", 2),
    ("pct_parent_created", 3),
    ("pct_child_created", 8),
    ("pct_activity_started", 10),
    ("pct_payment_initiated", 12),
)


def stage_funnel_events(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Funnel events from launch day on, with fields read from the JSON attributes."""
    kept = events.where(
        F.col("event_name").isin(*settings.funnel_event_names)
        & (F.col("event_ts_ist") >= ntz(settings.launch_start))
    )
    parsed = with_json_fields(
        kept,
        "attributes",
        {
            "source_guest_id": "source_guest_id",
            "signup_step_name": "app_signup_step_name",
            "student_enrolment_status": "student_enrolment_status",
            "campaign": "campaign",
        },
    )
    ts = F.col("event_ts_ist")
    return parsed.select(
        "event_id", "event_name", "source_guest_id", "user_id", "country", "event_ts_ist",
        F.to_date(ts).alias("event_date"), month_start(ts).alias("event_month"),
        "signup_step_name", "student_enrolment_status", "campaign",
    )


def exclude_test_campaign(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drop internal test traffic; a NULL campaign stays."""
    return staged.where(~F.col("campaign").eqNullSafe(settings.test_campaign))


def _step_condition(event: str, extra) -> Column:
    cond = F.col("event_name") == event
    if extra is None:
        return cond
    kind, value = extra
    if kind == "step":
        return cond & (F.col("signup_step_name") == value)
    status = F.col("student_enrolment_status")
    if kind == "status":
        return cond & status.isin(*value)
    return cond & (status.isin(*value) | status.isNull())


def with_funnel_step(staged: DataFrame) -> DataFrame:
    """Add ``step`` (1..12, NULL for no step) and ``actor`` (the id that step counts)."""
    step = None
    actor = None
    for i, (_, event, extra, who) in enumerate(FUNNEL_STEPS, start=1):
        cond = _step_condition(event, extra)
        ident = F.col("source_guest_id") if who == GUEST else F.col("user_id").cast("string")
        step = F.when(cond, F.lit(i)) if step is None else step.when(cond, F.lit(i))
        actor = F.when(cond, ident) if actor is None else actor.when(cond, ident)
    return staged.withColumn("step", step).withColumn("actor", actor)


def funnel_by_month(per_step: DataFrame) -> DataFrame:
    """From (event_month, step, n) rows to one row per month with the count of each step and the rates."""
    wide = per_step.groupBy(F.col("event_month").alias("month")).agg(
        *[
            F.coalesce(F.max(F.when(F.col("step") == i, F.col("n"))), F.lit(0)).cast("long").alias(name)
            for i, name in enumerate(STEP_COLUMNS, start=1)
        ]
    )
    first = F.col(STEP_COLUMNS[0])
    return wide.select(
        "month",
        *STEP_COLUMNS,
        *[safe_percent(F.col(STEP_COLUMNS[k - 1]), first).alias(name) for name, k in FUNNEL_RATES],
    )


def monthly_funnel(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month, distinct guests or users at each step and five rates against step 1."""
    stepped = with_funnel_step(exclude_test_campaign(staged, settings))
    per_step = stepped.groupBy("event_month", "step").agg(F.countDistinct("actor").alias("n"))
    return funnel_by_month(per_step)


def monthly_funnel_approx(staged: DataFrame, settings: Settings = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """The monthly funnel with HyperLogLog++ distinct counts.

    One sketch per (month, step): every event updates exactly one sketch, and each
    task ships only fixed-size sketches through the shuffle, however many distinct
    actors a month holds. With ``rsd=0.01`` the relative standard error is about
    1%, so a 5% bound holds with a wide margin.
    """
    stepped = with_funnel_step(exclude_test_campaign(staged, settings))
    per_step = stepped.groupBy("event_month", "step").agg(F.approx_count_distinct("actor", rsd).alias("n"))
    return funnel_by_month(per_step)


def daily_funnel_steps(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per day and step: distinct actors and matching events (repeats included)."""
    stepped = with_funnel_step(exclude_test_campaign(staged, settings)).where(F.col("step").isNotNull())
    names = F.element_at(F.array(*[F.lit(n) for n in STEP_COLUMNS]), F.col("step"))
    return stepped.groupBy("event_date", names.alias("step")).agg(
        F.countDistinct("actor").cast("long").alias("actors"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )


def user_event_profile(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per user (NULL is one row): volume, distinct events and steps, time span, test rows.

    Rows sharing an event id are redelivered copies of one event, so the first step
    groups by (user, event id), which spreads a heavy account over many tasks and
    collapses its copies; the second step combines per user. The set of step names
    per user is bounded by the staged event names.
    """
    per_event = staged.groupBy("user_id", "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.collect_set("event_name").alias("_names"),
        F.min("event_ts_ist").alias("_first"),
        F.max("event_ts_ist").alias("_last"),
        F.sum(F.when(F.col("campaign") == settings.test_campaign, 1).otherwise(0)).alias("_test"),
    )
    return per_event.groupBy("user_id").agg(
        F.sum("_rows").cast("long").alias("events"),
        F.count("event_id").cast("long").alias("distinct_events"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_names")))).cast("long").alias("steps_reached"),
        F.min("_first").alias("first_event_at"),
        F.max("_last").alias("last_event_at"),
        F.sum("_test").cast("long").alias("test_rows"),
    )


# --- Jobs over stored sources -------------------------------------------------------------


def staged_events_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_funnel_events(load_source(spark, root, "app_events"))


def monthly_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_funnel(staged_events_job(spark, root))


def monthly_funnel_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_funnel_approx(staged_events_job(spark, root))


def daily_funnel_steps_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_funnel_steps(staged_events_job(spark, root))


def user_event_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return user_event_profile(staged_events_job(spark, root))


# --- Reference SQL (DuckDB) over the raw tables, used to test the jobs above -------------------

STAGED_FUNNEL_EVENTS_SQL = """
SELECT event_id, event_name,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.source_guest_id') END AS source_guest_id,
       user_id, country, event_ts_ist,
       CAST(event_ts_ist AS DATE) AS event_date,
       CAST(date_trunc('month', event_ts_ist) AS DATE) AS event_month,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.app_signup_step_name') END AS signup_step_name,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.student_enrolment_status') END AS student_enrolment_status,
       CASE WHEN json_valid(attributes) THEN json_extract_string(attributes, '$.campaign') END AS campaign
FROM app_events
WHERE event_name IN ('first_app_open', 'app_signup_cta_clicked', 'app_parent_created',
                     'app_signup_step_viewed', 'app_child_account_created', 'circle_onboarding_completed',
                     'activity_started', 'practice_paywall_screen_viewed',
                     'practice_paywall_subscription_payment_initiated',
                     'practice_paywall_subscription_payment_success', 'practice_subscription_trial_converted')
  AND CAST(event_ts_ist AS DATE) >= DATE '2026-02-11'
"""

_FUNNEL_STEP_CASES_SQL = """
       count(DISTINCT CASE WHEN event_name = 'first_app_open' THEN source_guest_id END) AS s1,
       count(DISTINCT CASE WHEN event_name = 'app_signup_cta_clicked' THEN source_guest_id END) AS s2,
       count(DISTINCT CASE WHEN event_name = 'app_parent_created' THEN source_guest_id END) AS s3,
       count(DISTINCT CASE WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-grade' THEN user_id END) AS s4,
       count(DISTINCT CASE WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-child-math-skills' THEN user_id END) AS s5,
       count(DISTINCT CASE WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-child-goals' THEN user_id END) AS s6,
       count(DISTINCT CASE WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'create-username' THEN user_id END) AS s7,
       count(DISTINCT CASE WHEN event_name = 'app_child_account_created'
                            AND (student_enrolment_status IN ('unenrolled', 'undefined') OR student_enrolment_status IS NULL)
                           THEN user_id END) AS s8,
       count(DISTINCT CASE WHEN event_name = 'circle_onboarding_completed' AND student_enrolment_status = 'unenrolled' THEN user_id END) AS s9,
       count(DISTINCT CASE WHEN event_name = 'activity_started' THEN user_id END) AS s10,
       count(DISTINCT CASE WHEN event_name = 'practice_paywall_screen_viewed' THEN user_id END) AS s11,
       count(DISTINCT CASE WHEN event_name = 'practice_paywall_subscription_payment_initiated' THEN user_id END) AS s12
"""


def _pct_sql(n: str, d: str) -> str:
    # Round-half-up hundredths in integer arithmetic, then scale.
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(((20000 * {n} + {d}) // (2 * {d})) AS DOUBLE) / 100 END"


MONTHLY_FUNNEL_SQL = f"""
WITH staged AS ({STAGED_FUNNEL_EVENTS_SQL}),
counts AS (
  SELECT event_month AS month, {_FUNNEL_STEP_CASES_SQL}
  FROM staged WHERE campaign IS DISTINCT FROM 'account_test'
  GROUP BY event_month
)
SELECT month,
       CAST(s1 AS BIGINT) AS step_1_app_opens, CAST(s2 AS BIGINT) AS step_2_signup_cta_clicked,
       CAST(s3 AS BIGINT) AS step_3_parent_created, CAST(s4 AS BIGINT) AS step_4_grade_selected,
       CAST(s5 AS BIGINT) AS step_5_math_skills_viewed, CAST(s6 AS BIGINT) AS step_6_goals_viewed,
       CAST(s7 AS BIGINT) AS step_7_username_viewed, CAST(s8 AS BIGINT) AS step_8_child_account_created,
       CAST(s9 AS BIGINT) AS step_9_onboarding_completed, CAST(s10 AS BIGINT) AS step_10_activity_started,
       CAST(s11 AS BIGINT) AS step_11_paywall_viewed, CAST(s12 AS BIGINT) AS step_12_payment_initiated,
       {_pct_sql('s2', 's1')} AS pct_cta_clicked,
       {_pct_sql('s3', 's1')} AS pct_parent_created,
       {_pct_sql('s8', 's1')} AS pct_child_created,
       {_pct_sql('s10', 's1')} AS pct_activity_started,
       {_pct_sql('s12', 's1')} AS pct_payment_initiated
FROM counts
"""

DAILY_FUNNEL_STEPS_SQL = f"""
WITH staged AS ({STAGED_FUNNEL_EVENTS_SQL}),
stepped AS (
  SELECT event_date,
    CASE
      WHEN event_name = 'first_app_open' THEN 'step_1_app_opens'
      WHEN event_name = 'app_signup_cta_clicked' THEN 'step_2_signup_cta_clicked'
      WHEN event_name = 'app_parent_created' THEN 'step_3_parent_created'
      WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-grade' THEN 'step_4_grade_selected'
      WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-child-math-skills' THEN 'step_5_math_skills_viewed'
      WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'select-child-goals' THEN 'step_6_goals_viewed'
      WHEN event_name = 'app_signup_step_viewed' AND signup_step_name = 'create-username' THEN 'step_7_username_viewed'
      WHEN event_name = 'app_child_account_created'
           AND (student_enrolment_status IN ('unenrolled', 'undefined') OR student_enrolment_status IS NULL)
        THEN 'step_8_child_account_created'
      WHEN event_name = 'circle_onboarding_completed' AND student_enrolment_status = 'unenrolled' THEN 'step_9_onboarding_completed'
      WHEN event_name = 'activity_started' THEN 'step_10_activity_started'
      WHEN event_name = 'practice_paywall_screen_viewed' THEN 'step_11_paywall_viewed'
      WHEN event_name = 'practice_paywall_subscription_payment_initiated' THEN 'step_12_payment_initiated'
    END AS step,
    CASE WHEN event_name IN ('first_app_open', 'app_signup_cta_clicked', 'app_parent_created')
         THEN source_guest_id ELSE CAST(user_id AS VARCHAR) END AS actor
  FROM staged WHERE campaign IS DISTINCT FROM 'account_test'
)
SELECT event_date, step, CAST(count(DISTINCT actor) AS BIGINT) AS actors, CAST(count(*) AS BIGINT) AS events
FROM stepped WHERE step IS NOT NULL GROUP BY event_date, step
"""

USER_EVENT_PROFILE_SQL = f"""
WITH staged AS ({STAGED_FUNNEL_EVENTS_SQL})
SELECT user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(count(DISTINCT event_name) AS BIGINT) AS steps_reached,
       min(event_ts_ist) AS first_event_at, max(event_ts_ist) AS last_event_at,
       CAST(sum(CASE WHEN campaign = 'account_test' THEN 1 ELSE 0 END) AS BIGINT) AS test_rows
FROM staged GROUP BY user_id
"""

DEDUPLICATED_FUNNEL_EVENTS_SQL = f"""
WITH staged AS ({STAGED_FUNNEL_EVENTS_SQL})
SELECT DISTINCT * FROM staged
"""
