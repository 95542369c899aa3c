"""Persons behind the guest ids and user ids of the event log, and their way from first app open to payment.

People use the app as guests before they sign in, on one or more devices. A guest id and
a user id that occur on one event belong to one person, and so do all ids that a chain of
such events links. The events are first combined to one row for each pair of ids, so that a
heavy account is small before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import month_start, safe_percent
from funnelforge.operators.components import connected_components
from funnelforge.plans.funnel import (
    FUNNEL_RATES, STAGED_FUNNEL_EVENTS_SQL, exclude_test_campaign, staged_events_job, with_funnel_step,
)
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.io import publish_table, read_table, scratch_location, store_scratch

# Column of the persons who got to a step, and the step, for each rate of the monthly funnel.
REACHED_STEPS = tuple((rate.removeprefix("pct_"), step) for rate, step in FUNNEL_RATES)


def activity_by_ids(staged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per guest id and user id seen together: the first app open and the last event of each further step.

    Either id may be missing, and an empty guest id counts as missing; events with neither are left out.
    """
    guest = F.when(F.col("source_guest_id") != "", F.concat(F.lit("guest:"), "source_guest_id"))
    user = F.concat(F.lit("user:"), F.col("user_id").cast("string"))
    events = with_funnel_step(exclude_test_campaign(staged, settings)).select(
        guest.alias("guest"), user.alias("user"), "step", F.col("event_ts_ist").alias("at")
    )
    return events.where("guest is not null or user is not null").groupBy("guest", "user").agg(
        F.min(F.when(F.col("step") == 1, F.col("at"))).alias("opened"),
        *[F.max(F.when(F.col("step") == step, F.col("at"))).alias(name) for name, step in REACHED_STEPS],
    )


def persons_by_id(activity: DataFrame) -> DataFrame:
    """(id, person): each guest id as ``guest:<id>`` and each user id as ``user:<id>``.

    A person is named after the smallest of its ids. An id never seen with another is a person of its own.
    """
    ids = activity.select(F.explode(F.array("guest", "user")).alias("id")).where("id is not null").distinct()
    linked = connected_components(activity.where("guest is not null and user is not null").select("guest", "user"))
    joined = ids.join(linked, ids["id"] == linked["node"], "left")
    return joined.select("id", F.coalesce("component", "id").alias("person"))


def person_funnel(activity: DataFrame, persons: DataFrame) -> DataFrame:
    """Per month of first app open: the persons who start then, and how many of them get to later steps.

    A step counts at or after the person's start, under any of their ids and in any month.
    Persons who never open the app are left out.
    """
    owned = activity.withColumn("id", F.coalesce("guest", "user")).join(persons, "id")
    people = owned.groupBy("person").agg(
        F.min("opened").alias("opened"), *[F.max(name).alias(name) for name, _ in REACHED_STEPS]
    )
    months = people.where("opened is not null").groupBy(month_start(F.col("opened")).alias("month")).agg(
        F.count("*").alias("persons"),
        *[F.count_if(F.col(name) >= F.col("opened")).alias(name) for name, _ in REACHED_STEPS],
    )
    return months.select(
        "*", *[safe_percent(F.col(name), F.col("persons")).alias(f"pct_{name}") for name, _ in REACHED_STEPS]
    )


def build_person_funnel(staged: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store which person each id belongs to as the table at ``path``, and count the funnel of persons from it."""
    activity = store_scratch(activity_by_ids(staged, settings), "id-activity")
    publish_table(persons_by_id(activity), path)
    return person_funnel(activity, read_table(staged.sparkSession, path))


def person_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return build_person_funnel(staged_events_job(spark, root), scratch_location(spark, "persons"))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

# Every id takes the smallest name among the ids it is linked to, until none changes.
PERSON_FUNNEL_SQL = f"""
WITH RECURSIVE events AS (
  SELECT 'guest:' || nullif(source_guest_id, '') AS guest, 'user:' || user_id AS "user", event_name, student_enrolment_status AS status,
         event_ts_ist AS happened
  FROM ({STAGED_FUNNEL_EVENTS_SQL}) WHERE campaign IS DISTINCT FROM 'account_test'
),
links AS (
  SELECT guest AS a, "user" AS b FROM events WHERE guest IS NOT NULL AND "user" IS NOT NULL
  UNION SELECT "user", guest FROM events WHERE guest IS NOT NULL AND "user" IS NOT NULL
),
owner(id, person) USING KEY (id) AS (
  SELECT id, id FROM (SELECT guest AS id FROM events UNION SELECT "user" FROM events) WHERE id IS NOT NULL
  UNION
  SELECT links.b, min(owner.person) FROM owner JOIN links ON links.a = owner.id JOIN recurring.owner AS held ON held.id = links.b
  WHERE owner.person < held.person GROUP BY links.b
),
owned AS (SELECT person, events.* FROM events JOIN owner ON owner.id = coalesce(guest, "user")),
starts AS (SELECT person, min(happened) AS opened FROM owned WHERE event_name = 'first_app_open' GROUP BY person),
people AS (
  SELECT person, CAST(date_trunc('month', opened) AS DATE) AS month,
         bool_or(event_name = 'app_signup_cta_clicked') AS clicked, bool_or(event_name = 'app_parent_created') AS parent,
         bool_or(event_name = 'app_child_account_created' AND coalesce(status, 'undefined') IN ('unenrolled', 'undefined')) AS child,
         bool_or(event_name = 'activity_started') AS activity,
         bool_or(event_name = 'practice_paywall_subscription_payment_initiated') AS payment
  FROM owned JOIN starts USING (person) WHERE happened >= opened GROUP BY person, opened
),
months AS (
  SELECT month, count(*) AS persons, count_if(clicked) AS cta_clicked, count_if(parent) AS parent_created,
         count_if(child) AS child_created, count_if(activity) AS activity_started, count_if(payment) AS payment_initiated
  FROM people GROUP BY month
)
SELECT *, round(100 * cta_clicked / persons, 2) AS pct_cta_clicked, round(100 * parent_created / persons, 2) AS pct_parent_created,
       round(100 * child_created / persons, 2) AS pct_child_created, round(100 * activity_started / persons, 2) AS pct_activity_started,
       round(100 * payment_initiated / persons, 2) AS pct_payment_initiated
FROM months
"""
