"""Persons, customer value, stage changes and the CRM comparison, on a few rows made up for the test."""

from datetime import date, datetime
from decimal import Decimal

from funnelforge.plans import attribution, crm_comparison, customers, lead_history, persons
from funnelforge.sources.io import read_table, scratch_location

STAGED = "event_id long, event_name string, source_guest_id string, user_id long, event_ts_ist timestamp_ntz, signup_step_name string, student_enrolment_status string, campaign string"
OPEN, CTA, ACTIVITY = "first_app_open", "app_signup_cta_clicked", "activity_started"


def staged(spark, rows):
    rows = [(i, name, guest, user, at, None, None, campaign) for i, (name, guest, user, at, campaign) in enumerate(rows)]
    return spark.createDataFrame(rows, STAGED)


def test_linked_ids_are_one_person(spark):
    march, april, may = datetime(2026, 3, 31, 23), datetime(2026, 4, 1), datetime(2026, 5, 1)
    events = [
        # One person by a chain over two devices and two accounts, who starts in March.
        (OPEN, "phone", None, march, None), (OPEN, "tablet", None, april, None), (CTA, "phone", 1, april, None),
        ("app_parent_created", "tablet", 1, april, None), ("app_parent_created", "tablet", 2, april, None), (ACTIVITY, None, 2, may, None),
        # A guest who clicked only before opening the app, and a user whose number is another's guest id.
        (OPEN, "7", None, april, None), (CTA, "7", None, march, None), (OPEN, None, 7, april, None), (ACTIVITY, None, 7, april, None),
        # Nobody: no app open, no id, an empty guest id, test traffic that would link two persons.
        (CTA, "lurker", None, april, None), (OPEN, None, None, april, None), (OPEN, "", None, april, None),
        (CTA, "7", 7, april, "account_test"),
    ]
    path = scratch_location(spark, "persons")
    found = persons.build_person_funnel(staged(spark, events + events[:3]), path)
    assert sorted(tuple(row) for row in found.collect()) == [
        (date(2026, 3, 1), 1, 1, 1, 0, 1, 0, 100.0, 100.0, 0.0, 100.0, 0.0),
        (date(2026, 4, 1), 2, 0, 0, 0, 1, 0, 0.0, 0.0, 0.0, 50.0, 0.0),
    ]
    owner = {row.id: row.person for row in read_table(spark, path).collect()}
    assert owner == dict.fromkeys(["guest:phone", "guest:tablet", "user:1", "user:2"], "guest:phone") | {
        name: name for name in ("guest:7", "user:7", "guest:lurker")
    }


def test_no_events_give_no_persons(spark):
    assert persons.build_person_funnel(staged(spark, []), scratch_location(spark, "persons")).count() == 0


def test_customer_value_and_the_channel_at_the_first_payment(spark):
    first, later = datetime(2026, 3, 1), datetime(2026, 3, 2)
    rows = [
        ("a", False, later, Decimal("10.10")), ("a", True, first, Decimal("5.00")), ("a", False, None, None),
        ("tie", True, first, Decimal("1.00")), ("tie", False, first, Decimal("2.00")), ("untimed", False, None, Decimal("3.00")),
        (None, True, first, Decimal("9.00")),
    ]
    payments = spark.createDataFrame(rows, "customer_id string, is_app boolean, paid_at timestamp_ntz, usd decimal(18,2)")
    leads = [
        # Local time is five and a half hours ahead of the payments' time.
        ("a", "l1", datetime(2026, 3, 1, 5, 30), "in time"), ("a", "l0", datetime(2026, 3, 1, 5, 30), "lower id"),
        ("a", "l2", datetime(2026, 3, 1, 5, 31), "too late"), ("a", "l3", datetime(2026, 1, 1), "older"),
        ("untimed", "l4", datetime(2026, 1, 1), "any"), (None, "l5", datetime(2026, 1, 1), "nobody"),
    ]
    mart = spark.createDataFrame(leads, "parent_service_id string, lead_id string, created_at_ist timestamp_ntz, channel string")
    found = customers.with_acquisition_channel(customers.customer_value(payments), mart)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == {
        "a": (2, Decimal("10.10"), 1, Decimal("5.00"), Decimal("15.10"), first, "app", "in time"),
        "tie": (1, Decimal("2.00"), 1, Decimal("1.00"), Decimal("3.00"), first, "tutoring", None),
        "untimed": (1, Decimal("3.00"), 0, Decimal("0.00"), Decimal("3.00"), None, None, None),
    }


def test_revenue_by_first_and_newest_channel(spark):
    day = [date(2026, 3, n) for n in range(1, 5)]
    leads = [
        ("a", day[1], "l2", "Organic"), ("a", day[0], "l9", "Referrals"), ("a", day[3], "l1", "App"),
        ("b", day[0], "l3", "App"), ("b", day[0], "l4", "Organic"), ("undated", None, "l5", "App"), ("undated", day[0], "l6", None),
        (None, day[0], "l7", "App"), ("unpaid", day[0], "l8", "App"),
    ]
    mart = spark.createDataFrame(leads, "student_service_id string, created_date date, lead_id string, channel string")
    payments = [("a", 10, None), ("a", 5, None), ("a", 99, "TEST-1"), ("b", 7, None), ("undated", 1, None), ("no lead", 2, None), (None, 3, None), (None, None, None)]
    table = spark.createDataFrame(
        [(student, None if amount is None else Decimal(amount), invoice, Decimal(2)) for student, amount, invoice in payments],
        "student_service_id string, amount decimal(18,2), invoice_id string, currency_conversion_rate decimal(18,6)",
    )
    found = attribution.revenue_by_first_and_newest_channel(table, mart)
    assert {tuple(row) for row in found.collect()} == {
        ("Referrals", "App", 1, 2, Decimal(30)), ("App", "Organic", 1, 1, Decimal(14)),
        (None, "App", 1, 1, Decimal(2)), (None, None, 1, 3, Decimal(10)),
    }


def test_stays_in_a_stage(spark):
    day = [datetime(2026, 1, n) for n in range(1, 12)]
    versions = [
        # Back to New after no stage at all; the second version of the first stay changed something else.
        ("a", "New", day[0], day[1]), ("a", "New", day[1], day[3]), ("a", None, day[3], day[4]), ("a", None, day[4], day[5]),
        ("a", "New", day[5], None), ("b", None, day[0], day[2]), ("b", "New", day[2], None), ("c", "new", day[0], None),
        ("d", "New", day[0], day[4]), ("d", None, day[4], day[5]), ("d", "New", day[5], day[7]), ("d", None, day[7], None),
    ]
    history = spark.createDataFrame(versions, "lead_id string, stage string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = lead_history.stage_transitions(history, day[10])
    assert {tuple(row) for row in found.collect()} == {
        ("New", None, True, 3, 2, 3.0), (None, "New", True, 3, 3, 2.0), ("New", None, False, 2, 2, 6.5),
        ("new", None, False, 1, 1, 10.0), (None, None, False, 1, 1, 3.0),
    }


def test_leads_of_both_crms_by_month(spark):
    march, april = date(2026, 3, 5), date(2026, 4, 1)
    columns = "created_date date, region string, channel_ref string"
    legacy = [(march, "US", "Organic", "a"), (march, "US", "Organic", "a"), (march, "ROW", "Organic", "a"), (march, "ROW", None, None), (date(2026, 1, 31), "US", "Organic", "b")]
    new = [(march, "US", "Organic", "x"), (april, "US", "Organic", "y")]
    found = crm_comparison.compare_crms(
        spark.createDataFrame(legacy, f"{columns}, lead_id string"), spark.createDataFrame(new, f"{columns}, opportunity_id string")
    )
    first = date(2026, 3, 1)
    assert {tuple(row) for row in found.collect()} == {
        (first, "US", "Organic", 1, 1, 50.0, 100.0, "LSQ"), (first, "ROW", "Organic", 1, 0, 50.0, 0.0, "LSQ"),
        (first, "ROW", None, 0, 0, 0.0, 0.0, "LSQ"), (april, "US", "Organic", 0, 1, None, 100.0, "Superleap"),
    }
