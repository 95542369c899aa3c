"""Leads, payments and subscribers worked out by hand, and checks that must see damaged rows. All rows are made up."""

from datetime import date, datetime
from decimal import Decimal

from funnelforge.plans import assessments as A


def table(spark, schema, rows):
    """Rows given by column name; the rest is NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def lead(lead_id, **values):
    return {"prospectid": lead_id, "createdon": datetime(2026, 1, 5, 20), "qualified_bucket": "US", "mx_utm_source": "SEM"} | values


def test_assessment_checks_see_damaged_rows(spark):
    columns = "test_id int, student_id int, sections_assigned int, sections_completed int, sections_in_progress int, test_status string, overall_score int"
    rows = [(1, 1, 2, 2, 0, "FULL_COMPLETION", 80), (2, 1, 2, 2, 0, "IN_PROGRESS", None), (3, 1, 2, 0, 0, "NOT_STARTED", None), (4, 1, 2, 0, 0, "IN_PROGRESS", 70)]
    status = spark.createDataFrame(rows, columns)
    assert [r.test_id for r in A.check_full_completion(status).collect()] == [2]
    assert [r.test_id for r in A.check_not_started(status).collect()] == [4]
    assert [r.test_id for r in A.check_overall_score(status).collect()] == [4]
