"""Data checks on damaged rows, each of which must be reported."""

from funnelforge.plans import assessments as A


def test_scored_but_unfinished_section_is_reported(spark):
    detail = spark.createDataFrame(
        [(1, 7, "IN_PROGRESS", 4.0), (2, 7, "COMPLETED", 4.0), (3, 7, None, 1.0), (4, 7, "LOCKED", None)],
        "section_id long, student_id long, section_status string, section_score double",
    )
    assert sorted(r.section_id for r in A.check_section_score(detail).collect()) == [1, 3]
