"""Assessment tests: section status, test completion and the reporting marts.

Section detail is one left-join chain (section -> test, section -> node, node ->
last attempt) over unique dimension keys, so rows never multiply. Completion
counts are distinct section numbers per state; they are computed in two
aggregation steps (per section number, then per test), which avoids the row
expansion that several conditional distinct counts would cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import month_label, rounded_mean, safe_percent, safe_ratio
from funnelforge.functions.json import with_json_fields
from funnelforge.functions.rules import region_from_dial_code, section_status, test_status
from funnelforge.operators.aggregates import count_distinct_where, duplicate_keys
from funnelforge.operators.joins import left_join_spreading_nulls
from funnelforge.sources.io import load_source

STATUS_COUNTS = ("sections_assigned", "sections_completed", "sections_in_progress", "sections_not_started", "sections_locked")


# --- Staging ---------------------------------------------------------------------------------


def stage_sections(sections: DataFrame) -> DataFrame:
    ts = F.col("created_on")
    return sections.select(
        F.col("id").alias("section_id"), "test_id", "user_node_id", "section_number",
        F.col("score").alias("section_score"), "created_on",
        F.to_date(ts).alias("created_on_date"), month_label(ts).alias("created_on_month"),
    )


def stage_tests(tests: DataFrame) -> DataFrame:
    return tests.select(
        F.col("id").alias("test_id"), F.col("user_id").alias("student_id"),
        F.col("score").alias("overall_score"), "created_on",
    )


def stage_nodes(nodes: DataFrame) -> DataFrame:
    """Section progress rows, deleted ones included, keyed by ``user_node_id``."""
    return nodes.withColumnRenamed("id", "user_node_id")


def stage_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        F.col("id").alias("attempt_id"), "total_questions", "correct_answers", "accuracy", "time_spent", "created_on",
    )


def stage_students(students: DataFrame) -> DataFrame:
    """Student directory: id, phone dial code and the region that code implies."""
    return students.select(
        F.col("id").alias("student_id"), "country_code",
        region_from_dial_code(F.col("country_code")).alias("region"),
    )


# --- Section and test status -----------------------------------------------------------------


def section_detail(sections: DataFrame, tests: DataFrame, nodes: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per staged section with its test's student, node progress and last attempt."""
    t = tests.select("test_id", "student_id", "overall_score")
    n = with_json_fields(nodes, "meta_data", {"section_title": "title"}).select(
        F.col("user_node_id").alias("_node_id"), F.col("state").alias("_node_state"), "last_attempt_id",
        "section_title",
        F.col("accuracy").alias("section_accuracy"), F.col("time_spent").alias("section_time_spent"),
    )
    a = attempts.select(F.col("attempt_id").alias("_attempt_id"), "total_questions", "correct_answers")
    t = t.withColumnRenamed("test_id", "_test_id")
    j = left_join_spreading_nulls(sections, t, "test_id", "_test_id", ["section_id"]).drop("_test_id")
    j = left_join_spreading_nulls(j, n, "user_node_id", "_node_id", ["section_id"])
    j = left_join_spreading_nulls(j, a, "last_attempt_id", "_attempt_id", ["section_id"])
    return j.select(
        "section_id", "test_id", "user_node_id", "section_number", "section_score", "created_on_month",
        "student_id", "overall_score", "section_title", "section_accuracy", "section_time_spent",
        "total_questions", "correct_answers",
        section_status(F.col("section_score"), F.col("_node_state")).alias("section_status"),
    )


def student_test_status(detail: DataFrame) -> DataFrame:
    """Per test, student and month: distinct sections by state, scores and completion status."""
    st = F.col("section_status")
    agg = count_distinct_where(
        detail,
        by=["test_id", "student_id", "created_on_month"],
        entity=["section_number"],
        measures={
            "sections_assigned": None,
            "sections_completed": st == "COMPLETED",
            "sections_in_progress": st == "IN_PROGRESS",
            "sections_not_started": st == "NOT_STARTED",
            "sections_locked": st == "LOCKED",
        },
        row_aggregates={
            "total_section_score": (F.sum("section_score"), "sum"),
            "max_overall_score": (F.max("overall_score"), "max"),
        },
    )
    done = (F.col("sections_completed") == F.col("sections_assigned")) & (F.col("sections_assigned") > 0)
    return agg.select(
        "test_id", "student_id", "created_on_month", *STATUS_COUNTS,
        F.col("total_section_score").cast("decimal(20,2)").alias("total_section_score"),
        F.when(done, F.col("max_overall_score")).cast("decimal(10,2)").alias("overall_score"),
        test_status(F.col("sections_assigned"), F.col("sections_completed"), F.col("sections_in_progress")).alias(
            "test_status"
        ),
    )


# --- Marts -------------------------------------------------------------------------------------


def student_engagement(status: DataFrame, detail: DataFrame) -> DataFrame:
    """Per test, student and month: counts, status, flags and the whole test's time spent."""
    time_spent = (
        detail.where(F.col("test_id").isNotNull() & F.col("student_id").isNotNull())
        .groupBy("test_id", "student_id")
        .agg(F.sum("section_time_spent").cast("long").alias("total_time_spent_seconds"))
    )
    j = status.join(time_spent, ["test_id", "student_id"], "left")
    ts = F.col("test_status")
    return j.select(
        "student_id", F.col("created_on_month").alias("month"), "test_id", *STATUS_COUNTS, "test_status",
        "overall_score", (ts != "NOT_STARTED").alias("is_engaged"), (ts == "FULL_COMPLETION").alias("is_completed"),
        "total_time_spent_seconds",
    )


def assessment_monthly(status: DataFrame) -> DataFrame:
    """Per month: assigned students by test status, three rates and the mean completed score."""
    ts = F.col("test_status")
    full = ts == "FULL_COMPLETION"
    agg = count_distinct_where(
        status,
        by=["created_on_month"],
        entity=["student_id"],
        measures={
            "total_students_mft_assigned": None,
            "students_no_sections_started": ts == "NOT_STARTED",
            "students_sections_started": ts != "NOT_STARTED",
            "students_started_not_completed_any": ts == "IN_PROGRESS",
            "students_partial_completion": ts == "PARTIAL_COMPLETION",
            "students_all_sections_done": full,
        },
        row_aggregates={
            "_score_sum": (F.sum(F.when(full, F.col("overall_score"))), "sum"),
            "_score_n": (F.count(F.when(full, F.col("overall_score"))), "sum"),
        },
    )
    c = F.col
    total = c("total_students_mft_assigned")
    return agg.select(
        c("created_on_month").alias("month"), "total_students_mft_assigned", "students_no_sections_started",
        "students_sections_started", "students_started_not_completed_any", "students_partial_completion",
        "students_all_sections_done",
        safe_percent(c("students_no_sections_started"), total).alias("not_engaged_pct"),
        safe_percent(c("students_sections_started"), total).alias("engaged_pct"),
        safe_percent(c("students_all_sections_done"), total).alias("completion_pct_out_of_total_assigned"),
        rounded_mean(c("_score_sum"), c("_score_n"), 2).alias("avg_overall_score"),
    )


def section_performance(detail: DataFrame) -> DataFrame:
    """Per month, section title and number: completion, mean score and accuracy, question totals."""
    st = F.col("section_status")
    done = st == "COMPLETED"
    kept = detail.where(st.isNotNull() & (st != "LOCKED") & F.col("section_title").isNotNull())
    agg = count_distinct_where(
        kept,
        by=["created_on_month", "section_title", "section_number"],
        entity=["test_id", "student_id"],
        measures={
            "total_sections_assigned": None,
            "sections_completed": done,
            "sections_in_progress": st == "IN_PROGRESS",
            "sections_not_started": st == "NOT_STARTED",
        },
        row_aggregates={
            "_score_sum": (F.sum(F.when(done, F.col("section_score"))), "sum"),
            "_score_n": (F.count(F.when(done, F.col("section_score"))), "sum"),
            "_acc_sum": (F.sum(F.when(done, F.col("section_accuracy"))), "sum"),
            "_acc_n": (F.count(F.when(done, F.col("section_accuracy"))), "sum"),
            "total_questions_attempted": (F.sum("total_questions"), "sum"),
            "total_correct_answers": (F.sum("correct_answers"), "sum"),
        },
    )
    c = F.col
    return agg.select(
        "created_on_month", "section_title", "section_number", "total_sections_assigned", "sections_completed",
        "sections_in_progress", "sections_not_started",
        safe_percent(c("sections_completed"), c("total_sections_assigned")).alias("completion_pct"),
        rounded_mean(c("_score_sum"), c("_score_n"), 2).alias("avg_section_score"),
        rounded_mean(c("_acc_sum"), c("_acc_n"), 2).alias("avg_accuracy"),
        c("total_questions_attempted").cast("long").alias("total_questions_attempted"),
        c("total_correct_answers").cast("long").alias("total_correct_answers"),
    )


def student_test_totals(status: DataFrame) -> DataFrame:
    """Per student: distinct tests assigned and distinct tests fully completed."""
    return count_distinct_where(
        status,
        by=["student_id"],
        entity=["test_id"],
        measures={"count_mft_assigned": None, "mft_completed": F.col("test_status") == "FULL_COMPLETION"},
    )


def student_lifetime(status: DataFrame, students: DataFrame) -> DataFrame:
    """Per student: region (ROW when the directory lacks the student) and lifetime test counts."""
    totals = student_test_totals(status).where(F.col("student_id").isNotNull())
    regions = students.select("student_id", F.col("region").alias("_region"))
    with_region = totals.join(regions, "student_id", "left").withColumn(
        "region", F.coalesce(F.col("_region"), F.lit("ROW"))
    )
    return with_region.select("student_id", "region", "count_mft_assigned", "mft_completed")


def net_adoption(lifetime: DataFrame) -> DataFrame:
    """Per region: assigned students, students who completed a test, and their share."""
    sid = F.col("student_id")
    agg = lifetime.groupBy("region").agg(
        F.count(sid).cast("long").alias("total_students_assigned"),
        F.count(F.when(F.col("mft_completed") > 0, sid)).cast("long").alias("students_adopted"),
    )
    return agg.withColumn(
        "adoption_rate", safe_ratio(F.col("students_adopted"), F.col("total_students_assigned"))
    )


# --- Data checks ---------------------------------------------------------------------------------


def check_full_completion(status: DataFrame) -> DataFrame:
    c = F.col
    return status.where(
        (c("sections_completed") == c("sections_assigned")) & (c("sections_assigned") > 0)
        & (c("test_status") != "FULL_COMPLETION")
    ).select("test_id", "student_id", "sections_completed", "sections_assigned", "test_status")


def check_not_started(status: DataFrame) -> DataFrame:
    c = F.col
    return status.where(
        (c("sections_completed") == 0) & (c("sections_in_progress") == 0) & (c("test_status") != "NOT_STARTED")
    ).select("test_id", "student_id", "sections_completed", "sections_in_progress", "test_status")


def check_one_test_per_month(status: DataFrame) -> DataFrame:
    return duplicate_keys(status, ["student_id", "created_on_month"], "test_count")


def check_overall_score(status: DataFrame) -> DataFrame:
    return status.where(
        F.col("overall_score").isNotNull() & (F.col("test_status") != "FULL_COMPLETION")
    ).select("test_id", "student_id", "test_status", "overall_score")


def check_section_counts(status: DataFrame) -> DataFrame:
    c = F.col
    parts = c("sections_completed") + c("sections_in_progress") + c("sections_not_started") + c("sections_locked")
    return status.where(parts != c("sections_assigned")).select(
        "test_id", "student_id", "sections_assigned", parts.cast("long").alias("sum_of_parts")
    )


def check_section_score(detail: DataFrame) -> DataFrame:
    st = F.col("section_status")
    return detail.where(
        F.col("section_score").isNotNull() & (st.isNull() | (st != "COMPLETED"))
    ).select("section_id", "student_id", "section_status", "section_score")


def assessment_checks(status: DataFrame, detail: DataFrame) -> dict[str, DataFrame]:
    return {
        "check_full_completion": check_full_completion(status),
        "check_not_started": check_not_started(status),
        "check_one_test_per_month": check_one_test_per_month(status),
        "check_overall_score": check_overall_score(status),
        "check_section_counts": check_section_counts(status),
        "check_section_score": check_section_score(detail),
    }


# --- Jobs over stored sources --------------------------------------------------------------------


def staged_assessment_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "sections": stage_sections(load_source(spark, root, "assessment_sections")),
        "tests": stage_tests(load_source(spark, root, "assessments")),
        "nodes": stage_nodes(load_source(spark, root, "user_nodes")),
        "attempts": stage_attempts(load_source(spark, root, "user_attempts")),
    }


def staged_sections_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_assessment_sources(spark, root)["sections"]


def section_detail_job(spark: SparkSession, root: str) -> DataFrame:
    s = staged_assessment_sources(spark, root)
    return section_detail(s["sections"], s["tests"], s["nodes"], s["attempts"])


def student_test_status_job(spark: SparkSession, root: str) -> DataFrame:
    return student_test_status(section_detail_job(spark, root))


def student_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    detail = section_detail_job(spark, root)
    return student_engagement(student_test_status(detail), detail)


def assessment_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return assessment_monthly(student_test_status_job(spark, root))


def section_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return section_performance(section_detail_job(spark, root))


def student_test_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return student_test_totals(student_test_status_job(spark, root))


def staged_students_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_students(load_source(spark, root, "students"))


def student_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime counts with the region of the student directory."""
    return student_lifetime(student_test_status_job(spark, root), staged_students_job(spark, root))


def net_adoption_job(spark: SparkSession, root: str) -> DataFrame:
    return net_adoption(student_lifetime_job(spark, root))


def _check_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        detail = section_detail_job(spark, root)
        return assessment_checks(student_test_status(detail), detail)[name]

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name.replace('_', ' ')} data check over the stored sources."
    return job


check_full_completion_job = _check_job("check_full_completion")
check_not_started_job = _check_job("check_not_started")
check_one_test_per_month_job = _check_job("check_one_test_per_month")
check_overall_score_job = _check_job("check_overall_score")
check_section_counts_job = _check_job("check_section_counts")
check_section_score_job = _check_job("check_section_score")


# --- Reference SQL (DuckDB) ----------------------------------------------------------------------

STAGED_SECTIONS_SQL = """
SELECT id AS section_id, test_id, user_node_id, section_number, score AS section_score, created_on,
       CAST(created_on AS DATE) AS created_on_date, strftime(created_on, '%Y-%m') AS created_on_month
FROM assessment_sections
"""

SECTION_DETAIL_SQL = """
SELECT s.id AS section_id, s.test_id, s.user_node_id, s.section_number, s.score AS section_score,
       strftime(s.created_on, '%Y-%m') AS created_on_month, t.user_id AS student_id, t.score AS overall_score,
       CASE WHEN json_valid(n.meta_data) THEN json_extract_string(n.meta_data, '$.title') END AS section_title,
       n.accuracy AS section_accuracy, n.time_spent AS section_time_spent,
       a.total_questions, a.correct_answers,
       CASE WHEN s.score IS NOT NULL THEN 'COMPLETED' ELSE n.state END AS section_status
FROM assessment_sections s
LEFT JOIN assessments t ON s.test_id = t.id
LEFT JOIN user_nodes n ON s.user_node_id = n.id
LEFT JOIN user_attempts a ON n.last_attempt_id = a.id
"""

STUDENT_TEST_STATUS_SQL = f"""
WITH d AS ({SECTION_DETAIL_SQL}),
g AS (
  SELECT test_id, student_id, created_on_month,
    count(DISTINCT section_number) AS a,
    count(DISTINCT CASE WHEN section_status = 'COMPLETED' THEN section_number END) AS c,
    count(DISTINCT CASE WHEN section_status = 'IN_PROGRESS' THEN section_number END) AS ip,
    count(DISTINCT CASE WHEN section_status = 'NOT_STARTED' THEN section_number END) AS ns,
    count(DISTINCT CASE WHEN section_status = 'LOCKED' THEN section_number END) AS lk,
    sum(section_score) AS total_section_score, max(overall_score) AS mx
  FROM d GROUP BY test_id, student_id, created_on_month)
SELECT test_id, student_id, created_on_month,
  CAST(a AS BIGINT) AS sections_assigned, CAST(c AS BIGINT) AS sections_completed,
  CAST(ip AS BIGINT) AS sections_in_progress, CAST(ns AS BIGINT) AS sections_not_started,
  CAST(lk AS BIGINT) AS sections_locked, CAST(total_section_score AS DECIMAL(20,2)) AS total_section_score,
  CASE WHEN c = a AND a > 0 THEN mx END AS overall_score,
  CASE WHEN c = a AND a > 0 THEN 'FULL_COMPLETION'
       WHEN c >= 1 AND c < a THEN 'PARTIAL_COMPLETION'
       WHEN c = 0 AND ip >= 1 THEN 'IN_PROGRESS'
       ELSE 'NOT_STARTED' END AS test_status
FROM g
"""

STUDENT_ENGAGEMENT_SQL = f"""
WITH s AS ({STUDENT_TEST_STATUS_SQL}), d AS ({SECTION_DETAIL_SQL}),
t AS (SELECT test_id, student_id, sum(section_time_spent) AS tt FROM d
      WHERE test_id IS NOT NULL AND student_id IS NOT NULL GROUP BY test_id, student_id)
SELECT s.student_id, s.created_on_month AS month, s.test_id, s.sections_assigned, s.sections_completed,
       s.sections_in_progress, s.sections_not_started, s.sections_locked, s.test_status, s.overall_score,
       s.test_status <> 'NOT_STARTED' AS is_engaged, s.test_status = 'FULL_COMPLETION' AS is_completed,
       CAST(t.tt AS BIGINT) AS total_time_spent_seconds
FROM s LEFT JOIN t ON s.test_id = t.test_id AND s.student_id = t.student_id
"""


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(((20000 * {n} + {d}) // (2 * {d})) AS DOUBLE) / 100 END"


def _mean2(s: str, n: str) -> str:
    # Hundredths of the mean of 2-decimal values s (a sum) over n, half away from zero.
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * "
        f"CAST(((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


ASSESSMENT_MONTHLY_SQL = f"""
WITH s AS ({STUDENT_TEST_STATUS_SQL}),
g AS (
  SELECT created_on_month AS month,
    count(DISTINCT student_id) AS t,
    count(DISTINCT CASE WHEN test_status = 'NOT_STARTED' THEN student_id END) AS ns,
    count(DISTINCT CASE WHEN test_status <> 'NOT_STARTED' THEN student_id END) AS st,
    count(DISTINCT CASE WHEN test_status = 'IN_PROGRESS' THEN student_id END) AS ip,
    count(DISTINCT CASE WHEN test_status = 'PARTIAL_COMPLETION' THEN student_id END) AS pc,
    count(DISTINCT CASE WHEN test_status = 'FULL_COMPLETION' THEN student_id END) AS fc,
    sum(CASE WHEN test_status = 'FULL_COMPLETION' THEN overall_score END) AS ss,
    count(CASE WHEN test_status = 'FULL_COMPLETION' THEN overall_score END) AS sn
  FROM s GROUP BY created_on_month)
SELECT month, CAST(t AS BIGINT) AS total_students_mft_assigned, CAST(ns AS BIGINT) AS students_no_sections_started,
  CAST(st AS BIGINT) AS students_sections_started, CAST(ip AS BIGINT) AS students_started_not_completed_any,
  CAST(pc AS BIGINT) AS students_partial_completion, CAST(fc AS BIGINT) AS students_all_sections_done,
  {_pct('ns', 't')} AS not_engaged_pct, {_pct('st', 't')} AS engaged_pct,
  {_pct('fc', 't')} AS completion_pct_out_of_total_assigned, {_mean2('ss', 'sn')} AS avg_overall_score
FROM g
"""

SECTION_PERFORMANCE_SQL = f"""
WITH d AS ({SECTION_DETAIL_SQL}),
k AS (SELECT *, CASE WHEN test_id IS NOT NULL AND student_id IS NOT NULL THEN (test_id, student_id) END AS pr
      FROM d WHERE section_status IS NOT NULL AND section_status <> 'LOCKED' AND section_title IS NOT NULL),
g AS (
  SELECT created_on_month, section_title, section_number,
    count(DISTINCT pr) AS a,
    count(DISTINCT CASE WHEN section_status = 'COMPLETED' THEN pr END) AS c,
    count(DISTINCT CASE WHEN section_status = 'IN_PROGRESS' THEN pr END) AS ip,
    count(DISTINCT CASE WHEN section_status = 'NOT_STARTED' THEN pr END) AS ns,
    sum(CASE WHEN section_status = 'COMPLETED' THEN section_score END) AS ss,
    count(CASE WHEN section_status = 'COMPLETED' THEN section_score END) AS sn,
    sum(CASE WHEN section_status = 'COMPLETED' THEN section_accuracy END) AS acs,
    count(CASE WHEN section_status = 'COMPLETED' THEN section_accuracy END) AS acn,
    sum(total_questions) AS tq, sum(correct_answers) AS ca
  FROM k GROUP BY created_on_month, section_title, section_number)
SELECT created_on_month, section_title, section_number, CAST(a AS BIGINT) AS total_sections_assigned,
  CAST(c AS BIGINT) AS sections_completed, CAST(ip AS BIGINT) AS sections_in_progress,
  CAST(ns AS BIGINT) AS sections_not_started, {_pct('c', 'a')} AS completion_pct,
  {_mean2('ss', 'sn')} AS avg_section_score, {_mean2('acs', 'acn')} AS avg_accuracy,
  CAST(tq AS BIGINT) AS total_questions_attempted, CAST(ca AS BIGINT) AS total_correct_answers
FROM g
"""

STUDENT_TEST_TOTALS_SQL = f"""
WITH s AS ({STUDENT_TEST_STATUS_SQL})
SELECT student_id, CAST(count(DISTINCT test_id) AS BIGINT) AS count_mft_assigned,
       CAST(count(DISTINCT CASE WHEN test_status = 'FULL_COMPLETION' THEN test_id END) AS BIGINT) AS mft_completed
FROM s GROUP BY student_id
"""

TESTS_PER_STUDENT_MONTH_SQL = f"""
WITH s AS ({STUDENT_TEST_STATUS_SQL})
SELECT student_id, created_on_month, CAST(count(*) AS BIGINT) AS test_count
FROM s GROUP BY student_id, created_on_month HAVING count(*) > 1
"""

SECTION_COUNT_GAPS_SQL = f"""
WITH s AS ({STUDENT_TEST_STATUS_SQL})
SELECT test_id, student_id, sections_assigned,
       sections_completed + sections_in_progress + sections_not_started + sections_locked AS sum_of_parts
FROM s WHERE sections_completed + sections_in_progress + sections_not_started + sections_locked <> sections_assigned
"""


def _status_check_sql(where: str, cols: str) -> str:
    return f"WITH s AS ({STUDENT_TEST_STATUS_SQL}) SELECT {cols} FROM s WHERE {where}"


FULL_COMPLETION_GAPS_SQL = _status_check_sql(
    "sections_completed = sections_assigned AND sections_assigned > 0 AND test_status <> 'FULL_COMPLETION'",
    "test_id, student_id, sections_completed, sections_assigned, test_status",
)
NOT_STARTED_GAPS_SQL = _status_check_sql(
    "sections_completed = 0 AND sections_in_progress = 0 AND test_status <> 'NOT_STARTED'",
    "test_id, student_id, sections_completed, sections_in_progress, test_status",
)
SCORED_INCOMPLETE_TESTS_SQL = _status_check_sql(
    "overall_score IS NOT NULL AND test_status <> 'FULL_COMPLETION'",
    "test_id, student_id, test_status, overall_score",
)
SCORED_UNFINISHED_SECTIONS_SQL = (
    f"WITH d AS ({SECTION_DETAIL_SQL}) SELECT section_id, student_id, section_status, section_score FROM d "
    "WHERE section_score IS NOT NULL AND (section_status IS NULL OR section_status <> 'COMPLETED')"
)

STAGED_STUDENTS_SQL = """
SELECT id AS student_id, country_code, CASE country_code WHEN 1 THEN 'NAM' WHEN 91 THEN 'ISC' ELSE 'ROW' END AS region
FROM students
"""

STUDENT_LIFETIME_SQL = f"""
SELECT student_id, coalesce(region, 'ROW') AS region, count_mft_assigned, mft_completed
FROM ({STUDENT_TEST_TOTALS_SQL}) LEFT JOIN ({STAGED_STUDENTS_SQL}) USING (student_id) WHERE student_id IS NOT NULL
"""

NET_ADOPTION_SQL = f"""
SELECT region, CAST(count(student_id) AS BIGINT) AS total_students_assigned,
       CAST(count(CASE WHEN mft_completed > 0 THEN student_id END) AS BIGINT) AS students_adopted,
       CASE WHEN count(student_id) = 0 THEN NULL ELSE
         CAST((200 * count(CASE WHEN mft_completed > 0 THEN student_id END) + count(student_id))
              // (2 * count(student_id)) AS DOUBLE) / 100 END AS adoption_rate
FROM ({STUDENT_LIFETIME_SQL}) GROUP BY region
"""
