"""How far revenue by channel depends on whether a student's first or newest lead gets the credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import convert_currency
from funnelforge.functions.rules import is_real_invoice
from funnelforge.operators.dedup import earliest_per_key, latest_per_key
from funnelforge.plans.marketing import STAGED_PAYMENTS_SQL, lead_mart_job
from funnelforge.sources.io import load_source, store_scratch


def revenue_by_first_and_newest_channel(payments: DataFrame, leads: DataFrame) -> DataFrame:
    """Per channel of a student's first lead and of the newest one: paying students, payments and USD revenue.

    The payment mart credits the newest lead. Rows whose two channels differ show the
    revenue that would move if the first one were credited. A lead without a date counts as
    the newest. Students without a lead, and payments without a student, have no channels, so
    that the rows add up to all real payments.
    """
    # Payments are combined by student first, so that frequent payers are one row in the joins.
    paid = payments.where(is_real_invoice(F.col("invoice_id"))).groupBy("student_service_id").agg(
        F.count("*").alias("payments"), F.sum(convert_currency(F.col("amount"), F.col("currency_conversion_rate"))).alias("usd")
    )
    known = leads.where("student_service_id is not null").select("student_service_id", "created_date", "lead_id", "channel")
    first = earliest_per_key(known, ["student_service_id"], ["created_date"])
    newest = latest_per_key(known, ["student_service_id"], ["created_date"])
    credited = paid.join(
        first.select("student_service_id", F.col("channel").alias("first_channel")), "student_service_id", "left"
    ).join(newest.select("student_service_id", F.col("channel").alias("newest_channel")), "student_service_id", "left")
    return credited.groupBy("first_channel", "newest_channel").agg(
        F.count("student_service_id").alias("students"), F.sum("payments").alias("payments"),
        F.sum("usd").cast("decimal(28,2)").alias("revenue_usd"),
    )


def first_and_newest_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by first and newest channel, the leads being read twice from one stored copy."""
    leads = lead_mart_job(spark, root).where("student_service_id is not null")
    stored = store_scratch(leads.select("student_service_id", "created_date", "lead_id", "channel"), "leads-of-students")
    return revenue_by_first_and_newest_channel(load_source(spark, root, "payments"), stored)


# --- Reference SQL (DuckDB), over the sources and the lead mart as the table ``lead_mart`` -------------

REVENUE_BY_FIRST_AND_NEWEST_CHANNEL_SQL = f"""
WITH ranked AS (
  SELECT student_service_id AS student, channel,
         row_number() OVER (PARTITION BY student_service_id
                            ORDER BY created_date ASC NULLS LAST, lead_id ASC NULLS FIRST, channel ASC NULLS FIRST) AS from_first,
         row_number() OVER (PARTITION BY student_service_id
                            ORDER BY created_date DESC NULLS FIRST, lead_id DESC NULLS LAST, channel DESC NULLS LAST) AS from_newest
  FROM lead_mart WHERE student_service_id IS NOT NULL)
SELECT f.channel AS first_channel, n.channel AS newest_channel, count(DISTINCT p.student_service_id) AS students,
       count(*) AS payments, CAST(sum(round(p.amount * p.currency_conversion_rate, 2)) AS DECIMAL(28,2)) AS revenue_usd
FROM payments p
LEFT JOIN ranked f ON f.student = p.student_service_id AND f.from_first = 1
LEFT JOIN ranked n ON n.student = p.student_service_id AND n.from_newest = 1
WHERE p.payment_id IN (SELECT payment_id FROM ({STAGED_PAYMENTS_SQL}))
GROUP BY 1, 2
"""
