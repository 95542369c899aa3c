"""Both CRMs side by side while they ran together: did a change come from the market or from the move?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.functions.columns import date_lit, safe_percent
from funnelforge.plans.marketing import (
    LEAD_CHANNEL_GROUPS_SQL, OPPORTUNITY_MART_SQL, enriched_leads_job, legacy_mart_leads, opportunity_mart_job,
)
from funnelforge.settings import DEFAULT, Settings

GROUP = ("month", "region", "channel_ref")


def compare_crms(legacy: DataFrame, new: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month, region and channel group: leads of either CRM and their share of its month.

    ``legacy`` are legacy leads and ``new`` opportunities in the form of their marts, neither
    cut off at the cutover. Each id counts once in a group, and missing ids don't count.
    ``mart_source`` names the CRM whose leads the lead mart takes in that month.
    """
    month = F.trunc("created_date", "month").alias("month")
    start = F.col("created_date") >= date_lit(settings.opportunity_start.date())

    def ids(leads: DataFrame, id_column: str, is_new: bool) -> DataFrame:
        found = leads.where(start).select(month, "region", "channel_ref", F.col(id_column).alias("id"))
        # Made distinct for each CRM by itself, so that joins whose columns aren't needed fall away.
        return found.distinct().withColumn("is_new", F.lit(is_new))

    both = ids(legacy, "lead_id", False).union(ids(new, "opportunity_id", True))
    known, is_new = F.col("id").isNotNull(), F.col("is_new")
    counts = both.groupBy(*GROUP).agg(
        F.count_if(known & ~is_new).alias("legacy_leads"), F.count_if(known & is_new).alias("new_leads")
    )
    in_month = Window.partitionBy("month")
    return counts.select(
        *GROUP, "legacy_leads", "new_leads",
        safe_percent(F.col("legacy_leads"), F.sum("legacy_leads").over(in_month)).alias("legacy_pct"),
        safe_percent(F.col("new_leads"), F.sum("new_leads").over(in_month)).alias("new_pct"),
        F.when(F.col("month") < date_lit(settings.crm_cutover), "LSQ").otherwise("Superleap").alias("mart_source"),
    )


def compare_crms_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_crms(legacy_mart_leads(enriched_leads_job(spark, root)), opportunity_mart_job(spark, root))


# --- Reference SQL (DuckDB) -------------------------------------------------------------------

_LEGACY_LEADS_SQL = LEAD_CHANNEL_GROUPS_SQL.replace(
    "prospectid AS lead_id,", "prospectid AS lead_id, createdon, lower(qualified_bucket) AS bucket,"
)

CRM_COMPARISON_SQL = f"""
WITH leads AS (
  SELECT date_trunc('month', createdon) AS month,
         CASE WHEN bucket LIKE '%us%' THEN 'US' WHEN bucket LIKE '%row%' THEN 'ROW' ELSE 'India' END AS region,
         channel_ref, lead_id AS legacy_id, NULL AS new_id
  FROM ({_LEGACY_LEADS_SQL})
  WHERE createdon >= TIMESTAMP '2026-02-01 00:00:00' AND coalesce(lower(lead_id), '') NOT LIKE '%test%'
    AND NOT regexp_matches(bucket, 'unqual|coding|spqb|offline')
  UNION ALL
  SELECT date_trunc('month', created_date), region, channel_ref, NULL, opportunity_id FROM ({OPPORTUNITY_MART_SQL})
),
counts AS (
  SELECT CAST(month AS DATE) AS month, region, channel_ref, count(DISTINCT legacy_id) AS legacy_leads, count(DISTINCT new_id) AS new_leads
  FROM leads GROUP BY ALL
)
SELECT *, round(100 * legacy_leads / nullif(sum(legacy_leads) OVER by_month, 0), 2) AS legacy_pct,
       round(100 * new_leads / nullif(sum(new_leads) OVER by_month, 0), 2) AS new_pct,
       CASE WHEN month < DATE '2026-04-01' THEN 'LSQ' ELSE 'Superleap' END AS mart_source
FROM counts WINDOW by_month AS (PARTITION BY month)
"""
