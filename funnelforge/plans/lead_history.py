"""Type-2 history of legacy CRM leads over six tracked attributes.

The lead table keeps several saved states per lead. A history run takes each
lead's latest state before a cut-off and applies it to the stored history (see
``operators.history.snapshot_scd2``); each run writes a new history version.

Replaying many cut-offs does not need one job per cut-off: a row first becomes
visible at the first cut-off after its modification time, the state at each
cut-off is the newest row that became visible by then, and a version opens
exactly where that state changes. That is one aggregation per (lead, entry
cut-off) and a window over at most one row per cut-off for each lead, so the
result equals applying the snapshot step at every cut-off in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.functions.columns import ntz
from funnelforge.functions.rules import channel_group
from funnelforge.operators.dedup import latest_per_key
from funnelforge.operators.history import snapshot_scd2, update_history, version_as_of
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.io import load_source, scratch_location

TRACKED = ("stage", "channel_ref", "qualified_bucket", "enrolled", "cna_completed", "pac_completed")
HISTORY_COLUMNS = ("lead_id", *TRACKED, "valid_from", "valid_to")


def lead_states(leads: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every saved lead state with an id: modification time and the tracked values."""
    group = channel_group(
        F.col("mx_utm_source"), F.col("source"), F.col("detail_source"), F.col("mx_referral_type"),
        settings.own_app_source,
    )
    return leads.where(F.col("prospectid").isNotNull()).select(
        F.col("prospectid").alias("lead_id"), F.col("modifiedon").alias("updated_at_utc"),
        F.col("prospectstage").alias("stage"), group.alias("channel_ref"), "qualified_bucket", "enrolled",
        "cna_completed", "pac_completed",
    )


def latest_lead_rows(leads: DataFrame, before: datetime | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """One current row per lead: the most recently modified state (optionally before a cut-off).

    Without a cut-off a missing modification time counts as newest; with one, such
    rows are not known to be before it and are left out.
    """
    states = lead_states(leads, settings)
    if before is not None:
        states = states.where(F.col("updated_at_utc") < ntz(before))
    return latest_per_key(states, ["lead_id"], ["updated_at_utc"]).select("lead_id", "updated_at_utc", *TRACKED)


def apply_snapshot(
    spark: SparkSession, leads: DataFrame, at: datetime, previous: str | None, target: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Apply the lead state as of ``at`` to the history stored at ``previous`` and
    write the next version to ``target`` (a new location); returns the stored result."""
    history = None if previous is None else spark.read.parquet(previous)
    nxt = snapshot_scd2(history, latest_lead_rows(leads, at, settings), "lead_id", TRACKED, at)
    nxt.select(*HISTORY_COLUMNS).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def update_lead_history(leads: DataFrame, at: datetime, path: str, settings: Settings = DEFAULT) -> None:
    """Apply the current state of all leads to the history stored at ``path``, valid from ``at`` where it differs."""
    update_history(latest_lead_rows(leads, settings=settings), path, "lead_id", TRACKED, at)


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def replay_history(leads: DataFrame, cutoffs: Sequence[datetime], settings: Settings = DEFAULT) -> DataFrame:
    """History after applying the snapshot step at every cut-off in order, from empty."""
    cuts = sorted(cutoffs)
    states = lead_states(leads, settings).where(
        F.col("updated_at_utc").isNotNull() & (F.col("updated_at_utc") < ntz(cuts[-1]))
    )
    cut_array = F.array(*[ntz(c) for c in cuts])
    ts = F.col("updated_at_utc")
    entry = F.element_at(F.filter(cut_array, lambda c: c > ts), 1)
    per_cut = latest_per_key(states.withColumn("entry", entry), ["lead_id", "entry"], ["updated_at_utc"])

    by_lead = Window.partitionBy("lead_id").orderBy("entry")
    prev = [F.lag(t).over(by_lead).alias(f"_prev_{t}") for t in TRACKED]
    first = F.row_number().over(by_lead) == 1
    staged = per_cut.select("lead_id", "entry", *TRACKED, *prev, first.alias("_first"))
    differs = reduce(lambda a, b: a | b, [~F.col(t).eqNullSafe(F.col(f"_prev_{t}")) for t in TRACKED])
    opened = staged.where(F.col("_first") | differs)
    return opened.select(
        "lead_id", *TRACKED, F.col("entry").alias("valid_from"),
        F.lead("entry").over(by_lead).alias("valid_to"),
    )


def probes_at(leads: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """Every distinct lead id at each of the given moments."""
    ids = leads.where(F.col("prospectid").isNotNull()).select(F.col("prospectid").alias("lead_id")).distinct()
    return ids.select("lead_id", F.explode(F.array(*[ntz(m) for m in moments])).alias("probe_at"))


def stage_transitions(history: DataFrame, until: datetime) -> DataFrame:
    """Per stage, next stage and whether the stay has ended: stays, leads and the median length in days.

    Successive versions of a lead with the same stage are one stay; NULL is a stage too. A
    lead's versions follow each other without gaps, so a stay ends where the next one begins.
    Each lead's last stay is open, without a next stage, and measured up to ``until``.
    """
    by_lead = Window.partitionBy("lead_id").orderBy("valid_from")
    # As structs, a missing version and a version without a stage differ.
    stage = F.struct("stage")
    stays = history.select("lead_id", "stage", "valid_from", F.lag(stage).over(by_lead).eqNullSafe(stage).alias("goes_on"))
    stays = stays.where("not goes_on").withColumn("next", F.lead(F.struct("stage", "valid_from")).over(by_lead))
    length = F.coalesce("next.valid_from", ntz(until)) - F.col("valid_from")
    days = length.cast("interval second").cast("decimal(20,6)") / F.lit(86400)
    return stays.groupBy("stage", F.col("next.stage").alias("next_stage"), F.col("next").isNotNull().alias("ended")).agg(
        F.count("*").alias("stays"), F.countDistinct("lead_id").alias("leads"),
        F.median(days.cast("double")).alias("median_days"),
    )


def lead_state_as_of(history: DataFrame, probes: DataFrame) -> DataFrame:
    return version_as_of(history, probes, "lead_id", "probe_at", TRACKED)


# --- Jobs over stored sources -------------------------------------------------------------------

FIRST_RUN = datetime(2026, 1, 1)
SECOND_RUN = datetime(2026, 7, 1)
REPLAY_FIRST = datetime(2020, 2, 1)
REPLAY_LAST = datetime(2026, 7, 1)
PROBE_MOMENTS = (datetime(2026, 3, 15), datetime(2026, 7, 1))


def latest_lead_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_lead_rows(load_source(spark, root, "crm_leads"))


def lead_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Two history runs, at the start of January and of July 2026, each writing a new version."""
    leads = load_source(spark, root, "crm_leads")
    base = scratch_location(spark, "lead_history")
    apply_snapshot(spark, leads, FIRST_RUN, None, f"{base}/v1")
    return apply_snapshot(spark, leads, SECOND_RUN, f"{base}/v1", f"{base}/v2")


def lead_history_replay_job(spark: SparkSession, root: str) -> DataFrame:
    leads = load_source(spark, root, "crm_leads")
    return replay_history(leads, month_starts(REPLAY_FIRST, REPLAY_LAST))


def stage_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_transitions(lead_history_replay_job(spark, root), REPLAY_LAST)


def lead_state_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    leads = load_source(spark, root, "crm_leads")
    return lead_state_as_of(lead_history_job(spark, root), probes_at(leads, PROBE_MOMENTS))


# --- Reference SQL (DuckDB) -----------------------------------------------------------------------

_LEAD_STATES_SQL = """
SELECT prospectid AS lead_id, modifiedon AS updated_at_utc, prospectstage AS stage,
  CASE
    WHEN mx_referral_type IS NOT NULL OR detail_source = 'referral-v2'
         OR mx_utm_source IN ('REFERRAL', 'referral', 'Campaign_referral', 'Sales-Referral', 'Teacher-Referral',
                              'Parent-Referral', 'Micro-Influencer', 'Employee-referral', 'LA_REF')
         OR (mx_utm_source IS NULL AND source IN ('Parent-Referral', 'Teacher-Referral')) THEN 'Referrals'
    WHEN mx_utm_source IN ('AFFILIATE', 'appnext_int', 'Brainbout', 'cashlelo_int', 'd_affiliate_m', 'd_fb_m',
                           'd_pmax_m', 'dc_apex', 'dc_epsilon', 'dc_magixengage', 'doubleclick_int', 'Facebook',
                           'Facebook Ads', 'googleadwords_int', 'playdigo_int', 'quora', 'S_GDN', 'S_SEM', 'SEM',
                           'tiktok') THEN 'Performance'
    WHEN mx_utm_source IN ('COUPON', 'Gpay', 'IM', 'Influencer Marketing', 'Paytm', 'Phonepe') THEN 'Brand Partnership'
    WHEN mx_utm_source IS NULL
         OR source IN ('ADMIN', 'CHATBOT', 'INTEL', 'LEAP-ADMIN', 'TEACHER', 'wildfire', 'NUMBERNEST_APP')
         OR mx_utm_source IN ('ce-info', 'ce-instagram', 'ce-messenger', 'email', 'sms', 'UAE_LOCAL', 'whatsapp')
      THEN 'Organic'
    ELSE 'Others' END AS channel_ref,
  qualified_bucket, enrolled, cna_completed, pac_completed
FROM crm_leads WHERE prospectid IS NOT NULL
"""


def _latest_states_sql(where: str = "TRUE") -> str:
    return f"""
SELECT lead_id, updated_at_utc, stage, channel_ref, qualified_bucket, enrolled, cna_completed, pac_completed
FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY (updated_at_utc IS NULL) DESC, updated_at_utc DESC,
        stage DESC NULLS LAST, channel_ref DESC NULLS LAST, qualified_bucket DESC NULLS LAST,
        enrolled DESC NULLS LAST, cna_completed DESC NULLS LAST, pac_completed DESC NULLS LAST) AS rn
      FROM ({_LEAD_STATES_SQL}) WHERE {where})
WHERE rn = 1
"""


LATEST_LEAD_ROWS_SQL = _latest_states_sql()

_DIFFERS = " OR ".join(f"a.{t} IS DISTINCT FROM b.{t}" for t in TRACKED)

LEAD_HISTORY_SQL = f"""
WITH a AS ({_latest_states_sql("updated_at_utc < TIMESTAMP '2026-01-01 00:00:00'")}),
b AS ({_latest_states_sql("updated_at_utc < TIMESTAMP '2026-07-01 00:00:00'")})
SELECT a.lead_id, a.stage, a.channel_ref, a.qualified_bucket, a.enrolled, a.cna_completed, a.pac_completed,
       TIMESTAMP '2026-01-01 00:00:00' AS valid_from,
       CASE WHEN b.lead_id IS NOT NULL AND ({_DIFFERS}) THEN TIMESTAMP '2026-07-01 00:00:00' END AS valid_to
FROM a LEFT JOIN b ON a.lead_id = b.lead_id
UNION ALL
SELECT b.lead_id, b.stage, b.channel_ref, b.qualified_bucket, b.enrolled, b.cna_completed, b.pac_completed,
       TIMESTAMP '2026-07-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM b LEFT JOIN a ON a.lead_id = b.lead_id
WHERE a.lead_id IS NULL OR ({_DIFFERS})
"""

LEAD_STATE_AS_OF_SQL = f"""
WITH h AS ({LEAD_HISTORY_SQL}),
p AS (SELECT DISTINCT prospectid AS lead_id, probe_at FROM crm_leads,
      (VALUES (TIMESTAMP '2026-03-15 00:00:00'), (TIMESTAMP '2026-07-01 00:00:00')) v(probe_at)
      WHERE prospectid IS NOT NULL)
SELECT p.lead_id, p.probe_at, h.lead_id IS NOT NULL AS found, h.stage, h.channel_ref, h.qualified_bucket,
       h.enrolled, h.cna_completed, h.pac_completed
FROM p LEFT JOIN h ON p.lead_id = h.lead_id AND h.valid_from <= p.probe_at
                   AND (h.valid_to IS NULL OR p.probe_at < h.valid_to)
"""

STAGE_TRANSITIONS_SQL = """
WITH cuts AS (
  SELECT unnest(generate_series(TIMESTAMP '2020-02-01 00:00:00', TIMESTAMP '2026-07-01 00:00:00', INTERVAL 1 MONTH)) AS cut
),
states AS (
  SELECT prospectid AS lead_id, cut, prospectstage AS stage FROM crm_leads JOIN cuts ON modifiedon < cut
  WHERE prospectid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY prospectid, cut ORDER BY modifiedon DESC, prospectstage DESC NULLS LAST) = 1
),
stays AS (
  SELECT * FROM states
  WINDOW by_lead AS (PARTITION BY lead_id ORDER BY cut)
  QUALIFY row_number() OVER by_lead = 1 OR stage IS DISTINCT FROM lag(stage) OVER by_lead
),
followed AS (
  SELECT lead_id, stage, cut, lead(stage) OVER by_lead AS next_stage, lead(cut) OVER by_lead AS next_cut FROM stays
  WINDOW by_lead AS (PARTITION BY lead_id ORDER BY cut)
)
SELECT stage, next_stage, next_cut IS NOT NULL AS ended, count(*) AS stays, count(DISTINCT lead_id) AS leads,
       median(date_diff('day', cut, coalesce(next_cut, TIMESTAMP '2026-07-01 00:00:00'))) AS median_days
FROM followed GROUP BY ALL
"""
