"""The stored signup funnel: its event table, the actors of each step, and the monthly mart.

All three lie in one folder. Events are appended as they arrive, partitioned by date. The
mart counts distinct actors by month and step; so that a daily run reads only what it has
just loaded, those actors are stored as well, each run adding the ones that are new.

A load takes only events newer than the table, and so misses those that arrive late.
``repair_events`` finds their days in the raw log and loads these days again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import ntz
from funnelforge.operators.history import incremental_append, table_exists
from funnelforge.plans.funnel import exclude_test_campaign, funnel_by_month, stage_funnel_events, with_funnel_step
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.io import complete_versions, new_version, publish_table, read_table, store_scratch

EVENTS, ACTORS, MART = "funnel_events", "funnel_actors", "monthly_funnel"
_ACTOR_SCHEMA = "event_month date, step int, actor string, seen_until timestamp_ntz"


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{EVENTS}")


def stored_actors(spark: SparkSession, folder: str) -> DataFrame:
    """(event_month, step, actor, seen_until): who reached which step in which month, each once.

    Months with events that count for no step have a row without step and actor.
    """
    parts = complete_versions(spark, f"{folder}/{ACTORS}")
    return spark.read.schema(_ACTOR_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], _ACTOR_SCHEMA)


def add_actors(events: DataFrame, folder: str, settings: Settings = DEFAULT) -> None:
    """Store those actors of staged events that are not stored yet. Doing so twice changes nothing."""
    spark = events.sparkSession
    stepped = with_funnel_step(exclude_test_campaign(events, settings))
    keys = ["event_month", "step", "actor"]
    counts = F.col("step").isNotNull() & F.col("actor").isNotNull()
    found = stepped.select(
        "event_month", F.when(counts, F.col("step")).alias("step"), F.when(counts, F.col("actor")).alias("actor"), "event_ts_ist"
    )
    found = found.groupBy(*keys).agg(F.max("event_ts_ist").alias("seen_until")).alias("found")
    known = stored_actors(spark, folder).where("step is not null").alias("known")
    same = [F.col(f"found.{key}") == F.col(f"known.{key}") for key in keys]
    found.join(known, same, "left_anti").write.parquet(new_version(spark, f"{folder}/{ACTORS}"))


def _catch_up_actors(spark: SparkSession, folder: str, settings: Settings) -> None:
    """Store the actors of all events that are newer than those seen so far.

    This makes up for a run that stopped after it had stored its events.
    """
    seen = stored_actors(spark, folder).agg(F.max("seen_until")).first()[0]
    new = stored_events(spark, folder)
    if seen is not None:
        new = new.where((F.col("event_date") >= F.lit(seen.date())) & (F.col("event_ts_ist") > ntz(seen)))
    add_actors(new, folder, settings)


def load_events(events: DataFrame, folder: str, settings: Settings = DEFAULT) -> None:
    """Append the funnel events newer than the stored ones, or all if there are none, and store their actors."""
    staged = stage_funnel_events(events, settings)
    incremental_append(staged, f"{folder}/{EVENTS}", "event_ts_ist", ["event_date"], "event_date")
    _catch_up_actors(events.sparkSession, folder, settings)


def publish_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the monthly funnel mart by one that is counted from the stored actors, and return it."""
    counted = stored_actors(spark, folder).groupBy("event_month", "step").agg(F.count("actor").alias("n"))
    publish_table(funnel_by_month(counted), f"{folder}/{MART}")
    return read_table(spark, f"{folder}/{MART}")


def events_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """(month, events): stored event rows by month, counted from the table's partitions alone."""
    if not table_exists(spark, f"{folder}/{EVENTS}"):
        return spark.createDataFrame([], "month date, events bigint")
    month = F.trunc("event_date", "month").alias("month")
    return stored_events(spark, folder).groupBy(month).agg(F.count("*").alias("events"))


def build_funnel(events: DataFrame, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load new events, replace the monthly mart, and return it with the events of each month.

    ``events_added`` are the event rows that this run added, ``events_stored`` those there are now.
    """
    spark = events.sparkSession
    before = store_scratch(events_by_month(spark, folder).withColumnRenamed("events", "before"), "funnel-events-before")
    load_events(events, folder, settings)
    mart = publish_funnel(spark, folder)
    counted = mart.join(events_by_month(spark, folder), "month", "left").join(before, "month", "left")
    stored = F.coalesce("events", F.lit(0))
    return counted.select(
        "month", (stored - F.coalesce("before", F.lit(0))).alias("events_added"), stored.alias("events_stored"), *mart.columns[1:]
    )


def compare_events(complete: DataFrame, stored: DataFrame) -> DataFrame:
    """(event_date, source_events, stored_events, missing_events) of each date of the complete events.

    Event ids are compared by date, in one shuffle of both tables.
    """
    ids = complete.select("event_date", "event_id", F.lit(True).alias("is_source")).union(
        stored.select("event_date", "event_id", F.lit(False))
    )
    ids = ids.groupBy("event_date", "event_id").agg(
        F.max("is_source").alias("in_source"), F.max(~F.col("is_source")).alias("in_store")
    )
    days = ids.groupBy("event_date").agg(
        F.count_if("in_source").alias("source_events"),
        F.count_if("in_store").alias("stored_events"),
        F.count_if(F.col("in_source") & ~F.col("in_store")).alias("missing_events"),
    )
    return days.where("source_events > 0")


def repair_events(events: DataFrame, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Load those days again whose stored events lack some of the raw log, and report on every day.

    Only the partitions of these days are replaced, by all their rows of the raw log. Their
    actors are stored before: if the repair stops halfway, the next one finds the same days
    and does both again. Returns (event_date, source_events, stored_events, missing_events,
    repaired, rows_after), the middle three as they were before.
    """
    spark = events.sparkSession
    complete = stage_funnel_events(events, settings)
    if table_exists(spark, f"{folder}/{EVENTS}"):
        stored = stored_events(spark, folder)
        _catch_up_actors(spark, folder, settings)
    else:
        stored = complete.limit(0)
    days = store_scratch(compare_events(complete, stored), "funnel-days")
    lacking = [row["event_date"] for row in days.where("missing_events > 0").select("event_date").collect()]
    if lacking:
        first, end = min(lacking), max(lacking) + timedelta(days=1)
        # The range of times reaches the scan; the dates, derived from them, do not.
        between = (F.col("event_ts_ist") >= ntz(str(first))) & (F.col("event_ts_ist") < ntz(str(end)))
        reloaded = stage_funnel_events(events.where(between), settings).where(F.col("event_date").isin(lacking))
        add_actors(reloaded, folder, settings)
        writer = reloaded.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_date").parquet(f"{folder}/{EVENTS}")
    after = stored_events(spark, folder).groupBy("event_date").agg(F.count("*").alias("rows_after"))
    return days.withColumn("repaired", F.col("missing_events") > 0).join(after, "event_date", "left")
