"""Streaming loads of raw event files into the date-partitioned funnel events table.

``ingest_funnel_stream`` tracks progress by file in its checkpoint, not by event
time, so late events are kept and a restart neither loses nor repeats a file; the
file sink commits each micro-batch once. ``dedup_funnel_stream`` additionally keeps
seen event ids in the checkpointed state for as long as copies may arrive (the
watermark delay), so each event id is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.plans.funnel import STAGED_COLUMNS, stage_funnel_events
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.schemas import APP_EVENTS


def drop_redelivered(stream: DataFrame, key: str, ts_col: str, delay: str) -> DataFrame:
    """Keep the first arrival of each ``key`` in a stream; state lives in the checkpoint.

    Each key is remembered until the watermark (newest event time seen minus
    ``delay``) passes its event time, so copies must arrive within ``delay``; rows
    older than the watermark are dropped as late. Watermarks need a zoned
    timestamp, so a wall-clock column is cast for the watermark only and the
    output keeps the original column.
    """
    timed = stream.withColumn("_event_time", F.col(ts_col).cast("timestamp"))
    unique = timed.withWatermark("_event_time", delay).dropDuplicatesWithinWatermark([key])
    return unique.drop("_event_time")


def _read_event_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(APP_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _sink(stream: DataFrame, target_path: str, checkpoint_path: str):
    return (
        stream.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("event_date")
        .outputMode("append")
    )


def _run_until_drained(stream: DataFrame, target_path: str, checkpoint_path: str) -> None:
    query = _sink(stream, target_path, checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_funnel_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_path: str,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every not-yet-seen event file in ``source_dir`` and stop.

    Staged funnel rows are appended to ``target_path`` partitioned by event date;
    redelivered copies are kept.
    """
    events = _read_event_files(spark, source_dir, max_files_per_trigger)
    _run_until_drained(stage_funnel_events(events, settings), target_path, checkpoint_path)


def dedup_funnel_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_path: str,
    delay: str = "7 days",
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Like ``ingest_funnel_stream`` but stores each event id once.

    Copies of an event must arrive within ``delay`` of its event time; later
    copies (and events later than the watermark) would be dropped, so the delay
    must cover the source's redelivery and lateness.
    """
    events = _read_event_files(spark, source_dir, max_files_per_trigger)
    staged = stage_funnel_events(events, settings)
    staged = drop_redelivered(staged, "event_id", "event_ts_ist", delay).select(*STAGED_COLUMNS)
    _run_until_drained(staged, target_path, checkpoint_path)


def start_funnel_stream(
    spark: SparkSession,
    source_dir: str,
    target_path: str,
    checkpoint_path: str,
    every: str = "5 minutes",
    deduplicate_within: str | None = None,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int | None = None,
):
    """Start a long-running feed of the funnel events table and return its query handle.

    A micro-batch runs every ``every``; with ``deduplicate_within`` (a delay such as
    "7 days") redelivered copies are dropped as in ``dedup_funnel_stream``. Stopping
    and restarting with the same checkpoint resumes without loss or repeats.
    """
    events = _read_event_files(spark, source_dir, max_files_per_trigger)
    staged = stage_funnel_events(events, settings)
    if deduplicate_within:
        staged = drop_redelivered(staged, "event_id", "event_ts_ist", deduplicate_within)
    staged = staged.select(*STAGED_COLUMNS)
    return _sink(staged, target_path, checkpoint_path).trigger(processingTime=every).start()
