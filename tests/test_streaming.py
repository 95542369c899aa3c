"""Streaming loads over event files written by the test, in two drops with a restart."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from funnelforge.plans.funnel import STAGED_COLUMNS, stage_funnel_events
from funnelforge.sources.io import scratch_location
from funnelforge.sources.schemas import APP_EVENTS
from funnelforge.streaming import dedup_funnel_stream, ingest_funnel_stream


def _events(spark):
    # Event rows made up for the test: one id is delivered twice, event 500 arrives in the
    # second drop two days behind the newest event already seen, and event 501 predates launch.
    base = datetime(2026, 3, 1)
    rows = []
    for i in range(200):
        ts = base + timedelta(hours=i)
        rows.append((i, "first_app_open", i % 7, ts, f'{{"source_guest_id": "g{i}"}}', "IN"))
    rows.append((5, "first_app_open", 5, base + timedelta(hours=5), '{"source_guest_id": "g5"}', "IN"))
    rows.append((500, "activity_started", 3, base + timedelta(hours=100), '{"campaign": "x"}', "IN"))
    rows.append((501, "first_app_open", 3, datetime(2026, 2, 1), "{}", "IN"))
    return spark.createDataFrame(rows, APP_EVENTS)


def _drops(spark):
    ev = _events(spark)
    late = F.col("event_id") >= 150
    return ev, ev.where(~late), ev.where(late)


def test_stream_ingest_restart_keeps_every_row_once(spark):
    ev, first, second = _drops(spark)
    landing, target, progress = (scratch_location(spark, n) for n in ("landing", "target", "progress"))
    first.repartition(3).write.parquet(landing)
    ingest_funnel_stream(spark, landing, target, progress, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(landing)
    ingest_funnel_stream(spark, landing, target, progress)
    ingest_funnel_stream(spark, landing, target, progress)
    got = spark.read.parquet(target).select(*STAGED_COLUMNS)
    want = stage_funnel_events(ev)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_dedup_stores_each_event_once(spark):
    ev, first, second = _drops(spark)
    landing, target, progress = (scratch_location(spark, n) for n in ("landing", "target", "progress"))
    first.write.parquet(landing)
    dedup_funnel_stream(spark, landing, target, progress)
    # A copy of an event from the first drop is delivered after the restart.
    second.union(first.where("event_id = 140")).write.mode("append").parquet(landing)
    dedup_funnel_stream(spark, landing, target, progress)
    got = spark.read.parquet(target)
    assert got.count() == got.select("event_id").distinct().count()
    assert got.count() == stage_funnel_events(ev).select("event_id").distinct().count()


def test_long_running_stream_can_be_stopped_and_resumed(spark):
    from funnelforge.streaming import start_funnel_stream

    ev, first, second = _drops(spark)
    landing, target, progress = (scratch_location(spark, n) for n in ("landing", "target", "progress"))
    first.write.parquet(landing)
    query = start_funnel_stream(spark, landing, target, progress, every="1 second", deduplicate_within="7 days")
    query.processAllAvailable()
    query.stop()
    second.write.mode("append").parquet(landing)
    query = start_funnel_stream(spark, landing, target, progress, every="1 second", deduplicate_within="7 days")
    query.processAllAvailable()
    query.stop()
    got = spark.read.parquet(target)
    assert got.count() == stage_funnel_events(ev).select("event_id").distinct().count()
