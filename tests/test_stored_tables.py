"""Stored tables: failed writes, repairs and repeated or interrupted runs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from funnelforge.operators.history import read_history, snapshot_scd2, update_history
from funnelforge.plans import daily, funnel, funnel_store
from funnelforge.sources.io import load_source, publish_clustered, publish_table, read_table, scratch_location


def files(path: str) -> dict[str, int]:
    found = {}
    for folder, _, names in os.walk(path.removeprefix("file:")):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_write_leaves_the_table(spark):
    path = scratch_location(spark, "published")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    assert publish_table(spark.range(3), path) == 3
    for publish in (publish_table, lambda df, path: publish_clustered(df, path, "id")):
        with pytest.raises(Exception, match="made to fail"):
            publish(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), path)
        assert rows(read_table(spark, path)) == [(0,), (1,), (2,)]
    assert publish_clustered(spark.range(4), path, "id") == 4
    assert read_table(spark, path).count() == 4


def test_history_keeps_the_files_of_closed_versions(spark):
    path, whole = scratch_location(spark, "history"), None
    states = [{"a": 1, "b": 1}, {"a": 2, "b": 1}, {"a": 2, "b": 1}, {"a": 3, "b": None, "c": 1}, {}]
    before = {}
    for day, state in enumerate(states, start=1):
        current = spark.createDataFrame(list(state.items()), "k string, v int")
        whole = snapshot_scd2(whole, current, "k", ["v"], datetime(2026, 7, day))
        update_history(current, path, "k", ["v"], datetime(2026, 7, day))
        assert rows(read_history(spark, path)) == rows(whole)
        now = files(path)
        assert before.items() <= now.items()
        before = now
    closed = [name for name in before if "state=closed" in name]
    assert {name.split("/version-")[1][:9] for name in closed} == {"000000002", "000000004"}


@pytest.fixture
def event_batches(spark, sf001):
    events = load_source(spark, sf001, "app_events")
    late = (F.col("event_id") % 10 == 0) & F.dayofmonth("event_ts_ist").isin(3, 4)
    return events, events.where(~late & (F.col("event_ts_ist") < "2026-05-01")), events.where(~late)


def test_funnel_counts_equal_a_full_rebuild(spark, event_batches):
    _, first, second = event_batches
    folder = scratch_location(spark, "funnel-store")
    for batch, new in ((first, True), (second, True), (second, False)):
        report = funnel_store.build_funnel(batch, folder)
        assert (report.agg(F.sum("events_added")).first()[0] > 0) == new
        assert rows(read_table(spark, f"{folder}/monthly_funnel")) == rows(funnel.monthly_funnel(funnel_store.stored_events(spark, folder)))
    assert funnel_store.stored_actors(spark, folder).where("step > 0").groupBy("event_month", "step", "actor").count().where("count > 1").isEmpty()


def test_actors_of_an_interrupted_load_are_made_up_for(spark, event_batches, monkeypatch):
    _, first, second = event_batches
    folder = scratch_location(spark, "funnel-stopped")
    funnel_store.load_events(first, folder)
    with monkeypatch.context() as patch:
        patch.setattr(funnel_store, "_catch_up_actors", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            funnel_store.load_events(second, folder)
    funnel_store.load_events(second, folder)
    assert rows(funnel_store.publish_funnel(spark, folder)) == rows(funnel.monthly_funnel(funnel_store.stored_events(spark, folder)))


def test_repair_reloads_incomplete_days_only(spark, event_batches, monkeypatch):
    events, first, second = event_batches
    folder = scratch_location(spark, "funnel-repair")
    funnel_store.load_events(first, folder)
    funnel_store.load_events(second, folder)
    before = files(f"{folder}/funnel_events")
    with monkeypatch.context() as patch:
        patch.setattr(funnel_store, "add_actors", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            funnel_store.repair_events(events, folder)
    report = funnel_store.repair_events(events, folder).collect()
    repaired = {str(r.event_date) for r in report if r.repaired}
    assert repaired and all(day[-2:] in ("03", "04") for day in repaired)
    complete = funnel.stage_funnel_events(events)
    assert rows(funnel_store.stored_events(spark, folder).select(complete.columns)) == rows(complete)
    kept = {name: t for name, t in before.items() if name.split("event_date=")[1][:10] not in repaired}
    assert kept and kept.items() <= files(f"{folder}/funnel_events").items()
    assert rows(funnel_store.publish_funnel(spark, folder)) == rows(funnel.monthly_funnel(complete))
    again = funnel_store.repair_events(events, folder)
    assert again.where("missing_events > 0 or repaired").isEmpty()
    assert {r.event_date: r.rows_after for r in again.collect()} == {r.event_date: r.rows_after for r in report}


def test_repair_of_an_absent_table_loads_everything(spark, event_batches):
    events, folder = event_batches[0], scratch_location(spark, "funnel-absent")
    report = funnel_store.repair_events(events, folder)
    assert report.where("not repaired or stored_events > 0").isEmpty()
    assert funnel_store.stored_events(spark, folder).count() == funnel.stage_funnel_events(events).count()


def test_daily_run_goes_on_where_it_stopped_and_repeats_without_changes(spark, data_dir, monkeypatch):
    root, out, at = os.path.join(data_dir, "sf0.001"), scratch_location(spark, "daily-run"), datetime(2026, 7, 1)
    with monkeypatch.context() as patch:
        patch.setitem(daily.STEPS, "subscriptions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.daily_run(spark, root, out, at)
    before = files(out)
    first = rows(daily.daily_run(spark, root, out, at))
    assert before.items() <= files(out).items()
    assert {name.split("/")[-2] for name in files(f"{out}/leads")} == {"version-000000001"}
    tables = {name: rows(read_table(spark, f"{out}/{name}")) for name in daily.MARTS}
    history = rows(read_history(spark, f"{out}/lead_history"))
    assert {row[-1] for row in history} == {None} and {row[-2] for row in history} == {at}
    assert rows(daily.daily_run(spark, root, out, datetime(2026, 7, 2))) == first
    assert {name: rows(read_table(spark, f"{out}/{name}")) for name in daily.MARTS} == tables
    assert rows(read_history(spark, f"{out}/lead_history")) == history
    failed = spark.read.parquet(f"{out}/check_results").where("status = 'fail'")
    assert failed.count() > 0 and failed.groupBy("run_id", "check_name").count().where("count > 1").isEmpty()
