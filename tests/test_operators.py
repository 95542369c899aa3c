"""Operators on small rows built here, including NULL keys, ties and repeats."""

import random
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelforge.operators.aggregates import count_distinct_where, duplicate_keys
from funnelforge.operators.dedup import earliest_per_key, flag_one_per_group, latest_per_key
from funnelforge.operators.history import delete_insert, incremental_append, snapshot_scd2, version_as_of
from funnelforge.operators.ranking import sequence_number
from funnelforge.sources.io import scratch_location

T0 = datetime(2026, 3, 1, 10, 0)


def test_latest_per_key_null_is_newest_and_repeats_do_not_matter(spark):
    rows = [("a", datetime(2026, 1, 1), "x"), ("a", None, "y"), ("a", None, "y"), ("b", datetime(2026, 1, 2), "p"),
            ("b", datetime(2026, 1, 1), "q"), (None, datetime(2026, 1, 1), "n1"), (None, datetime(2026, 1, 3), "n2")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {"a": "y", "b": "p", None: "n2"}
    got = {r.k: r.v for r in earliest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {"a": "x", "b": "q", None: "n1"}


def test_sequence_number_matches_row_number_with_a_hot_null_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = None if i % 3 == 0 else f"s{i % 17}"
        ts = None if i % 11 == 0 else datetime(2026, 1, 1 + rnd.randrange(28), rnd.randrange(24), rnd.randrange(2))
        rows.append((key, rnd.choice(["p1", "p2", None]), ts, f"{rnd.randrange(16**6):06x}-{i}", rnd.choice([None, 1, 2])))
    df = spark.createDataFrame(rows, "k string, prod string, ts timestamp_ntz, id string, price int")
    got = sequence_number(df, ["k", "prod"], "ts", "id", "rank", previous={"before": "id", "price_before": "price"})
    w = Window.partitionBy("k", "prod").orderBy(F.col("ts").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = df.select("*", F.row_number().over(w).alias("rank"), F.lag("id").over(w).alias("before"), F.lag("price").over(w).alias("price_before"))
    columns = ["id", "rank", "before", "price_before"]
    assert {r.id: r for r in got.select(columns).collect()} == {r.id: r for r in want.select(columns).collect()}


def test_flag_one_per_group_prefers_open_then_newest(spark):
    rows = [("o1", "s", "open", datetime(2026, 1, 1), 1), ("o2", "s", "Lost", datetime(2026, 2, 1), 1),
            ("o3", "s", "closed", datetime(2026, 3, 1), 0), ("o4", None, None, datetime(2026, 1, 1), 1),
            ("o5", None, "x", datetime(2026, 1, 2), 1)]
    df = spark.createDataFrame(rows, "id string, g string, state string, ts timestamp_ntz, workable int")
    is_open = F.coalesce(F.lower("state") == "open", F.lit(False))
    out = flag_one_per_group(df, ["g"], "id", F.col("workable") == 1, [is_open, F.col("ts")], "flag")
    assert {r.id: r.flag for r in out.collect()} == {"o1": 1, "o2": 0, "o3": 0, "o4": 0, "o5": 1}


def test_count_distinct_where_equals_count_distinct(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["m1", "m2", None]), rnd.choice([1, 2, 3, None]), rnd.choice(["A", "B", None]),
             rnd.choice([1, 2, None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "m string, e int, s string, v int")
    got = count_distinct_where(
        df, ["m"], ["e"], {"all": None, "a": F.col("s") == "A", "b": F.col("s") == "B"},
        {"total": (F.sum("v"), "sum"), "top": (F.max("v"), "max")},
    )
    want = df.groupBy("m").agg(
        F.countDistinct("e").alias("all"), F.countDistinct(F.when(F.col("s") == "A", F.col("e"))).alias("a"),
        F.countDistinct(F.when(F.col("s") == "B", F.col("e"))).alias("b"), F.sum("v").alias("total"),
        F.max("v").alias("top"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_duplicate_keys_groups_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",), ("b",)], "k string")
    assert sorted(duplicate_keys(df, ["k"]).collect(), key=str) == sorted([(None, 2), ("b", 2)], key=str)


def test_snapshot_scd2_change_untracked_missing_new_and_rerun(spark):
    cols = "k string, stage string, owner string"
    v1 = snapshot_scd2(None, spark.createDataFrame([("a", "new", "x"), ("b", "new", "x"), ("c", None, "x")], cols),
                       "k", ["stage"], datetime(2026, 1, 1))
    state2 = spark.createDataFrame([("a", "won", "x"), ("b", "new", "y"), ("c", None, "z"), ("d", "new", "x")], cols)
    v2 = snapshot_scd2(v1, state2, "k", ["stage"], datetime(2026, 7, 1))
    got = sorted((r.k, r.stage, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in v2.collect())
    assert got == [("a", "new", 1, 7), ("a", "won", 7, None), ("b", "new", 1, None), ("c", None, 1, None),
                   ("d", "new", 7, None)]
    v3 = snapshot_scd2(v2, state2, "k", ["stage"], datetime(2026, 7, 1))
    assert sorted(v3.collect()) == sorted(v2.collect())
    missing = snapshot_scd2(v2, state2.where("k = 'd'"), "k", ["stage"], datetime(2026, 8, 1))
    assert sorted(missing.collect()) == sorted(v2.collect())


def test_version_as_of(spark):
    hist = spark.createDataFrame(
        [("a", "new", datetime(2026, 1, 1), datetime(2026, 7, 1)), ("a", "won", datetime(2026, 7, 1), None)],
        "k string, stage string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    probes = spark.createDataFrame([("a", datetime(2026, 3, 1)), ("a", datetime(2026, 7, 1)),
                                    ("a", datetime(2025, 1, 1)), ("z", datetime(2026, 3, 1)), (None, datetime(2026, 3, 1))],
                                   "k string, at timestamp_ntz")
    got = sorted((r.k or "", r.at.year, r.at.month, r.found, r.stage) for r in
                 version_as_of(hist, probes, "k", "at", ["stage"]).collect())
    assert got == [("", 2026, 3, False, None), ("a", 2025, 1, False, None), ("a", 2026, 3, True, "new"), ("a", 2026, 7, True, "won"),
                   ("z", 2026, 3, False, None)]


def test_delete_insert(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "k int, v string")
    batch = spark.createDataFrame([(2, "new"), (3, "new")], "k int, v string")
    got = sorted(delete_insert(target, "k", batch).collect())
    assert got == [(1, "old"), (2, "new"), (3, "new")]
    again = delete_insert(spark.createDataFrame(got, "k int, v string"), "k", batch)
    assert sorted(again.collect()) == got
    empty = delete_insert(target, "k", batch.limit(0))
    assert sorted(empty.collect()) == [(1, "old"), (2, "old")]


def test_incremental_append_strict_mark_and_rerun(spark):
    path = scratch_location(spark, "incremental_test")
    first = spark.createDataFrame([(1, T0.replace(hour=9)), (2, T0)], "id int, ts timestamp_ntz")
    later = spark.createDataFrame([(3, T0.replace(minute=0, hour=9, second=59)), (4, T0), (5, T0.replace(minute=1))],
                                  "id int, ts timestamp_ntz")
    assert incremental_append(first, path, "ts")["full_load"]
    incremental_append(later, path, "ts")
    incremental_append(later, path, "ts")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 5]


def test_left_join_spreading_nulls_equals_plain_left_join(spark):
    from funnelforge.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame([(i, None if i % 3 else f"k{i % 5}") for i in range(300)], "id int, k string")
    # A right key that looks like a spread value must still never match a NULL key.
    right = spark.createDataFrame([("k0", 1), ("k3", 2), ("\u00000", 3), ("\u00001", 4)], "rk string, v int")
    got = left_join_spreading_nulls(left, right, "k", "rk", ["id"]).select("id", "k", "v")
    want = left.join(right, left["k"] == right["rk"], "left").select("id", "k", "v")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    nums = spark.createDataFrame([(i, None if i % 2 else i % 4) for i in range(100)], "id int, k long")
    dim = spark.createDataFrame([(0, "a"), (2, "b"), (-1, "neg")], "rk long, v string")
    got = left_join_spreading_nulls(nums, dim, "k", "rk", ["id"]).select("id", "v")
    want = nums.join(dim, nums["k"] == dim["rk"], "left").select("id", "v")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_conform_columns(spark):
    from pyspark.sql import types as T

    from funnelforge.operators.projection import conform_columns

    df = spark.createDataFrame([("1", "a")], "id string, name string")
    target = T.StructType([T.StructField("lead_id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("missing", T.DateType()), T.StructField("crm_source", T.StringType())])
    out = conform_columns(df, target, {"lead_id": "id"}, {"crm_source": "LSQ"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    assert out.collect()[0] == (1, "a", None, "LSQ")


def test_source_freshness_statuses(spark):
    from funnelforge.operators.quality import Freshness, source_freshness

    def table(ts):
        return spark.createDataFrame([(ts,)], "t timestamp_ntz")

    now = datetime(2026, 7, 1, 12, 0)
    sources = {
        "fresh": Freshness(table(datetime(2026, 7, 1, 2, 0)), "t", 24, 48),
        "late": Freshness(table(datetime(2026, 6, 30, 6, 0)), "t", 24, 48),
        "stale": Freshness(table(datetime(2026, 6, 28, 0, 0)), "t", 24, 48),
        "empty": Freshness(table(None), "t", 12, 24),
    }
    got = {r.source: (r.age_hours, r.status) for r in source_freshness(sources, now).collect()}
    assert got == {"fresh": (10.0, "pass"), "late": (30.0, "warn"), "stale": (84.0, "error"), "empty": (None, "error")}


def test_check_report_counts_and_appends(spark):
    from funnelforge.operators.quality import Check, append_report, check_report

    bad = spark.createDataFrame([(1,), (2,)], "x int")
    checks = {"has_rows": Check(bad), "empty": Check(bad.where("x > 5"), "warn")}
    report = check_report(spark, checks, "run-1")
    assert [tuple(r) for r in report.collect()] == [("run-1", "has_rows", 2, "error", "fail"),
                                                     ("run-1", "empty", 0, "warn", "pass")]
    path = scratch_location(spark, "check_results_test")
    append_report(report, path)
    append_report(report, path)
    assert spark.read.parquet(path).count() == 4


def test_high_water_mark_from_newest_partition(spark):
    from funnelforge.operators.history import high_water_mark

    path = scratch_location(spark, "partitioned_mark_test")
    rows = [(1, datetime(2026, 3, 1, 23, 59)), (2, datetime(2026, 3, 2, 0, 1)), (3, datetime(2026, 3, 2, 7, 0))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz").withColumn("d", F.to_date("ts"))
    incremental_append(df, path, "ts", ["d"], "d")
    assert high_water_mark(spark, path, "ts", "d") == datetime(2026, 3, 2, 7, 0)
    assert high_water_mark(spark, path, "ts") == datetime(2026, 3, 2, 7, 0)
    later = spark.createDataFrame([(4, datetime(2026, 3, 2, 7, 0)), (5, datetime(2026, 3, 3, 1, 0))],
                                  "id int, ts timestamp_ntz").withColumn("d", F.to_date("ts"))
    incremental_append(later, path, "ts", ["d"], "d")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 5]


def test_anti_join_spreading_nulls_keeps_null_keys(spark):
    from funnelforge.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame([(i, None if i % 2 else f"u{i % 6}") for i in range(60)], "id int, k string")
    right = spark.createDataFrame([("u0",), ("u4",)], "rk string")
    got = sorted(r.id for r in left_join_spreading_nulls(left, right, "k", "rk", ["id"], how="left_anti").collect())
    want = sorted(r.id for r in left.join(right, left["k"] == right["rk"], "left_anti").collect())
    assert got == want


def test_repeated_load_of_fractional_seconds_adds_nothing(spark):
    path = scratch_location(spark, "fractional_mark_test")
    rows = [(1, datetime(2026, 3, 1, 9, 0, 0, 250_000)), (2, datetime(2026, 3, 1, 9, 0, 0, 750_001))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    for _ in range(3):
        incremental_append(df, path, "ts")
    assert spark.read.parquet(path).count() == 2


def test_newest_partition_without_times_keeps_the_mark(spark):
    path = scratch_location(spark, "timeless_partition_test")
    rows = [(1, datetime(2026, 3, 1, 9, 0), "2026-03-01"), (2, None, "2026-03-02"), (3, None, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz, d string").withColumn("d", F.to_date("d"))
    incremental_append(df, path, "ts", ["d"], "d")
    incremental_append(df, path, "ts", ["d"], "d")
    assert spark.read.parquet(path).count() == 3
