"""Rule classifiers on hand-written rows, one case per branch or quirk."""

import pytest
from pyspark.sql import functions as F

from funnelforge.functions import rules as R
from funnelforge.functions.columns import digits_to_int, rounded_mean, safe_percent


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_channel_group_order_and_case(spark):
    rows = [("SEM", None, None, "x"), ("SEM", None, None, None), ("sem", None, None, None),
            (None, None, None, None), (None, "NUMBERNEST_APP", None, None), (None, "Parent-Referral", None, None),
            ("email", None, None, None), ("Gpay", None, None, None), (None, None, "referral-v2", None),
            ("x", None, None, "")]
    got = values(spark, rows, "u string, s string, d string, r string",
                 R.channel_group(F.col("u"), F.col("s"), F.col("d"), F.col("r"), "NUMBERNEST_APP"))
    assert got == ["Referrals", "Performance", "Others", "Organic", "Organic", "Referrals", "Organic",
                   "Brand Partnership", "Referrals", "Referrals"]


def test_channel_segment_parent_referral_utm_is_teacher_referral(spark):
    rows = [("Referrals", "Parent-Referral", None, None, None), ("Referrals", "REFERRAL", None, None, None),
            ("Organic", None, "NUMBERNEST_APP", None, None), ("Organic", None, None, None, None),
            ("Performance", "doubleclick_int", None, None, None), ("Brand Partnership", "IM", None, None, None),
            ("Others", None, None, None, None)]
    expr = R.channel_segment(F.col("g"), F.col("u"), F.col("s"), F.col("d"), F.col("r"), "NUMBERNEST_APP")
    got = values(spark, rows, "g string, u string, s string, d string, r string", expr)
    assert got == ["Teacher-Referral", "Parent-Referral", "App", "website_organic", "App Programmatic",
                   "Influencer Marketing", "Others"]


def test_landing_category(spark):
    rows = [("/jobs/worksheet",), ("/grades/3",), ("/GRADES/3",), ("/pricing/gift",), (None,),
            ("https://www.numbernest.example/x",), ("/gift-card",), ("/Teacher/x",)]
    got = values(spark, rows, "u string", R.landing_category(F.col("u"), "numbernest.example"))
    assert got == ["Supply", "Intent", "Others", "Brand", "Others", "Brand", "Referral", "Supply"]


def test_medium_bucket_wildcards(spark):
    rows = [("google", "brand"), ("google", None), ("logo", None), ("lead_form", None), ("gosearch", "x"),
            ("FB_ads", None), (None, "brand"), ("offline-community", None)]
    got = values(spark, rows, "m string, s string", R.medium_bucket(F.col("m"), F.col("s")))
    assert got == ["google_brand", "google_other", "others", "whatsapp", "google_other", "meta", "others", "BTL"]


def test_grade_digits_and_slab(spark):
    rows = [("K",), ("13",), (None,), ("5",), ("9",), (" 7",), ("-3",), ("7\n",), ("6th",)]
    got = values(spark, rows, "g string", R.grade_slab(digits_to_int(F.col("g"))))
    assert got == ["1. K-2", "1. K-2", "1. K-2", "2. 3-5", "4. High", "1. K-2", "1. K-2", "1. K-2", "1. K-2"]


def test_invoice_filter(spark):
    # Invoice ids made up for the test.
    keep = [("INV-1",), (None,), ("DUMMY_UAE_N7",), ("us_contract",)]
    drop = [("dummy_1",), ("canada-9",), ("US_CONTRACT",), ("scan-5",), ("x_upgrade_v2",)]
    assert values(spark, keep, "i string", R.is_real_invoice(F.col("i"))) == [True] * 4
    assert values(spark, drop, "i string", R.is_real_invoice(F.col("i"))) == [False] * 5


def test_opportunity_channel_and_regions(spark):
    rows = [("ORGANIC_TEACHER",), ("perf meta",), ("PAID_PERF_GOOGLE",), ("perf",), ("Referral",), ("APP",),
            (None,)]
    got = values(spark, rows, "c string", R.opportunity_channel(F.col("c")))
    assert got == ["Organic", "Perf_meta", "Perf_google", "Perf_others", "Referrals", "App", "Others"]
    got = values(spark, [("Australia",), ("row-x",), (None,)], "r string", R.region_from_text(F.col("r")))
    assert got == ["US", "ROW", "India"]
    got = values(spark, [(1,), (91,), (44,), (None,)], "c int", R.region_from_dial_code(F.col("c")))
    assert got == ["NAM", "ISC", "ROW", "ROW"]


@pytest.mark.parametrize("n,d,expected", [(201, 20000, 1.01), (1, 0, None), (2, 3, 66.67), (1, 8, 12.5)])
def test_safe_percent_rounds_half_up(spark, n, d, expected):
    got = values(spark, [(n, d)], "n long, d long", safe_percent(F.col("n"), F.col("d")))
    assert got == [expected]


def test_each_organic_condition_is_enough(spark):
    rows = [(None, "x"), ("x", "CHATBOT"), ("sms", "x"), ("x", "x")]
    expr = R.channel_group(F.col("u"), F.col("s"), F.lit(None), F.lit(None), "NUMBERNEST_APP")
    assert values(spark, rows, "u string, s string", expr) == ["Organic", "Organic", "Organic", "Others"]


def test_every_segment(spark):
    cases = [
        ("Referrals", None, None, "LA_REF", "Referrals-V2"), ("Referrals", "Sales-Referral", None, None, "Sales-Referral"),
        ("Referrals", "Campaign_referral", None, None, "Parent-Referral"),
        ("Referrals", None, "Parent-Referral", None, "Parent-Referral"),
        ("Organic", "wildfire", "CHATBOT", None, "Wildfire"), ("Organic", "email", "CHATBOT", None, "Chatbot"),
        ("Organic", "email", "ADMIN", None, "Marcomm"), ("Organic", "ce-info", None, None, "CE channels"),
        ("Organic", "UAE_LOCAL", "INTEL", None, "TEACHER"), ("Organic", "UAE_LOCAL", None, None, "UAE Local"),
        ("Performance", "S_SEM", None, None, "Supply"), ("Performance", "dc_apex", None, None, "Affiliates"),
        ("Performance", "tiktok", None, None, "Biddables"), ("Performance", "Facebook Ads", None, None, "App Biddables"),
        ("Brand Partnership", "Gpay", None, None, "Scratch Cards"), ("Brand Partnership", "x", None, None, "Brand Partnership"),
    ]
    expr = R.channel_segment(F.col("g"), F.col("u"), F.col("s"), F.col("d"), F.lit(None), "NUMBERNEST_APP")
    got = values(spark, [c[:4] for c in cases], "g string, u string, s string, d string", expr)
    assert got == [c[4] for c in cases]


def test_mean_is_rounded_once(spark):
    total = F.lit("12500.12").cast("decimal(18,2)")
    assert values(spark, [(100_001,)], "n bigint", rounded_mean(total, F.col("n"), 2)) == [0.12]
