"""The text classifiers on rows of the tables that they have not learnt from."""

from pyspark.sql import functions as F

from funnelforge.llm import language, quality


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    scored = quality.document_quality_job(spark, sf001).where("held_out").join(labels, "doc_id")
    right, rows = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows > 50 and right >= 0.95


def test_language_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text rlike '[a-z]'").select("doc_id", "lang")
    found = language.document_languages_job(spark, sf001).where("held_out").join(known, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.95
