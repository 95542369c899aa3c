"""Prepares a document corpus for training: filters, removes copies and leaks, mixes sources, writes token ids.

``run`` applies the stages to the ``documents`` table of a folder. Each stage's result is
stored in the shared folder and read back, so that a lost executor repeats one stage only.
The token files are the product and stay when the session ends; the other tables do not.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.llm.decontaminate import find_leaks
from funnelforge.llm.mixture import mix_sources, mixed_texts
from funnelforge.llm.quality import LEAST_SCORE, held_out, keep_good_texts, train_quality_model
from funnelforge.llm.set_join import near_duplicate_components
from funnelforge.llm.token_files import stored_tokens
from funnelforge.sources.io import new_location, shared_folder, store_scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
END_OF_TEXT = 2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good_texts(docs, "text", train_quality_model(docs, labels, ~held_out()), LEAST_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_components(docs, "doc_id", "text", SHINGLE_WORDS, SIMILARITY_PERCENT)
    copies = store_scratch(groups.where("id <> component_id").select(F.col("id").alias("doc_id")), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_leaks(docs, items, "doc_id", "text", "item_id", "text", SIMILARITY_PERCENT / 100)
    leaking = store_scratch(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or shorten documents so that the sources reach their target weights."""
    _, mixed = mix_sources(docs, "doc_id", "source", "text")
    return mixed_texts(docs, "doc_id", "text", mixed).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Write the token files to a new folder in ``folder`` or the shared one, and list every text's file and place."""
    path = new_location(folder or shared_folder(spark), "token-files")
    return stored_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_OF_TEXT, path)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder; the result names the token files, which are kept.

    They are in a new folder below ``folder``, or below the session's shared folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in (dict(STAGES) | {"token_files": partial(write_tokens, folder=folder)}).items():
        docs = store_scratch(stage(spark, docs, sf_dir), name)
    return docs
