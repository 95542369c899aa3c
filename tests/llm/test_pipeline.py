"""The corpus pipeline from end to end, on documents with copies, leaks and bad texts made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from funnelforge.llm.token_files import decode_blocks
from funnelforge.sources.io import scratch_location
from tests.llm.test_text_operators import prose


def test_pipeline_drops_copies_leaks_and_bad_texts(spark):
    item = prose(7_000, 60)
    texts = {i: prose(i, 80) for i in range(300)}
    bad = {i: " | ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(400, 500)}
    texts |= bad | {600: texts[3], 601: f"{texts[4]} more", 602: f"{prose(8, 30)} {item} {prose(9, 30)}", 603: None, 604: ""}
    folder = scratch_location(spark, "pipeline-input")
    extra = "pass int, ranges string, taken_id long, id long, n int, key string"
    rows = [(i, t, "en", random.Random(i).choice(["a", "b", None]), len(t or ""), 1, "r", 2, 3, 4, "k") for i, t in texts.items()]
    schema = f"doc_id long, text string, lang string, source string, n_chars int, {extra}"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in texts if i < 600]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in found}
    assert not kept & {600, 601, 602}
    assert len(kept & bad.keys()) <= 5 and len(kept & set(range(300))) >= 290
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in found[:20]:
        with open(row.file.removeprefix("file:"), "rb") as file:
            ids = np.concatenate([ids for _, _, ids in decode_blocks(file.read())])
        text = tokenizer.decode(ids[row.file_start :][: row.n_tokens - 1].tolist())
        assert text.strip() and text.strip() in texts[row.doc_id]
