"""Files that callers ask for outlast the session that wrote them."""

import json
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np

from funnelforge.llm.token_files import decode_blocks
from funnelforge.llm.web_archive import read_records

ROOT = Path(__file__).parents[2]

SESSION = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
folder = sys.argv[1]
spark.sparkContext.setCheckpointDir(folder + "/shared")
"""


def in_own_session(code: str, folder: Path) -> None:
    subprocess.run([sys.executable, "-c", SESSION + code, str(folder)], cwd=ROOT, check=True, timeout=300)


def test_token_files_of_the_pipeline_are_kept(tmp_path):
    in_own_session(
        """
import corpus_pipeline
corpus_pipeline.STAGES = corpus_pipeline.STAGES[-1:]
spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string").write.parquet(folder + "/documents.parquet")
corpus_pipeline.run(spark, folder, folder + "/kept").toPandas().to_json(folder + "/places.json", orient="records")
""",
        tmp_path,
    )
    places = json.loads((tmp_path / "places.json").read_text())
    assert sorted(p["doc_id"] for p in places) == list(range(20))
    for place in places:
        file = Path(place["file"].removeprefix("file:"))
        assert tmp_path / "kept" in file.parents
        ids = np.concatenate([ids for _, _, ids in decode_blocks(file.read_bytes())])
        own = ids[place["file_start"] :][: place["n_tokens"]]
        assert zlib.crc32(own.astype("<u4").tobytes()) == place["ids_crc32"]


def test_archives_are_kept(tmp_path):
    in_own_session(
        """
from funnelforge.llm.web_archive import write_archives
pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>{i}</p>") for i in range(20)], "page_id long, url string, html string")
write_archives(pages, "page_id", "url", "html", 0, folder + "/archives")
""",
        tmp_path,
    )
    records = [fields for file in (tmp_path / "archives").glob("part-*") for fields, _ in read_records(file.read_bytes())]
    assert sorted(fields["WARC-Target-URI"] for fields in records) == sorted(f"http://h/{i}" for i in range(20))
