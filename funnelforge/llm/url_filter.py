"""Allow and block rules for URLs, looked up in a sorted array of 64-bit digests.

The rules are written once to a file: sorted xxhash keys, then the full rule texts.
Every executor maps that file into memory, so its Python workers share one copy of a
list with many millions of entries. All candidate rules of a batch of URLs are hashed
and found with one binary search; the stored text confirms each hit, so equal digests
of different rules do no harm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from funnelforge.sources.io import delete_at_exit, scratch_location

ALLOW, BLOCK = "allow", "block"

# What the page job applies: a rule is a host and the start of a path.
PAGE_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]
# Without a rule, a host that has one of these words between dots and hyphens is blocked.
BLOCKED_HOST_WORDS = ["bets", "betting", "casino", "escort", "pills", "poker", "porn", "viagra", "warez", "xxx"]

_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
_REST = re.compile(r"([^/?#]*)([^?#]*)")
_WORD = "~"


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; both are empty for NULL or a text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = _REST.match(rest).groups()
    return host.translate(_LOWER), path


def build_rule_file(rules: Iterable[tuple[str, str]], blocked_words: Iterable[str] = ()) -> bytes:
    """Serialise rules: count, keys, verdicts, text offsets, texts. Of equal rules the last one stays."""
    verdicts = {_WORD + word: BLOCK for word in blocked_words} | {rule: verdict for verdict, rule in rules}
    entries = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict == BLOCK) for rule, verdict in verdicts.items())
    texts = [text for _, text, _ in entries]
    paths = sorted({len(rule) - rule.index("/") for rule in verdicts if "/" in rule})
    return b"".join([
        np.array([len(entries), len(paths)], np.uint64).tobytes(),
        np.array(paths, np.uint64).tobytes(),
        np.array([key for key, _, _ in entries], np.uint64).tobytes(),
        np.array([blocked for _, _, blocked in entries], np.uint64).tobytes(),
        np.cumsum([0, *map(len, texts)], dtype=np.uint64).tobytes(),
        *texts,
    ])


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count, paths = (int(x) for x in data[:16].view(np.uint64))
        numbers = data[16 : 8 * (3 + paths + 3 * count)].view(np.uint64)
        self.path_lengths = [int(x) for x in numbers[:paths]]
        self.keys, self.blocked, self.offsets = np.split(numbers[paths:], [count, 2 * count])
        self.texts = data[8 * (3 + paths + 3 * count) :]
        self.longest = int(np.diff(self.offsets).max(initial=0))

    def find(self, candidates: list[str]) -> list[str | None]:
        """The verdict of each candidate text, or None where no rule has that text."""
        found: list[str | None] = [None] * len(candidates)
        if not len(self.keys):
            return found
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        first, last = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                if self.texts[int(self.offsets[at]) : int(self.offsets[at + 1])].tobytes() == candidates[i].encode():
                    found[i] = BLOCK if self.blocked[at] else ALLOW
        return found

    def judge(self, urls: list[str | None]) -> list[tuple[str, str, str | None, str]]:
        """Host, path, deciding rule and verdict of each URL."""
        parts, candidates, owners = [split_url(url) for url in urls], [], []
        for i, (host, path) in enumerate(parts):
            # A domain that is longer than every rule needs no lookup.
            starts = [0, *(dot.end() for dot in re.finditer(r"\.", host))]
            own = [
                host[start:] + path[:length]
                for start in starts
                if len(host) - start < self.longest
                for length in self.path_lengths
                if length <= len(path)
            ]
            own += [_WORD + word for word in re.split(r"[.-]", host)]
            candidates += own
            owners += [i] * len(own)
        judged = [(host, path, None, ALLOW) for host, path in parts]
        for i, text, verdict in zip(owners, candidates, self.find(candidates), strict=True):
            host, path, rule, _ = judged[i]
            if verdict and text.startswith(_WORD):
                judged[i] = (host, path, rule, judged[i][3] if rule else verdict)
            elif verdict and len(text) > len(rule or ""):
                judged[i] = (host, path, text, verdict)
        return judged


def filter_urls(
    df: DataFrame,
    id_column: str,
    url_column: str,
    rules: Iterable[tuple[str, str]],
    blocked_words: Iterable[str] = (),
) -> DataFrame:
    """Judge every URL: id, host, path, rule (NULL without one) and verdict.

    A rule ``host/path`` fits the host and its subdomains when the URL's path starts
    with the rule's; the longest fitting rule decides. Without a rule, a blocked word in
    the host blocks and anything else is allowed, NULL and malformed URLs included.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "url-rules")
    target = spark._jvm.org.apache.hadoop.fs.Path(location)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(build_rule_file(rules, blocked_words)))
    stream.close()
    delete_at_exit(spark, location)
    spark.sparkContext.addFile(location)
    name = location.rpartition("/")[2]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleFile(SparkFiles.get(name))
        for batch in batches:
            judged = index.judge(batch.column(1).to_pylist())
            columns = [pa.array([row[k] for row in judged], pa.string()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_column, "host", "path", "rule", "verdict"])

    kind = dict(df.dtypes)[id_column]
    return df.select(id_column, url_column).mapInArrow(
        judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string"
    )


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every web page by the page rules."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return filter_urls(pages, "page_id", "url", PAGE_RULES, BLOCKED_HOST_WORDS)
