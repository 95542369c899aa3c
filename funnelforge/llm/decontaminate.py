"""Finding benchmark items inside documents, with DataFrame operations only.

Texts are read as lower-case runs of letters and digits; in scripts without spaces between
words, each letter is a word. Windows of 3, 7 or 15 words get a SimHash each; an item uses the largest size that is sure to fit between its changes.
Documents are cut into overlapping windows at half their width, items at every word, so
any occurrence holds an aligned pair. Fingerprints are cut into four blocks: two that
differ in at most three bits agree in one block, so a lookup by block misses none of them.
Each hit is then settled by the weighted Jaccard similarity of all five-word shingles,
which weigh as often as they occur.

The index of item windows goes to every executor, in parts of bounded size if the benchmark
is large, so that neither texts nor windows are shuffled to find the hits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

SHINGLE_WORDS = 5
RADIUS = 3
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters, by their blocks.
UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
    r"\uF900-\uFAFF\uFF66-\uFF9D\x{20000}-\x{3FFFF}]"
)
#: Entries of the item index that are sent to every executor at a time.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class WindowSize:
    """Windows of ``2 ** bits - 1`` words, for items of ``least`` to ``most`` words."""

    bits: int
    least: int
    most: int

    @property
    def words(self) -> int:
        return 2**self.bits - 1

    @property
    def stride(self) -> int:
        return 2 ** (self.bits - 1)

    def fingerprint(self, hashes: Column, start: Column) -> Column:
        """Majority of each hash bit over the window's words.

        The bits are counted side by side in fields of ``bits`` bits; with an odd number
        of words that just fills a field, its highest bit is the majority.
        """
        fields = sum(1 << (i * self.bits) for i in range(63 // self.bits))
        words = [hashes[start + i] for i in range(self.words)]
        majorities = []
        for shift in range(self.bits):
            votes = reduce(Column.__add__, [F.shiftrightunsigned(w, shift).bitwiseAND(F.lit(fields)) for w in words])
            majority = F.shiftrightunsigned(votes, self.bits - 1).bitwiseAND(F.lit(fields))
            majorities.append(F.shiftleft(majority, shift))
        return reduce(Column.bitwiseOR, majorities)


# An item with a similar passage of 80 % or more has an unchanged run of at least
# words + stride - 1 words in it, by the lengths given here.
WINDOW_SIZES = [WindowSize(2, 5, 9), WindowSize(3, 10, 32), WindowSize(4, 33, 1 << 30)]


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add a hash for each word, then zeros for windows that begin near the end, and the word count ``n``."""
    padding = F.array(*[F.lit(0).cast("bigint")] * WINDOW_SIZES[-1].words)
    hashes = F.concat(F.transform("words", lambda w: F.xxhash64(w)), padding)
    return df.withColumn("hashes", hashes).withColumn("n", F.size("words"))


def _block_keys(size: WindowSize, fingerprint: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF)) + F.lit((size.bits * 4 + i) << 16)
        for i in range(RADIUS + 1)
    ]


def _item_index(items: DataFrame) -> DataFrame:
    """(key, item_print, item_id, at, length): every window of every item, once for each block."""
    parts = []
    for size in WINDOW_SIZES:
        windows = _with_hashes(items).where(F.col("n").between(size.least, size.most))
        windows = windows.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - size.words)))
        windows = windows.withColumn("item_print", size.fingerprint(F.col("hashes"), F.col("at")))
        keys = F.explode(F.array(*_block_keys(size, F.col("item_print"))))
        parts.append(windows.select(keys.alias("key"), "item_print", "item_id", "at", F.col("n").alias("length")))
    return reduce(DataFrame.union, parts)


def _shingle_counts(df: DataFrame, words: str) -> DataFrame:
    """Replace an array of words by one row per distinct shingle: its ``count``, and the ``total`` of all."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    shingles = F.explode(F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))
    keys = [column for column in df.columns if column != words]
    rows = df.select(*keys, (F.size(words) - SHINGLE_WORDS + 1).alias("total"), shingles.alias("shingle"))
    return rows.groupBy(*keys, "total", "shingle").count()


def find_leaks(
    documents: DataFrame, items: DataFrame, doc_id: str, doc_text: str, item_id: str, item_text: str, similarity: float
) -> DataFrame:
    """(doc_id, item_id, start_word, similarity) of each item that a document holds, at its best place.

    An item of fewer than five words proves no leak inside a longer text: only documents
    that consist of it alone are found. Items and documents without words, those with a NULL
    text among them, match nothing. Repeated items are each reported.
    """
    items = store_scratch(
        items.select(F.col(item_id).alias("item_id"), _words(F.col(item_text)).alias("words")), "benchmark-words"
    )
    index = store_scratch(_item_index(items), "benchmark-windows")
    sizes = [
        size for size in WINDOW_SIZES
        if not index.where(F.shiftright("key", 18) == size.bits).isEmpty()
    ] or WINDOW_SIZES[:1]
    parts = max(1, -(-index.count() // BROADCAST_ROWS))
    part = F.pmod(F.xxhash64("item_id", "at", "key"), F.lit(parts))

    start, n = F.col("start"), F.col("n")
    texts = _with_hashes(documents.select(F.col(doc_id).alias("doc_id"), _words(F.col(doc_text)).alias("words")))
    starts = F.when(n >= sizes[0].words, F.sequence(F.lit(0), n - sizes[0].words, F.lit(sizes[0].stride)))
    windows = texts.withColumn("start", F.explode(starts))
    for size in sizes:
        windows = windows.withColumn(f"print{size.bits}", size.fingerprint(F.col("hashes"), start))
    keys = F.array().cast("array<bigint>")
    for size in sizes:
        usable = (start % size.stride == 0) & (start + size.words <= n)
        keys = F.when(usable, F.concat(keys, F.array(*_block_keys(size, F.col(f"print{size.bits}"))))).otherwise(keys)
    windows = windows.withColumn("key", F.explode(keys))
    own_print = reduce(
        lambda other, size: F.when(F.shiftright("key", 18) == size.bits, F.col(f"print{size.bits}")).otherwise(other),
        sizes,
        F.lit(None).cast("bigint"),
    )
    place = F.greatest(start - F.col("at"), F.lit(0))
    hits = reduce(
        DataFrame.union,
        [
            windows.join(F.broadcast(index.where(part == number)), "key")
            .where(F.bit_count(own_print.bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "item_id", place.alias("start_word"), F.slice("words", place + 1, F.col("length")).alias("passage"))
            for number in range(parts)
        ],
    )
    hits = hits.groupBy("doc_id", "item_id", "start_word").agg(F.first("passage").alias("passage"))
    wanted = _shingle_counts(items, "words").toDF("item_id", "item_total", "shingle", "item_count")
    shared = F.sum(F.least("count", "item_count"))
    compared = (
        _shingle_counts(hits, "passage")
        .join(wanted, ["item_id", "shingle"])
        .groupBy("doc_id", "item_id", "start_word")
        .agg((shared / (F.first("total") + F.first("item_total") - shared)).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"))).alias("best")
    found = compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), F.col("best.similarity").alias("similarity")
    )
    short = F.size("words").between(1, SHINGLE_WORDS - 1)
    if items.where(short).isEmpty():
        return found
    copies = texts.where(short).select("doc_id", "words").join(items.where(short), "words")
    return found.union(copies.select("doc_id", "item_id", F.lit(0).alias("start_word"), F.lit(1.0).alias("similarity")))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold with a similarity of 0.8 or more."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return find_leaks(documents, items, "doc_id", "text", "item_id", "text", 0.8)
