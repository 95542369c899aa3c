"""Mixing text sources to target weights, with DataFrame operations only.

The words of a source form one stream that is cut into blocks of equal length. The mix
is a list of slots dealt out to output shards. Each slot draws its shard at random, so a
shard's counts by source are multinomial draws while every source's total is exact. A
source's slots visit its blocks in the order of a pseudorandom permutation, a new one for
each pass over the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
#: Documents whose positions one task sums up; larger sources are laid out in several buckets.
BUCKET_DOCUMENTS = 5_000
SHUFFLE_ROUNDS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, number, target) from (source, size) rows.

    Sources take the weights in turn, by code point and NULL last. Together they get
    ``share`` times all words; one whose part exceeds ``most_repeats`` times its size stops
    there and leaves the rest to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    totals = totals.withColumn("number", turn).withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    # By ascending limit for its weight, a source's level assumes that those before it are at
    # their limits. The level rises while that is so and falls afterwards: the highest is right.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - before) / after
    return (
        totals.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "number", "target")
    )


def _permuted(index: Column, count: Column, *seed: Column, back: bool = False) -> Column:
    """A pseudorandom permutation of 0 .. count - 1: rounds of swapping pairs or not, by a hash of the pair.

    Each round undoes itself, so the rounds in reverse lead ``back``.
    """

    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), count) - at, count)
        swap = F.xxhash64(F.greatest(at, partner), turn, *seed) % 2 == 0
        return F.when(swap, partner).otherwise(at)

    first, last = (SHUFFLE_ROUNDS, 1) if back else (1, SHUFFLE_ROUNDS)
    return F.aggregate(F.sequence(F.lit(first), F.lit(last)), index, swap_or_not)


def _positions(sized: DataFrame) -> DataFrame:
    """Add ``begin``, the words of the same source before each document."""
    buckets = 1 + sized.count() // BUCKET_DOCUMENTS
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.select("number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("number", "bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(within), F.lit(0))
    return sized.withColumn("before", before).join(sums, ["number", "bucket"]).withColumn(
        "begin", F.col("before") + F.col("offset")
    )


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """(shard, number, pass, block, words): which block of which source fills each slot, and how many words it gives.

    A source's last slot is cut where the target is reached.
    """
    # NULL for empty sources: Spark may compute these columns before it drops such rows.
    size, words = F.nullif(F.col("source_size"), F.lit(0)), F.round("target").cast("bigint")
    counted = targets.where("source_size > 0").select(
        "number",
        F.ceil(size / block_words).alias("blocks"),
        F.floor(words / size).alias("passes"),
        (words % size).alias("rest"),
        ((size - 1) % block_words + 1).alias("short"),
    )
    # ``end`` is the target as a place in the slots, were all blocks full: the source's last block
    # may be short, and leaves a gap in each full pass and, if the rest goes beyond it, in the last one.
    short_slot = _permuted(F.col("blocks") - 1, F.col("blocks"), F.col("number"), F.col("passes"), back=True)
    gap = F.when(F.col("rest") > short_slot * block_words + F.col("short"), block_words - F.col("short")).otherwise(0)
    counted = counted.withColumn("end", F.col("passes") * F.col("blocks") * block_words + F.col("rest") + gap)
    counted = counted.select("number", "blocks", "end", F.ceil(F.col("end") / block_words).alias("slots"))
    shards = 1 + (counted.agg(F.sum("slots")).first()[0] or 0) // SHARD_SLOTS
    runs = counted.where("slots > 0").withColumn(
        "first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(SHARD_SLOTS).cast("bigint")))
    )
    last = F.least(F.col("first") + SHARD_SLOTS, "slots") - 1
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "number", "first").withColumn("slot", F.explode(F.sequence("first", last)))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
    block = _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("number"), F.col("pass"))
    return slots.select(
        F.pmod(F.xxhash64("number", "slot"), F.lit(shards)).alias("shard"),
        "number",
        "pass",
        block.alias("block"),
        F.least(F.lit(block_words), F.col("end") - F.col("slot") * block_words).alias("words"),
    )


def mix_sources(
    df: DataFrame,
    id_column: str,
    source_column: str,
    text_column: str,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix as pieces of documents.

    First (id, size, source_size, target), one row per document; then (shard, pass, block,
    id, first_word, end_word), one row per piece of a document in a slot. Texts without
    words, NULL and empty ones included, have size 0 and no pieces. A NULL source is a
    source of its own. Ids must be unique; the same rows always give the same mix.
    """
    sized = store_scratch(
        df.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        ),
        "text-sizes",
    )
    targets = store_scratch(source_targets(sized, weights, share, most_repeats), "source-targets")
    numbered = (
        sized.join(targets.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source")))
        .select("id", "size", "source_size", "number", "target")
    )
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    pieces = (
        _positions(numbered.where("size > 0"))
        .withColumn("block", F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))))
        .select(
            "number",
            "block",
            "id",
            (F.greatest(begin, F.col("block") * block_words) - begin).alias("first_word"),
            (F.least(end, (F.col("block") + 1) * block_words) - begin).alias("end_word"),
            (F.col("block") * block_words - begin).alias("block_word"),
        )
    )
    # The slots come from a tiny table, whose size says nothing about theirs: never broadcast them.
    mixed = _slots(targets, block_words).hint("merge").join(pieces, ["number", "block"])
    mixed = mixed.withColumn("end_word", F.least("end_word", F.col("block_word") + F.col("words")))
    return numbered, mixed.where("first_word < end_word").select("shard", "pass", "block", "id", "first_word", "end_word")


def mixed_texts(df: DataFrame, id_column: str, text_column: str, mixed: DataFrame) -> DataFrame:
    """The rows of ``df`` as the mix takes them: one for each pass that takes words of it, with just those words.

    Rows are dealt out by output shard, a row to the shard that its first words are drawn for,
    so that each stored part holds the sources in about the mix's proportions.
    """
    ranges = F.array_sort(F.collect_list(F.struct("first_word", "end_word"))).alias("ranges")
    shard = F.min_by("shard", "first_word").alias("shard")
    taken = mixed.groupBy("id", "pass").agg(ranges, shard)
    # Inside a structure, the columns of the table can't clash with those of the mix.
    row = F.col("row")
    spaced = F.regexp_extract_all(row.getField(text_column), F.lit(SPACED_WORD), F.lit(0))

    def cut(words: Column) -> Column:
        def part(r: Column) -> Column:
            length = (r["end_word"] - r["first_word"]).cast("int")
            return F.array_join(F.slice(words, (r["first_word"] + 1).cast("int"), length), "")

        return F.array_join(F.transform("ranges", part), "")

    # As a lambda's argument, the array of words is made once for each text, not for each range.
    texts = F.transform(F.array(spaced), cut)
    rows = df.select(F.struct("*").alias("row"))
    joined = rows.join(taken, row.getField(id_column) == F.col("id"))
    columns = [(texts[0] if c == text_column else row.getField(c)).alias(c) for c in df.columns]
    return joined.select("shard", F.struct(*columns).alias("row")).repartition("shard").select("row.*")


def source_mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    sized, mixed = mix_sources(documents, "doc_id", "source", "text")
    taken = mixed.groupBy("id").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return sized.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
