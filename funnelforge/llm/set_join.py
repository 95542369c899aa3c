"""Near-duplicate texts: an exact Jaccard self-join of word-shingle sets.

1. Texts with equal sets form a class; its smallest id stands for it from then on.
2. All sets are ordered alike, by how common a shingle is in the whole corpus, rarest first.
   Two sets over the threshold then share a shingle near the front of both, so only the
   front of a set goes into the index lists. What many texts share, such as a common
   passage, stands at the back and links nobody.
3. An index list has two blocks by position. The smaller of two partners is always in the
   leading block, so a list without one is skipped. Partners share a twentieth of their
   shingles in such lists, so a set that is found in fewer is skipped as well.
4. Two sets of similar size that share enough lists with each other are candidates. Short
   lists count this for every two of their sets; in long ones, which large groups of near
   copies have, all sets that are in enough long lists are linked with one of them.
   Unrelated sets share a few lists each with many others, but not enough with any.
   Sets that candidates connect form a cluster. Clusters are packed into tasks of bounded
   size; a larger one is cut into parts and every two parts meet.
5. Within a cluster, the overlaps of a set with all others are derived from those of a
   similar set by reading only the index lists of the shingles in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.llm.word_hashes import mix, shingle_set
from funnelforge.operators.components import connected_components
from funnelforge.sources.io import store_scratch

#: Shingles that one task compares at a time; sets of larger clusters are cut into parts.
TASK_SHINGLES = 4_000_000
#: About how many texts of a cluster that is cut into parts are in all of them.
TEXTS_IN_ALL_PARTS = 16
#: Counters for how common shingles are, as a power of two; shingles that share one count together.
COUNTER_BITS = 18
#: Times that sets found in too few index lists are left out of them; each time shortens the lists.
SKIPPING_PASSES = 2
#: Sets in an index list up to which it is counted for every two of them how many lists they share.
SHORT_LIST = 64
#: Ids that are sent to every executor at most; more are shuffled.
BROADCAST_ROWS = 500_000


def counters_of(shingles: np.ndarray) -> np.ndarray:
    """The number of each shingle's counter."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def front_lengths(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's rarest shingles to list.

    The first length is for partners of at least the set's own size, the second for all.
    Each holds one shared shingle by itself and one more for every further place.
    """
    smallest = -(-percent * size // 100)
    leading = size + (-2 * percent * size // (100 + percent)) + 1
    return leading + size // 20, size - smallest + 1 + size // 20


def least_shared(percent: int) -> Column:
    """How many of a set's listed shingles each partner shares at least."""
    return F.expr(f"1 + ({percent} * n_shingles + 99) div 100 div 20")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set that it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, count = sizes[order], len(sets)
    values, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    codes = codes.astype(np.int32)
    owners = np.repeat(np.arange(count, dtype=np.int32), sizes)[np.argsort(codes, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(values)))])
    group = np.arange(count)
    marked = np.zeros(len(values), dtype=bool)

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has, read from their index lists."""
        lengths = lists[shingles + 1] - lists[shingles]
        at = np.arange(lengths.sum()) + np.repeat(lists[shingles] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(owners[at], minlength=count)

    known, answer = np.zeros(0, codes.dtype), np.zeros(count, np.int64)
    for i in range(count):
        own = codes[bounds[i] : bounds[i + 1]]
        marked[known] = True
        added = own[~marked[own]]
        marked[known] = False
        if len(added) * 2 < len(own):
            marked[own] = True
            removed = known[~marked[known]]
            marked[own] = False
            shared = answer + overlaps(added) - overlaps(removed)
        else:
            shared = overlaps(own)
            known, answer = own, shared
        first = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
        near = shared[first:i]
        linked = first + np.flatnonzero(near * 100 >= percent * (sizes[i] + sizes[first:i] - near))
        groups = np.unique(group[linked])
        if len(groups):
            group[i] = groups[0]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    result = np.empty(count, np.int64)
    result[order] = order[group]
    return result


def _count_shingles(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, counters_of(shingle_set(text.as_py(), words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "texts"])

    return count


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, its rank by the number of texts with its shingles; the table's size is fixed."""
    counts = texts.select("text").mapInArrow(_count_shingles(words), "counter bigint, texts bigint")
    totals = counts.groupBy("counter").agg(F.sum("texts").alias("texts")).toPandas()
    table = np.zeros(1 << COUNTER_BITS, np.int64)
    table[totals["counter"].to_numpy(np.int64)] = totals["texts"].to_numpy(np.int64)
    return np.unique(table, return_inverse=True)[1].astype(np.int32)


def _index_rows(words: int, percent: int, ranks: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, leading, keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(f"{mix(shingles).sum():x}:{mix(~shingles).sum():x}" if len(shingles) else None)
                lead, front = front_lengths(len(shingles), percent)
                leading.append(lead)
                rarest = np.argsort(ranks[counters_of(shingles)], kind="stable")[:front]
                keys.append(shingles[rarest].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(leading, pa.int32()),
                    pa.ListArray.from_arrays(offsets, np.concatenate([*keys, np.zeros(0, np.int64)])),
                ],
                ["id", "n_shingles", "same", "leading", "keys"],
            )

    return index


def _compare_clusters(words: int, percent: int):
    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cluster in task.groupby("cluster", sort=False):
            ids = cluster["id"].to_numpy()
            first = linked_groups([shingle_set(text, words) for text in cluster["text"]], percent)
            lowest = pd.Series(ids).groupby(first).transform("min").to_numpy()
            found.append(pd.DataFrame({"id": ids, "linked": lowest})[ids != lowest])
        return pd.concat(found)

    return compare


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for a broadcast join unless it has too many of them."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def near_duplicate_components(df: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    """(id, n_shingles, component_id) of every text, the component being the smallest id linked with it.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. A text with fewer words has its whole
    sequence as its only shingle; a NULL text or one without words is linked with nothing.
    Ids must be unique integers.
    """
    texts = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    index = store_scratch(
        texts.mapInArrow(
            _index_rows(words, percent, shingle_ranks(texts, words)),
            "id bigint, n_shingles bigint, same string, leading int, keys array<bigint>",
        ),
        "rarest-shingles",
    )
    sets = index.where("same is not null").select("id", "same")
    classes = store_scratch(sets.groupBy("same").agg(F.min("id").alias("id")), "equal-sets")
    copies = store_scratch(sets.join(classes.select("id"), "id", "left_anti").select("id"), "copies")
    distinct = index.join(_broadcast_if_small(copies), "id", "left_anti")
    postings = distinct.select("id", "n_shingles", "leading", F.posexplode("keys").alias("place", "key")).select(
        "key", "id", "n_shingles", (F.col("place") < F.col("leading")).alias("leads")
    )
    for _ in range(SKIPPING_PASSES):
        lists = store_scratch(_useful_lists(postings), "index-lists")
        found = lists.groupBy("id", "n_shingles").agg(F.count("*").alias("lists"))
        found = store_scratch(found.where(F.col("lists") >= least_shared(percent)).select("id"), "found-often")
        postings = lists.join(_broadcast_if_small(found), "id", "left_semi")
    clusters = connected_components(_candidates(postings, percent))
    linked = connected_components(_link_within_clusters(texts, index, clusters, words, percent))
    return (
        index.select("id", "n_shingles", "same")
        .join(classes.withColumnRenamed("id", "class_id"), "same", "left")
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .join(linked.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    )


def _useful_lists(postings: DataFrame) -> DataFrame:
    """The index lists that can hold partners: those of several sets, one of them in its leading block."""
    # A window needs one shuffle, where an aggregation that is joined back needs two.
    whole = Window.partitionBy("key")
    return (
        postings.withColumn("led", F.max("leads").over(whole))
        .withColumn("several", F.min("id").over(whole) < F.max("id").over(whole))
        .where("led and several")
        .select(postings.columns)
    )


def _candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of ids (a, b) that connect all sets over the threshold, and few others.

    Lists are split by size: the sizes of partners are in the same band or in adjacent
    ones, so a set goes to the lists of its own band and of the next. A pair is counted in
    those of its larger set's band only. Of each set's lists the longest are left out, up
    to half of the number that partners share; they share the other half in what remains.
    """
    width = math.log(100 / percent) + 0.01
    banded = postings.select(
        "key", "id", "leads", least_shared(percent).alias("shared"),
        F.floor(F.log("n_shingles") / width).alias("own_band"),
    ).withColumn("band", F.explode(F.array("own_band", F.col("own_band") + 1)))
    in_list, of_set = Window.partitionBy("key", "band"), Window.partitionBy("id", "band")
    own = F.col("band") == F.col("own_band")
    lists = (
        banded.select("key", "band", "id", "leads", "shared", own.alias("own"))
        .withColumn("length", F.count("*").over(in_list))
        .withColumn("useful", F.max("own").over(in_list) & F.max("leads").over(in_list))
        .where("useful and length > 1")
        .withColumn("lists", F.count("*").over(of_set))
        .withColumn("place", F.row_number().over(of_set.orderBy("length", "key")))
        .where("lists >= shared and place <= lists - shared div 2")
        .withColumn("long", F.count(F.when(F.col("length") > SHORT_LIST, 1)).over(of_set))
        .select("key", "band", "id", "leads", "own", "length", "long", (F.col("shared") - F.expr("shared div 2")).alias("least"))
    )
    lists = store_scratch(lists, "shortest-lists")
    short = lists.where(F.col("length") <= SHORT_LIST).groupBy("key", "band")
    pairs = (
        short.agg(F.collect_list(F.struct("id", "leads", "own", "long", "least")).alias("sets"))
        .select("sets", F.explode("sets").alias("a"))
        .select("a", F.explode("sets").alias("b"))
        .where("a.id < b.id and (a.own or b.own) and (a.leads or b.leads)")
        # What two sets may share in long lists is not counted, but allowed for.
        .groupBy(
            F.col("a.id").alias("a"),
            F.col("b.id").alias("b"),
            (F.greatest("a.least", "b.least") - F.least("a.long", "b.long")).alias("missing"),
        )
        .agg(F.count("*").alias("common"))
        .where("common >= missing")
        .select("a", "b")
    )
    long = lists.where((F.col("length") > SHORT_LIST) & (F.col("long") >= F.col("least")))
    heads = long.select(F.min("id").over(in_list).alias("a"), F.col("id").alias("b")).where("a < b")
    return pairs.union(heads.distinct())


def _link_within_clusters(texts: DataFrame, index: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, linked) that connect what the threshold connects, found cluster by cluster.

    A cluster that is too large for one task is compared in parts first. A few of its texts
    are in every part, so that near copies of one text become linked across all parts.
    """
    heads = clusters.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct()
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).union(heads)
    members = members.join(index.select("id", "n_shingles"), "id")
    sums = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("texts"))
    sums = store_scratch(sums, "clusters")
    tasks = 1 + (sums.agg(F.sum("total")).first()[0] or 0) // TASK_SHINGLES
    parts = F.col("parts")
    everywhere = (parts > 1) & (F.pmod(F.xxhash64("id", F.lit("everywhere")), "texts") < TEXTS_IN_ALL_PARTS)
    own = F.array(F.pmod(F.xxhash64("id"), parts))
    placed = members.join(sums.withColumn("parts", F.ceil(F.col("total") / TASK_SHINGLES)), "cluster").select(
        "id",
        "cluster",
        F.when(parts == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(-1 - F.col("cluster")).alias("task"),
        F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("bigint"), parts - 1)).otherwise(own)).alias("low_part"),
        F.lit(0).cast("bigint").alias("high_part"),
    )
    links = _compare_placed(texts, placed, words, percent)
    large = sums.where(F.col("total") > TASK_SHINGLES).select("cluster")
    if large.isEmpty():
        return links
    links = store_scratch(links, "links")
    return links.union(_link_across_parts(texts, members.join(large, "cluster"), links, words, percent))


def _link_across_parts(texts: DataFrame, members: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """The links between parts of large clusters that the links within parts leave open.

    The largest group of texts already linked in a cluster needs no comparison within
    itself. The others are compared with each other and with that group, again in parts,
    each pair of which is one task.
    """
    known = connected_components(links.join(members.select("id"), "id", "left_semi"))
    grouped = members.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "cluster", "n_shingles", F.coalesce("component", "id").alias("group")
    )
    grouped = store_scratch(grouped, "linked-in-parts")
    sizes = grouped.groupBy("cluster", "group").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("size", "group")).alias("largest"), F.sum("size").alias("total"))
    largest = largest.where("total > largest.size").select(
        "cluster",
        F.col("largest.group").alias("largest"),
        F.ceil(F.col("largest.size") * 2 / TASK_SHINGLES).alias("largest_parts"),
        F.ceil((F.col("total") - F.col("largest.size")) * 2 / TASK_SHINGLES).alias("other_parts"),
    )
    # The others' parts are numbered first, then those of the largest group, which only meet the others.
    in_largest, others, part = F.col("group") == F.col("largest"), F.col("other_parts"), F.col("part")
    own = F.when(in_largest, others + F.pmod(F.xxhash64("id"), "largest_parts")).otherwise(F.pmod(F.xxhash64("id"), others))
    met = F.when(in_largest, others).otherwise(others + F.col("largest_parts"))
    placed = (
        grouped.join(largest, "cluster")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), met - 1)))
        .where(part != F.col("other"))
        .select(
            "id",
            "cluster",
            F.col("cluster").alias("task"),
            F.least(part, "other").alias("low_part"),
            F.greatest(part, "other").alias("high_part"),
        )
    )
    return _compare_placed(texts, placed, words, percent)


def _compare_placed(texts: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, linked) among the texts that are placed in one task and belong to one cluster."""
    placed = _broadcast_if_small(store_scratch(placed, "cluster-tasks"))
    return (
        texts.join(placed, "id")
        .groupBy("task", "low_part", "high_part")
        .applyInPandas(_compare_clusters(words, percent), "id bigint, linked bigint")
    )


def document_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of three-word shingles agree to 90 % or more, as components."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_components(documents, "doc_id", "text", 3, 90).withColumnRenamed("id", "doc_id")
