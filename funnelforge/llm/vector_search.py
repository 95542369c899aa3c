"""Exact search for the vectors with the highest inner products.

All vectors are grouped by their nearest pivot. A query is first solved in its own group,
which gives a score that any other result must reach. From a group's pivot and radius
follows the highest score that a query can have there; only groups that can reach the
query's score get a copy of it. Large groups are solved in parts, of their vectors and of
the queries sent to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

#: Vectors that serve as pivots, chosen by a hash of their ids.
PIVOTS = 48
#: Vectors that one task searches, and queries that it answers, on average.
TASK_VECTORS = 20_000
TASK_QUERIES = 20_000

_MATCH = "query_id bigint, vec_id bigint, score bigint"


def _nearest_pivot(pivots: dict[int, np.ndarray]):
    """Group vectors by length and pivot; a length without a pivot has the origin for one."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups, distances = [], []
            for vector in batch["vector"]:
                centres = pivots.get(len(vector), np.zeros((1, len(vector))))
                away = np.sqrt(((centres - vector) ** 2).sum(axis=1))
                groups.append(f"{len(vector)}:{away.argmin()}")
                distances.append(away.min())
            yield batch.assign(group=groups, distance=distances)

    return place


def _reachable(pivots: dict[int, np.ndarray], radii: dict[str, float]):
    """Copy each query to the other groups whose best possible score reaches its ``least`` one."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            targets = []
            for own, vector, least in zip(batch["group"], batch["vector"], batch["least"], strict=True):
                centres = pivots.get(len(vector), np.zeros((1, len(vector))))
                reach = np.array([radii.get(f"{len(vector)}:{i}", -np.inf) for i in range(len(centres))])
                best = centres @ vector + np.linalg.norm(vector) * reach * (1 + 1e-9) + 1e-6
                targets.append([g for i in np.flatnonzero(best >= least) if (g := f"{len(vector)}:{i}") != own])
            yield batch[["query_id", "vector"]].assign(group=targets).explode("group").dropna(subset="group")

    return copy


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of each query by inner product, ties to smaller ids, itself left out."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    vectors, found = vectors.astype(kind), []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256].astype(kind) @ vectors.T
        for query, row in zip(own[at : at + 256], scores, strict=True):
            least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
            near = np.flatnonzero((row >= least) & (ids != query))
            near = near[np.argsort(-row[near], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": row[near].astype(np.int64)}))
    return pd.concat(found)


def _solve(k: int):
    def solve(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_products(
            np.stack(queries["vector"]), queries["query_id"].to_numpy(), np.stack(vectors["vector"]), vectors["id"].to_numpy(), k
        )

    return solve


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_vectors(df: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best other vectors of each query.

    Vectors hold whole numbers whose products fit 64 bits. Only vectors of a query's length
    are compared with it; a query without another such vector has no rows. Ids are unique.
    """
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query")
    )
    pivots: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(PIVOTS).collect():
        pivots.setdefault(len(row[0]), []).append(row[0])
    pivots = {length: np.array(rows, float) for length, rows in pivots.items()}
    grouped = store_scratch(
        vectors.mapInPandas(
            _nearest_pivot(pivots), "id bigint, vector array<double>, is_query boolean, `group` string, distance double"
        ),
        "vector-groups",
    )
    groups = grouped.groupBy("group").agg(F.max("distance").alias("radius"), F.count("*").alias("size"))
    groups = store_scratch(groups.withColumn("parts", F.ceil(F.col("size") / TASK_VECTORS)), "vector-group-sizes")
    radii = {row["group"]: row["radius"] for row in groups.collect()}
    sizes = groups.select("group", "parts")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1))

    def solve(queries: DataFrame) -> DataFrame:
        asked = queries.groupBy("group").agg(F.ceil(F.count("*") / TASK_QUERIES).alias("query_parts"))
        asked = store_scratch(sizes.join(asked, "group"), "vector-tasks")
        sent = queries.join(asked, "group").select(
            "group", every("parts").alias("part"), F.pmod(F.xxhash64("query_id"), "query_parts").alias("query_part"), "query_id", "vector"
        )
        data = grouped.join(asked, "group").select(
            "group", F.pmod(F.xxhash64("id"), "parts").alias("part"), every("query_parts").alias("query_part"), "id", "vector"
        )
        task = ["group", "part", "query_part"]
        return sent.groupBy(*task).cogroup(data.groupBy(*task)).applyInPandas(_solve(k), _MATCH)

    queries = store_scratch(
        grouped.where("is_query").select(F.col("id").alias("query_id"), "vector", "group"), "query-vectors"
    )
    near = store_scratch(_ranked(solve(queries), k).drop("rank"), "vector-matches")
    least = near.groupBy("query_id").agg(F.min("score").alias("lowest"), F.count("*").alias("found"))
    least = queries.join(least, "query_id", "left").select(
        "query_id", "vector", "group",
        F.when(F.col("found") >= k, F.col("lowest").cast("double")).otherwise(float("-inf")).alias("least"),
    )
    copies = least.mapInPandas(_reachable(pivots, radii), "query_id bigint, vector array<double>, `group` string")
    copies = store_scratch(copies, "query-copies")
    return _ranked(near.union(solve(copies)), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in units of 1/64."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    usable = embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return search_vectors(usable, "vec_id", "vector", F.col("vec_id") % 20 == 0, 20)
