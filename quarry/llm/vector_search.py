"""Exact nearest vectors by inner product, searched with two cover trees.

A cover tree groups vectors into balls within balls.  The search walks a tree
of queries and a tree of data together: the inner product of any query in one
ball with any vector in another is bounded by the balls' centres and radii, and
where the bound is below the worst k-th score in the query ball, the pair of
balls is skipped with all that is in it.

Data and queries are cut into blocks of bounded size, near vectors together, and
each pair of blocks is one task; its k best per query are merged at the end.
A first bound for every query comes from a fixed number of sampled vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

# Vectors in the sample that gives first bounds and whose first few are the
# centres of blocks.
SAMPLE = 512
CENTRES = 16
DATA_BLOCK, QUERY_BLOCK = 8192, 2048
LEAF = 64
HIT = "query_id bigint, vec_id bigint, score bigint"


class Ball:
    """A node of a cover tree: its centre, radius, vectors, and balls within."""

    def __init__(self, vectors: np.ndarray, places: np.ndarray):
        self.places = places
        self.centre = vectors[places[0]]
        distance = np.linalg.norm(vectors[places] - self.centre, axis=1)
        self.radius = float(distance.max())
        self.length = float(np.linalg.norm(self.centre))
        self.within: list[Ball] = []
        if len(places) <= LEAF or self.radius == 0:
            return
        # Balls of half the radius, one after the other, until every vector is in one.
        # Where vectors lie too far apart for that, the rest stay together.
        rest, loose = places, [places[:0]]
        while len(rest) and sum(map(len, loose)) < LEAF:
            near = np.linalg.norm(vectors[rest] - vectors[rest[0]], axis=1) <= self.radius / 2
            if near.sum() < LEAF // 8:
                loose.append(rest[near])
            else:
                self.within.append(Ball(vectors, rest[near]))
            rest = rest[~near]
        left = np.concatenate([*loose, rest])
        if self.within and len(left):
            self.within.append(Ball.flat(vectors, left))

    @classmethod
    def flat(cls, vectors: np.ndarray, places: np.ndarray) -> Ball:
        ball = cls(vectors, places[:1])
        ball.places = places
        ball.radius = float(np.linalg.norm(vectors[places] - ball.centre, axis=1).max())
        return ball

    def bound(self, other: Ball) -> float:
        """No inner product of vectors of the two balls is larger."""
        return (float(self.centre @ other.centre) + self.length * other.radius
                + other.length * self.radius + self.radius * other.radius) * (1 + 1e-9) + 1e-6


def search_block(queries: np.ndarray, query_ids: np.ndarray, worst: np.ndarray,
                 data: np.ndarray, data_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of ``data`` for each query with a score of at least its ``worst``."""
    hits = pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype=np.int64)
    worst = worst.copy()
    pairs = [(Ball(queries, np.arange(len(queries))), Ball(data, np.arange(len(data))))]
    while pairs:
        mine, theirs = pairs.pop()
        if mine.bound(theirs) < worst[mine.places].min():
            continue
        if theirs.within and (theirs.radius >= mine.radius or not mine.within):
            # The most promising ball is searched first, as it raises the bounds.
            pairs += sorted(((mine, ball) for ball in theirs.within), key=lambda pair: pair[0].bound(pair[1]))
        elif mine.within:
            pairs += [(ball, theirs) for ball in mine.within]
        else:
            scores = queries[mine.places] @ data[theirs.places].T
            good = (scores >= worst[mine.places, None]) & (
                query_ids[mine.places, None] != data_ids[None, theirs.places])
            row, column = np.nonzero(good)
            if len(row):
                found = pd.DataFrame({"query": mine.places[row], "vec_id": data_ids[theirs.places[column]],
                                      "score": scores[row, column].astype(np.int64)})
                touched = hits["query"].isin(found["query"].unique())
                best = (pd.concat([hits[touched], found])
                        .sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                        .groupby("query").head(k))
                full = best.groupby("query")["score"].agg(["size", "min"])
                full = full[full["size"] == k]
                worst[full.index] = np.maximum(worst[full.index], full["min"])
                hits = pd.concat([hits[~touched], best])
    return pd.DataFrame({"query_id": query_ids[hits["query"]], "vec_id": hits["vec_id"], "score": hits["score"]})


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of each component; null if a component is null or not finite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~wrong, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of whole numbers; other columns
    are ignored.  Every row but the query itself is a candidate; of equal scores
    the smaller vec_id comes first; with fewer than k candidates all are
    returned.  Null vectors take no part; a shorter vector counts as filled up
    with zeros.  Scores are exact below 2**53.
    """
    known = stored(vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL").select(
        "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()

    def matrix(column: pd.Series) -> np.ndarray:
        rows = np.zeros((len(column), width))
        for row, vector in zip(rows, column, strict=True):
            row[:len(vector)] = vector
        return rows

    sampled, sampled_ids = matrix(sample["vector"]), sample["vec_id"].to_numpy()

    @F.pandas_udf("int")
    def nearest_centre(column: pd.Series) -> pd.Series:
        centres = sampled[:CENTRES]
        return pd.Series(np.argmax(matrix(column) @ centres.T - (centres**2).sum(axis=1) / 2, axis=1))

    @F.pandas_udf("double")
    def first_bound(column: pd.Series, ids: pd.Series) -> pd.Series:
        """The k-th best score in the sample, which the k-th best of all cannot be below."""
        scores = matrix(column) @ sampled.T
        scores[ids.to_numpy()[:, None] == sampled_ids[None, :]] = -np.inf
        return pd.Series(np.sort(scores, axis=1)[:, -k] if len(sampled) >= k else np.full(len(ids), -np.inf))

    placed = stored(known.withColumn("centre", nearest_centre("vector")), "placed-vectors")

    def in_blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """Number blocks of about ``size`` vectors that share a centre."""
        sizes = rows.groupBy("centre").agg(F.ceil(F.count("*") / size).cast("int").alias("parts")).collect()
        first, n = {}, 0
        for row in sorted(sizes):
            first[row["centre"]], n = (n, row["parts"]), n + row["parts"]
        table = F.create_map(*[F.lit(x) for c, (start, parts) in first.items() for x in (c, F.struct(
            F.lit(start).alias("start"), F.lit(parts).alias("parts")))]) if first else None
        if table is None:
            return rows.withColumn(name, F.lit(0)), 1
        place = table[F.col("centre")]
        return rows.withColumn(name, place["start"] + F.pmod(F.xxhash64("vec_id"), place["parts"]).cast("int")), n

    data, n_data = in_blocks(placed.select("vec_id", "vector", "centre"), DATA_BLOCK, "data_block")
    queries, n_queries = in_blocks(placed.where("is_query").select(
        "vec_id", "vector", "centre", first_bound("vector", "vec_id").alias("worst")), QUERY_BLOCK, "query_block")

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return search_block(matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["worst"].to_numpy(),
                            matrix(rows["vector"]), rows["vec_id"].to_numpy(), k)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    pair = ["query_block", "data_block"]
    hits = (queries.withColumn("data_block", every(n_data)).groupBy(*pair)
            .cogroup(data.withColumn("query_block", every(n_queries)).groupBy(*pair))
            .applyInPandas(search, HIT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
