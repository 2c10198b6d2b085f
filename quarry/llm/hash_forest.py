"""Nearest vectors by inner product, searched in a forest of hash prefixes.

Each tree of the forest gives every vector a string of 32 bits, one for the side
of a random plane it lies on.  Near vectors tend to share long prefixes.  In each
tree the vectors are sorted by their strings, so a prefix is a range.

1. Descend: in each tree a query goes to the longest prefix that it shares with at
   least 64 vectors.  The best of these give a score that its k nearest reach.
2. Ascend: from that score follows how long a prefix can be so that a vector with
   this score shares it in at least one tree with a probability of 97 %.  The
   query goes up to this level in all trees at once and looks at all vectors there.

The forest is dealt to tasks by tree and first bits of the string; a query only
goes to the parts that its prefix covers.  Ranges with many equal vectors are cut
into several parts.

A plane's side depends on the angle between vectors.  Vectors therefore get one
more component that makes all equally long, which leaves inner products as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

TREES, BITS = 8, 32
# The chance that a vector that belongs to the nearest is missed.
MISSED = 0.03
FIRST = 64
# Vectors and queries of one task, on average, and queries multiplied at a time.
VECTORS, QUERIES, TOGETHER = 8192, 2048, 256
HIT = "query_id bigint, vec_id bigint, score double"


def is_usable(vector: Column) -> Column:
    """False for a null, zero or empty vector and for one with null or non-finite components."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~wrong & F.exists(vector, lambda x: x != 0)


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector is filled up with zeros."""
    rows = np.zeros((len(column), width))
    for row, vector in zip(rows, column, strict=True):
        row[:len(vector)] = vector
    return rows


def best_of_ranges(asked: pd.DataFrame, first: np.ndarray, end: np.ndarray, rows: pd.DataFrame,
                   width: int, k: int) -> pd.DataFrame:
    """The k nearest of rows[first:end] for each query, if at least as near as its ``worst``."""
    vectors, ids = matrix(rows["vector"], width), rows["vec_id"].to_numpy()
    queries, query_ids, worst = matrix(asked["vector"], width), asked["vec_id"].to_numpy(), asked["worst"].to_numpy()
    slack = 1e-12 * (1 + np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for (start, stop), same in pd.DataFrame({"first": first, "end": end}).groupby(["first", "end"]).indices.items():
        for together in np.split(same, range(TOGETHER, len(same), TOGETHER)):
            scores = queries[together] @ vectors[start:stop].T
            scores[query_ids[together, None] == ids[None, start:stop]] = -np.inf
            least = worst[together]
            if stop - start > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            # A product of matrices rounds by place; what is kept is summed anew, in one order for all.
            query, row = np.nonzero((scores >= least[:, None] - slack) & (scores > -np.inf))
            query, row = together[query], start + row
            found.append((query_ids[query], ids[row], (queries[query] * vectors[row]).sum(axis=1)))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)),
                                 strict=True)))


def prefix_range(strings: np.ndarray, asked: np.ndarray, shift: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``strings`` those lie that equal the asked ones but for the last ``shift`` bits."""
    prefix = asked >> shift
    return np.searchsorted(strings, prefix << shift), np.searchsorted(strings, (prefix + 1) << shift)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of numbers; other columns are
    ignored.  Every row but the query's own is a candidate; of equal scores the
    smaller vec_id comes first; with fewer than k candidates all are returned.
    Unusable vectors (see is_usable) and rows without an id take no part.  Scores
    are inner products in double precision.  The search is approximate: it finds
    the nearest vectors but for a few in a hundred.  More trees mean longer
    prefixes and so fewer vectors to look at, and more copies of each.
    """
    known = stored(vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("vector"))).select(
        "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("length")),
        "vectors")
    n, width, longest = known.agg(F.count("*"), F.max(F.size("vector")), F.max("length")).first()
    width = width or 0
    # All vectors of a part share the first bits of their string.
    shared = min(BITS, max(0, int(np.ceil(np.log2(max(n, 1) / VECTORS)))))
    planes = np.random.default_rng(11).standard_normal((width + 1, trees * BITS))

    @F.pandas_udf("array<bigint>")
    def strings(column: pd.Series, length: pd.Series, asks: pd.Series) -> pd.Series:
        rest = np.where(asks, 0, np.sqrt(np.maximum(longest**2 - length**2, 0)))
        side = np.column_stack([matrix(column, width), rest]) @ planes > 0
        return pd.Series(list(side.reshape(len(column), trees, BITS) @ (1 << np.arange(BITS)[::-1])))

    def in_trees(rows: DataFrame, asks: bool) -> DataFrame:
        return rows.withColumn("strings", strings("vector", "length", F.lit(asks))).select(
            *rows.columns, F.posexplode("strings").alias("tree", "string"))

    part = F.shiftright("string", BITS - shared)
    data = in_trees(known.select("vec_id", "vector", "length"), False).withColumn("part", part)
    pieces = stored(data.groupBy("tree", "part").agg(
        F.ceil(F.count("*") / VECTORS).cast("int").alias("pieces")), "pieces")

    def search(queries: DataFrame, look_up) -> DataFrame:
        """Bring queries and the parts they ask for together, in pieces where either side is large."""
        sizes = stored(queries.groupBy("tree", "part").agg(
            F.ceil(F.count("*") / QUERIES).cast("int").alias("chunks")).join(pieces, ["tree", "part"]), "sizes")

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            return rows.join(sizes, ["tree", "part"]).select(
                *[F.col(name).alias(name) for name in rows.columns], F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

        group = ["tree", "part", "pieces", "chunks"]
        return (dealt(queries, "chunks", "pieces").groupBy(*group)
                .cogroup(dealt(data.drop("length"), "pieces", "chunks").groupBy(*group)).applyInPandas(
                    lambda asked, rows: look_up(asked, rows.sort_values("string")), HIT))

    def descend(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        known_strings, own = rows["string"].to_numpy(), asked["string"].to_numpy()
        first, end = prefix_range(known_strings, own, 0)
        for shift in range(1, BITS - shared + 1):
            few = end - first < FIRST
            first[few], end[few] = prefix_range(known_strings, own[few], shift)
        return best_of_ranges(asked, first, end, rows, width, k)

    def ascend(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        level = asked["level"].to_numpy()
        first, end = prefix_range(rows["string"].to_numpy(), asked["string"].to_numpy(), BITS - level)
        whole = level <= shared
        return best_of_ranges(asked, np.where(whole, 0, first), np.where(whole, len(rows), end), rows, width, k)

    queries = in_trees(known.where("is_query").select("vec_id", "vector", "length"), True)
    near = stored(search(queries.withColumn("part", part).withColumn("worst", F.lit(float("-inf"))), descend), "near")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(hits: DataFrame) -> DataFrame:
        return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))

    # How likely a vector at the k-th score lies on a query's side of a plane.
    same_side = 1 - F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("worst") / F.col("length") / longest))) / np.pi
    level = F.floor(F.lit(np.log(1 - MISSED**(1 / trees))) / F.ln(same_side))
    bounds = ranked(near).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    rising = queries.join(bounds, "vec_id", "left").withColumn(
        "level", F.when(F.col("worst").isNull(), 0).when(same_side >= 1, BITS)
        .otherwise(F.least(F.lit(BITS), level)).cast("int")).fillna(float("-inf"), "worst")
    # At level 0 one tree holds everything.
    above = F.greatest(F.lit(shared) - F.col("level"), F.lit(0))
    prefix = F.expr(f"shiftright(string, {BITS - shared})")
    lowest = F.call_function("shiftleft", F.call_function("shiftright", prefix, above), above)
    rising = rising.where("level > 0 OR tree = 0").withColumn(
        "part", F.explode(F.sequence(lowest, lowest + F.call_function("shiftleft", F.lit(1).cast("bigint"), above) - 1)))
    return ranked(near.union(search(rising, ascend))).select("query_id", "rank", "vec_id", "score")
