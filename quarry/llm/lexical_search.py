"""The documents that share the weightiest terms with a query, best first.

A document scores for each term of the query the term's weight (rare terms
weigh more) times its impact (more occurrences count more, and more so in a
short document).  All scores are whole numbers.

1. Each document is reduced to its length and its counts of the queries' terms.
2. Each task goes through its documents in batches.  A batch lists the documents
   of every term, its posting list, and cuts each list into blocks of similar
   documents.  A block's summary holds the largest impact of every term in it.
3. A query visits its posting lists, the ones that can add most first.  The
   summary bounds the score of all documents in a block; the block is skipped
   if the bound is below the worst score kept so far.  No list is visited once
   the terms left cannot reach that score together.  So nothing is missed.
4. The best of all tasks are ranked together.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

# Queries are searched in groups of about this number; a task holds the terms of
# one group.
QUERIES = 250
# Documents to a block, on average, and numbers in the sketch that tells how
# similar documents are.
BLOCK, SKETCH = 16, 8

# ASCII signs but for letters and digits part terms; A to Z become small letters.
SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order: runs of ASCII letters, digits and all signs beyond ASCII."""
    return (text or "").encode().translate(SIGNS).split()


@dataclass
class Query:
    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class Postings:
    """A batch of documents by term.

    ``impacts`` has a row per document and a column per term; ``columns`` names,
    for each term, the terms that a summary of its blocks must cover.
    """

    def __init__(self, impacts: np.ndarray, columns: list[np.ndarray]):
        self.impacts, self.columns = impacts, columns
        self.most = impacts.max(axis=0).astype(float)
        signs = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (impacts.shape[1], SKETCH))
        sketch = impacts @ signs
        self.sketch = sketch / (np.linalg.norm(sketch, axis=1, keepdims=True) + 1)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def of_term(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term, the block of each, and the blocks' summaries."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.impacts[:, term])
            leaders = docs[::BLOCK]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[leaders].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, first = docs[order], np.diff(nearest[order], prepend=-1) > 0
            most = np.maximum.reduceat(self.impacts[np.ix_(docs, self.columns[term])], np.flatnonzero(first))
            self.blocks[term] = docs, np.cumsum(first) - 1, most
        return self.blocks[term]


class Best:
    """The k best documents of a query so far; of equal scores the smaller id is better."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    @property
    def worst(self) -> float:
        """No document with a lower score gets in."""
        return self.scores[-1] if len(self.scores) == self.k else 1.0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.worst
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search(postings: Postings, ids: np.ndarray, query: Query, best: Best) -> None:
    """Add the documents of a batch to a query's best."""
    most = query.weights * postings.most[query.terms]
    order = np.argsort(-most)
    # Scores stay far below 2**53, so sums of floats are exact.
    left = np.cumsum(most[order][::-1])[::-1]
    seen = np.zeros(len(ids), bool)
    for term, reachable in zip(query.terms[order], left, strict=True):
        if reachable < best.worst:
            return
        docs, block, summary = postings.of_term(term)
        bound = summary[:, np.searchsorted(postings.columns[term], query.terms)] @ query.weights
        docs = docs[(bound >= best.worst)[block]]
        docs = docs[~seen[docs]]
        seen[docs] = True
        if len(docs):
            best.add(postings.impacts[np.ix_(docs, query.terms)] @ query.weights, ids[docs])


def _counted(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Length of each document and its counts of the numbered terms."""
    def count(batches):
        for rows in batches:
            found = []
            for text in rows["text"]:
                terms = terms_of(text)
                counts = {number[t]: n for t, n in Counter(terms).items() if t in number}
                found.append((len(terms), list(counts), list(counts.values())))
            yield pd.DataFrame(found, columns=["n", "terms", "counts"]).assign(doc_id=rows["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(
        count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _rank_for(items: list[tuple[int | None, str]], docs: DataFrame, k: int) -> DataFrame:
    """The best documents in each task for a group of queries: item_id, doc_id, score."""
    asked = [(item_id, Counter(terms_of(text))) for item_id, text in items]
    number = {term: i for i, term in enumerate(sorted(set().union(*[terms for _, terms in asked])))}
    counted = stored(_counted(docs, number), "counted-terms")
    n_docs, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    queries = []
    for item_id, terms in asked:
        known = sorted((number[t], n) for t, n in terms.items() if number[t] in holding)
        weights = [n * floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t, n in known]
        queries.append(Query(item_id, np.array([t for t, _ in known], np.int64), np.array(weights, float)))
    columns: list[set[int]] = [set() for _ in number]
    for query in queries:
        for term in query.terms:
            columns[term].update(query.terms.tolist())
    sorted_columns = [np.array(sorted(c), np.int64) for c in columns]

    def find(batches):
        best = [Best(k) for _ in queries]
        for rows in batches:
            sizes = [len(t) for t in rows["terms"]]
            count = np.concatenate(rows["counts"]).astype(np.int64)
            doc = np.repeat(np.arange(len(rows)), sizes)
            norm = 75 + 25 * rows["n"].to_numpy() * n_docs // length
            # At most 1,000,000, which a 32-bit float holds exactly.
            impacts = np.zeros((len(rows), len(number)), np.float32)
            impacts[doc, np.concatenate(rows["terms"])] = 1_000_000_000 * count // (1000 * count + 12 * norm[doc])
            postings, ids = Postings(impacts, sorted_columns), rows["doc_id"].to_numpy()
            for query, kept in zip(queries, best, strict=True):
                search(postings, ids, query, kept)
        for query, kept in zip(queries, best, strict=True):
            if len(kept.ids):
                yield pd.DataFrame({"item_id": pd.array([query.item_id] * len(kept.ids), "Int64"),
                                    "doc_id": kept.ids, "score": kept.scores.astype(np.int64)})

    return counted.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInPandas(
        find, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Only documents with a score above 0 are returned, of equal scores
    the smaller doc_id first.  Null texts have no terms.  Texts that share an
    item_id, null included, are one query.  Documents without an id count
    towards the weights but are not returned; repeated rows are documents of
    their own.
    """
    spark = docs.sparkSession
    texts = stored(items.where("text IS NOT NULL").groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")), "queries")
    n_groups = texts.count() // QUERIES + 1
    hits = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for group in range(n_groups):
        chosen = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == group).collect()
        if chosen:
            hits = hits.union(_rank_for([tuple(row) for row in chosen], docs, k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
