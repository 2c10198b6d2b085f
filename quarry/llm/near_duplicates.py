"""Documents whose five-word shingles have a Jaccard similarity of at least 0.8.

1. Equal texts are one text from here on, known by its smallest doc_id.
2. Each text gets 252 MinHash values.  Texts that agree in one of 36 bands of
   seven values may be similar: that misses one pair in 5,000 at a similarity
   of 0.8 and fewer above.  Only band hashes are shuffled, and a band's texts
   are tied to the smallest of them, never paired with each other.
3. In a large corpus, pages of one template hang together this way although no two
   are similar.  So a large group is split: its texts stay together only where
   they share one of their rarest shingles, as any similar two do.
4. The texts of a group are compared, all pairs inside tasks of bounded size.
   MinHash values are compared 36 at a time, and a pair is dropped once the
   posterior probability that its similarity reaches the threshold is below the
   tolerance.  The remaining pairs are verified exactly.  A task returns each
   text's number of links and its class so far, not the pairs.
5. Classes are joined over the tasks.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import shingle_hashes
from quarry.llm.tables import small_enough, stored

MIN_SIMILARITY = 0.8
BANDS, ROWS = 36, 7
HASHES = BANDS * ROWS
STEP = 36
TOLERANCE = 1e-4
# Texts of one group, and shingles in them, that a task compares with each other or
# with as many more.
CHUNK = 1000
CHUNK_SHINGLES = 4_000_000
# Counters for the frequencies of shingles; several shingles may share one.
COUNTERS = 2**20

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the 252 permutations."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        values = low[None, i:i + 512] * FACTORS[:, None] + OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band of MinHash values, different for each band."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        total = (total + row) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def least_matches(threshold: float = MIN_SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With m of n values equal and a uniform prior, the similarity has a
    Beta(m + 1, n - m + 1) distribution; its mass above the threshold is a
    binomial sum.
    """
    fewest = {}
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        fewest[n] = m
    return fewest


FEWEST = least_matches()


def similar_to(i: int, others: np.ndarray, values: np.ndarray, sets: list[np.ndarray],
               marks: np.ndarray) -> np.ndarray:
    """Those of ``others`` whose shingles (numbers into ``marks``) are similar to those of ``i``."""
    matches = np.zeros(len(others), np.int32)
    for n in range(STEP, HASHES + 1, STEP):
        matches += (values[others, n - STEP:n] == values[i, n - STEP:n]).sum(axis=1, dtype=np.int32)
        keep = matches >= FEWEST[n]
        others, matches = others[keep], matches[keep]
        if not len(others):
            return others
    marks[sets[i]] = True
    shared = np.array([np.count_nonzero(marks[sets[j]]) for j in others])
    marks[sets[i]] = False
    sizes = np.array([len(sets[j]) for j in others]) + len(sets[i])
    return others[shared >= MIN_SIMILARITY * (sizes - shared) - 1e-9]


def compare_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the texts of one task: doc_id, class_id, n_links.

    A task holds one chunk of a group, or two chunks, of which only pairs
    across are compared.
    """
    ids, chunks = rows["doc_id"].to_numpy(), rows["chunk"].to_numpy()
    hashes = [shingle_hashes(text) for text in rows["text"]]
    values = np.stack([minhashes(h) for h in hashes])
    known, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    sets = np.split(numbers, np.cumsum([len(h) for h in hashes])[:-1])
    marks = np.zeros(len(known), bool)
    across = rows["first"].iloc[0] != rows["second"].iloc[0]
    parent, links = list(range(len(ids))), np.zeros(len(ids), np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(ids)):
        others = np.arange(i + 1, len(ids))
        others = others[chunks[others] != chunks[i]] if across else others
        found = similar_to(i, others, values, sets, marks)
        links[i] += len(found)
        links[found] += 1
        for j in found:
            a, b = root(i), root(j)
            parent[max(a, b, key=ids.__getitem__)] = min(a, b, key=ids.__getitem__)
    return pd.DataFrame({"doc_id": ids, "class_id": ids[[root(i) for i in range(len(ids))]], "n_links": links})


def _band_rows(batches):
    for rows in batches:
        hashes = [shingle_hashes(text) for text in rows["text"]]
        yield pd.DataFrame({"digest": rows["digest"], "doc_id": rows["doc_id"], "size": [len(h) for h in hashes],
                            "bands": [band_hashes(minhashes(h)) if len(h) else None for h in hashes]})


def _count_shingles(batches):
    """In how many of a task's texts the shingles of each counter occur."""
    counts = np.zeros(COUNTERS, np.int64)
    for rows in batches:
        for text in rows["text"]:
            np.add.at(counts, shingle_hashes(text) % np.uint64(COUNTERS), 1)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"counter": seen, "n": counts[seen]})


def rarest_shingles(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The shingles of which two similar texts share at least one.

    Similar texts share at least four fifths of the shingles of either.  With all
    shingles in one order, here by frequency, the first shared one is
    therefore among the first fifth, and one more, of both texts.
    """
    often = frequency[shingles % np.uint64(COUNTERS)]
    n = len(shingles) - int(np.ceil(MIN_SIMILARITY * len(shingles) - 1e-9)) + 1
    first = np.lexsort((shingles, often))[:n]
    return shingles[first[often[first] > 1]].view(np.int64)


def _ties(texts: DataFrame, marks: str) -> DataFrame:
    """Tie texts that share an element of the array ``marks`` to the smallest of them."""
    marked = texts.select(F.explode(marks).alias("mark"), "text_id")
    smallest = marked.groupBy("mark").agg(
        F.min("text_id").alias("first_id"), F.max("text_id").alias("last_id")).where("first_id < last_id")
    return marked.join(smallest, "mark").select("text_id", "first_id")


def split_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Groups of ``texts`` (doc_id, text) that share one of their rarest shingles: node, component.

    Similar texts are in one group; texts that share none have no row.
    """
    counts = texts.mapInPandas(_count_shingles, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counts["counter"]] = counts["n"]

    def rarest(batches):
        for rows in batches:
            yield pd.DataFrame({"text_id": rows["doc_id"], "rare": [
                rarest_shingles(shingle_hashes(text), frequency) for text in rows["text"]]})

    return connected_components(_ties(stored(
        texts.select("doc_id", "text").mapInPandas(rarest, "text_id bigint, rare array<bigint>"), "rare-shingles"), "rare"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    ``docs`` has doc_id and text; other columns are ignored.  Documents are in
    one class if a chain of similar texts joins them; class_id is the smallest
    doc_id in it.  n_links counts the other texts that are similar to the
    document's; copies of one text count once.  Texts without a word, null ones
    included, are similar to none, each a class of its own.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    bands = stored(
        digests.mapInPandas(_band_rows, "digest string, doc_id bigint, size bigint, bands array<bigint>")
        .groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.first("size").alias("size"),
                               F.first("bands").alias("bands")), "bands")

    groups = stored(connected_components(_ties(bands, "bands")), "groups")
    large = groups.groupBy("component").count().where(F.col("count") > CHUNK).select("component")
    spread = stored(groups.join(large, "component", "left_semi").select(F.col("node").alias("doc_id")), "large-groups")
    if not spread.isEmpty():
        groups = stored(groups.join(large, "component", "left_anti").select("node", "component").union(
            split_by_rare_shingles(texts.join(small_enough(spread), "doc_id"))), "split-groups")
    chunks = groups.join(bands.select(F.col("text_id").alias("node"), "size"), "node").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / CHUNK), F.ceil(F.sum("size") / CHUNK_SHINGLES)).cast("int").alias("n_chunks"))

    member = (groups.join(chunks, "component")
              .withColumn("chunk", F.pmod(F.xxhash64("node"), "n_chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
              .select(F.col("node").alias("doc_id"), "component", "chunk",
                      F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")))
    compared = stored(
        texts.join(small_enough(stored(member, "members")), "doc_id")
        .groupBy("component", "first", "second")
        .applyInPandas(compare_chunk, "doc_id bigint, class_id bigint, n_links bigint"), "compared")
    classes = connected_components(compared.select("doc_id", "class_id")).select(
        F.col("node").alias("text_id"), F.col("component").alias("class_id"))
    linked = (compared.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("n_links").alias("n_links"))
              .join(classes, "text_id"))

    same = digests.select("doc_id", "digest").join(
        bands.select("digest", "text_id", F.col("bands").isNull().alias("is_blank")), "digest")
    text_id = F.when(F.col("is_blank"), F.col("doc_id")).otherwise(F.col("text_id"))
    return same.select("doc_id", text_id.alias("text_id")).join(linked, "text_id", "left").select(
        "doc_id", F.coalesce("class_id", "text_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
