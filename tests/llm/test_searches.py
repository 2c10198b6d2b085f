"""Lexical search, spelling variants and the hash forest against brute force.

All texts, words and vectors are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hash_forest, lexical_search, spelling

# ------------------------------------------------------- lexical search


def documents(spark, texts):
    """Texts with ids from 0, and columns whose names the search uses itself."""
    return spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, terms string, n int")


def ranked(texts, items, k):
    """Every document scored for every item, term by term."""
    def terms(text):
        return [re.sub("[A-Z]", lambda sign: sign[0].lower(), t) for t in re.findall(
            "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [Counter(terms(text)) for text in texts]
    n_docs, length = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    rows = set()
    for item_id, text in items:
        scores = {}
        for doc_id, count in enumerate(counts):
            m = 75 + 25 * sum(count.values()) * n_docs // max(length, 1)
            scores[doc_id] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1)))
                * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text) if count[t])
        best = sorted((d for d in scores if scores[d] > 0), key=lambda d: (-scores[d], d))[:k]
        rows |= {(item_id, rank, d, scores[d]) for rank, d in enumerate(best, 1)}
    return rows


def test_lexical_search_equals_brute_force(spark):
    draw = random.Random(5)
    known = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "Ab9"]
    texts = [" ".join(draw.choices(known, range(len(known), 0, -1), k=draw.randrange(1, 40))) for _ in range(300)]
    texts += [texts[3]] * 30 + [None, "", "...", "w59 " * 20_000, "unheard-of"]
    items = [(i, " ".join(draw.choices(known, k=8))) for i in range(12)] + [(50, "w1 w1 nowhere"), (51, "nowhere"), (52, "")]
    table = spark.createDataFrame([(*item, 1) for item in items] + [(53, None, 1)], "item_id bigint, text string, score int")
    found = lexical_search.rank_documents(documents(spark, texts), table, k=7)
    assert {tuple(row) for row in found.collect()} == ranked(texts, items, 7)


def test_lexical_search_in_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    texts, items = ["a b c", "b c d", "x", "d d a"], [(i, text) for i, text in enumerate(["a", "b d", "c", "x a", "d", "b", "a c"])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert {tuple(row) for row in lexical_search.rank_documents(documents(spark, texts), table).collect()} == (
        ranked(texts, items, 20))


def test_lexical_search_of_nothing(spark):
    table = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.rank_documents(documents(spark, []), table).isEmpty()
    assert lexical_search.rank_documents(documents(spark, ["a"]), table.limit(0)).isEmpty()


# --------------------------------------------------------------- spelling


def is_near(a, b):
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(count):
    """Near words by comparing every word with every other."""
    rows = set()
    near = {w: [v for v in count if abs(len(v) - len(w)) < 2 and is_near(w, v)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: f for w, f in form.items() if f and count[f] >= 2 * count[w]}
    for word in count:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, count[word], len(near[word]), count.get(form.get(word))))
    return rows


@pytest.mark.parametrize("part_words", [20_000, 40])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = random.Random(8)
    words = {"".join(draw.choices("abcdeé", k=draw.randrange(5, 8))) for _ in range(400)}
    words |= {"abcde" * 2_000, "abcde" * 2_000 + "f", "listen", "silent", "listens"}
    count = {word: draw.choice([3, 4, 7, 20, 45, 100]) for word in sorted(words)}
    runs = spark.createDataFrame([(w, n, "x") for w, n in count.items()] + [("seldom", 2, "x"), ("abc", 9, "x"), (None, 9, "x")],
                                 "word string, n int, near string")
    runs = runs.select("word", "near", F.explode(F.sequence(F.lit(1), "n")).alias("counts"))
    assert {tuple(row) for row in spelling.group_variants(runs).collect()} == variants(count)


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Don't É1é"), (2, None), (3, ""), (4, "12")], "doc_id bigint, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "don"), (1, "t"), (1, "É"), (1, "é")]
    assert spelling.group_variants(spelling.letter_runs(docs)).isEmpty()


# ------------------------------------------------------------ hash forest


def recall(spark, table, k):
    """Share of the true k nearest that are found; checks ranks and scores of all that are returned."""
    rows = [(i, [float(x) for x in v], 1.5, "x") for i, v in enumerate(table)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, score double, part string")
    found = {}
    for query, rank, vec_id, score in hash_forest.nearest_vectors(
            vectors, F.col("vec_id") % 20 == 0, k).collect():
        found.setdefault(query, {})[rank] = (-score, vec_id)
    hits = total = 0
    for query in range(0, len(table), 20):
        scores = (table * table[query]).sum(axis=1)
        best = sorted((-scores[i], i) for i in range(len(table)) if i != query)[:k]
        ranks = found[query]
        assert sorted(ranks) == list(range(1, len(best) + 1))
        assert [ranks[r] for r in sorted(ranks)] == sorted(ranks.values())
        assert all(math.isclose(-s, scores[i]) for s, i in ranks.values())
        hits, total = hits + len({i for _, i in ranks.values()} & {i for _, i in best}), total + len(best)
    return hits / total


@pytest.mark.parametrize("part_vectors", [8192, 100])
def test_hash_forest_finds_the_nearest(spark, monkeypatch, part_vectors):
    monkeypatch.setattr(hash_forest, "VECTORS", part_vectors)
    monkeypatch.setattr(hash_forest, "QUERIES", 40)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16)) * draw.uniform(0.5, 2, (40, 1))
    near = centres[draw.integers(0, 40, 1500)] + draw.standard_normal((1500, 16)) / 5
    near[200:700] = near[100]
    assert recall(spark, near, 10) > 0.9
    assert recall(spark, draw.standard_normal((1000, 16)), 10) > 0.9


def test_hash_forest_with_few_or_unusable_vectors(spark):
    assert recall(spark, np.array([[1.0, 2.0], [0.5, 0.0], [-1.0, 3.0]]), 20) == 1
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, []), (6, [2.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<float>")
    assert [tuple(r) for r in hash_forest.nearest_vectors(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 6, 2.0)]
    assert hash_forest.nearest_vectors(vectors.limit(0), F.lit(True)).isEmpty()
