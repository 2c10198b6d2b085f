"""A toxicity score from character n-grams weighted by naive Bayes.

Every text is the set of the sequences of five and of eight characters in its
words, in lower case.  Over all labelled texts, a sequence's log-count ratio tells
how much more often toxic texts have it than others.  Every sequence whose ratio is
sure enough becomes a feature with this ratio as value, so their number grows
with the labels.  A logistic regression weighs them by one common weight and a
difference for each: naive Bayes for sequences that are rare in the rows it is
fitted on, a discriminative fit for the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (5, 8)
BUCKETS = 2**20
SMOOTHING = 1.0
# How many standard errors a sequence's counts are away from those by chance at least.
CERTAINTY = 3.0
# Labelled rows the regression is fitted on at most (drawn by a hash of their ids);
# the ratios use all labelled rows.
TRAINING_ROWS = 20_000
PENALTY = 1e-4
STEPS, RATE = 100, 0.02
# Texts that a step of the fit handles at a time.
BLOCK = 1000


def sequences(text: str | None) -> np.ndarray:
    """Hashes, below BUCKETS and each once, of the character sequences within a text's words.

    The sign before and the sign after a word count as part of it, so that its
    first and last letters differ from inner ones.
    """
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gaps = np.cumsum(data <= 32)
    found = []
    for size in SIZES:
        n = len(data) - size + 1
        if n > 0:
            packed = np.zeros(n, np.uint64)
            for k in range(size):
                packed = packed * np.uint64(0x100000001B3) + data[k:n + k]
            within = gaps[size - 2:n + size - 2] == gaps[:n]
            found.append((packed[within] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44))
    return np.unique(np.concatenate(found).astype(np.int32)) if found else np.empty(0, np.int32)


def _count(batches):
    """A task's number of toxic and of other texts with each sequence; bucket -1 counts texts."""
    counts, texts = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
    for rows in batches:
        for text, label in zip(rows["text"], rows["label"], strict=True):
            counts[label, sequences(text)] += 1
            texts[label] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": np.r_[-1, seen], "others": np.r_[texts[0], counts[0, seen]],
                        "toxic": np.r_[texts[1], counts[1, seen]]})


class ToxicityModel:
    """Weights of character sequences; ``score`` gives the probability that a text is toxic."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, base: float):
        self.buckets, self.weights, self.base = buckets, weights, base
        self.table = None

    def __getstate__(self):
        return self.__dict__ | {"table": None}

    def score(self, text: str | None) -> float:
        if self.table is None:
            self.table = np.zeros(BUCKETS)
            self.table[self.buckets] = self.weights
        margin = self.base + self.table[sequences(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _fit(features: list[bytes], labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on texts given as packed feature numbers: a weight per feature, and the base.

    The last two parameters are the weight common to all features and the base;
    only the differences from the common weight are penalised.  Each step goes
    over the texts in blocks, which bounds the memory it takes.
    """
    n = len(values)
    blocks = [(b"".join(features[i:i + BLOCK]), [len(f) // 4 for f in features[i:i + BLOCK]], labels[i:i + BLOCK])
              for i in range(0, len(features), BLOCK)]
    weights, first, second = np.zeros(n + 2), np.zeros(n + 2), np.zeros(n + 2)
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for step in range(1, STEPS + 1):
        gradient = np.r_[PENALTY * weights[:n], 0.0, 0.0]
        full = values * (weights[:n] + weights[-2])
        for packed, sizes, truth in blocks:
            column, row = np.frombuffer(packed, np.int32), np.repeat(np.arange(len(sizes)), sizes)
            margin = weights[-1] + np.bincount(row, full[column], len(sizes))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - truth) / len(labels)
            slopes = np.bincount(column, error[row], n) * values
            gradient += np.r_[slopes, slopes.sum(), error.sum()]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        rate = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights -= rate * first / (np.sqrt(second) + 1e-8)
    return weights[:n] + weights[-2], float(weights[-1])


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled``: doc_id, text, label (1 toxic, 0 not).  Without rows all texts score 0.5."""
    counts = (labelled.select("text", "label").mapInPandas(_count, "bucket int, others bigint, toxic bigint")
              .groupBy("bucket").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")))
    texts = counts.where("bucket = -1").first()
    if texts is None or not texts["others"] + texts["toxic"]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    p = (F.col("toxic") + SMOOTHING) / (texts["toxic"] + 2 * SMOOTHING)
    q = (F.col("others") + SMOOTHING) / (texts["others"] + 2 * SMOOTHING)
    ratio = F.log(p / q)
    # The likelihood ratio of the counts against equal shares in both classes, as standard errors.
    seen = F.col("toxic") + F.col("others")
    share = texts["toxic"] / (texts["toxic"] + texts["others"])
    certainty = F.sqrt(2 * sum(F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) / (seen * part))).otherwise(0.0)
                               for name, part in (("toxic", share), ("others", 1 - share))))
    # At most BUCKETS rows of two numbers.
    chosen = (counts.where((F.col("bucket") >= 0) & (certainty >= CERTAINTY))
              .select("bucket", ratio.alias("ratio")).orderBy("bucket").toPandas())
    number = np.full(BUCKETS, -1, np.int32)
    number[chosen["bucket"]] = range(len(chosen))

    def features(batches):
        for rows in batches:
            found = [number[sequences(text)] for text in rows["text"]]
            yield pd.DataFrame({"label": rows["label"], "features": [f[f >= 0].tobytes() for f in found]})

    # The hashes of ids are spread evenly, so this takes TRAINING_ROWS texts or a few more or less.
    share = min(1.0, TRAINING_ROWS / (texts["others"] + texts["toxic"]))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sample.select("text", "label").mapInPandas(features, "label int, features binary").toPandas()
    values = chosen["ratio"].to_numpy()
    weights, base = _fit(list(rows["features"]), rows["label"].to_numpy(float), values)
    return ToxicityModel(chosen["bucket"].to_numpy(), weights * values, base)


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the named column: the probability that a text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")
    return docs.withColumn(column, probability("text"))
