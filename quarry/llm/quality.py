"""A quality score learnt from labelled documents.

Each text is described by some twenty numbers (lengths, shares of kinds of
signs, repetition).  Random Fourier features turn them into cosines whose
inner products approximate a Gaussian kernel, so that a linear fit on them can
follow curved borders.  The fit is a ridge regression: tasks add up their part
of the normal equations, which are small whatever the number of documents.  An
isotonic regression on labelled documents kept out of the fit turns the fitted
values into probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSINES = 256
WIDTH = 4.0
RIDGE = 1.0
BINS = 200

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_GROUPS = np.stack([
    _LETTERS,
    np.isin(np.arange(256), range(65, 91)),
    np.isin(np.arange(256), range(48, 58)),
    np.isin(np.arange(256), list(b".,;:'\"?()-")),
    np.isin(np.arange(256), list(b"#$%&*|<>{}[]=+_\\/@^~`")),
    np.isin(np.arange(256), list(b"!")),
    np.arange(256) == 10,
]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The numbers that describe a text; those of an empty one are all defined."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    kinds = set(words)
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    shares = _GROUPS @ counts / size
    seen = counts[counts > 0] / size
    return [
        np.log1p(len(words)), np.log1p(len(lines)), *shares, *np.sqrt(shares),
        lengths.mean(), lengths.std(), np.log(len(kinds) + 1) / np.log(n + 1.5),
        1 - len(set(lines)) / len(lines), np.sqrt(n) / np.sqrt(len(lines)),
        float(-(seen * np.log(seen)).sum()),
    ]


N_STATISTICS = len(statistics(""))


def _cosines(described: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The random Fourier features, with a constant and the numbers themselves."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (N_STATISTICS, COSINES))
    z = np.clip((described - centre) / scale, -8, 8)
    waves = np.cos(z @ directions + random.uniform(0, 2 * np.pi, COSINES)) * np.sqrt(2 / COSINES)
    return np.hstack([np.ones((len(z), 1)), z / 8, waves])


def describe(docs: DataFrame) -> DataFrame:
    """Add column ``described``: the statistics of column text."""
    @F.pandas_udf("array<double>")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)
    return docs.withColumn("described", numbers("text"))


def _normal_equations(batches, centre, scale):
    """A task's sum of x xT (one row per row number) and x y (as the last column)."""
    total = None
    for rows in batches:
        if len(rows):
            x = _cosines(np.stack(rows["described"]), centre, scale)
            part = x.T @ np.hstack([x, rows["label"].to_numpy(float)[:, None]])
            total = part if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})


class QualityModel:
    """A fitted model; ``score`` turns statistics into probabilities of label 1."""

    def __init__(self, centre, scale, weights, steps, levels):
        self.centre, self.scale, self.weights = centre, scale, weights
        self.steps, self.levels = steps, levels

    def fitted(self, described: np.ndarray) -> np.ndarray:
        return _cosines(described, self.centre, self.scale) @ self.weights

    def score(self, described: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(described), self.steps, self.levels)


def _isotonic(values, positives, totals):
    """Pool adjacent bins until the share of positives never falls."""
    pools = []
    for value, positive, total in zip(values, positives, totals, strict=True):
        pools.append([[value], positive, total])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    steps = [v for pool in pools for v in (pool[0][0], pool[0][-1])]
    levels = [(pool[1] + 0.5) / (pool[2] + 1) for pool in pools for _ in range(2)]
    return np.array(steps) + np.arange(len(steps)) * 1e-12, np.maximum.accumulate(levels)


def train(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled``: described, label (0 or 1), for_calibration (boolean).

    Without labelled rows the model scores every text 0.5.
    """
    place = F.posexplode("described").alias("place", "value")
    moments = labelled.select(place).groupBy("place").agg(F.avg("value"), F.stddev_pop("value")).collect()
    centre, scale = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
    for i, mean, deviation in moments:
        centre[i], scale[i] = mean, max(deviation, 1e-6)
    size = COSINES + N_STATISTICS + 1
    if not moments:
        return QualityModel(centre, scale, np.zeros(size), np.array([0.0]), np.array([0.5]))

    parts = labelled.where("NOT for_calibration").select("described", "label").mapInPandas(
        lambda batches: _normal_equations(batches, centre, scale), "row int, sums array<double>")
    added = parts.groupBy("row").applyInPandas(
        lambda rows: pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]}),
        "row int, sums array<double>").toPandas().sort_values("row")
    if added.empty:
        weights = np.zeros(size)
    else:
        sums = np.stack(added["sums"])
        weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(size), sums[:, -1])
    model = QualityModel(centre, scale, weights, None, None)

    @F.pandas_udf("double")
    def fitted(described: pd.Series) -> pd.Series:
        return pd.Series(model.fitted(np.stack(described)))

    bins = (labelled.where("for_calibration").select(fitted("described").alias("value"), "label")
            .groupBy(F.round(F.greatest(F.lit(-1), F.least(F.lit(2), "value")) * BINS).alias("bin"))
            .agg(F.avg("value").alias("value"), F.sum("label").alias("positives"), F.count("*").alias("n"))
            .orderBy("bin").collect())
    if bins:
        model.steps, model.levels = _isotonic([b["value"] for b in bins], [b["positives"] for b in bins],
                                              [b["n"] for b in bins])
    else:
        model.steps, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add column ``score``: the probability that a text is of quality 1; null counts as empty."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, N_STATISTICS)))
    return docs.withColumn("score", probability("text"))
