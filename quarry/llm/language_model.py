"""A probabilistic suffix tree that scores texts.

A text is a sequence of symbols: the bytes of its words (A-Z in lower case,
split at ASCII white space) with one space between words, and one end.  The
states of the tree are contexts of zero to five symbols, which run across the
borders of words.  A context is a state if it is seen often enough and if what
follows it differs from what follows its suffix without the first symbol.  The
distribution of a state is smoothed with that of its suffix, down to single
symbols, so every text has a probability.  Each symbol is predicted by the
longest state that ends before it.

The tree grows with the corpus, so no machine holds all of it.  Each block of
documents lists its distinct grams (a context and the symbol after it), as it
lists its distinct words (see wordlists).  The lists are cut by the last
symbols of the context, so a part has every longer state that its grams need;
it scores them, and the scores go back to the blocks.  Only the states shorter
than the cut are sent everywhere: the alphabet bounds them, not the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.wordlists import LIST, SLICE_BLOCKS, in_parts, into_blocks, numbers, packed, pressed, texts_of, unpacked

DEPTH = 5
# Grams are cut into parts by so many symbols before the last one.
CUT = 3
# A state is seen at least this many times, however large the corpus is.
MIN_COUNT = 16
# Kullback-Leibler divergence, in nats, from the suffix's distribution.
MIN_DIVERGENCE = 0.01
# Weight, in counts, of the suffix's distribution in a state's own.
PRIOR = 4.0
# The end of a text, which no word holds; a text is preceded by ends.
END = b"\n"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol of the texts, the gram that ends with it, packed into a
    number; and the number of symbols of each text."""
    spelt = [b" ".join(words) for words in texts]
    data = END * DEPTH + b"".join([text + END * DEPTH for text in spelt])
    sizes = np.fromiter(map(len, spelt), np.int64, len(spelt)) + 1
    # Of the ends between two texts, only the first is a symbol of a text.
    symbols = np.ones(len(data) - DEPTH, bool)
    last = np.cumsum(sizes + DEPTH - 1) - DEPTH
    for k in range(1, DEPTH):
        symbols[last + k] = False
    # The eight bytes from each place on, read as one number, less those after the gram.
    eight = np.ndarray(len(symbols), ">u8", data + bytes(8), strides=(1,))
    return (eight[symbols] >> (8 * (7 - DEPTH))).astype(np.int64), sizes


def ending(grams: np.ndarray, length: int) -> np.ndarray:
    """The grams with only ``length`` symbols of context."""
    return grams & ((1 << (8 * (length + 1))) - 1)


def add_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and the sum of the counts of each."""
    distinct, place = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def gram_parts(grams: np.ndarray, n_parts: int) -> list[tuple[int, np.ndarray]]:
    """The parts that distinct grams belong to, each with the places of its grams."""
    part = (ending(grams >> 8, CUT - 1) * 2654435761 >> 12) % n_parts
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, first[1:]), strict=True)) if len(grams) else []


def predict(grams: np.ndarray, counts: np.ndarray, lengths: range,
            p: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each gram's last symbol under the longest state before it.

    ``grams`` are distinct and hold all those with the same context of the
    first of ``lengths``.  ``p`` and ``share`` are the probability and the
    unsmoothed share of the symbol after the next shorter context; both are
    returned for the last of ``lengths``.
    """
    for length in lengths:
        known, first, place = np.unique(ending(grams, length), return_index=True, return_inverse=True)
        contexts, context = np.unique(known >> 8, return_inverse=True)
        n, shorter, p = np.bincount(place, counts, len(known)), share[first], p[first]
        seen = np.bincount(context, n, len(contexts))
        own = n / np.maximum(seen, 1)[context]
        nats = np.zeros(len(known))
        np.log(own / np.where(n > 0, shorter, 1), out=nats, where=n > 0)
        state = (seen >= MIN_COUNT) & (np.bincount(context, own * nats, len(contexts)) >= MIN_DIVERGENCE)
        p = np.where(state[context], (n + PRIOR * p) / (seen[context] + PRIOR), p)[place]
        share = own[place]
    return p, share


def short_states(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams with contexts shorter than CUT: the gram, its probability and its share."""
    symbols, place = np.unique(ending(grams, 0), return_inverse=True)
    n, total = np.bincount(place, counts, len(symbols))[place], counts.sum()
    return grams, *predict(grams, counts, range(1, CUT), (n + 1) / (total + 256), n / max(total, 1))


def score_texts(docs: DataFrame, for_training: Column) -> DataFrame:
    """Score every whole text with a tree trained on those ``for_training``.

    ``docs`` has doc_id and text; a null text counts as empty.  The result:

    - doc_id, n_tokens; n_known: tokens (words and the end) that occur in the training texts
    - train_tokens: number of tokens in the training texts
    - base_score: log10 probability under add-one smoothed token frequencies
    - score: log10 probability under the suffix tree
    """
    blocks, n_blocks = into_blocks(docs, F.coalesce(for_training, F.lit(False)).alias("for_training"))

    def list_block(rows: pd.DataFrame) -> pd.DataFrame:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()
        texts = [words_of(text) for text in texts_of(rows)]
        learn = rows["for_training"].to_numpy(bool)
        for text, learnt in zip(texts, learn, strict=True):
            (counts if learnt else others).update(text)
        block = int(rows["block"].iloc[0])
        lists = [(False, part, block // SLICE_BLOCKS, block, packed(words),
                  pressed(np.array([counts[w] for w in words], "<i8")))
                 for part, words in in_parts(counts.keys() | others, n_blocks).items()]
        grams, sizes = grams_of(texts)
        learnt = np.repeat(learn, sizes)
        seen, n = np.unique(grams[learnt], return_counts=True)
        unseen = np.setdiff1d(grams[~learnt], seen)
        grams, n = add_counts(np.concatenate([seen, unseen]), np.concatenate([n, np.zeros(len(unseen), np.int64)]))
        lists += [(True, part, block // SLICE_BLOCKS, block, pressed(grams[at]), pressed(n[at]))
                  for part, at in gram_parts(grams, n_blocks)]
        return pd.DataFrame(lists, columns=["is_gram", "part", "slice", "block", "words", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        is_gram = bool(rows["is_gram"].iloc[0])
        if is_gram:
            grams, counts = add_counts(np.concatenate([numbers(g, "<i8") for g in rows["words"]]),
                                       np.concatenate([numbers(c, "<i8") for c in rows["counts"]]))
            listed = pressed(grams)
        else:
            total: Counter[bytes] = Counter()
            for words, counts in zip(map(unpacked, rows["words"]), rows["counts"], strict=True):
                for word, n in zip(words, numbers(counts, "<i8").tolist(), strict=True):
                    total[word] += n
            listed, counts = packed(list(total)), np.fromiter(total.values(), "<i8", len(total))
        return pd.DataFrame([(is_gram, rows["part"].iloc[0], listed, pressed(counts),
                              int(counts.sum()), int((counts > 0).sum()))],
                            columns=["is_gram", "part", "words", "counts", "n_tokens", "n_words"])

    def shorten(batches):
        for rows in batches:
            for grams, counts in zip(rows["words"], rows["counts"], strict=True):
                short, n = add_counts(ending(numbers(grams, "<i8"), CUT - 1), numbers(counts, "<i8"))
                yield pd.DataFrame({"gram": short, "n": n})

    sums = "is_gram boolean, part int, words binary, counts binary, n_tokens bigint, n_words bigint"
    lists = stored(blocks.groupBy("block").applyInPandas(list_block, f"is_gram boolean, {LIST}, counts binary"), "lists")
    totals = stored(lists.groupBy("is_gram", "part", "slice").applyInPandas(add_up, sums)
                    .groupBy("is_gram", "part").applyInPandas(add_up, sums), "totals")
    n_texts = docs.where(for_training).count()
    words = totals.where("not is_gram").agg(F.sum("n_tokens"), F.sum("n_words")).first()
    n_tokens, n_words = (words[0] or 0) + n_texts, (words[1] or 0) + (n_texts > 0)
    short = (totals.where("is_gram").select("words", "counts").mapInPandas(shorten, "gram bigint, n bigint")
             .groupBy("gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram"))
    known_short = short_states(short["gram"].to_numpy(np.int64), short["n"].to_numpy(np.int64))

    def answer(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        counts, answers = numbers(known["counts"].iloc[0], "<i8"), []
        if known["is_gram"].iloc[0]:
            grams = numbers(known["words"].iloc[0], "<i8")
            short, p, share = known_short
            place = np.searchsorted(short, ending(grams, CUT - 1))
            scores = np.log10(predict(grams, counts, range(CUT, DEPTH + 1), p[place], share[place])[0])
            answers = [pressed(scores[np.searchsorted(grams, numbers(asked, "<i8"))].astype("<f4"))
                       for asked in rows["words"]]
        else:
            values = dict(zip(unpacked(known["words"].iloc[0]), counts.tolist(), strict=True))
            answers = [pressed(np.array([values[word] for word in unpacked(asked)], "<i8")) for asked in rows["words"]]
        return rows[["is_gram", "block", "part"]].assign(answers=answers)

    def score_block(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = [words_of(text) for text in texts_of(rows)]
        grams, sizes = grams_of(texts)
        place, distinct = pd.factorize(grams)
        order = np.argsort(distinct)
        places, scores = dict(gram_parts(distinct[order], n_blocks)), np.zeros(len(distinct))
        for part, found in answers.loc[answers["is_gram"], ["part", "answers"]].itertuples(index=False):
            scores[order[places[part]]] = numbers(found, "<f4")
        likelihood = np.add.reduceat(scores[place], np.cumsum(sizes) - sizes)

        answers = answers[~answers["is_gram"]]
        parts = in_parts({word for text in texts for word in text}, n_blocks)
        order = [word for part in answers["part"] for word in parts[part]]
        place = dict(zip(order, range(len(order)), strict=True))
        counts = np.concatenate([numbers(c, "<i8") for c in answers["answers"]] or [np.empty(0)])
        logs = np.log10(counts + 1)
        out = []
        for doc_id, text, score in zip(rows["doc_id"], texts, likelihood, strict=True):
            at = np.fromiter(map(place.__getitem__, text), np.int64, len(text))
            out.append((doc_id, len(text) + 1, int((counts[at] > 0).sum()) + int(n_texts > 0),
                        logs[at].sum() + np.log10(n_texts + 1) - (len(text) + 1) * np.log10(n_tokens + n_words + 1),
                        score))
        return pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    slices = F.explode(F.sequence(F.lit(0), F.lit((n_blocks - 1) // SLICE_BLOCKS)))
    keys = ["is_gram", "part", "slice"]
    answers = (lists.groupBy(*keys)
               .cogroup(totals.select("is_gram", "part", slices.alias("slice"), "words", "counts").groupBy(*keys))
               .applyInPandas(answer, "is_gram boolean, block int, part int, answers binary"))
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score_block, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("bigint"))
