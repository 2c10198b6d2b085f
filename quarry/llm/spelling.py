"""Spelling variants: words that differ by one letter, tied to the most frequent.

Letters are dealt to groups.  One inserted, deleted or replaced letter changes a
word's counts of letters per group by a surplus of one in one group, a deficit of
one in another, or both.  So words are arranged in a trie by these counts, group
after group, and a word looks for its neighbours depth first: at each level it
goes on to the child with its own count, and may once go to the child with one
letter more and, after that, once to the child with one letter less.  Only words
in the leaves it reaches are compared with it letter by letter.  As the surplus
comes first, each pair is met from one of its words only.

The upper levels of the trie are keys of a shuffle: a word is sent to every part
that its budget reaches, and each part is searched by one task.  The number of
these levels follows from the number of words.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

# Runs of letters: the Latin ones of ASCII and its first extension.
RUN = "[A-Za-zÀ-ÿ]+"
GROUPS = 16
# Words of one part of the trie, unless all of them have the same counts.
PART_WORDS = 20_000
# Steps down the trie that are taken together.
TOGETHER = 200_000

_random = np.random.default_rng(97)
KEYS = _random.integers(1, 2**62, GROUPS)


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in every text: doc_id, word.  Only A to Z are lower-cased."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(RUN), F.lit(0))).alias("word"))


def deal_letters(frequency: dict[str, int]) -> dict[str, int]:
    """Letters to groups of about equal frequency; the first groups are the most frequent."""
    heap = [(0, group) for group in range(GROUPS)]
    group_of = {}
    for letter in sorted(frequency, key=lambda sign: (-frequency[sign], sign)):
        total, group = heapq.heappop(heap)
        group_of[letter] = group
        heapq.heappush(heap, (total + frequency[letter], group))
    return group_of


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, which is not shorter."""
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def reachable_parts(counts: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each word the keys of the parts it searches, its own first.

    The key of a part is a sum over its levels, so that moving one letter adds a
    constant to it.
    """
    own = (counts[:, :levels] * KEYS[:levels]).sum(axis=1)
    keys, usable = [own], [np.ones(len(own), bool)]
    for more in range(levels):
        keys.append(own + KEYS[more])
        usable.append(usable[0])
        for less in range(more + 1, levels):
            keys.append(own + KEYS[more] - KEYS[less])
            usable.append(counts[:, less] > 0)
    return [k[u] for k, u in zip(np.stack(keys, axis=1), np.stack(usable, axis=1), strict=True)]


class Trie:
    """Words by their counts of letters per group; no count, of searching words too, is above ``most``."""

    def __init__(self, counts: np.ndarray, most: int):
        self.base = most + 2
        self.children, node = [], np.zeros(len(counts), np.int64)
        for level in range(GROUPS):
            children, node = np.unique(node * self.base + counts[:, level], return_inverse=True)
            self.children.append(children)
        # The words of leaf i are words[first[i]:first[i + 1]].
        self.words = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.words], np.arange(len(self.children[-1]) + 1))

    def neighbours(self, counts: np.ndarray):
        """Yield searching words, words of the trie and the budget spent, for pairs within the budget."""
        start = np.arange(len(counts))
        stack = [(0, start, np.zeros_like(start), np.zeros_like(start))]
        while stack:
            level, word, node, spent = stack.pop()
            if len(word) > TOGETHER:
                half = len(word) // 2
                stack += [(level, word[s], node[s], spent[s]) for s in (slice(half), slice(half, None))]
            elif level == GROUPS:
                sizes = self.first[node + 1] - self.first[node]
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield (np.repeat(word, sizes), self.words[np.repeat(self.first[node], sizes) + place],
                       np.repeat(spent, sizes))
            else:
                own, reached = counts[word, level], []
                for change, allowed in ((0, spent >= 0), (1, spent == 0), (-1, (spent == 1) & (own > 0))):
                    w, key = word[allowed], node[allowed] * self.base + own[allowed] + change
                    child = np.searchsorted(self.children[level], key)
                    there = self.children[level][np.minimum(child, len(self.children[level]) - 1)] == key
                    reached.append((w[there], child[there], spent[allowed][there] + abs(change)))
                stack.append((level + 1, *[np.concatenate(parts) for parts in zip(*reached, strict=True)]))


def search_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbours among the words of one part and those that search it, each pair in both directions."""
    counts = np.stack(rows["counts"])
    at_home = np.flatnonzero(rows["place"] == 0)
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(at_home):
        for asking, found, spent in Trie(counts[at_home], int(counts.max())).neighbours(counts):
            found = at_home[found]
            # Words of one leaf meet from both sides; the smaller one reports the pair.
            near = np.array([one_letter_apart(a, b) and (s > 0 or a < b) for a, b, s in zip(
                words[asking], words[found], spent.tolist(), strict=True)], bool)
            first.append(asking[near])
            second.append(found[near])
    a, b = np.concatenate(first + second), np.concatenate(second + first)
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that are one letter apart, both ways round: word, near, near_n.

    ``words`` is a stored table of distinct words and their frequency n.
    """
    letters = words.select(F.explode(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))).alias("letter"))
    group_of = deal_letters(dict(letters.groupBy("letter").count().collect()))

    @F.pandas_udf("array<int>")
    def count_groups(column: pd.Series) -> pd.Series:
        place = np.repeat(np.arange(len(column)), column.str.len())
        groups = np.fromiter((group_of[letter] for word in column for letter in word), np.int64, len(place))
        return pd.Series(list(np.bincount(place * GROUPS + groups, minlength=len(column) * GROUPS).reshape(-1, GROUPS)))

    counted = stored(words.select("word", "n", count_groups("word").alias("counts")), "letter-counts")
    levels, largest = 0, counted.count()
    while largest > PART_WORDS and levels < GROUPS:
        levels += 1
        part = F.slice("counts", 1, levels).alias("part")
        largest = counted.groupBy(part).count().agg(F.max("count")).first()[0]

    @F.pandas_udf("array<bigint>")
    def parts_of(counts: pd.Series) -> pd.Series:
        return pd.Series(reachable_parts(np.stack(counts), levels))

    return (counted.select("word", "n", "counts", F.posexplode(parts_of("counts")).alias("place", "part"))
            .groupBy("part").applyInPandas(search_part, "word string, near string, near_n bigint"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word, form to the last form of each word: word, root.

    A form is at least twice as frequent as its word, so there are no circles;
    each turn doubles the steps taken.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(onward, "root", "left").select("word", "root", "next"), "forms")
        ends = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return ends


def group_variants(runs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Each word with the more frequent word it is a variant of.

    ``runs`` has one row per occurrence of a word, in column word; other columns
    are ignored, null words too.  Words need ``min_letters`` letters and
    ``min_count`` occurrences.  Returns word, form (the most frequent word one
    letter apart, if at least twice as frequent; of equally frequent ones the
    smallest), root (the last word reached by going from form to form; a word
    without form is its own), n (occurrences), n_near (words one letter apart)
    and form_n (occurrences of the form).
    """
    words = stored(runs.where(F.char_length("word") >= min_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")).alias("best")), "near-words")
    roots = last_forms(found.where("best IS NOT NULL").select("word", F.col("best.near").alias("form")))
    return found.join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", (-F.col("best.less")).alias("form_n"))
