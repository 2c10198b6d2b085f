"""Byte-level BPE: texts to token ids and back.

A pre-token's ids depend on its text alone, so each distinct one is encoded
once for the whole corpus and its ids are joined back (see wordlists).  The
unit exchanged is a run of signs without white space, with one space before it
if there is one: pre-tokens never cross its borders.  Decoding joins the ids to
the table of token bytes, which has one row per id of the vocabulary.

Ids are stored as unsigned 32-bit numbers, little-endian, one after the other:
``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordlists import LIST, SLICE_BLOCKS, in_parts, into_blocks, numbers, packed, pressed, texts_of, unpacked

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it, which the pattern's \s stands for.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Ids that are decoded together.
TOGETHER = 50_000
RUN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _distinct(runs: Iterable[list[str]]) -> list[bytes]:
    return [run.encode() for run in set(chain.from_iterable(runs))]


def numbered_runs(texts: Iterable[str]) -> tuple[dict[str, int], list[np.ndarray]]:
    """The distinct runs of a block with their numbers, and each text as the numbers of its runs.

    A block has millions of runs but few distinct ones, so only those are kept as text.
    """
    number_of: defaultdict[str, int] = defaultdict()
    number_of.default_factory = number_of.__len__
    return number_of, [np.fromiter(map(number_of.__getitem__, RUN.findall(text)), np.uint32) for text in texts]


class TokenBytes:
    """The table of token bytes: all of them in one row, and where each id's begin and end."""

    def __init__(self, ranks: dict[bytes, int]):
        token_of = {rank: token for token, rank in ranks.items()}
        tokens = [token_of.get(rank, b"") for rank in range(max(token_of, default=-1) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: bytes) -> bytes:
        """What the ids stand for, joined some thousands at a time."""
        def some(ids: np.ndarray) -> bytes:
            sizes = self.sizes[ids]
            shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
            return self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()

        numbered = np.frombuffer(ids, "<u4")
        return b"".join(some(numbered[i:i + TOGETHER]) for i in range(0, len(numbered), TOGETHER))


def encode(docs: DataFrame, ranks: dict[bytes, int], with_decoded: bool = True) -> DataFrame:
    """Token ids of every whole text and back: doc_id, ids, n_tokens, decoded, is_exact.

    ``docs`` has doc_id and text; other columns are ignored.  The ids are those
    of the tiktoken library without special tokens.  A null or empty text has
    none.  decoded holds the bytes that the ids stand for; is_exact tells whether
    they are the text's.  Without ``with_decoded`` the ids are decoded and compared
    too, but the bytes are not returned, which saves memory.
    """
    blocks, n_blocks = into_blocks(docs)
    token_bytes = TokenBytes(ranks)
    narrow = "<u2" if max(ranks.values()) < 2**16 else "<u4"

    def list_words(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        parts = in_parts(_distinct(map(RUN.findall, texts_of(rows))), n_blocks)
        return pd.DataFrame([(part, block // SLICE_BLOCKS, block, packed(words)) for part, words in parts.items()],
                            columns=["part", "slice", "block", "words"])

    def encode_words(rows: pd.DataFrame) -> pd.DataFrame:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        answers = []
        for part, block, words in zip(rows["part"], rows["block"], map(unpacked, rows["words"]), strict=True):
            for word in words:
                if word not in known:
                    known[word] = encoding.encode_ordinary(word.decode())
            ids = [known[word] for word in words]
            answers.append((block, part, pressed(np.array([len(i) for i in ids], "<u4")),
                            pressed(np.array([i for word in ids for i in word], narrow))))
        return pd.DataFrame(answers, columns=["block", "part", "lengths", "ids"])

    def reassemble(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        number_of, numbered = numbered_runs(texts_of(rows))
        parts = in_parts(map(str.encode, number_of), n_blocks)
        ids_of = [b""] * len(number_of)
        for part, lengths, ids in zip(answers["part"], answers["lengths"], answers["ids"], strict=True):
            ids = numbers(ids, narrow).astype("<u4").tobytes()
            ends = (np.cumsum(numbers(lengths, "<u4")) * 4).tolist()
            for word, start, end in zip(parts[part], [0, *ends], ends, strict=False):
                ids_of[number_of[word.decode()]] = ids[start:end]
        joined = [b"".join(map(ids_of.__getitem__, found.tolist())) for found in numbered]
        encoded = pd.DataFrame({"doc_id": rows["doc_id"], "ids": joined, "n_tokens": [len(ids) // 4 for ids in joined]})
        decoded = map(token_bytes.join, joined)
        if with_decoded:
            decoded = encoded["decoded"] = [*decoded]
        encoded["is_exact"] = [text.encode() == data for text, data in zip(texts_of(rows), decoded, strict=True)]
        return encoded

    answers = (blocks.groupBy("block").applyInPandas(list_words, LIST)
               .groupBy("part", "slice").applyInPandas(
                   encode_words, "block int, part int, lengths binary, ids binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        reassemble, "doc_id bigint, ids binary, n_tokens bigint, "
                    + "decoded binary, " * with_decoded + "is_exact boolean")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes that the ids of column ids stand for; null ids stay null.

    The bytes are UTF-8 if the ids encode a whole text.
    """
    token_bytes = TokenBytes(ranks)

    @F.pandas_udf("binary")
    def join(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: None if ids is None else token_bytes.join(ids))

    return encoded.withColumn("decoded", join("ids"))
