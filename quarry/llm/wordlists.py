"""Exchange of distinct words between blocks of documents and the whole corpus.

Work that depends on a word alone (its tokens, its count in the corpus) is done
once per distinct word, not once per occurrence:

1. Documents are dealt to blocks of a few million signs.
2. Each block lists its distinct words.  The list is cut by a hash of the word
   into parts, and a part of all blocks' lists meets in one task.
3. The task answers every list, word by word in the list's order, and the
   answers go back to the blocks, which look their words up by position.

Only distinct words are shuffled, packed together; the shuffle of the texts
into blocks is shared by steps 1 and 3.  Blocks, parts and slices (groups of
blocks that are answered together) grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIGNS = 8_000_000
SLICE_BLOCKS = 4096
# No UTF-8 text holds this byte.
BETWEEN = b"\xff"

LIST = "part int, slice int, block int, words binary"


def into_blocks(docs: DataFrame, *more: Column) -> tuple[DataFrame, int]:
    """Deal doc_id, text and ``more`` to blocks, and return the number of blocks too.

    Texts are compressed on the way (see texts_of); a null text becomes empty.
    """
    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor()
        return texts.map(lambda text: compressor.compress((text or "").encode()))

    signs = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = signs // BLOCK_SIGNS + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    return docs.select("doc_id", compressed("text").alias("text"), *more,
                       block.alias("block")).repartition(n_blocks, "block"), n_blocks


def texts_of(rows: pd.DataFrame) -> Iterator[str]:
    """The texts of a block's documents, one at a time."""
    decompressor = zstandard.ZstdDecompressor()
    return (decompressor.decompress(text).decode() for text in rows["text"])


def in_parts(words: Iterable[bytes], n_parts: int) -> dict[int, list[bytes]]:
    """Distinct words by part, each part in order: the same lists for the same words."""
    parts: dict[int, list[bytes]] = {}
    for word in sorted(words):
        parts.setdefault(crc32(word) % n_parts, []).append(word)
    return parts


def packed(words: list[bytes]) -> bytes:
    return pressed(BETWEEN.join(words))


def unpacked(words: bytes) -> list[bytes]:
    return zstandard.decompress(words).split(BETWEEN)


def pressed(values: bytes | np.ndarray) -> bytes:
    """Words or numbers, compressed for the shuffle."""
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes())


def numbers(values: bytes, kind: str) -> np.ndarray:
    """The numbers that were pressed."""
    return np.frombuffer(zstandard.decompress(values), kind)
