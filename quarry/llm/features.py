"""Splitting labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds."""
    return (F.crc32(doc_id.cast("string")) % folds).cast("int")
