"""Ranking operators: top k per group and top k overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` with a gap-free
    rank (1, 2, ...).  ``row_number() <= n`` lets Spark insert a partial
    per-group limit before the shuffle, so each group sends at most ``n``
    rows per input partition."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall with a gap-free rank.  The limit runs as a
    distributed take-ordered step first; only ``n`` rows are then ranked."""
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))
