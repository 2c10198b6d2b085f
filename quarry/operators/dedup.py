"""Keep one row per key by an explicit order.

Implemented as a grouped ``min``/``max`` over a struct of the order terms
followed by the values, instead of ``row_number`` over a window.  Struct
comparison is lexicographic with NULL smallest, so the order terms decide and
the values break any remaining tie deterministically.  The aggregate runs a
partial (map-side) step before the shuffle, so a key holding a large share of
the rows is reduced to one candidate per input partition before it moves: a
hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             values: Sequence[str], pick: str = "min") -> DataFrame:
    """One row per ``keys`` group: the row whose ``order`` struct is smallest
    (``pick='min'``) or largest (``pick='max'``); ties fall to ``values``
    compared in order, NULL smallest.  NULL keys form one group.

    Descending terms inside a ``min`` (or ascending inside a ``max``) are
    written by the caller as negated numbers.
    """
    packed = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(v) for v in values]).alias("v"))
    agg = F.min(packed) if pick == "min" else F.max(packed)
    # Key columns come from the grouping itself, so the optimizer knows the
    # result is unique on them (and can drop a left join that reads nothing
    # from this side).
    return df.groupBy(*keys).agg(agg.alias("w")).select(*[
        F.col(c) if c in keys else F.col(f"w.v.{c}").alias(c) for c in values])


def neg_micros(ts: Column | str) -> Column:
    """Negated microseconds since the epoch: a later time sorts first in ``min``."""
    return -F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
