"""Written intermediate tables and joins with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

# Entries of ids or hashes that are sent to every executor at most (some 50 MB);
# larger tables are joined by a shuffle.
BROADCAST_ENTRIES = 1_000_000


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    What follows starts from the written table: it is computed once, and a
    lost executor loses none of it.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_enough(rows: DataFrame, entries: str = "1") -> DataFrame:
    """``rows``, a stored table of few short columns, marked for broadcast if it is small.

    ``entries`` is the size of a row, for tables with an array in each.
    """
    total = rows.agg(F.sum(F.expr(entries))).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_ENTRIES else rows


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``ids``; a null doc_id stays."""
    return docs.join(small_enough(stored(ids.select("doc_id").distinct(), "dropped")),
                     "doc_id", "left_anti")
