"""Key-quality checks: uniqueness and presence of key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, column: str) -> DataFrame:
    """One row: ``duplicates`` (distinct non-null values occurring in more
    than one row) and ``nulls`` (rows where the column is NULL), from one
    grouped pass over the column."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("n") > 1), 1)), F.lit(0))
        .cast("bigint").alias("duplicates"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("nulls"),
    )


def check_rows(table_name: str, df: DataFrame, column: str,
               checks: tuple[str, ...]) -> DataFrame:
    """Check results of one column, one row per check in ``checks`` order
    ('unique', 'not_null'): table_name, column_name, check_name,
    violations.  Both checks come from the same single grouped pass."""
    v = key_violations(df, column)
    rows = [F.struct(F.lit(table_name).alias("table_name"),
                     F.lit(column).alias("column_name"),
                     F.lit(check).alias("check_name"),
                     (F.col("duplicates") if check == "unique" else F.col("nulls"))
                     .alias("violations"))
            for check in checks]
    return v.select(F.inline(F.array(*rows)))
