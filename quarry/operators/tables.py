"""Partitioned Parquet tables: write, read, append and merge on a key.

A table is a folder of Parquet files partitioned by one or more columns (a
day, or a type and a day).  Writes rebalance rows before partitioning, so
each output file has a reasonable size whatever the skew across partitions,
and sort within each task by the partition and clustering columns so Parquet
statistics can skip row groups on later reads.

``merge`` is the keyed upsert Parquet lacks: it rewrites only the partitions
a batch touches (those of the incoming rows and those holding rows the batch
replaces).  The new content of those partitions is staged first, in a folder of
the table that readers skip, then swapped in with Spark's dynamic partition
overwrite.  A partition whose last row moved to another partition is overwritten
with an empty file, so no stale key survives.  If the job stops anywhere between,
``finish`` swaps the staged content in again, which any number of times gives the
same table.  A batch that replaces nothing is appended.  One job at a time may
write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table: its folder, full schema (partition
    columns last) and partition columns."""

    path: str
    schema: T.StructType
    partition: tuple[str, ...]
    cluster: tuple[str, ...] = ()

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name not in self.partition])


def table_for(df: DataFrame, path: str, partition: str | Sequence[str],
              cluster: Sequence[str] = ()) -> Table:
    parts = (partition,) if isinstance(partition, str) else tuple(partition)
    fields = [f for f in df.schema.fields if f.name not in parts]
    fields += [df.schema[p] for p in parts]
    return Table(path, T.StructType(fields), parts, tuple(cluster))


def _ordered(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*[F.col(f.name) for f in table.schema.fields])


def prepare_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance (AQE splits skewed and merges small partitions) and sort
    within tasks by partition and clustering columns."""
    return (_ordered(df, table).hint("rebalance", *table.partition)
            .sortWithinPartitions(*table.partition, *table.cluster))


def write(df: DataFrame, table: Table, mode: str = "errorifexists") -> None:
    (prepare_write(df, table).write.mode(mode)
     .partitionBy(*table.partition).parquet(table.path))


def append(df: DataFrame, table: Table) -> None:
    write(df, table, mode="append")


# Table folders seen to exist; tables are never dropped, so a positive
# answer stays true and saves a listing of the folder.
_EXISTING: set[str] = set()


def exists(spark: SparkSession, table: Table) -> bool:
    if table.path in _EXISTING:
        return True
    try:
        spark.read.schema(table.schema).parquet(table.path).limit(0).collect()
    except AnalysisException:
        return False
    _EXISTING.add(table.path)
    return True


def read(spark: SparkSession, table: Table) -> DataFrame:
    """The table's rows, or an empty frame of its schema when absent."""
    if not exists(spark, table):
        return spark.createDataFrame([], table.schema)
    return spark.read.schema(table.schema).parquet(table.path)


def create_if_absent(spark: SparkSession, table: Table) -> None:
    """Open a table for changes: create it (one schema-only file) if absent, else complete a stopped merge."""
    if not exists(spark, table):
        spark.createDataFrame([], table.data_schema).write.parquet(table.path)
    finish(spark, table)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared scratch area and
    read it back: later steps read the stored rows instead of recomputing
    (or re-reading a table that is about to be rewritten)."""
    from quarry.session import new_work_dir

    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_filter(table: Table, values: list[tuple]) -> Column:
    """Rows whose partition columns equal one of ``values`` (NULL equal to
    NULL).  Values are grouped by their leading columns and the last column
    is matched with one IN list per group, so a rewrite touching thousands
    of partitions stays a compact predicate that prunes the scan."""
    names = list(table.partition)
    groups: dict[tuple, list] = {}
    for value in values:
        groups.setdefault(tuple(value[:-1]), []).append(value[-1])
    cond = F.lit(False)
    last = F.col(names[-1])
    for lead, lasts in groups.items():
        known = [v for v in lasts if v is not None]
        match = last.isin(known) if known else F.lit(False)
        if len(known) < len(lasts):
            match = match | last.isNull()
        for name, v in zip(names[:-1], lead):
            match = match & F.col(name).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


# Signs that Spark writes as % and two hexadecimal digits in a partition folder.
ESCAPED = {*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^", "\x7f"}


def _partition_dir(table: Table, value: tuple) -> str:
    def folder(v) -> str:
        if v is None or v == "":
            return "__HIVE_DEFAULT_PARTITION__"
        return "".join(f"%{ord(sign):02X}" if sign in ESCAPED else sign for sign in str(v))
    return "/".join([f"{name}={folder(v)}" for name, v in zip(table.partition, value)])


# Tables without a merge that stopped halfway, as far as this process knows.
_SETTLED: set[str] = set()
STATE = "is_staged boolean, emptied array<string>"


def _set_state(spark: SparkSession, table: Table, is_staged: bool, emptied: Sequence[str] = ()) -> None:
    """Note in one small file whether the staged content is whole and still has to be swapped in."""
    (spark.range(0, 1, 1, 1).select(F.lit(is_staged).alias("is_staged"),
                                    F.array(*map(F.lit, emptied)).cast("array<string>").alias("emptied"))
     .write.mode("overwrite").json(f"{table.path}/_merge/state"))


def _swap_in(spark: SparkSession, table: Table, emptied: Sequence[str]) -> None:
    """Overwrite the partitions that the staged rows belong to, and the emptied ones with an empty file."""
    staged = spark.read.schema(table.schema).parquet(f"{table.path}/_merge/rows")
    (staged.sortWithinPartitions(*table.partition, *table.cluster).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*table.partition).parquet(table.path))
    for folder in emptied:
        spark.createDataFrame([], table.data_schema).write.mode("overwrite").parquet(f"{table.path}/{folder}")
    _set_state(spark, table, False)
    _SETTLED.add(table.path)


def finish(spark: SparkSession, table: Table) -> None:
    """Complete a merge that an earlier job left halfway."""
    if table.path in _SETTLED:
        return
    try:
        state = spark.read.schema(STATE).json(f"{table.path}/_merge/state").first()
    except AnalysisException:
        state = None
    if state is not None and state["is_staged"]:
        _swap_in(spark, table, state["emptied"])
    _SETTLED.add(table.path)


def _key_join(left: DataFrame, right: DataFrame, key: list[str], how: str,
              null_safe: bool) -> DataFrame:
    if not null_safe:
        return left.join(right, key, how)
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def replace_rows(spark: SparkSession, table: Table, removed: DataFrame,
                 added: DataFrame, key: Sequence[str], null_keys_match: bool = False,
                 keys_repeat: bool = True) -> list[tuple]:
    """Remove stored rows whose ``key`` is in ``removed`` (NULL never
    matches) and insert ``added`` (which carries the partition columns),
    rewriting only the partitions either touches.  Returns those partitions.

    The list of touched partitions is metadata (one entry per partition value),
    fetched once to prune the rewrite.  Nothing changes before their new content
    is staged as a whole; ``finish`` completes the rest after a stop.
    NULL keys never match unless ``null_keys_match`` (for keys such as a
    day, where NULL is a value of its own).  Unless ``keys_repeat``, the keys are
    looked up as they come, without a shuffle to make them distinct."""
    key = list(key)
    create_if_absent(spark, table)
    target = read(spark, table)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    gone = removed.select(*key)
    gone = gone if null_keys_match else gone.where(not_null)
    add = _ordered(added, table)
    parts = list(table.partition)
    searched = target
    if len(key) == 1 and not null_keys_match:
        # No match lies outside the range of the batch's keys.  Files are sorted
        # by key, so the scan skips the row groups outside it.
        low, high = gone.agg(F.min(key[0]), F.max(key[0])).first()
        searched = target.where(F.col(key[0]).between(F.lit(low), F.lit(high)))
    if keys_repeat:
        gone = gone.distinct()
    info = (_key_join(searched, gone, key, "left_semi", null_keys_match)
            .select(*parts, F.lit(0).alias("adds"))
            .unionByName(add.select(*parts, F.lit(1).alias("adds")))
            .groupBy(*parts).agg(F.min("adds").alias("adds"), F.max("adds").alias("is_filled")).collect())
    touched = [tuple(r[p] for p in parts) for r in info]
    if not touched:
        return []
    if all(r["adds"] for r in info):
        append(add, table)
        return touched
    kept = _key_join(target.where(_partition_filter(table, touched)), gone, key, "left_anti",
                     null_keys_match)
    _SETTLED.discard(table.path)
    prepare_write(kept.unionByName(add), table).write.mode("overwrite").parquet(f"{table.path}/_merge/rows")
    staged = spark.read.schema(table.schema).parquet(f"{table.path}/_merge/rows")
    # Only partitions that rows leave and none enter may end empty.
    left = [value for value, r in zip(touched, info, strict=True) if not r["is_filled"]]
    filled = {tuple(r) for r in staged.select(*parts).distinct().collect()} if left else set()
    emptied = [_partition_dir(table, value) for value in left if value not in filled]
    _set_state(spark, table, True, emptied)
    _swap_in(spark, table, emptied)
    return touched


def merge(spark: SparkSession, table: Table, source: DataFrame,
          key: Sequence[str]) -> list[tuple]:
    """Upsert ``source`` into ``table`` on ``key``: stored rows whose key
    equals a source key are replaced, all source rows are inserted.  NULL
    keys never match.  ``source`` carries the partition columns and, for a
    whole-row replacement, holds one row per non-null key."""
    return replace_rows(spark, table, source, source, key, keys_repeat=False)
