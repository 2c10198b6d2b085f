"""Chat logs to training text: drop snapshots of longer logs, then render.

A chat service that stores a conversation after every reply leaves one copy
per turn, each a prefix of the next.  Every turn gets a rolling hash of all
turns up to it; a conversation whose last hash appears inside another one is a
snapshot of it and is dropped.  Of equal conversations the smallest id stays.

Everything is built from Spark SQL functions.  Texts are shuffled once, and
only those of the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _clean_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, role, text and two hashes of role and text."""
    role = F.coalesce(F.col("role"), F.lit("user"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(text, F.lit(7), role).alias("hash_b"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, length (turns up to it), prefix_a, prefix_b, is_last.

    Rows equal in every column are one turn; different texts under one turn
    number are ordered by their hashes; a null turn number comes first.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "hash_a", "hash_b")
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct("turn", "hash_a", "hash_b")
    once = (_clean_turns(turns).select("conv_id", "turn", "hash_a", "hash_b")
            .withColumn("is_repeat", F.lag(row).over(in_order).eqNullSafe(row))
            .where("NOT is_repeat"))
    placed = once.withColumn("length", F.row_number().over(in_order))
    return placed.select(
        "conv_id", "length",
        F.bit_xor(F.xxhash64("length", "hash_a")).over(up_to_here).alias("prefix_a"),
        F.bit_xor(F.xxhash64("hash_b", "length")).over(up_to_here).alias("prefix_b"),
        F.lead("length").over(in_order).isNull().alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one starts with: conv_id, n_turns, n_copies."""
    key = ["length", "prefix_a", "prefix_b"]
    hashes = prefix_hashes(turns)
    whole = hashes.where("is_last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inside = hashes.where("NOT is_last").select(*key).distinct()
    return whole.join(inside, key, "left_anti").select(
        "conv_id", F.col("length").alias("n_turns"), "n_copies")


def _plain(text: Column) -> Column:
    """Text that cannot open or close a turn by itself."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: conv_id, n_turns, n_copies, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    null role counts as "user", a null text as empty; rows without conv_id
    belong to no conversation.  An empty table gives an empty result.
    """
    kept = maximal_conversations(turns)
    message = F.struct("turn", "hash_a", "hash_b", "role", "text")
    rendered = (_clean_turns(turns).join(kept.select("conv_id"), "conv_id", "left_semi")
                .groupBy("conv_id").agg(F.sort_array(F.collect_set(message)).alias("messages"))
                .select("conv_id", F.array_join(F.transform("messages", lambda m: F.concat(
                    F.lit(TURN_START), _plain(m["role"]), F.lit("\n"),
                    _plain(m["text"]), F.lit(TURN_END + "\n"))), "").alias("text")))
    return kept.join(rendered, "conv_id")
