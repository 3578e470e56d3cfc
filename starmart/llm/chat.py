"""Logged conversations rendered as training text, each exchange once.

A chat log often stores a conversation anew after every turn, so most
snapshots are the beginning of a longer one. Every turn is hashed with its
place; the running combination of these hashes identifies each beginning of
a conversation. Conversations whose whole hash is a longer one's beginning
are dropped, and of equal conversations the one with the lowest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(column) -> F.Column:
    """Text without anything that reads as a turn's marker; null is empty."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, the conversation's length, and a 128-bit hash of all up to that turn.

    Turns are ordered by ``turn``; nulls come first, and equal ones by role and text. Exact repeats of a turn count once.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "place", "role", "text", F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        *(F.bit_xor(F.xxhash64(F.lit(salt), "place", F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit("")))).over(so_far).alias(f"hash{salt}")
          for salt in (1, 2)),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Columns conv_id, n_turns, n_copies, one row for each conversation that begins no longer one.

    ``n_copies`` counts the equal conversations that the row stands for.
    """
    marked = prefixes(turns)
    same = ["n_turns", "hash1", "hash2"]
    whole = marked.where("place = n_turns").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    beginnings = marked.where("place < n_turns").select(F.col("place").cast("long").alias("n_turns"), "hash1", "hash2").distinct()
    return whole.join(beginnings, same, "left_anti").select("conv_id", "n_turns", "n_copies")


def rendered(turns: DataFrame) -> DataFrame:
    """One row for each maximal conversation: conv_id, n_turns, n_copies, text.

    ``turns`` has columns conv_id, turn, role and text. A turn without a role
    is the user's; one without text is empty. Turns without a conversation id
    belong to none and are left out. Markers inside a text are broken up.
    """
    known = turns.where(F.col("conv_id").isNotNull())
    line = F.concat(
        F.lit(TURN_START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"), _plain(F.col("text")), F.lit(TURN_END + "\n")
    )
    texts = (
        known.select("conv_id", "turn", "role", "text").distinct()
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line")))).alias("lines"))
    )
    return maximal_conversations(known).join(texts, "conv_id").select(
        "conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")
    )
