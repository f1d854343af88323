"""Chat logs to training texts, keeping only the longest snapshot of each conversation.

A service that logs the whole conversation after every turn stores each one many times, each log a
prefix of the next. Every conversation's turns are hashed cumulatively, so a conversation that
prefixes a longer one has a final hash that occurs inside the longer one; those are left out by an
anti-join, copies are reduced to the smallest id, and what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def maximal_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, n_turns, turns) of every conversation that no longer one begins with; `turns` are (k, role, text) in order.

    Turns are ordered by number, then role and text; repeated rows count once. Null roles and texts are
    empty ones, and turns without a conversation id form one conversation. Of equal conversations the
    smallest id stays. The hash has 128 bits.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.struct("turn", "role", "text").eqNullSafe(F.lag(F.struct("turn", "role", "text")).over(order))
    numbered = rows.withColumn("repeated", same).where(~F.col("repeated")).withColumn("k", F.row_number().over(order))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = numbered.select("conv_id", "k", "role", "text", *(
        F.bit_xor(F.xxhash64(F.lit(salt), "k", "role", "text")).over(running).alias(name) for salt, name in ((1, "h1"), (2, "h2"))))
    whole = saved(hashed.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.max_by(F.struct("h1", "h2"), "k").alias("hash"),
        F.array_sort(F.collect_list(F.struct("k", "role", "text"))).alias("turns"),
        F.collect_list(F.struct("k", "h1", "h2")).alias("prefixes")), "conversations")
    inner = whole.select("n_turns", F.explode("prefixes").alias("p")).where("p.k < n_turns").select(
        F.struct("p.h1", "p.h2").alias("hash"), F.col("p.k").cast("long").alias("n_turns")).distinct()
    longest = whole.groupBy("hash", "n_turns").agg(F.min("conv_id").alias("kept")).join(inner, ["hash", "n_turns"], "left_anti").select("kept")
    return whole.join(longest, whole["conv_id"].eqNullSafe(longest["kept"]), "left_semi").select("conv_id", "n_turns", "turns")


def rendered(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each turn as a role header line, its text and an end mark."""
    turn = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))
    return conversations.select("conv_id", "n_turns", F.array_join(F.transform("turns", turn), "").alias("text"))
