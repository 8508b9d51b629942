"""Turn logged conversations into training texts, once each.

Chat services often log a conversation again after every turn, so a log holds
each conversation together with all its beginnings. Every beginning is given a
hash that rolls from turn to turn. A conversation whose hash is that of a
beginning of a longer one is a snapshot of it and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.lineage import cut


def _turn_hash(salt: int) -> Column:
    """A hash of a turn and its place; nulls count as values of their own."""
    return F.xxhash64(F.lit(salt), "length", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """For each turn of ``turns(conv_id, turn, role, text)`` the beginning that it ends:
    ``length``, two hashes, and whether it is the ``whole`` conversation."""
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    rolling = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("length", F.row_number().over(ordered))
    return placed.select(
        "conv_id",
        "length",
        F.bit_xor(_turn_hash(1)).over(rolling).alias("hash_1"),
        F.bit_xor(_turn_hash(2)).over(rolling).alias("hash_2"),
        (F.lead(F.lit(1)).over(ordered).isNull()).alias("whole"),
    )


def render(role: Column, text: Column) -> Column:
    """A turn between its markers. Markers that a text contains are broken up, so that it cannot forge a turn."""
    own = F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), own, F.lit("<|im_end|>\n"))


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """One row per conversation that is no beginning of a longer one: ``conv_id``,
    ``n_turns``, ``copies`` (how often it was logged in full) and the rendered ``text``.

    Of equal conversations the smallest id stands for all. Repeated rows of a turn
    count once; different rows with the same turn number follow each other by role
    and text. Turns without a conversation id belong to none and are left out; a
    null role is rendered as ``unknown``, a null text as empty.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    beginnings = cut(prefixes(turns))
    key = ["length", "hash_1", "hash_2"]
    whole = beginnings.where("whole").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    kept = whole.join(beginnings.where("not whole").select(key).distinct(), key, "left_anti")
    listed = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    texts = turns.join(kept.select("conv_id", "copies"), "conv_id").groupBy("conv_id", "copies").agg(listed.alias("turns"))
    return texts.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        "copies",
        F.array_join(F.transform("turns", lambda t: render(t["role"], t["text"])), "").alias("text"),
    )
