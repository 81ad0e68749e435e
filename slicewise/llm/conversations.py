"""Chat logs without their own earlier snapshots, rendered as training text.

Chat clients often log a conversation again after every turn, so most logged conversations are the
beginning of a longer one.  A rolling hash of each conversation's turns names every such beginning;
a conversation whose whole hash is a beginning of another one is dropped, and of equal conversations
the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["length", "hash", "check"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Turns in order, each with the ``length`` and two independent hashes of the turns up to it.

    Turns are ordered by number, then role and text; NULLs come first.  A turn delivered twice counts
    once.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    upto = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("length", place)
    rolling = lambda *values: F.bit_xor(F.xxhash64("length", *values)).over(upto)
    marks = [F.col(name).isNull() for name in ("role", "text")]  # a NULL is not an empty text
    return placed.withColumns({"hash": rolling("role", "text", *marks), "check": rolling("text", *marks, "role", F.lit("check"))})


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of the conversations that are not the beginning of another one."""
    last = F.max_by(F.struct(*PREFIX), "length").alias("whole")
    wholes = prefixes.groupBy("conv_id").agg(last).select("conv_id", "whole.*")
    distinct = wholes.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    following = F.lead("length").over(Window.partitionBy("conv_id").orderBy("length"))
    beginnings = prefixes.withColumn("following", following).where("following is not null").select(*PREFIX).distinct()
    return distinct.join(beginnings, PREFIX, "left_anti").select("conv_id")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between role and end markers; a NULL role is ``unknown`` and a NULL text empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and its rendered text.

    Needs the columns conv_id, turn, role and text; others are ignored.  Turns without a conversation
    are left out.
    """
    prefixes = turn_prefixes(turns)
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi")
    lines = F.array_sort(F.collect_list(F.struct("length", render_turn(F.col("role"), F.col("text")).alias("line"))))
    return kept.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(lines["line"], "").alias("text"))
