"""Chat logs as training text, each conversation once and at its full length.

Applications often log the whole conversation again after every turn. A conversation whose turns are the beginning of
a longer one is such a snapshot. Every turn gets a hash of all turns up to it; a conversation goes if its last hash is
an inner one of another conversation, or the last of an equal one with a smaller id. What is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import cut_lineage

TURNS_PER_PART = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, position, prefix, h) of distinct turns: ``prefix`` identifies all turns up to this one.

    The running sums are taken within blocks of turn numbers and then moved on by the totals of earlier blocks, so
    that a conversation of any length is spread over tasks.
    """
    own = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_PART))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "h")
    sizes = own.groupBy("conv_id", "block").count()
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    placed = own.withColumn("inner", F.row_number().over(order)).join(sizes, ["conv_id", "block"])
    placed = placed.withColumn("position", F.col("inner") + F.col("earlier"))
    placed = placed.withColumn("v", F.xxhash64("h", "position").cast("decimal(20,0)"))
    totals = placed.groupBy("conv_id", "block").agg(F.sum("v").alias("total"))
    totals = totals.select("conv_id", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    running = Window.partitionBy("conv_id", "block").orderBy("position")
    summed = placed.withColumn("sum", F.sum("v").over(running)).join(totals, ["conv_id", "block"])
    return summed.select("conv_id", "turn", "h", "position", (F.col("sum") + F.col("start")).cast("decimal(38,0)").alias("prefix"))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text) of the maximal conversations among rows (conv_id, turn, role, text).

    Turns are ordered by number, those with equal numbers by content; repeated rows count once. A null number comes
    first, a null role is rendered as ``unknown``, a null text as an empty one; rows without conv_id are ignored. Each
    message is rendered between start and end marks. A part holds up to 256 turn numbers, so ordinary conversations have
    one part (0) and very long ones follow on in the next. Other columns are ignored.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("h", F.xxhash64("role", "text"))
    known = cut_lineage(prefix_hashes(rows.select("conv_id", "turn", "h").distinct()))
    ends = known.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("e")).select("conv_id", "e.*")
    inner = known.join(ends.select("conv_id", F.col("position").alias("n")), "conv_id").where("position < n")
    whole = ends.groupBy("position", "prefix").agg(F.min("conv_id").alias("conv_id"))
    maximal = whole.join(inner.select("position", "prefix").distinct(), ["position", "prefix"], "left_anti")
    message = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    kept = rows.join(maximal.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_PART).alias("block"), "turn", "h", message.alias("message")
    )
    parts = kept.dropDuplicates(["conv_id", "turn", "h"]).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), "h", "message"))).alias("m")
    )
    return parts.select(
        "conv_id",
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("block")) - 1).alias("part"),
        F.size("m").alias("n_turns"),
        F.array_join("m.message", "").alias("text"),
    )
