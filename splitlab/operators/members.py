"""Exact distinct counts that can be added up: users and sessions as bits.

Every user and session of an experiment has a number, kept in a table that only grows. A set of them is then a row of bits
for each 32,768 numbers, and the union of sets is their bitwise OR, whatever period they come from. Numbers follow the day a
member is first seen, so those that meet in the same hours share few bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_SCHEMA = "scope long, kind string, member string, number long"
KINDS = {"users": "user_id", "sessions": "session_id"}
# Members first seen on the same day are numbered in this many independent groups, so no task sorts a whole day.
GROUPS_A_DAY = 16


def with_members(visits: DataFrame) -> DataFrame:
    """A row for each user and each session of ``visits``: scope (its experiment), kind and member."""
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("member")) for kind, c in KINDS.items()))
    rows = visits.withColumn("scope", F.coalesce("experiment_id", F.lit(0).cast("long"))).withColumn("_m", F.explode(each))
    return rows.select("*", "_m.kind", "_m.member").drop("_m", *KINDS.values()).filter(F.col("member").isNotNull())


def new_numbers(visits: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Numbers for the members of ``visits`` that ``known`` doesn't have, going on after its last ones."""
    member, space = ["scope", "kind", "member"], ["scope", "kind"]
    new = with_members(visits).groupBy(*member).agg(F.min("event_date").alias("day"))
    if known is not None:
        new = new.join(known, member, "left_anti")
    new = new.withColumn("group", F.pmod(F.xxhash64("member"), F.lit(GROUPS_A_DAY)))
    before = Window.partitionBy(*space).orderBy("day", "group").rowsBetween(Window.unboundedPreceding, -1)
    starts = new.groupBy(*space, "day", "group").agg(F.count("*").alias("n")).select(
        *space, "day", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    if known is not None:
        last = known.groupBy(*space).agg(F.max("number").alias("last"))
        starts = starts.join(last, space, "left").withColumn("start", F.col("start") + F.coalesce("last", F.lit(0))).drop("last")
    rank = F.row_number().over(Window.partitionBy(*space, "day", "group").orderBy("member"))
    numbered = new.withColumn("rank", rank).join(starts, [*space, "day", "group"])
    return numbered.select(*member, (F.col("start") + F.col("rank")).cast("long").alias("number"))


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with those of a group together. Small partitions are not merged, since few bytes are much work here."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def member_bits(visits: DataFrame, numbers: DataFrame, keys: list[str]) -> DataFrame:
    """The members of each group of ``keys``, as one bitmap for each kind and bucket of numbers."""
    by = [*keys, "kind", "bucket"]
    numbered = with_members(visits).join(numbers, ["scope", "kind", "member"]).select(
        *keys, "kind", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit"))
    # positions are shuffled, not bitmaps: until it is cut to its members, a bitmap takes four kilobytes
    bits = by_group(numbered, by).groupBy(*by).agg(F.bitmap_construct_agg("bit").alias("members"), F.max("bit").alias("last"))
    return bits.withColumn("members", F.substring("members", F.lit(1), F.floor(F.col("last") / 8).cast("int") + 1)).drop("last")


def united_members() -> Column:
    """Aggregate: the union of a group's bitmaps."""
    return F.substring(F.bitmap_or_agg("members"), F.lit(1), F.max(F.length("members")))


def count_members(kind: str) -> Column:
    """Aggregate: how many members of ``kind`` the merged bitmaps of a group hold."""
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("members"))), F.lit(0)).cast("long")
