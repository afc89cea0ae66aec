"""Exact quantiles of large groups, without a group's values ever being together in one place.

Equal values are counted first. Values are then cut into ranges that are the same for all groups; the sizes of the ranges tell
which ones hold the wanted ranks, and only these are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 64


def value_range(v: Column) -> Column:
    """The range that a number belongs to. Ranges grow with the distance from zero and rise with the numbers."""
    return (F.signum(v) * F.floor(F.log2(1 + F.abs(v)) * RANGES_PER_DOUBLING)).cast("long")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """(_key, q): the quantiles ``qs`` of ``value`` for each struct of ``keys``, interpolated between closest ranks.

    Missing values don't count; a group without any other has no row. Missing keys are keys like others.
    """
    v = F.col(value).cast("double")
    counts = df.filter(v.isNotNull()).groupBy(F.struct(*keys).alias("_key"), v.alias("v")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", value_range(F.col("v")))

    in_group = Window.partitionBy("_key")
    ranges = counts.groupBy("_key", "range").agg(F.sum("n").alias("size")).select(
        "_key", "range", "size", F.sum("size").over(in_group.orderBy("range")).alias("end"), F.sum("size").over(in_group).alias("total"))
    position = [(F.col("total") - 1) * F.lit(q) for q in qs]
    ranks = F.array(*(f(p) for p in position for f in (F.floor, F.ceil)))
    wanted = F.exists(ranks, lambda r: (r >= F.col("end") - F.col("size")) & (r < F.col("end")))
    found = counts.join(ranges.filter(wanted), ["_key", "range"])

    until = F.col("end") - F.col("size") + F.sum("n").over(Window.partitionBy("_key", "range").orderBy("v"))
    found = found.withColumn("until", until)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("until") - F.col("n")) & (rank < F.col("until")), F.col("v")))

    ends = found.groupBy("_key").agg(F.max("total").alias("total"), *(
        at(f(p)).alias(f"{name}{k}") for k, p in enumerate(position) for name, f in (("low", F.floor), ("high", F.ceil))))
    part = [p - F.floor(p) for p in position]
    return ends.select("_key", F.array(*(
        F.when(part[k] == 0, F.col(f"low{k}")).otherwise((1 - part[k]) * F.col(f"low{k}") + part[k] * F.col(f"high{k}"))
        for k in range(len(qs)))).alias("q"))
