"""Revenue questions over the event table: which traffic sources earn the credit for conversions, and how much
revenue a variant adds over its control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import CONVERSION, norm_type, post_assignment, text_at
from ..functions.stats import Z95

DECIMAL_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
NO_SOURCE = "(none)"


def revenue_of(properties: Column) -> Column:
    """``value`` of parsed properties when it is a decimal number, quoted or not, else 0."""
    value = F.try_variant_get(properties, "$.value", "string")
    return F.coalesce(F.when(value.rlike(DECIMAL_NUMBER), value.try_cast("double")), F.lit(0.0))


def _touches_and_conversions(events: DataFrame) -> DataFrame:
    """Events that have a traffic source or convert. ``touch`` is the source where the event has a place on a user's
    path, which takes a user and a time."""
    parsed = events.withColumn("_p", F.try_parse_json("properties"))
    source = F.nullif(F.lower(F.trim(text_at("_p", "$.source"))), F.lit(""))
    rows = parsed.select(
        "user_id", "timestamp", "id", F.date_trunc("hour", "timestamp").alias("hour"), source.alias("source"),
        F.coalesce(norm_type("event_type") == CONVERSION, F.lit(False)).alias("converts"), revenue_of(F.col("_p")).alias("revenue"))
    placed = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    return rows.filter(F.col("source").isNotNull() | F.col("converts")).withColumn("touch", F.when(placed, F.col("source")))


def multi_touch_attribution(events: DataFrame) -> DataFrame:
    """Conversions and revenue per traffic source by first-touch, last-touch and linear attribution.

    A conversion's path holds the touches of its user up to it. Paths are never collected: running counts within each
    (user, hour) are combined with running totals over the user's hours, so a user with a huge history is spread over
    many tasks. Conversions without a path go to ``(none)``.
    """
    rows = _touches_and_conversions(events)
    up_to, before = (Window.unboundedPreceding, Window.currentRow), (Window.unboundedPreceding, -1)
    hour = Window.partitionBy("user_id", "hour")
    forward = hour.orderBy("timestamp", "id").rowsBetween(*up_to)
    backward = hour.orderBy(F.desc("timestamp"), F.desc("id")).rowsBetween(*up_to)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(*before)
    later = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(*before)

    at = F.when(F.col("touch").isNotNull(), F.struct("timestamp", "id"))
    hours = rows.groupBy("user_id", "hour").agg(
        F.count("touch").alias("n"), F.min_by("touch", at).alias("first"), F.max_by("touch", at).alias("last"))
    hours = hours.select("user_id", "hour", F.sum("n").over(earlier).alias("n_before"),
                         F.first("first", ignorenulls=True).over(earlier).alias("first_before"),
                         F.last("last", ignorenulls=True).over(earlier).alias("last_before"))
    paths = rows.withColumns({
        "n_here": F.count("touch").over(forward), "first_here": F.first("touch", ignorenulls=True).over(forward),
        "last_here": F.last("touch", ignorenulls=True).over(forward),
    }).join(hours, ["user_id", "hour"], "left")
    length = F.coalesce("n_before", F.lit(0)) + F.col("n_here")
    paths = paths.select(
        "user_id", "hour", "timestamp", "id", "source", "touch", "converts", "revenue", length.alias("length"),
        F.coalesce("first_before", "first_here").alias("first"), F.coalesce("last_here", "last_before").alias("last"),
        F.when(F.col("converts") & (length > 0), 1.0 / length).alias("share"))

    # every touch earns a share of each later conversion of its user
    shares = paths.groupBy("user_id", "hour").agg(F.sum("share").alias("c"), F.sum(F.col("share") * F.col("revenue")).alias("r"))
    shares = shares.select("user_id", "hour", F.sum("c").over(later).alias("c_later"), F.sum("r").over(later).alias("r_later"))
    paths = paths.withColumns({
        "c_here": F.sum("share").over(backward), "r_here": F.sum(F.col("share") * F.col("revenue")).over(backward),
    }).join(shares, ["user_id", "hour"], "left")

    def credit(when: Column, source: Column, model: str, conversions: Column, revenue: Column) -> Column:
        return F.when(when, F.struct(source.alias("source"), F.lit(model).alias("model"),
                                     conversions.cast("double").alias("conversions"), revenue.alias("revenue")))

    def total(name: str) -> Column:
        return F.coalesce(F.col(f"{name}_here"), F.lit(0.0)) + F.coalesce(F.col(f"{name}_later"), F.lit(0.0))

    one, none, converts, revenue = F.lit(1), F.lit(NO_SOURCE), F.col("converts"), F.col("revenue")
    credits = F.array_compact(F.array(
        credit(F.col("source").isNotNull(), F.col("source"), "touch", one, F.lit(0.0)),
        credit(F.col("touch").isNotNull(), F.col("touch"), "linear", total("c"), total("r")),
        credit(converts & (F.col("length") == 0), none, "linear", one, revenue),
        credit(converts, F.coalesce("first", none), "first", one, revenue),
        credit(converts, F.coalesce("last", none), "last", one, revenue)))

    def of(model: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("model") == model, F.col(column))), F.lit(0.0))

    return paths.select(F.explode(credits).alias("c")).select("c.*").groupBy("source").agg(
        of("touch", "conversions").cast("long").alias("touches"),
        of("first", "conversions").cast("long").alias("first_conversions"),
        of("last", "conversions").cast("long").alias("last_conversions"),
        of("linear", "conversions").alias("linear_conversions"), of("first", "revenue").alias("first_revenue"),
        of("last", "revenue").alias("last_revenue"), of("linear", "revenue").alias("linear_revenue"))


def revenue_impact(variants: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue per user of each treatment next to its control, with a 95 % interval of the difference.

    Users without revenue count with 0. A side with a single user has no variance, so it has no interval.
    """
    counted = events.filter(post_assignment() & F.col("user_id").isNotNull() & F.col("variant_id").isNotNull())
    per_user = counted.withColumn("_p", F.try_parse_json("properties")).groupBy("variant_id", "user_id").agg(
        F.sum(revenue_of(F.col("_p"))).alias("revenue"))
    sides = per_user.groupBy("variant_id").agg(
        F.count("*").alias("users"), F.avg("revenue").alias("mean"), F.var_samp("revenue").alias("variance"))
    controls = variants.filter("is_control").groupBy("experiment_id").agg(F.min("id").alias("control_id"))
    control_side = sides.select(F.col("variant_id").alias("control_id"), F.col("users").alias("c_users"),
                                F.col("mean").alias("c_mean"), F.col("variance").alias("c_variance"))
    x = (variants.filter(~F.col("is_control")).select("experiment_id", F.col("id").alias("variant_id"))
         .join(controls, "experiment_id").join(sides, "variant_id").join(control_side, "control_id"))
    difference = F.col("mean") - F.col("c_mean")
    error = F.when((F.col("users") > 1) & (F.col("c_users") > 1),
                   Z95 * F.sqrt(F.col("variance") / F.col("users") + F.col("c_variance") / F.col("c_users")))
    return x.select(
        "experiment_id", "variant_id", "users", F.col("mean").alias("revenue_per_user"),
        F.col("c_mean").alias("control_revenue_per_user"), difference.alias("difference"),
        (difference - error).alias("ci_lower"), (difference + error).alias("ci_upper"),
        (F.abs(difference) > error).alias("is_significant"), (difference * F.col("users")).alias("attributed_revenue"))
