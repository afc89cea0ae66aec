"""Searchable memory of past experiments and optimisation patterns, similarity search and the evidence
derived from neighbours (expected impact, outcome prediction, risks, confidence)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.events import prepare_events

from ..functions.vectors import HashTables, best_in_groups, cosine_top_k, format_one_decimal_udf, usable_embedding

FINISHED = ("success", "failure", "neutral")


def current_experiments(past: DataFrame) -> DataFrame:
    """Latest row per experiment_id (ties: the outcome that sorts first)."""
    payload = [c for c in past.columns if c != "experiment_id"]
    order = F.struct(-F.unix_micros("created_at"), F.col("outcome"))
    agg = past.groupBy("experiment_id").agg(F.min_by(F.struct(*payload), order).alias("r"))
    return agg.select("experiment_id", *[F.col(f"r.{c}").alias(c) for c in payload])


def _part(label: str, value: Column, when: Column | None = None) -> Column:
    ok = value.isNotNull() & (value.cast("string") != "")
    if when is not None:
        ok = ok & when
    return F.when(ok, F.concat(F.lit(label), value.cast("string")))


def index_experiment_memory(past: DataFrame) -> DataFrame:
    cur = current_experiments(past)
    fmt = format_one_decimal_udf()
    rate = F.concat(fmt(F.col("conversion_rate") * 100.0), F.lit("%"))
    tags = F.when(F.size("tags") > 0, F.array_join("tags", ", "))
    desc = F.concat_ws(". ", F.array_compact(F.array(
        _part("Type: ", F.col("experiment_type")),
        _part("Hypothesis: ", F.col("hypothesis")),
        _part("Outcome: ", F.col("outcome")),
        _part("Conversion rate improvement: ", rate,
              F.col("conversion_rate").isNotNull() & (F.col("conversion_rate") != 0)),
        _part("Target segment: ", F.col("user_segment")),
        _part("Industry: ", F.col("industry")),
        _part("Tags: ", tags),
    )))
    out = cur.withColumn("description", desc)
    return out.select(
        F.concat(F.lit("exp_"), F.col("experiment_id").cast("string"), F.lit("_"),
                 F.substring(F.md5(F.encode("description", "UTF-8")), 1, 8)).alias("doc_id"),
        "experiment_id", "description", F.coalesce("industry", F.lit("general")).alias("industry"),
        F.coalesce("outcome", F.lit("pending")).alias("outcome"), "conversion_rate", "sample_size", "duration_days",
        F.to_json(F.coalesce("tags", F.array().cast("array<string>"))).alias("tags_json"), "embedding",
    )


def index_optimization_patterns(patterns: DataFrame) -> DataFrame:
    fmt = format_one_decimal_udf()
    imp = F.concat(fmt(F.col("improvement_percentage")), F.lit("%"))
    segs = F.when(F.size("applied_to_segments") > 0, F.array_join("applied_to_segments", ", "))
    desc = F.concat_ws(". ", F.array_compact(F.array(
        _part("Optimization type: ", F.col("optimization_type")),
        _part("Improvement: ", imp, F.col("improvement_percentage").isNotNull()
              & (F.col("improvement_percentage") != 0)),
        _part("Applied to segments: ", segs),
        _part("Description: ", F.col("description")),
    )))
    out = patterns.withColumn("description", desc)
    return out.select(
        F.concat(F.lit("opt_"), F.col("optimization_id").cast("string"), F.lit("_"),
                 F.substring(F.md5(F.encode("description", "UTF-8")), 1, 8)).alias("doc_id"),
        "optimization_id", "description",
        F.to_json(F.coalesce("applied_to_segments", F.array().cast("array<string>"))).alias("segments_json"),
    )


def _queries(cur: DataFrame) -> DataFrame:
    return cur.filter(usable_embedding()).select(F.col("experiment_id").alias("qid"), F.col("embedding").alias("vec"))


def _finished(cur: DataFrame) -> DataFrame:
    return cur.filter(F.col("outcome").isin(*FINISHED) & usable_embedding()).select(
        F.col("experiment_id").alias("cid"), F.col("embedding").alias("vec"), F.col("outcome").alias("payload"))


def similar_experiments(past: DataFrame, k: int = 20, min_sim: float = 0.7) -> DataFrame:
    # the search reads queries and corpus several times, so the latest rows are stored once
    cur = current_experiments(past.select("experiment_id", "created_at", "outcome", "embedding")).checkpoint()
    res = cosine_top_k(_queries(cur), _finished(cur), k, min_sim=min_sim, exclude_self=True)
    return res.select("query_id", "neighbor_id", "similarity", F.col("rank").cast("int"),
                      F.col("payload").alias("outcome"))


def similar_experiments_approx(past: DataFrame, k: int = 20, min_sim: float = 0.7, seed: int = 17) -> DataFrame:
    """Like ``similar_experiments``, among candidates that share a bucket of random hyperplanes, compared exactly.

    Buckets are compared in blocks, and only each experiment's best leave a block, so no table of candidate pairs is built
    however many experiments are alike. Those with the same embedding are searched for once and found once; of those
    found, the first ``k`` + 1 ids can be among a query's best.
    """
    cur = current_experiments(past).filter(usable_embedding() & F.col("experiment_id").isNotNull()).select(
        "experiment_id", "outcome", F.col("embedding").alias("vec"),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.reverse("embedding"))).alias("same"))
    is_finished = F.col("outcome").isin(*FINISHED)
    # every step reads the distinct vectors again, so they are stored once
    vectors = cur.groupBy("same").agg(
        F.any_value("vec").alias("vec"), F.min("experiment_id").alias("qid"),
        F.min(F.when(is_finished, F.col("experiment_id"))).alias("cid")).withColumn("dim", F.size("vec")).checkpoint()
    corpus = vectors.filter("cid IS NOT NULL")
    tables = HashTables(corpus.count(), min_sim, seed=seed)
    found = best_in_groups(
        vectors.select("qid", "vec", "dim", F.lit(0).alias("home"), F.explode(tables.buckets(probe=True)("vec")).alias("grp")),
        corpus.select("cid", "vec", "dim", F.lit("").alias("payload"), F.explode(tables.buckets(probe=False)("vec")).alias("grp")),
        k + 1, min_sim)
    order = [F.col("similarity").desc(), F.col("neighbor_id").asc()]

    def best(df: DataFrame, query: str, n: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(*order))).filter(F.col("rank") <= n)

    # a pair may be found in several buckets
    pairs = best(found.groupBy("query_id", "neighbor_id").agg(F.max("similarity").alias("similarity")), "query_id", k + 1)

    cur = cur.drop("vec")
    by_id = Window.partitionBy("same").orderBy("experiment_id")
    members = cur.filter(is_finished).withColumn("nth", F.row_number().over(by_id)).filter(F.col("nth") <= k + 1).join(
        corpus.select("same", "cid"), "same").select("cid", F.col("experiment_id").alias("member"), "outcome")
    near = best(pairs.join(members, F.col("neighbor_id") == F.col("cid")).select(
        "query_id", F.col("member").alias("neighbor_id"), "similarity", "outcome"), "query_id", k + 1)
    near = near.join(vectors.select(F.col("qid").alias("query_id"), "same"), "query_id").drop("query_id", "rank")
    each = cur.select(F.col("experiment_id").alias("query_id"), "same").join(near, "same")
    return best(each.filter("query_id != neighbor_id"), "query_id", k).select(
        "query_id", "neighbor_id", "similarity", "rank", "outcome")


def similar_optimizations(past: DataFrame, patterns: DataFrame, k: int = 30, min_improvement: float = 10.0) -> DataFrame:
    cur = current_experiments(past)
    corpus = patterns.filter((F.col("outcome") == "success") & (F.col("improvement_percentage") >= min_improvement)
                             & usable_embedding()).select(
        F.col("optimization_id").alias("cid"), F.col("embedding").alias("vec"),
        F.col("improvement_percentage").cast("string").alias("payload"))
    res = cosine_top_k(_queries(cur), corpus, k)
    return res.select("query_id", F.col("neighbor_id").alias("optimization_id"), "similarity",
                      F.col("rank").cast("int"), F.col("payload").cast("double").alias("improvement_percentage"))


def expected_impact(past: DataFrame, matches: DataFrame) -> DataFrame:
    cur = current_experiments(past).select("experiment_id")
    pos = matches.filter(F.col("improvement_percentage") > 0).groupBy(F.col("query_id").alias("experiment_id")).agg(
        F.count("*").alias("n"), F.avg("improvement_percentage").alias("mean"),
        F.stddev_samp("improvement_percentage").alias("sd"))
    out = cur.join(pos, "experiment_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    sd = F.when(n == 1, F.lit(10.0)).otherwise(F.col("sd"))
    has = n > 0
    return out.select(
        "experiment_id", F.when(has, F.round("mean", 1)).otherwise(0.0).alias("expected_lift_percentage"),
        F.when(has, F.round(F.col("mean") - sd, 1)).alias("lower"),
        F.when(has, F.round(F.col("mean") + sd, 1)).alias("upper"),
        F.when(has, F.least(F.lit(0.9), n / 10.0)).otherwise(0.0).alias("confidence"),
        n.alias("based_on_experiments"))


def _neighbour_counts(past: DataFrame, neighbours: DataFrame) -> DataFrame:
    cur = current_experiments(past)
    agg = neighbours.groupBy(F.col("query_id").alias("experiment_id")).agg(
        F.count("*").alias("total"), F.count_if(F.col("outcome") == "success").alias("successes"),
        F.count_if(F.col("outcome") == "failure").alias("failures"))
    out = cur.join(agg, "experiment_id", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("total", "successes", "failures")})


def outcome_prediction(past: DataFrame, neighbours: DataFrame, historical_success_rate: float = 0.5) -> DataFrame:
    x = _neighbour_counts(past, neighbours)
    has = F.col("total") > 0
    p = F.lit(0.7) * (F.col("successes") / F.col("total")) + F.lit(0.3 * historical_success_rate)
    pred = F.when(~has, "unknown").when(p > 0.6, "success").when(p > 0.4, "neutral").otherwise("failure")
    return x.select("experiment_id", pred.alias("predicted_outcome"),
                    F.when(has, F.round(p, 3)).alias("success_probability"),
                    F.when(has, F.least(F.lit(0.9), F.col("total") / 10.0)).otherwise(0.0).alias("confidence"),
                    F.col("total").alias("based_on_similar_experiments"))


def risk_flags(past: DataFrame, neighbours: DataFrame) -> DataFrame:
    x = _neighbour_counts(past, neighbours)
    hist = (F.col("total") > 0) & (F.col("failures") > F.lit(0.4) * F.col("total"))
    risks = F.array_compact(F.array(
        F.when(F.col("duration_days") < 7, F.lit("sample_size")),
        F.when(F.col("industry") == "ecommerce", F.lit("seasonality")),
        F.when(hist, F.lit("historical_failure")),
    ))
    level = F.when(hist, "high").when(F.size(risks) > 0, "medium").otherwise("low")
    return x.select("experiment_id", risks.alias("risk_types"), F.size(risks).cast("int").alias("risk_count"),
                    level.alias("overall_risk_level"))


def confidence_scores(past: DataFrame, neighbours: DataFrame, matches: DataFrame) -> DataFrame:
    x = _neighbour_counts(past, neighbours)
    m = matches.groupBy(F.col("query_id").alias("experiment_id")).agg(F.count("*").alias("m"))
    x = x.join(m, "experiment_id", "left").withColumn("m", F.coalesce("m", F.lit(0)).cast("long"))
    s, w = F.col("total"), F.col("successes")
    c = F.when(s > 0, F.least(F.lit(0.9), s / 10.0)).otherwise(0.0)
    pred = F.least(F.lit(1.0), F.lit(0.4) + F.least(F.lit(0.4), 0.04 * s) + 0.2 * c)
    opt = F.least(F.lit(1.0), F.lit(0.5) + F.least(F.lit(0.3), 0.03 * F.col("m")) + F.least(F.lit(0.2), 0.02 * w))
    return x.select("experiment_id", s.alias("similar_count"), F.col("m").alias("pattern_count"),
                    pred.alias("prediction_confidence"), opt.alias("optimization_confidence"))


def analysis_confidence(analysis: DataFrame, embeddings: DataFrame, past: DataFrame, k: int = 20,
                        min_sim: float = 0.7) -> DataFrame:
    """Confidence of each row of ``statistical_analysis`` from its power, its sample and how many finished
    experiments of the past resemble the experiment (at most ``k`` count)."""
    near = cosine_top_k(_queries(embeddings), _finished(current_experiments(past)), k, min_sim=min_sim)
    similar = near.groupBy(F.col("query_id").alias("experiment_id")).agg(F.count("*").alias("similar_count"))
    x = analysis.join(similar, "experiment_id", "left").withColumn("similar_count", F.coalesce("similar_count", F.lit(0)))
    score = confidence_score(F.col("statistical_power"), F.col("sample_size_total"), F.col("similar_count"))
    return x.select("experiment_id", "variant_id", "sample_size_total", "statistical_power", "similar_count",
                    score.alias("confidence"))


def journey_documents(journeys: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Searchable descriptions of user journeys (one per experiment and user with a journey).

    Parts, '. '-joined when present: the ordered steps, the user's segment (user properties), the device of
    the latest event, the summed session duration, the outcome (converted or not) and the total value.
    """
    ev = prepare_events(events)
    ctx = ev.groupBy("experiment_id", "user_id").agg(
        F.max_by("device", "timestamp").alias("device"), F.sum("session_duration").alias("session_seconds"),
        F.max(F.col("is_conversion").cast("int")).alias("converted"))
    seg = users.select("user_id", F.get_json_object("properties", "$.segment").alias("user_segment"))
    j = journeys.join(ctx, ["experiment_id", "user_id"], "left").join(seg, "user_id", "left")
    outcome = F.when(F.col("converted") == 1, "converted").otherwise("not_converted")
    desc = F.concat_ws(". ", F.array_compact(F.array(
        _part("User journey: ", F.array_join("journey", " -> "), F.size("journey") > 0),
        _part("User segment: ", F.col("user_segment")),
        _part("Device: ", F.col("device")),
        _part("Session duration: ", F.concat(F.col("session_seconds").cast("string"), F.lit(" seconds")),
              F.col("session_seconds") != 0),
        _part("Outcome: ", outcome),
        _part("Value: $", F.format_string("%.2f", F.col("total_value")), F.col("total_value") != 0),
    )))
    out = j.withColumn("description", desc)
    return out.select(
        F.concat(F.lit("journey_"), F.col("experiment_id").cast("string"), F.lit("_"), F.col("user_id"), F.lit("_"),
                 F.substring(F.md5(F.encode("description", "UTF-8")), 1, 8)).alias("doc_id"),
        "experiment_id", "user_id", "variant_key", "description", "event_count", "total_value")


def event_documents(events: DataFrame) -> DataFrame:
    """Searchable descriptions of events: type, user, experiment and the full properties text."""
    desc = F.concat_ws(". ", F.array_compact(F.array(
        _part("Event: ", F.col("event_type")), _part("User: ", F.col("user_id")),
        _part("Experiment: ", F.col("experiment_id").cast("string")), _part("Context: ", F.col("properties")),
    )))
    return events.select(
        F.concat(F.lit("event_"), F.col("id"), F.lit("_"),
                 F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("doc_id"),
        "id", "experiment_id", "user_id", F.col("event_type"), desc.alias("description"))


def confidence_score(power: Column, sample_size_total: Column, similar_count: Column) -> Column:
    """Confidence of an analysis from its power, total sample and number of similar experiments."""
    stat = F.when(power > 0.8, 0.3).when(power > 0.5, 0.2).otherwise(0.1)
    size = F.when(sample_size_total > 5000, 0.3).when(sample_size_total > 1000, 0.2).otherwise(0.1)
    sim = F.when(similar_count > 10, 0.4).when(similar_count > 5, 0.3).otherwise(0.2)
    return F.least(F.lit(1.0), stat + size + sim)
