"""Rule-based classification and routing of consumed JSON records.

Every rule is a Column expression over the record's top-level key set (``json_object_keys``) and a few
values, so classification runs inside whole-stage codegen with no Python. Destination lists are arrays in a
fixed store order; fan-out to the stores is an ``explode`` of that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.events import share
from ..sources.cdc import parse_ts
from ..sources.topics import MESSAGE_KEY, distinct_messages, object_keys

# Context keys whose presence marks a record as carrying rich user context.
RICH_CONTEXT_KEYS = ["user_journey", "session_id", "referrer", "page_content", "interaction_sequence",
                     "device_info", "location", "experiment_variants", "personalization_data"]
# Keys whose presence raises the classification confidence of each type.
INDICATOR_KEYS = {
    "experiment": ["experiment_id", "variants", "hypothesis"],
    "event": ["event_type", "event_name", "timestamp"],
    "user_data": ["user_id", "profile", "preferences"],
    "assignment": ["assignment_id", "variant_id"],
    "optimization": ["optimization_type", "improvement_percentage"],
}
# Stores in the order destinations are listed.
STORE_ORDER = ["postgresql", "redis", "clickhouse", "chromadb"]
# Current load per store; a store above 0.9 is skipped unless the record's priority is <= 3.
DEFAULT_STORE_LOADS = {"postgresql": 0.3, "clickhouse": 0.6, "chromadb": 0.4, "redis": 0.2}


def _has(k: str) -> Column:
    return F.array_contains(F.col("keys"), F.lit(k))


def _any(*ks: str) -> Column:
    out = _has(ks[0])
    for k in ks[1:]:
        out = out | _has(k)
    return out


def with_keys(records: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object (NULL = {}), with ``keys``. Redelivered copies are still in; callers
    drop them from their narrow results, so that no message text is shuffled."""
    return records.withColumn("keys", object_keys("value")).filter(F.col("keys").isNotNull())


def classify(records_with_keys: DataFrame) -> DataFrame:
    """Add data_type, rich_context, priority, ai_enhanced, processing_type, storage_types, confidence."""
    n_keys = F.size("keys")
    etype_val = F.get_json_object("value", "$.event_type")
    data_type = (
        F.when(_any("event_type", "event_name"), "event")
        .when(_has("experiment_id") & _has("variants"), "experiment")
        .when(_has("user_id") & _has("assignment_id"), "assignment")
        .when(_any("optimization_type", "improvement_percentage"), "optimization")
        .when(_has("user_id") & _any("profile", "preferences", "segment"), "user_data")
        .when(_any("metrics", "aggregates", "timestamp", "dimensions"), "analytics")
        .when((n_keys > 10) & _has("timestamp"), "event")
        .otherwise("unknown")
    )
    df = records_with_keys.withColumns({"data_type": data_type, "_etype": etype_val})
    rich = F.size(F.array_intersect(F.col("keys"), F.array(*[F.lit(k) for k in RICH_CONTEXT_KEYS]))) >= 3
    t = F.col("data_type")
    is_event = t == "event"
    priority = (
        F.when(is_event & F.col("_etype").isin("error", "failure"), 1)
        .when(t == "assignment", 2)
        .when(is_event & F.col("_etype").isin("conversion", "purchase"), 3)
        .when(t == "experiment", 4)
        .when(is_event, 5)
        .when(t == "user_data", 6)
        .when(t.isin("analytics", "optimization"), 7)
        .otherwise(8)
    )
    ai = (t.isin("experiment", "optimization") | (is_event & F.col("rich_context"))
          | ((t == "user_data") & _has("behavior")))
    processing = (
        F.when(is_event & F.col("_etype").isin("conversion", "signup", "purchase", "error"), "real_time")
        .when(is_event, "near_real_time")
        .when(t == "assignment", "real_time")
        .when(t.isin("experiment", "optimization"), "ai_enhanced")
        .when(t == "analytics", "batch")
        .when(t == "user_data", "near_real_time")
        .otherwise("batch")
    )
    storage = F.array_compact(F.array(
        F.when(t.isin("experiment", "assignment", "user_data"), F.lit("operational")),
        F.when(t.isin("event", "analytics"), F.lit("analytical")),
        F.when(t.isin("experiment", "optimization") | (is_event & F.col("rich_context")), F.lit("semantic")),
        F.when(t.isin("assignment", "user_data"), F.lit("cache")),
    ))
    storage = F.when(F.size(storage) == 0, F.array(F.lit("operational"))).otherwise(storage)
    share = F.lit(0.0)
    for typ, keys in INDICATOR_KEYS.items():
        present = sum((_has(k).cast("int") for k in keys), F.lit(0))
        share = F.when(t == typ, present / F.lit(float(len(keys)))).otherwise(share)
    known = F.when(t != "unknown", F.lit(0.3)).otherwise(F.lit(0.0))
    confidence = F.least(F.lit(1.0), F.lit(0.5) + known + F.lit(0.2) * share)
    return (df.withColumn("rich_context", rich)
            .withColumns({"priority": priority.cast("int"), "ai_enhanced": ai, "processing_type": processing,
                          "storage_types": storage, "confidence": confidence}))


def classify_records(records: DataFrame) -> DataFrame:
    c = classify(with_keys(records))
    return distinct_messages(c.select(*MESSAGE_KEY, "data_type", "processing_type", "storage_types", "priority",
                                      "ai_enhanced", "rich_context", "confidence"))


def classify_metadata(records: DataFrame, as_of: str) -> DataFrame:
    m = with_keys(records)
    ts_text = F.get_json_object("value", "$.timestamp")
    ts = parse_ts(ts_text)
    age = F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(ts)
    recency = (F.when(~_has("timestamp"), F.lit(None).cast("string"))
               .when(ts.isNull(), "unknown")
               .when(age < 60 * 1_000_000, "very_recent")
               .when(age < 3600 * 1_000_000, "recent")
               .when(age < 86400 * 1_000_000, "today")
               .otherwise("older"))
    typed = F.from_json(F.coalesce(F.col("value"), F.lit("{}")), "map<string,variant>")
    nested = F.map_keys(F.map_filter(typed, lambda k, v: F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)")))
    nested = F.coalesce(nested, F.array().cast("array<string>"))
    facts = m.select(*MESSAGE_KEY, _has("timestamp").alias("has_timestamp"), recency.alias("data_recency"),
                    _has("user_id").alias("has_user_context"), _has("experiment_id").alias("has_experiment_context"),
                    F.char_length(F.coalesce(F.col("value"), F.lit("{}"))).cast("int").alias("estimated_size"),
                    F.size("keys").cast("int").alias("field_count"), nested.alias("nested_fields"),
                    (F.size(nested) > 0).alias("has_nested_data"))
    return distinct_messages(facts)


def destinations(store_loads: dict[str, float] | None = None, overload: float = 0.9) -> Column:
    """Ordered, de-duplicated store list for a classified record."""
    loads = store_loads or DEFAULT_STORE_LOADS
    t = F.col("data_type")
    wanted = {
        "postgresql": t.isin("experiment", "assignment", "user_data") | ((t == "event") & (F.col("priority") <= 2)),
        "redis": t.isin("assignment", "user_data"),
        "clickhouse": t.isin("event", "analytics"),
        "chromadb": t.isin("experiment", "optimization") | ((t == "event") & F.col("rich_context"))
        | ((t == "user_data") & _has("behavior")),
    }
    items = []
    for store in STORE_ORDER:
        cond = wanted[store]
        if loads.get(store, 0.0) > overload:
            cond = cond & (F.col("priority") <= 3)
        items.append(F.when(cond, F.lit(store)))
    return F.array_compact(F.array(*items))


def route_destinations(records: DataFrame, store_loads: dict[str, float] | None = None) -> DataFrame:
    c = classify(with_keys(records)).withColumn("destinations", destinations(store_loads))
    return distinct_messages(c.select(*MESSAGE_KEY, "data_type", "destinations",
                                      F.size("destinations").cast("int").alias("destination_count")))


def routed_rows(records: DataFrame, store_loads: dict[str, float] | None = None) -> DataFrame:
    """One row per (message, destination) -- malformed values classify as unknown and go nowhere."""
    m = distinct_messages(records).withColumn("keys", F.coalesce(object_keys("value"), F.array().cast("array<string>")))
    # Given a column of lists, Spark would drop the empty ones before classifying, and parse the value once for each rule there
    destination = F.explode(destinations(store_loads)).alias("destination")
    return classify(m).select(*MESSAGE_KEY, "kafka_ts", "value", destination,
                              F.get_json_object("value", "$.id").alias("record_id"), "data_type", "priority")


def normalise_client_records(records: DataFrame, as_of: str) -> DataFrame:
    c = classify(with_keys(records)).filter(F.col("data_type") == "event")
    ts = F.coalesce(parse_ts(F.get_json_object("value", "$.timestamp")), F.to_timestamp(F.lit(as_of)))
    props = F.when(_has("properties"), F.get_json_object("value", "$.properties")).otherwise(
        F.get_json_object(F.coalesce(F.col("value"), F.lit("{}")), "$"))
    event_id = F.coalesce(F.get_json_object("value", "$.event_id"),
                          F.concat_ws(":", "topic", F.col("kafka_partition").cast("string"),
                                      F.col("kafka_offset").cast("string")))
    rows = c.select(*MESSAGE_KEY, event_id.alias("event_id"),
                    F.coalesce(F.get_json_object("value", "$.user_id"), F.lit("")).alias("user_id"),
                    F.coalesce(F.get_json_object("value", "$.experiment_id"), F.lit("")).alias("experiment_id"),
                    F.coalesce(F.get_json_object("value", "$.event_type"), F.lit("unknown")).alias("event_type"),
                    ts.alias("timestamp"), props.alias("properties"))
    return distinct_messages(rows)


def explode_metrics(records: DataFrame) -> DataFrame:
    c = classify(with_keys(records)).filter(F.col("data_type") == "analytics")
    raw = F.get_json_object("value", "$.metrics")
    as_text = F.from_json(raw, "map<string,string>")
    as_num = F.from_json(raw, "map<string,double>")
    metrics = F.when(raw.isNull() | (F.size(as_text) == 0), F.create_map(F.lit("count"), F.lit(1.0))).otherwise(as_num)
    all_numeric = F.forall(F.map_values(metrics), lambda v: v.isNotNull())
    dims = F.coalesce(F.get_json_object("value", "$.dimensions"), F.lit("{}"))
    out = c.select(*MESSAGE_KEY, metrics.alias("m"), dims.alias("dimensions"),
                   parse_ts(F.get_json_object("value", "$.timestamp")).alias("timestamp")).filter(
        F.coalesce(all_numeric, F.lit(False)))
    return distinct_messages(out).select(*MESSAGE_KEY, F.explode("m").alias("metric_name", "value"), "dimensions", "timestamp")


def routing_analytics(deliveries: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Per destination: deliveries of the last ``hours``, success rate among those with a known result and mean
    response time, next to the figures over all routings (a routing is one message sent to several stores)."""
    end = F.to_timestamp(F.lit(as_of))
    recent = deliveries.filter((F.col("routed_at") > end - F.make_interval(hours=F.lit(hours))) & (F.col("routed_at") <= end))
    successes, results = F.count_if(F.col("status") == "success"), F.count("status")
    per_routing = recent.groupBy("routing_id").agg(F.count("*").alias("n"), share(successes, results).alias("rate"))
    overall = per_routing.agg(F.struct(F.count("*").alias("routings"), F.avg("rate").alias("rate"),
                                       F.avg("n").alias("n")).alias("all")).scalar()
    out = recent.groupBy("destination").agg(
        F.count("*").alias("deliveries"), successes.alias("successes"), share(successes, results).alias("success_rate"),
        F.avg("response_ms").alias("average_response_ms")).withColumn("all", overall)
    return out.select("destination", "deliveries", "successes", "success_rate", "average_response_ms",
                      F.col("all.routings").alias("total_routings"), F.col("all.rate").alias("average_success_rate"),
                      F.col("all.n").alias("average_destinations"))
