"""Change-capture messages: envelopes, event and assignment rows, routing and quarantine.

A message value is an envelope ``{before, after, source{table, ts_ms, ...}, op, ts_ms, transaction}``.
Events arrive either as direct rows (topic ``experiments.public.events``) or as outbox rows whose ``payload``
is a JSON string holding the event (whose ``properties`` is again a JSON string). Both are parsed with
explicit schemas (``from_json``), nested JSON kept as text until the level that needs it.

Keyed state (one row per event id / per experiment and user) is reduced with ``max_by`` over an ordering
struct -- a plain aggregation with map-side partial reduction, no window sort of the whole key group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.events import prepare_events

EVENTS_TOPIC = "experiments.public.events"
OUTBOX_TOPIC = "experiments.public.outbox_events"
ASSIGNMENTS_TOPIC = "experiments.public.assignments"
ACCEPTED_OPS = ("r", "c", "u")

S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The ``after`` row of all three captured tables, as one struct of text: producers write numbers as numbers or as
# text, and a type mismatch would make a well-formed message look malformed. ``whole_number`` converts them later.
AFTER_SCHEMA = _struct(
    ("id", S), ("event_id", S), ("experiment_id", S), ("user_id", S), ("variant_id", S), ("variant_key", S),
    ("event_type", S), ("timestamp", S), ("assignment_at", S), ("properties", S), ("session_id", S),
    ("aggregate_id", S), ("aggregate_type", S), ("payload", S), ("created_at", S), ("processed_at", S),
    ("version", S), ("source", S), ("context", S), ("assigned_at", S), ("enrolled_at", S), ("updated_at", S),
)
ENVELOPE_SCHEMA = _struct(
    ("after", AFTER_SCHEMA), ("source", _struct(("table", S), ("ts_ms", S), ("snapshot", S))),
    ("op", S), ("ts_ms", S), ("_corrupt", S),
)
# Malformed or truncated values land in _corrupt instead of failing the batch.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
EVENT_ROW_SCHEMA = _struct(
    ("id", S), ("event_id", S), ("experiment_id", S), ("user_id", S), ("variant_id", S), ("variant_key", S),
    ("event_type", S), ("timestamp", S), ("assignment_at", S), ("properties", S), ("session_id", S),
)
EVENT_FIELDS = ["experiment_id", "user_id", "variant_id", "variant_key", "event_type", "timestamp",
                "assignment_at", "properties", "session_id"]

EVENT_COLUMNS = [
    "id", "experiment_id", "user_id", "variant_id", "variant_key", "event_type", "timestamp", "assignment_at",
    "properties", "session_id", "event_date", "event_hour", "page", "device", "value", "score", "duration",
    "session_duration", "is_conversion", "is_exposure", "is_click", "is_pageview", "is_valid",
]
ASSIGNMENT_COLUMNS = [
    "experiment_id", "user_id", "id", "variant_id", "version", "source", "assigned_at", "enrolled_at", "updated_at",
    "assignment_date", "assignment_hour", "is_enrolled",
]


def parse_ts(col: Column | str) -> Column:
    """ISO-8601 text ('T' or space separator, optional 'Z' / offset; no zone = UTC) to timestamp, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c)


def whole_number(col: Column, kind: str = "long") -> Column:
    """A whole number written as ``2``, ``2.0`` or text; NULL when it is none."""
    number = col.try_cast("double")
    return F.coalesce(col.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))


def parse_barrier(df: DataFrame) -> DataFrame:
    """Keep later filters above the JSON parse.

    Without it Catalyst pushes each filter on a parsed field below the projection and inlines the parser
    into every reference, so a value would be parsed once per condition. A non-deterministic column (the
    partition id, free to compute) stops that pushdown; the parse then runs exactly once per row.
    """
    return df.withColumn("_part", F.spark_partition_id())


def with_envelope(messages: DataFrame) -> DataFrame:
    """Messages with ``env`` (the parsed envelope) and ``parsable``, parsed once per message."""
    env = F.from_json("value", ENVELOPE_SCHEMA, JSON_OPTIONS)
    parsed = parse_barrier(messages.withColumn("env", env))
    # Converters that emit ``after`` as JSON text instead of an object: that text is parsed with the same row
    # schema (only for messages whose ``after`` did not come out as an object).
    after_text = F.get_json_object("value", "$.after")
    text_after = F.when(F.col("env.after").isNull() & after_text.startswith("{"), F.from_json(after_text, AFTER_SCHEMA))
    parsed = parse_barrier(parsed.withColumn("_text_after", text_after))
    parsed = parsed.withColumn("env", F.col("env").withField("after", F.coalesce("env.after", "_text_after")))
    ok = F.col("value").isNotNull() & (F.col("env._corrupt").isNull() | F.col("_text_after").isNotNull())
    return parsed.withColumn("parsable", ok).drop("_text_after")


def usable(df: DataFrame) -> Column:
    return F.col("parsable") & F.col("env.op").isin(*ACCEPTED_OPS) & F.col("env.after").isNotNull()


def event_candidates(messages: DataFrame) -> DataFrame:
    """One candidate row per usable event message (direct or outbox shape), with message ordering."""
    return event_candidates_from(with_envelope(messages.filter(F.col("topic").isin(EVENTS_TOPIC, OUTBOX_TOPIC))))


def event_candidates_from(enveloped: DataFrame) -> DataFrame:
    """``event_candidates`` over messages already parsed by ``with_envelope``."""
    m = enveloped.filter(F.col("topic").isin(EVENTS_TOPIC, OUTBOX_TOPIC))
    m = m.filter(usable(m))
    is_outbox = F.col("topic") == OUTBOX_TOPIC
    m = m.filter(~is_outbox | (F.lower(F.col("env.after.aggregate_type")) == "event"))
    payload = F.when(is_outbox, F.from_json(F.col("env.after.payload"), EVENT_ROW_SCHEMA))
    m = parse_barrier(m.withColumn("_p", payload))

    def field(name: str) -> Column:
        value = F.when(is_outbox, F.col(f"_p.{name}")).otherwise(F.col(f"env.after.{name}"))
        return whole_number(value) if name in ("experiment_id", "variant_id") else value

    ident = F.when(is_outbox, F.coalesce(F.col("_p.id"), F.col("_p.event_id"), F.col("env.after.aggregate_id"))) \
        .otherwise(F.coalesce(F.col("env.after.id"), F.col("env.after.event_id")))
    out = m.select(
        ident.alias("id"), *[field(f).alias(f) for f in EVENT_FIELDS],
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
    ).withColumnsRenamed({"timestamp": "ts_text", "assignment_at": "assignment_at_text"})
    return out.filter(F.col("id").isNotNull())


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` tuple per key (ties resolved by the tuple)."""
    payload = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def captured_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Latest message per event id with only the named candidate columns, so that no event text is shuffled."""
    order = ["kafka_ts", "kafka_offset"]
    return latest_by(event_candidates(messages).select("id", *columns, *order), ["id"], order).drop(*order)


def raw_event_rows(messages: DataFrame) -> DataFrame:
    """Identity and time of the captured events before any clean-up, for data-quality checks: '' user ids stay, and
    unparsable or missing timestamps are 1970-01-01."""
    rows = captured_events(messages, "experiment_id", "user_id", "ts_text")
    epoch = F.to_timestamp(F.lit("1970-01-01 00:00:00"))
    return rows.withColumn("timestamp", F.coalesce(parse_ts("ts_text"), epoch)).drop("ts_text")


def cdc_events(messages: DataFrame) -> DataFrame:
    """The cleaned, typed event table with derived columns (one row per event id)."""
    return typed_events(latest_by(event_candidates(messages), ["id"], ["kafka_ts", "kafka_offset"]))


def typed_events(latest_candidates: DataFrame, *more: str) -> DataFrame:
    """Typed event table from already reduced candidates (one per id), with ``more`` of their columns."""
    rows = latest_candidates.withColumns(
        {"user_id": F.nullif(F.col("user_id"), F.lit("")), "timestamp": parse_ts("ts_text"),
         "assignment_at": parse_ts("assignment_at_text")}
    ).drop("ts_text", "assignment_at_text")
    return prepare_events(rows).select(*EVENT_COLUMNS, *more)


def cdc_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with topic, partition, offset and reason."""
    return quarantine_from(with_envelope(messages))


def quarantine_from(enveloped: DataFrame) -> DataFrame:
    """``cdc_quarantine`` over messages already parsed by ``with_envelope``."""
    m = enveloped
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("parsable"), F.lit("unparsable"))
        .when(F.col("env.op") == "d", F.lit("delete"))
        .when(~F.col("env.op").isin(*ACCEPTED_OPS), F.lit("unknown_op"))
        .when(F.col("env.after").isNull(), F.lit("missing_row"))
    )
    bad = m.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value", reason.alias("reason"))
    return bad.filter(F.col("reason").isNotNull()).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def cdc_assignment_candidates(messages: DataFrame) -> DataFrame:
    """One candidate row per usable assignment message, with message ordering."""
    return assignment_candidates_from(with_envelope(messages.filter(F.col("topic") == ASSIGNMENTS_TOPIC)))


def assignment_candidates_from(enveloped: DataFrame) -> DataFrame:
    """``cdc_assignment_candidates`` over messages already parsed by ``with_envelope``."""
    m = enveloped.filter(usable(enveloped)).withColumn("_a", F.col("env.after"))
    return m.select(
        whole_number(F.col("_a.experiment_id")).alias("experiment_id"), F.col("_a.user_id").alias("user_id"),
        whole_number(F.col("_a.id")).alias("id"), whole_number(F.col("_a.variant_id")).alias("variant_id"),
        whole_number(F.col("_a.version"), "int").alias("version"), F.col("_a.source").alias("source"),
        F.col("_a.context").alias("context"),
        parse_ts(F.col("_a.assigned_at")).alias("assigned_at"), parse_ts(F.col("_a.enrolled_at")).alias("enrolled_at"),
        parse_ts(F.col("_a.updated_at")).alias("updated_at"), "kafka_ts", "kafka_offset",
    ).filter(F.col("experiment_id").isNotNull() & F.col("user_id").isNotNull())


def latest_assignments(candidates: DataFrame) -> DataFrame:
    """Highest version, then latest updated_at, kafka_ts, offset per (experiment, user)."""
    return latest_by(candidates, ["experiment_id", "user_id"], ["version", "updated_at", "kafka_ts", "kafka_offset"])


def finalize_assignments(latest: DataFrame, *more: str) -> DataFrame:
    return latest.withColumns(
        {
            "assignment_date": F.to_date("assigned_at"),
            "assignment_hour": F.hour("assigned_at"),
            "is_enrolled": F.col("enrolled_at").isNotNull(),
        }
    ).select(*ASSIGNMENT_COLUMNS, *more)


def cdc_assignments(messages: DataFrame) -> DataFrame:
    """Current assignment table from the assignment change messages."""
    return finalize_assignments(latest_assignments(cdc_assignment_candidates(messages)))


# Outbox records of the assignment life cycle.
ASSIGNMENT_RECORDS = ("ASSIGNMENT_CREATED", "ASSIGNMENT_ENROLLED")


def outbox_assignment_records(outbox: DataFrame) -> DataFrame:
    """Assignment records of the outbox with their typed payload and ``reason``, which is NULL for usable ones."""
    m = outbox.filter((F.lower("aggregate_type") == "assignment") & F.col("event_type").isin(*ASSIGNMENT_RECORDS))
    m = parse_barrier(m.withColumn("_p", F.try_parse_json("payload")))

    def field(name: str) -> Column:
        return F.try_variant_get("_p", f"$.{name}", "string")

    rows = m.select("id", "created_at", "payload", F.schema_of_variant("_p").startswith("OBJECT").alias("_object"),
                    whole_number(field("experiment_id")).alias("experiment_id"),
                    F.nullif(field("user_id"), F.lit("")).alias("user_id"),
                    whole_number(field("variant_id")).alias("variant_id"), field("variant_key").alias("variant_key"),
                    parse_ts(field("assigned_at")).alias("assigned_at"), parse_ts(field("enrolled_at")).alias("enrolled_at"))
    reason = (F.when(~F.coalesce("_object", F.lit(False)), "payload is no JSON object")
              .when(F.col("experiment_id").isNull(), "no experiment id").when(F.col("user_id").isNull(), "no user id"))
    return rows.withColumn("reason", reason).drop("_object")


def outbox_assignments(records: DataFrame) -> DataFrame:
    """Current assignment per (experiment, user) from usable ``outbox_assignment_records``.

    The last record that names a variant decides; times are the earliest ones reported. Records are reduced per
    variant first, because the variant's key may come from an older record than its id.
    """
    pair = ["experiment_id", "user_id"]
    order = F.struct("created_at", "id")
    per_variant = records.filter(F.col("reason").isNull()).groupBy(*pair, "variant_id").agg(
        F.max(order).alias("at"), F.max_by("variant_key", F.when(F.col("variant_key").isNotNull(), order)).alias("variant_key"),
        F.min("assigned_at").alias("assigned_at"), F.min("enrolled_at").alias("enrolled_at"),
        F.max("created_at").alias("updated_at"))
    named = F.when(F.col("variant_id").isNotNull(), F.col("at"))
    out = per_variant.groupBy(*pair).agg(
        F.max_by(F.struct("variant_id", "variant_key"), named).alias("v"), F.min("assigned_at").alias("assigned_at"),
        F.min("enrolled_at").alias("enrolled_at"), F.max("updated_at").alias("updated_at"))
    return out.select(*pair, "v.variant_id", "v.variant_key", "assigned_at", "enrolled_at", "updated_at",
                      F.to_date("assigned_at").alias("assignment_date"), F.col("enrolled_at").isNotNull().alias("is_enrolled"))


def cdc_route_tables(messages: DataFrame) -> DataFrame:
    m = with_envelope(messages)
    captured = F.regexp_extract("topic", r"^experiments\.public\.(.*)$", 1)
    target = F.when(F.col("topic").rlike(r"^experiments\.public\."), F.concat(F.lit("experiments_"), captured)) \
        .otherwise(F.col("topic"))
    ok = F.col("parsable")
    return m.select("topic", "kafka_partition", "kafka_offset", target.alias("target_table"),
                    F.when(ok, F.col("env.op")).alias("op"), F.when(ok, F.col("env.source.table")).alias("source_table")) \
        .dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


def cdc_change_times(messages: DataFrame) -> DataFrame:
    """Per usable message: source table, broker time and the change time it carries."""
    m = with_envelope(messages)
    m = m.filter(usable(m))
    payload_ts = F.get_json_object(F.col("env.after.payload"), "$.timestamp")
    change = (F.when(F.col("topic") == EVENTS_TOPIC, parse_ts(F.col("env.after.timestamp")))
              .when(F.col("topic") == OUTBOX_TOPIC, parse_ts(payload_ts))
              .when(F.col("topic") == ASSIGNMENTS_TOPIC, parse_ts(F.col("env.after.updated_at"))))
    key = ["topic", "kafka_partition", "kafka_offset"]
    return m.select(*key, F.col("env.source.table").alias("source_table"), "kafka_ts", change.alias("change_ts")) \
        .dropDuplicates(key).drop(*key)


def _iso(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def outbox_messages(events: DataFrame, assignments: DataFrame, variants: DataFrame) -> DataFrame:
    """Outbox change records: EVENT_CREATED per event, ASSIGNMENT_CREATED per assignment, and
    ASSIGNMENT_ENROLLED per enrolled assignment (payloads are compact JSON objects)."""

    v = variants.select(F.col("id").alias("variant_id"), F.col("key").alias("variant_key"))
    ev = events.join(v, "variant_id", "left")
    ev_payload = F.to_json(F.struct(
        "id", "experiment_id", "user_id", "variant_id", "variant_key", "event_type",
        _iso("timestamp").alias("timestamp"), _iso("assignment_at").alias("assignment_at"), "properties",
        F.coalesce(F.col("timestamp") >= F.col("assignment_at"), F.lit(False)).alias("is_valid"),
    ), {"ignoreNullFields": "false"})
    created = ev.select(F.col("id").alias("aggregate_id"), F.lit("event").alias("aggregate_type"),
                        F.lit("EVENT_CREATED").alias("event_type"), ev_payload.alias("payload"),
                        F.col("timestamp").alias("created_at"))
    a = assignments.join(v, "variant_id", "left")
    agg_id = F.concat_ws(":", F.col("experiment_id").cast("string"), F.col("user_id"))
    a_payload = F.to_json(F.struct("experiment_id", "user_id", "variant_id", "variant_key",
                                   _iso("assigned_at").alias("assigned_at"),
                                   F.col("enrolled_at").isNotNull().alias("enrolled")),
                          {"ignoreNullFields": "false"})
    assigned = a.select(agg_id.alias("aggregate_id"), F.lit("assignment").alias("aggregate_type"),
                        F.lit("ASSIGNMENT_CREATED").alias("event_type"), a_payload.alias("payload"),
                        F.col("assigned_at").alias("created_at"))
    e_payload = F.to_json(F.struct("experiment_id", "user_id", "variant_id", _iso("enrolled_at").alias("enrolled_at")))
    enrolled = a.filter(F.col("enrolled_at").isNotNull()).select(
        agg_id.alias("aggregate_id"), F.lit("assignment").alias("aggregate_type"),
        F.lit("ASSIGNMENT_ENROLLED").alias("event_type"), e_payload.alias("payload"),
        F.col("enrolled_at").alias("created_at"))
    return created.unionByName(assigned).unionByName(enrolled)


def envelope(df: DataFrame, table: str, op: str = "c") -> DataFrame:
    """Wrap outbox rows (aggregate_id, aggregate_type, event_type, payload, created_at) in the change-capture
    envelope shape, as a ``value`` string keyed by ``aggregate_id``."""
    after = F.struct("aggregate_id", "aggregate_type", "event_type", "payload", _iso("created_at").alias("created_at"))
    ts_ms = (F.unix_micros("created_at") / 1000).cast("long")
    value = F.to_json(F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"),
                               F.struct(F.lit(table).alias("table"), ts_ms.alias("ts_ms")).alias("source"),
                               F.lit(op).alias("op"), ts_ms.alias("ts_ms")), {"ignoreNullFields": "false"})
    return df.select(F.col("aggregate_id").alias("key"), value.alias("value"))
