"""Column expressions over the stored event rows.

Rules shared by every event job:
* ``event_type`` is compared trimmed and lower-cased (`' Click'` and `'CLICK'` are clicks).
* Known keys of the JSON ``properties`` are lifted with one ``from_json`` parse per row. Numeric keys count
  only when they hold a JSON number; a missing key, JSON null, text or a nested value counts as 0 (the
  platform's extraction semantics, so averages include those zeros). Text keys map '' to NULL.
* Dates and hours are UTC (the session time zone is pinned to UTC by the jobs).
* Validity: the rollups count an event when it has no assignment time or happens at/after it; the results
  and API-style queries require a known assignment time at or before the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPOSURE, CONVERSION, CLICK, PAGE_VIEW = "exposure", "conversion", "click", "page_view"

PROPERTY_SCHEMA = T.StructType(
    [
        T.StructField("page", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("score", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("session_duration", T.LongType()),
    ]
)
NUMERIC_PROPERTIES = ("value", "score", "duration", "session_duration")
TEXT_PROPERTIES = ("page", "device", "browser", "source", "campaign")


def norm_type(col: str | Column = "event_type") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def text_at(parsed: str, path: str) -> Column:
    """The value at ``path`` of a parsed JSON (variant) column when it is text; numbers and objects give NULL."""
    kind = F.schema_of_variant(F.try_variant_get(F.col(parsed), path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(F.col(parsed), path, "string"))


def parsed_properties(col: str | Column = "properties") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, PROPERTY_SCHEMA)


def with_properties(df: DataFrame, missing_as_zero: bool = True, col: str = "properties") -> DataFrame:
    """Add page, device, browser, source, campaign, value, score, duration, session_duration."""
    df = df.withColumn("_props", parsed_properties(col))
    cols = {}
    for name in TEXT_PROPERTIES:
        cols[name] = F.nullif(F.col(f"_props.{name}"), F.lit(""))
    for name in NUMERIC_PROPERTIES:
        value = F.col(f"_props.{name}")
        cols[name] = F.coalesce(value, F.lit(0)) if missing_as_zero else value
    cols["value"] = cols["value"].cast("double")
    for name in ("score", "duration", "session_duration"):
        cols[name] = cols[name].cast("long")
    return df.withColumns(cols).drop("_props")


def with_event_flags(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add etype, event_date, event_hour, event_minute and the is_* type flags."""
    etype = norm_type("event_type")
    return df.withColumns(
        {
            "etype": etype,
            "event_date": F.to_date(F.col(ts)),
            "event_hour": F.hour(F.col(ts)),
            "event_minute": F.minute(F.col(ts)),
            "is_conversion": etype == F.lit(CONVERSION),
            "is_exposure": etype == F.lit(EXPOSURE),
            "is_click": etype == F.lit(CLICK),
            "is_pageview": etype == F.lit(PAGE_VIEW),
        }
    )


def valid_or_unassigned(ts: str = "timestamp", assigned: str = "assignment_at") -> Column:
    """Rollup validity: no assignment time, or the event happens at/after it."""
    return F.col(assigned).isNull() | (F.col(ts) >= F.col(assigned))


def post_assignment(ts: str = "timestamp", assigned: str = "assignment_at") -> Column:
    """Results validity: a known assignment time at or before the event (NULL assignment excluded)."""
    return F.coalesce(F.col(ts) >= F.col(assigned), F.lit(False))


def prepare_events(events: DataFrame, missing_as_zero: bool = True) -> DataFrame:
    """Events with normalised type, lifted properties, UTC date/hour, type flags and both validity flags."""
    df = with_properties(with_event_flags(events), missing_as_zero=missing_as_zero)
    return df.withColumns({"is_valid": valid_or_unassigned(), "is_post_assignment": post_assignment()})


def filter_events(events: DataFrame, experiment_id: int | None = None, user_id: str | None = None,
                  event_types: list[str] | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Optional equality / IN / time-range predicates (types compared trimmed and lower-cased); each given
    predicate is a plain filter that reaches the Parquet scan."""
    out = events
    if experiment_id is not None:
        out = out.filter(F.col("experiment_id") == experiment_id)
    if user_id is not None:
        out = out.filter(F.col("user_id") == user_id)
    if event_types:
        out = out.filter(norm_type("event_type").isin(*[t.strip().lower() for t in event_types]))
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        out = out.filter(F.col("timestamp") < F.to_timestamp(F.lit(end)))
    return out


def share(numer: Column, denom: Column) -> Column:
    """numer / denom as double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numer.cast("double"), denom.cast("double")), F.lit(0.0))


def ratio_or_null(numer: Column, denom: Column) -> Column:
    return F.try_divide(numer.cast("double"), denom.cast("double"))
