"""Operational tables of the platform, read with explicit schemas.

Every table is one Parquet dataset named after it below a base folder (``{base_dir}/{name}.parquet``).
Reading with a declared schema pins the types (ids as long, measures as double, times as UTC timestamps)
and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "experiments": _schema(
        ("id", LONG), ("key", STR), ("name", STR), ("description", STR), ("status", STR), ("seed", STR),
        ("version", INT), ("config", STR), ("starts_at", TS), ("ends_at", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "variants": _schema(
        ("id", LONG), ("experiment_id", LONG), ("key", STR), ("name", STR), ("description", STR),
        ("allocation_pct", INT), ("is_control", BOOL), ("config", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "app_users": _schema(
        ("user_id", STR), ("email", STR), ("name", STR), ("properties", STR), ("is_active", BOOL),
        ("created_at", TS), ("updated_at", TS),
    ),
    "assignments": _schema(
        ("id", LONG), ("experiment_id", LONG), ("user_id", STR), ("variant_id", LONG), ("version", INT),
        ("source", STR), ("context", STR), ("assigned_at", TS), ("enrolled_at", TS), ("created_at", TS),
        ("updated_at", TS),
    ),
    "exp_events": _schema(
        ("id", STR), ("experiment_id", LONG), ("user_id", STR), ("variant_id", LONG), ("event_type", STR),
        ("timestamp", TS), ("assignment_at", TS), ("properties", STR), ("session_id", STR), ("request_id", STR),
    ),
    "outbox_events": _schema(
        ("id", LONG), ("aggregate_id", STR), ("aggregate_type", STR), ("event_type", STR), ("payload", STR),
        ("created_at", TS), ("processed_at", TS),
    ),
    "cdc_messages": _schema(
        ("topic", STR), ("kafka_partition", INT), ("kafka_offset", LONG), ("kafka_ts", TS), ("msg_key", STR),
        ("value", STR),
    ),
    "stream_records": _schema(
        ("topic", STR), ("kafka_partition", INT), ("kafka_offset", LONG), ("kafka_ts", TS), ("msg_key", STR),
        ("value", STR),
    ),
    "past_experiments": _schema(
        ("experiment_id", LONG), ("experiment_type", STR), ("industry", STR), ("user_segment", STR),
        ("conversion_rate", DBL), ("statistical_power", DBL), ("outcome", STR), ("sample_size", INT),
        ("duration_days", INT), ("created_at", TS), ("tags", T.ArrayType(STR)), ("hypothesis", STR),
        ("embedding", T.ArrayType(T.FloatType())),
    ),
    "optimization_patterns": _schema(
        ("optimization_id", LONG), ("optimization_type", STR), ("outcome", STR), ("improvement_percentage", DBL),
        ("applied_to_segments", T.ArrayType(STR)), ("industry", STR), ("implementation_effort", STR),
        ("statistical_significance", DBL), ("created_at", TS), ("description", STR),
        ("embedding", T.ArrayType(T.FloatType())),
    ),
    "experiment_embeddings": _schema(
        ("experiment_id", LONG), ("experiment_type", STR), ("industry", STR), ("embedded_at", TS),
        ("embedding", T.ArrayType(T.FloatType())),
    ),
    "routing_log": _schema(
        ("id", LONG), ("routing_id", LONG), ("routed_at", TS), ("destination", STR), ("status", STR),
        ("response_ms", DBL), ("error", STR),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, base).exp_events``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
