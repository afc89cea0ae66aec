"""Experiment memory and similarity evidence jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import funnels as FN
from ..operators import results as RS
from ..operators import similarity as S
from ..sources.sinks import write_table
from .common import open_tables, output_dir


def index_experiment_memory(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    t = open_tables(spark, base_dir)
    out = output_dir(spark, "experiment_memory", path)
    write_table(S.index_experiment_memory(t.past_experiments), out, sort_by=["experiment_id"])
    return spark.read.parquet(out)


def index_optimization_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.index_optimization_patterns(open_tables(spark, base_dir).optimization_patterns)


def similar_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.similar_experiments(open_tables(spark, base_dir).past_experiments)


def similar_experiments_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.similar_experiments_approx(open_tables(spark, base_dir).past_experiments)


def similar_optimizations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return S.similar_optimizations(t.past_experiments, t.optimization_patterns)


def expected_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    past = t.past_experiments
    return S.expected_impact(past, S.similar_optimizations(past, t.optimization_patterns))


def outcome_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    past = open_tables(spark, base_dir).past_experiments
    return S.outcome_prediction(past, S.similar_experiments(past))


def risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    past = open_tables(spark, base_dir).past_experiments
    return S.risk_flags(past, S.similar_experiments(past))


def confidence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    past = t.past_experiments
    return S.confidence_scores(past, S.similar_experiments(past), S.similar_optimizations(past, t.optimization_patterns))


def analysis_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = open_tables(spark, base_dir)
    return S.analysis_confidence(RS.statistical_analysis(t.variants, t.exp_events), t.experiment_embeddings, t.past_experiments)


def index_journey_memory(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    t = open_tables(spark, base_dir)
    return S.journey_documents(FN.user_journeys(t.exp_events, t.variants, min_len), t.exp_events, t.app_users)


def index_event_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.event_documents(open_tables(spark, base_dir).exp_events)
