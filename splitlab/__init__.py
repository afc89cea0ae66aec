"""splitlab: A/B-test analytics on Apache Spark.

Experiments, variants, deterministic assignment, change-capture ingestion, hourly/daily/user rollups,
conversion statistics, funnels, journeys, reports, table maintenance, record classification and routing,
and similarity search over past experiments -- each one a function from DataFrames to a DataFrame.

Layout:
  sources/    reading the operational tables, the change-capture log and the consumer topics; sinks
  functions/  Column-level building blocks (event fields, statistics, hashing, vectors)
  operators/  DataFrame -> DataFrame operators grouped by subject
  plans/      ready-made jobs ``job(spark, base_dir, **params) -> DataFrame`` over a folder of tables
  streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
