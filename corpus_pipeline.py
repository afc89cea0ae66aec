"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, as a stored table, and its decisions take effect: toxic documents go, one
of each group of near-duplicates stays, documents that contain benchmark items go, secrets are blanked out, and the
remaining texts are encoded. Rows with nulls pass through every stage that has no reason to reject them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlab.llm.byte_pairs import encode_and_decode
from splitlab.llm.common import read_table, shared_folder
from splitlab.llm.decontamination import find_leaks
from splitlab.llm.jobs import tokenizer_file
from splitlab.llm.near_duplicates import near_duplicates
from splitlab.llm.secrets import find_secrets, redact
from splitlab.llm.toxicity import score_toxicity
from splitlab.sources.sinks import remove_made

TOXIC_FROM = 0.3  # score


def _whole(docs: DataFrame) -> Column:
    """All columns of a row as one, so that none is mistaken for an operator's own."""
    return F.struct(*docs.columns).alias("_whole")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC_FROM``."""
    scored = score_toxicity(docs.select(_whole(docs), "doc_id", "text"), read_table(spark, base_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") < TOXIC_FROM).select("_whole.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, and one only where rows repeat it.

    Rows are told apart by their place in the table, so ``docs`` must be a stored one.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc"), "text")
    copies = near_duplicates(named, "doc").where(~F.col("kept")).select("doc._row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials and random-looking keys replaced by a mark; n_chars follows the text."""
    clean = find_secrets(docs.select(_whole(docs), "text")).withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("_whole.n_chars"))
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return clean.select(*(changed.get(c, F.col("_whole")[c]).alias(c) for c in docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document, without texts that don't survive decoding.

    Columns named ``n_tokens`` or ``token_ids`` are replaced.
    """
    coded = encode_and_decode(docs.select(_whole(docs), "text", F.col("text").alias("_coded")), tokenizer_file("byte_bpe_50k.json"), "_coded")
    kept = [F.col("_whole")[c].alias(c) for c in docs.columns if c not in ("n_tokens", "token_ids")]
    same = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return coded.where(same).select(*kept, F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_secrets),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is stored in the shared folder and read by the next stage;
    once that has stored its own, it is removed, so that two copies of the corpus exist at most."""
    docs, folder, before = read_table(spark, base_dir, "documents"), shared_folder(spark, "corpus"), None
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_made(spark, f"{folder}/{before}")
        before = name
    return docs
