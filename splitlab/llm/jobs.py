"""The text operators applied to whole tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pairs import encode_and_decode
from .centroids import cluster_vectors
from .chats import format_chats
from .common import cut_lineage, read_table
from .decontamination import find_leaks
from .filter_audit import audit_filters, has_earlier_copy, text_failures
from .language import identify_language
from .near_duplicates import near_duplicates
from .pages import extract_main_text
from .quality import judge_quality
from .secrets import find_secrets
from .token_counts import count_by_section
from .toxicity import score_toxicity
from .url_rules import judge_urls

# Hosts and paths of a crawl that may be used or not.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document kept of each."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    found = extract_main_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def section_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each paragraph of every document, as they count when the whole document is encoded."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_by_section(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept as training text."""
    judged = judge_quality(read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest measures accuracy."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(3) == 1
    return identify_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rendered_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged conversation that isn't the beginning of another one, rendered as training text."""
    return format_chats(read_table(spark, base_dir, "conversations"))


def toxicity_scores(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels; the rest measures accuracy."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    scored = score_toxicity(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials or random-looking keys."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.col("base_secrets.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("base_secrets"), 256).alias("base_sha256"), _listed("secrets").alias("spans")
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that each document contains, with the number of edited words."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to, to compare tokenizers by."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five simple text filters remove from each language, in every order they could be applied.

    The filters: A too few words, B many repeated words, C many capitals, D symbols, E the same text as a document with a
    smaller id. Also counted are the good and the toxic documents, by their labels, that each step removes.
    """
    docs = read_table(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    judged = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "lang", F.unhex(F.sha2(text, 256)).alias("digest"),
        *(fails.alias(name) for name, fails in text_failures(text).items())))
    judged = has_earlier_copy(judged, "digest", "doc_id", "E")
    marks = read_table(spark, base_dir, "labels").filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    found = audit_filters(judged.join(marks, "doc_id", "left"), list("ABCDE"), ["good_lost", "toxic_lost"], "lang", "row")
    return found.drop("filter")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid to compare runs by."""
    found = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Whether the rules for hosts and paths allow each crawled page."""
    table = spark.createDataFrame(rules or CRAWL_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), table)
    return judged.select("page_id", "judged.*")
