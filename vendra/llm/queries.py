"""Corpus jobs of (spark, folder of Parquet tables), each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.llm import language_model, quality
from vendra.llm.embeddings import near_vectors
from vendra.llm.jaccard import near_duplicates
from vendra.llm.leaks import find_leaks
from vendra.llm.lines import drop_shared_lines
from vendra.llm.manifest import leaf_digest, lower_ascii, manifest
from vendra.llm.packing import pack
from vendra.llm.personal_data import personal_data
from vendra.llm.resampling import resample
from vendra.llm.sharding import assign_shards
from vendra.llm.substrings import remove_repeats
from vendra.llm.urls import Rule, judge_urls

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind and the places of all spans."""
    found = personal_data(_table(spark, root, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    digest = F.sha2(places(certain), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), digest, places("spans").alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts, and whether the quality rules keep it."""
    return quality.judge(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share 85 % of their four-word n-grams."""
    return near_duplicates(_table(spark, root, "documents"), n=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, also with some words changed: a row per document and item."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document goes in training sequences of 2,048 words, near copies apart."""
    return pack(_table(spark, root, "documents"), clusters=near_duplicate_groups(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, of 64."""
    return assign_shards(_table(spark, root, "documents").select("doc_id"), SHARDS)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere, as a digest."""
    left = remove_repeats(_table(spark, root, "documents"), length=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score(_table(spark, root, "documents"), held_out)


def url_verdicts(pages: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Allow or block every page by rules for sites and languages, then by a list of unwanted addresses."""
    return judge_urls(pages.select("page_id", "url"), URL_RULES, unwanted).select("page_id", "host", "path", "rule", "verdict")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that ten documents hold, as a digest."""
    left = drop_shared_lines(_table(spark, root, "documents").select("doc_id", "text"), min_docs=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A draw of 5 % of the documents, those that read like the benchmark's texts more likely."""
    drawn = resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=5, min_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's digest and proof, and whether the manifest notices that a fifth of the texts lost their capitals."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = _table(spark, root, "documents")
    altered = leaf_digest([lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in columns])
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered)
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    return manifest(docs, columns, changed=changed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"),
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's group of vectors with its label and a cosine of 0.98 or more."""
    return near_vectors(_table(spark, root, "embeddings"), cosine=0.98)
