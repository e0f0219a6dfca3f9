"""A corpus from raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of tables);
its result is written and read again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.llm.jaccard import near_duplicates
from vendra.llm.leaks import drop_leaked
from vendra.llm.lines import drop_shared_lines
from vendra.llm.packing import pack
from vendra.llm.quality import keep_good
from vendra.sources.store import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their site's boilerplate."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that ten documents share; copies stay whole for the next step."""
    return drop_shared_lines(docs, min_docs=10, most_lost=0.5).select(docs.columns)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id. Documents without an id stay.

    Texts that share an id are judged apart.
    """
    named = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    copies = near_duplicates(named, id_col="_row").where("_row <> component_id").select("_row.*").distinct()
    of = docs["doc_id"] == copies["doc_id"]
    return docs.join(copies, of & (F.xxhash64(docs["text"]) == copies["text"]), "left_anti")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``; each result is stored in the shared work folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
