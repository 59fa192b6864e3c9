"""Cleaning and packing a text corpus for training, stage by stage.

Each stage reads what the one before it kept. A stage takes (spark, docs,
tables_dir), where docs has the columns of the documents table and tables_dir
holds the labels and benchmark tables; all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.decontaminate import contaminated_documents
from sightline.llm.line_templates import drop_recurring_lines
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import pack_documents
from sightline.llm.tables import stored
from sightline.llm.tokens import tokenizer_file
from sightline.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text scores below the toxicity threshold."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = "_".join(["score", *docs.columns])  # no column has this name
    return score_toxicity(docs, model, score).where(F.col(score) < THRESHOLD).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines; n_chars follows the text."""
    cleaned = drop_recurring_lines(docs).drop("dropped_lines")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(kind))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates(docs, size=5, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    leaks = contaminated_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_boilerplate", drop_boilerplate),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
