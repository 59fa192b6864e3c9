"""The operators as jobs over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.decontaminate import contaminated_documents
from sightline.llm.exact_search import exact_top_k, usable_vector
from sightline.llm.language_model import score_texts, train_language_model
from sightline.llm.line_templates import drop_recurring_lines
from sightline.llm.merkle import FIELDS, folded_root, merkle_manifest, proof_digest, row_digest
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import pack_documents
from sightline.llm.personal_data import find_personal_data
from sightline.llm.simhash import near_fingerprints
from sightline.llm.token_counts import count_tokens
from sightline.llm.tokens import tokenizer_file
from sightline.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from sightline.llm.warc import archived_pages
from sightline.llm.whitening import fit_whitening, identity_error, whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """A fold from 0 to folds - 1 for each id, the same wherever it occurs."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=5, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of them are held out of the fit."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest integer inner products for every hundredth embedding."""
    rows = _table(spark, tables_dir, "embeddings").where(usable_vector(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = rows.select("vec_id", whole.alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token counts of every document."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page archived as WARC and read back."""
    return archived_pages(_table(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model that learns from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 5) == 1
    scored = score_texts(docs, train_language_model(docs.where(~held_out)))
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(_table(spark, tables_dir, "documents"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return near_fingerprints(_table(spark, tables_dir, "documents"), size=3, bits=3)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on up to 32 uncorrelated components, one row per component."""
    rows = _table(spark, tables_dir, "embeddings").where(usable_vector(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = rows.select("vec_id", whole.alias("vector"))
    model = fit_whitening(vectors, components=32)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    each = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of every document, and which ones still fold to the root after some were tampered with.

    One document in three, picked by its id, is presented with its text in lower case.
    """
    docs = _table(spark, tables_dir, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    tampered = fields | {"text": F.translate("text", ascii_uppercase, ascii_lowercase)}
    changed = row_digest(*tampered.values())
    leaves = docs.select(
        "doc_id", "lang", row_digest(*fields.values()).alias("leaf"), F.when(_fold("doc_id", 3) == 0, changed).alias("changed")
    )
    folded = folded_root(F.coalesce("changed", "leaf"), F.col("proof"))
    manifest = merkle_manifest(leaves, group="lang", key="doc_id")
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
