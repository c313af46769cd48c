"""Reports of the text operators over the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import personal_data, secret_scan
from ledgerline.llm.batches import tokenizer_file
from ledgerline.llm.class_model import score_texts
from ledgerline.llm.decontamination import find_benchmark_passages
from ledgerline.llm.language import fit_language_model, identify_language
from ledgerline.llm.license_scan import find_licenses
from ledgerline.llm.near_duplicates import group_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.resampling import resample_documents
from ledgerline.llm.token_count import count_tokens
from ledgerline.llm.vector_search import build_index, search

CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(folds: int) -> Column:
    """A fixed, even split of documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans of ``kinds``, and all spans as text."""

    def spans_of(*some: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*some))

    counts = [F.size(spans_of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(listed(spans_of(*kinds)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens, one row per piece."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return span_report(secret_scan.find_secrets(table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with the share of the wording found."""
    found = find_licenses(table(spark, folder, "documents"))
    return found.select("doc_id", F.size("notices").cast("bigint").alias("n_notices"), "notices")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return search(build_index(vectors, k=10), vectors.where("vec_id % 100 = 0"), k=10)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.where(fold_of(4) != 2))
    found = identify_language(docs, model)
    return found.select("doc_id", (fold_of(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["n_words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, docs.where(fold_of(7) != 2))
    return scored.select(
        "doc_id", (fold_of(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return group_near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return span_report(found, personal_data.BASE_KINDS)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark."""
    return resample_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
