"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, as written Parquet, and returns documents
with the same columns; the last one returns the pieces of packed sequences."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_rows, tokenizer_file, with_values
from ledgerline.llm.decontamination import BenchmarkIndex, benchmark_parts
from ledgerline.llm.language import UNDETERMINED, fit_language_model
from ledgerline.llm.near_duplicates import group_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import fit_span_model, masked, personal_spans
from ledgerline.llm.stages import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang``.

    If no document has a label, there is no language to recognise, and only texts without a
    letter are dropped."""
    learned = fit_language_model(docs)
    if not learned.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(learned)

    def known(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array(model.value.predict(rows["text"].to_pylist())[0])
        labelled = with_values(rows, "lang", pc.coalesce(rows["lang"].cast(found.type), found))
        return labelled.filter(pc.not_equal(found, UNDETERMINED))

    return map_rows(docs, known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that share that id, or of a group without any id, one row stays."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        groups = group_near_duplicates(docs)
        return docs.join(saved(groups.where("not kept").select("doc_id"), "dropped"), "doc_id", "left_anti")
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = group_near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    kept = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row))
    return rows.join(saved(kept.select(row), "kept"), row, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""

    def clean_of(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def clean(rows: pa.RecordBatch) -> pa.RecordBatch:
            return rows.filter(pa.array([not shared.value.scan_text(t) for t in rows["text"].to_pylist()], pa.bool_()))

        return map_rows(docs, clean)

    for index in benchmark_parts(spark.read.parquet(f"{sf_dir}/benchmark.parquet")):
        docs = clean_of(docs, index)
    return docs


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count the characters anew."""
    model = fit_span_model(docs)

    def mask(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [masked(t, personal_spans(t, model)) for t in rows["text"].to_pylist()]
        sizes = pa.array([None if t is None else len(t) for t in texts], pa.int64())
        return with_values(with_values(rows, "text", texts), "n_chars", sizes)

    return map_rows(docs, mask)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, writing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
