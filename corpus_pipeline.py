"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  All but the last return the columns of
``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm.line_dedup import drop_repeated_lines
from payledger.llm.ngram_join import drop_near_duplicates
from payledger.llm.packing import pack_documents
from payledger.llm.pii import mask_personal_data
from payledger.llm.quality import fit_quality_model, judge_quality
from payledger.llm.staging import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the surface rules and the likelihood-ratio threshold."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model, into="_quality").where("_quality.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share, except where each comes first.

    So one copy of a text stays whole, however many there are.  Documents of which nothing is left go.
    """
    cleaned = drop_repeated_lines(docs, keep_first=True, into="_cleaned").withColumn("text", F.col("_cleaned.text"))
    emptied = (F.col("_cleaned.n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return _with_length(cleaned.where(~emptied)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_length(mask_personal_data(docs)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack_documents(docs)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder, writing each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
