"""Jobs over a folder of tables (``documents``, ``labels``, ``pages``, ``embeddings``), one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import (bpe, exact_copies, line_dedup, ngram_join, packing, pii, quality, url_filter, vector_links,
                           warc, whitening)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surface counts, likelihood-ratio score and verdict of every document."""
    docs = _table(spark, source_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, source_dir, "labels"))
    judged = quality.judge_quality(docs, model).select("doc_id", "quality_rules.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def shared_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped",
                          F.sha2("line_dedup.text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    encoded = bpe.encode_documents(_table(spark, source_dir, "documents"))
    return bpe.decode_documents(encoded).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return ngram_join.near_duplicates(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return packing.pack_documents(_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, as counts by kind and positions."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["kind"] != pii.BY_CONTEXT)
    return found.select("doc_id", *map(of, pii.KINDS), F.sha2(joined(by_form), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list each record with its full payload's digest."""
    pages = _table(spark, source_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    records = warc.read_archives(warc.write_archives(pages)).where("last")
    return records.select(F.col("record_id").cast("long").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
                          F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate class of every vector."""
    return vector_links.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


#: Fixed decisions on addresses, before the classifier.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"), url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    pages = _table(spark, source_dir, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), url_filter.fit_url_model(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector's place along the leading components, one row per component.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors)
    error = whitening.identity_error(vectors, fitted)
    found = whitening.whiten(vectors, fitted).where("whitened is not null")
    explained = F.lit(fitted.explained).cast("array<double>")
    return (found.select("vec_id", F.col("whitened.deviation").try_cast("long").alias("deviation"),
                         F.posexplode("whitened.components").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error")))


def exact_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of those with an equal text stays."""
    return (exact_copies.find_exact_copies(_table(spark, source_dir, "documents"))
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
