"""Validation of landed files before they enter the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import vocabulary as V


def export_file_quality(erp_raw: DataFrame) -> DataFrame:
    """Per ERP export file: missing fields, repeats within the file, re-exports.

    A row is repeated in its file when an earlier row of the same file has
    its doc_no, and re-exported when an earlier row of another file has it.
    Both are found with aggregations per (doc_no, file) and per doc_no, so no
    document's rows are gathered in one place.
    """
    keyed = erp_raw.where(F.col("doc_no").isNotNull())
    per_file_doc = (keyed.groupBy("doc_no", "export_file")
                    .agg(F.min("row_seq").alias("file_first"), F.count(F.lit(1)).alias("n")))
    per_doc = (per_file_doc.groupBy("doc_no")
               .agg(F.min_by("export_file", "file_first").alias("first_file")))
    # Smallest row_seq of the document in any file other than its first file.
    other_first = (per_file_doc.join(per_doc, "doc_no")
                   .where(F.col("export_file") != F.col("first_file"))
                   .groupBy("doc_no").agg(F.min("file_first").alias("other_first")))
    flagged = (keyed.select("doc_no", "export_file", "row_seq")
               .join(per_doc, "doc_no").join(other_first, "doc_no", "left")
               .withColumn("reexported",
                           (F.col("export_file") != F.col("first_file"))
                           | F.coalesce(F.col("other_first") < F.col("row_seq"), F.lit(False)))
               .groupBy("export_file").agg(F.count_if("reexported").alias("reexported")))
    repeated = (per_file_doc.groupBy("export_file")
                .agg(F.sum(F.col("n") - 1).alias("repeated_in_file")))
    counts = (erp_raw.groupBy("export_file")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col("doc_no").isNull()).alias("no_doc_no"),
                   F.count_if(F.col("order_id").isNull()).alias("no_order_id"),
                   F.count_if(F.col("doc_date").isNull()).alias("no_date"),
                   F.count_if(F.col("amount").isNull()).alias("no_amount")))
    return (counts.join(repeated, "export_file", "left").join(flagged, "export_file", "left")
            .select("export_file", "n_rows", "no_doc_no", "no_order_id", "no_date", "no_amount",
                    F.coalesce("repeated_in_file", F.lit(0)).cast("bigint").alias("repeated_in_file"),
                    F.coalesce("reexported", F.lit(0)).cast("bigint").alias("reexported")))


def order_report_quality(lines_raw: DataFrame) -> DataFrame:
    """Per united order report: repeated lines, missing keys and values, odd statuses."""
    odd = F.col("offer_status").isNotNull() & ~F.col("offer_status").isin(V.KNOWN_STATUSES)
    return (lines_raw.groupBy("report_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count(F.lit(1)) - F.count_distinct("line_seq")).alias("repeated_rows"),
                 F.count_if(F.col("order_id").isNull()).alias("no_order_id"),
                 F.count_if(F.col("delivered_or_returned").isNull()).alias("no_qty"),
                 F.count_if(F.col("billing_price").isNull()).alias("no_price"),
                 F.count_if(F.col("bank_order_id").isNotNull()
                            & F.col("bank_order_date").isNull()).alias("bank_id_without_date"),
                 F.count_if(odd).alias("odd_status")))
