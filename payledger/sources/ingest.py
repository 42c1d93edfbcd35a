"""Typed ingest of the three landed feeds.

* ERP exports -> one typed row per exported document row.
* United order reports -> typed order lines, with the report month.
* Netting reports -> one typed settlements table with a ``kind`` column.

Each reader selects its columns by header name and casts them to the
ledger's types, failing the job on text that should be a date and is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X

ERP_COLUMNS = ["row_seq", "export_file", "doc_no", "doc_date", "order_id", "amount", "author"]
LINE_COLUMNS = ["report_file", "line_seq", "order_id", "campaign_id", "order_date", "offer_sku",
                "offer_status", "delivered_or_returned", "billing_price", "netting_amount",
                "bank_order_id", "bank_order_date"]
SETTLEMENT_COLUMNS = ["bank_order_id", "report_member", "order_id", "transaction_type",
                      "transaction_sum", "transaction_ts", "loaded_at"]

EXPORT_MONTH_PATTERN = r"(\d{4}-\d{2})"
REPORT_MONTH_PATTERN = r"united_orders_(\d{4}-\d{2})"


def export_month(export_file: str = "export_file"):
    """First day of the month an ERP export file is named for (``YYYY-MM`` in its path)."""
    text = F.regexp_extract(F.col(export_file), EXPORT_MONTH_PATTERN, 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM")


def report_file_month(report_file: str = "report_file"):
    """First day of the month a united order report file is named for."""
    text = F.regexp_extract(F.col(report_file), REPORT_MONTH_PATTERN, 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM")


def erp_documents(raw: DataFrame) -> DataFrame:
    """Typed ERP document rows; rows without a document number are dropped.

    Repeated document numbers are all kept: choosing one is the ledger's job.
    """
    return (raw.select(*ERP_COLUMNS)
            .where(F.col("doc_no").isNotNull())
            .select(
                F.col("row_seq").cast("bigint").alias("row_seq"),
                F.col("export_file"),
                F.col("doc_no"),
                X.parse_day_first_ts("doc_date").alias("doc_ts"),
                F.col("order_id").cast("bigint").alias("order_id"),
                X.round_half_even("amount").alias("erp_amount"),
                F.col("author"),
            )
            .withColumn("report_month", X.report_month_of("doc_ts"))
            .select("row_seq", "export_file", "doc_no", "doc_ts", "report_month",
                    "order_id", "erp_amount", "author"))


def order_lines(raw: DataFrame) -> DataFrame:
    """Typed marketplace order lines, one per report line, repeats kept."""
    return raw.select(
        report_file_month("report_file").alias("report_month"),
        F.col("line_seq").cast("bigint").alias("line_seq"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("campaign_id").cast("bigint").alias("campaign_id"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.col("offer_sku"),
        F.col("offer_status"),
        F.col("delivered_or_returned").cast("int").alias("qty"),
        X.to_money("billing_price").alias("billing_price"),
        X.to_money("netting_amount").alias("points"),
        F.col("bank_order_id").cast("bigint").alias("bank_order_id"),
        X.parse_day_first_date("bank_order_date").alias("bank_order_date"),
    )


def settlements(raw: DataFrame) -> DataFrame:
    """Typed netting transactions of every payout batch, signs kept."""
    return raw.select(
        F.col("bank_order_id").cast("bigint").alias("bank_order_id"),
        X.kind_from_member("report_member").alias("kind"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("transaction_type"),
        X.to_money("transaction_sum").alias("amount"),
        F.col("transaction_ts").cast("timestamp_ntz").alias("transaction_ts"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def write_documents(docs: DataFrame, path: str) -> None:
    """Write typed ERP documents, one folder per export month."""
    (docs.withColumn("export_month", export_month())
     .write.mode("overwrite").partitionBy("export_month").parquet(path))


def write_order_snapshot(lines: DataFrame, path: str) -> None:
    """Keep one snapshot of the order report per report month.

    Dynamic partition overwrite replaces only the months present in
    ``lines``; earlier months' snapshots stay untouched.
    """
    (lines.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_month").parquet(path))


def write_settlements(rows: DataFrame, path: str) -> None:
    """Write typed settlements, one folder per payout batch.

    The batch column is the partition key, so a rerun of one batch's reports
    only rewrites that batch's folder.  Rows are rebalanced by batch: small
    batches share tasks and a very large one is split by its measured size.
    """
    (rows.hint("rebalance", "bank_order_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("bank_order_id").parquet(path))
