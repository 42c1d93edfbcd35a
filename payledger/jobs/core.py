"""Jobs for ingest and the reconciliation's building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.jobs.inputs import Inputs
from payledger.operators import batches as B
from payledger.operators import documents as D
from payledger.operators import orders as O
from payledger.operators import settlements as S
from payledger.plans import reconcile as R
from payledger.session import fresh_output_dir
from payledger.sources import ingest
from payledger.sources.ledger_store import empty_ledger
from payledger.sources.versioned_table import VersionedTable

# Parameters of the first reconciliation run: the points month and the run date.
FIRST_RUN = R.RunParams(points_month=11, as_of=dt.date(2025, 12, 31))
# Default run date of a monthly order-report fetch.
WINDOW_AS_OF = dt.date(2025, 5, 31)


def ingest_erp_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ERP documents, written per export month; rows without doc_no dropped."""
    out = out_dir or fresh_output_dir(spark, "erp_documents")
    ingest.write_documents(Inputs(spark, source_dir).erp_docs(), out)
    return spark.read.parquet(out).select(
        "row_seq", "export_file", "doc_no", "doc_ts", "report_month", "order_id",
        "erp_amount", "author")


def ingest_order_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order lines, kept as one snapshot per report month."""
    out = out_dir or fresh_output_dir(spark, "order_snapshots")
    ingest.write_order_snapshot(Inputs(spark, source_dir).lines(), out)
    return spark.read.parquet(out).select(
        "report_month", "line_seq", "order_id", "campaign_id", "order_date", "offer_sku",
        "offer_status", "qty", "billing_price", "points", "bank_order_id", "bank_order_date")


def ingest_settlement_reports(spark: SparkSession, source_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Typed settlements of both netting report members, written per payout batch."""
    out = out_dir or fresh_output_dir(spark, "settlements")
    ingest.write_settlements(Inputs(spark, source_dir).settlements(), out)
    return spark.read.parquet(out).select(
        F.col("bank_order_id").cast("bigint").alias("bank_order_id"), "kind", "order_id", "transaction_type", "amount",
        "transaction_ts", "loaded_at")


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per marketplace order over the whole order report."""
    return O.order_rollup(Inputs(spark, source_dir).lines())


def discover_bank_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payout batches the ERP documents name, dated by each batch's first document."""
    inp = Inputs(spark, source_dir)
    rows = inp.erp_docs().withColumn("run_no", F.lit(1))
    return (B.discover_bank_batches(rows, O.order_rollup(inp.lines()))
            .select("bank_order_id", "bank_order_date", "first_row_seq", "settlement_period"))


def period_batch_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payout batch booked per settlement period: the one discovered last."""
    inp = Inputs(spark, source_dir)
    rows = inp.erp_docs().withColumn("run_no", F.lit(1))
    return B.period_batch_choice(B.discover_bank_batches(rows, O.order_rollup(inp.lines())))


def settlement_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Netting transactions summed per payout batch, order and kind."""
    return S.settlement_sums(Inputs(spark, source_dir).settlements())


def first_document_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first exported row of each document number, with its row and amount counts."""
    erp = Inputs(spark, source_dir).erp_raw(
        ["doc_no", "row_seq", "export_file", "order_id", "amount", "author"])
    return (erp.where(F.col("doc_no").isNotNull())
            .groupBy("doc_no")
            .agg(F.min(F.struct("row_seq", "export_file", "order_id", "amount", "author"))
                 .alias("first"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("amount").alias("n_amounts"))
            .select("doc_no", "first.row_seq", "first.export_file", "first.order_id",
                    "first.amount", "first.author", "n_rows", "n_amounts"))


def first_documents(inp: Inputs) -> DataFrame:
    """Typed first row per doc_no, in ledger form."""
    return D.keep_first(inp.erp_docs(), "doc_no", ["row_seq"])


def manager_document_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: manager and integration documents, and whether it is superseded."""
    inp = Inputs(spark, source_dir)
    return D.manager_document_counts(first_documents(inp), inp.roles())


def report_window_lines(spark: SparkSession, source_dir: str,
                        as_of: dt.date = WINDOW_AS_OF) -> DataFrame:
    """Order lines of the two main shops from the trailing three months."""
    raw = Inputs(spark, source_dir).lines_raw(
        ["line_seq", "order_id", "campaign_id", "order_date", "offer_status",
         "delivered_or_returned", "billing_price", "netting_amount", "bank_order_id",
         "bank_order_date", "report_file"])
    return O.report_window(raw, as_of)


def resolve_batch_reports(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Known netting report per discovered batch; pending batches extend the manifest."""
    inp = Inputs(spark, source_dir)
    rows = inp.erp_docs().withColumn("run_no", F.lit(1))
    batches = B.discover_bank_batches(rows, O.order_rollup(inp.lines()))
    manifest = inp.manifest()
    resolved = B.resolve_batch_reports(batches, manifest)
    out = out_dir or fresh_output_dir(spark, "report_manifest")
    resolved.write.parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    B.extend_manifest(manifest, resolved, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) \
        .write.parquet(f"{out}/manifest")
    return resolved


def document_entries(spark: SparkSession, source_dir: str,
                     params: R.RunParams = FIRST_RUN) -> DataFrame:
    """What the first run books per document, period and kind."""
    return first_run_ledger(Inputs(spark, source_dir), params).entries


def first_run_ledger(inp: Inputs, params: R.RunParams = FIRST_RUN):
    """The first run's ledger as a lazy plan on the written order rollup, for reports built on it."""
    return R.reconcile_rollup(empty_ledger(inp.spark), inp.erp_docs(), inp.rollup(), inp.settlements(), inp.roles(), params)


def record_report_ids(manifest: VersionedTable, answers: DataFrame) -> DataFrame:
    """Enter the marketplace's answers into the stored manifest, which later runs read their report ids from."""
    return manifest.replace(B.record_answers(manifest.read(), answers))
