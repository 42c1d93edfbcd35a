"""Jobs that audit and validate the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.jobs.core import first_documents
from payledger.jobs.inputs import Inputs
from payledger.operators import batches as B
from payledger.operators import documents as D
from payledger.operators import orders as O
from payledger.plans import audits as A
from payledger.plans import quality as Q
from payledger.session import fresh_output_dir
from payledger.sources import saved_sheet


def order_payment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed amount of every order against all money paid or refunded for it."""
    inp = Inputs(spark, source_dir)
    return A.order_payment_gaps(inp.lines(), inp.settlements())


def batch_payout_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, coverage and report status of every payout batch."""
    inp = Inputs(spark, source_dir)
    return A.batch_payout_summary(inp.settlements(), inp.manifest())


def settlement_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly netting totals by kind."""
    return A.settlement_month_totals(Inputs(spark, source_dir).settlements())


def orphan_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money paid for orders that no ERP document names."""
    inp = Inputs(spark, source_dir)
    return A.orphan_settlements(inp.settlements(), inp.erp_raw(["doc_no", "order_id"]),
                                inp.lines_raw(["order_id"]))


def documents_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP documents that cannot be checked: no order id, or no marketplace lines."""
    inp = Inputs(spark, source_dir)
    first = D.keep_first(inp.erp_raw(["doc_no", "row_seq", "order_id", "amount", "export_file"])
                         .where(F.col("doc_no").isNotNull()), "doc_no", ["row_seq"])
    return A.documents_without_lines(first, inp.lines_raw(["order_id"]))


def orders_without_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketplace orders missing from the ERP."""
    inp = Inputs(spark, source_dir)
    return A.orders_without_documents(inp.lines(), inp.erp_raw(["doc_no", "order_id"]))


def erp_marketplace_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose ERP amount disagrees with the billed amount."""
    inp = Inputs(spark, source_dir)
    return A.erp_marketplace_mismatch(first_documents(inp), O.order_rollup(inp.lines()))


def repeated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Netting transactions that landed more than once."""
    return A.repeated_transactions(
        Inputs(spark, source_dir).settlements_raw(A.SETTLEMENT_RAW_COLUMNS))


def return_refund_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned goods per order against the refunds paid."""
    inp = Inputs(spark, source_dir)
    return A.return_refund_check(inp.lines(), inp.settlements())


def campaign_monthly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each shop billed per order month."""
    return A.campaign_monthly_billing(Inputs(spark, source_dir).lines())


def settlement_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from each order to its first payout accrual."""
    inp = Inputs(spark, source_dir)
    return A.settlement_lag_days(inp.lines(), inp.settlements())


def status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines disagree on status."""
    return A.status_conflicts(Inputs(spark, source_dir).lines())


def batches_without_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payout batches named in order lines that a first run never books."""
    inp = Inputs(spark, source_dir)
    lines = inp.lines()
    rollup = O.order_rollup(lines)
    rows = inp.erp_docs().withColumn("run_no", F.lit(1))
    return A.batches_without_dates(lines, rollup, rows, B.discover_bank_batches(rows, rollup))


def reexport_amount_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents re-exported with a different amount."""
    return A.reexport_amount_changes(
        Inputs(spark, source_dir).erp_raw(["doc_no", "row_seq", "amount", "export_file"]))


def compensation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compensations and storage charges per payout batch."""
    return A.compensation_summary(Inputs(spark, source_dir).settlements())


def late_settlement_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payout batches with netting rows that landed over a month late."""
    return A.late_settlement_files(Inputs(spark, source_dir).settlements())


def export_file_quality(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file validation of the ERP exports, written as a table."""
    out = out_dir or fresh_output_dir(spark, "export_file_quality")
    Q.export_file_quality(Inputs(spark, source_dir).erp_raw(
        ["export_file", "doc_no", "order_id", "doc_date", "amount", "row_seq"])).write.parquet(out)
    return spark.read.parquet(out)


def order_report_quality(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-report validation of the united order reports, written as a table."""
    out = out_dir or fresh_output_dir(spark, "order_report_quality")
    Q.order_report_quality(Inputs(spark, source_dir).lines_raw(
        ["report_file", "line_seq", "order_id", "delivered_or_returned", "billing_price",
         "bank_order_id", "bank_order_date", "offer_status"])).write.parquet(out)
    return spark.read.parquet(out)


def saved_report_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty, numeric and junk cells per column of the old sheet."""
    return saved_sheet.saved_report_quality(Inputs(spark, source_dir).cells())


def parse_report_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort key (year, month, kind rank) of every header of the old sheet."""
    return saved_sheet.parse_report_headers(Inputs(spark, source_dir).cells())


def import_saved_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The old sheet's period cells as long entries; its documents are written too."""
    cells = Inputs(spark, source_dir).cells()
    saved_sheet.check_headers(cells)
    out = out_dir or fresh_output_dir(spark, "imported_sheet")
    saved_sheet.import_documents(cells).write.parquet(f"{out}/docs")
    saved_sheet.import_entries(cells).write.parquet(f"{out}/entries")
    return spark.read.parquet(f"{out}/entries")


def batch_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payout batches given more than one bank date by the order lines."""
    inp = Inputs(spark, source_dir)
    lines = inp.lines()
    rows = inp.erp_docs().withColumn("run_no", F.lit(1))
    return A.batch_date_conflicts(lines, B.discover_bank_batches(rows, O.order_rollup(lines)))
