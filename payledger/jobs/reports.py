"""Jobs that report on the first reconciliation run.

By default each job plans the first run from the landed tables.  Given
``ledger_dir``, the ledger-level reports read the latest committed ledger
there instead (for example the one ``reconcile_first_run`` wrote), which
is how a deployment runs them after the monthly run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.jobs.core import FIRST_RUN, first_documents, first_run_ledger
from payledger.jobs.inputs import Inputs
from payledger.operators import batches as B
from payledger.plans import ledger_reports as L
from payledger.session import fresh_output_dir
from payledger.sources.ledger_store import LedgerStore

# The quarter the period pivot spreads out: April to June 2025.
PIVOT_MONTHS = [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
# Date the unpaid documents are aged to.
AGING_AS_OF = dt.date(2025, 12, 31)


def _ledger(spark: SparkSession, source_dir: str, ledger_dir: str | None = None):
    """The committed ledger in ``ledger_dir`` when given, else the first run planned afresh."""
    if ledger_dir is not None:
        stored = LedgerStore(spark, ledger_dir).latest()
        if stored is None:
            raise ValueError(f"no committed ledger in {ledger_dir}")
        return stored
    return first_run_ledger(Inputs(spark, source_dir))


def _docs(spark: SparkSession, source_dir: str, ledger_dir: str | None = None) -> DataFrame:
    return _ledger(spark, source_dir, ledger_dir).docs


def underpaid_exceptions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         ledger_dir: str | None = None) -> DataFrame:
    """Documents the marketplace paid short, written as the exceptions table."""
    out = out_dir or fresh_output_dir(spark, "underpaid_exceptions")
    L.underpaid_exceptions(_docs(spark, source_dir, ledger_dir)).write.parquet(out)
    return spark.read.parquet(out)


def top_underpaid_orders(spark: SparkSession, source_dir: str,
                         ledger_dir: str | None = None) -> DataFrame:
    """The hundred largest shortfalls of the first run."""
    return L.top_underpaid(L.underpaid_exceptions(_docs(spark, source_dir, ledger_dir)), 100)


def verdict_counts_by_month(spark: SparkSession, source_dir: str,
                            ledger_dir: str | None = None) -> DataFrame:
    """First-run documents per report month and verdict, with billed and settled sums."""
    return L.verdict_counts_by_month(_docs(spark, source_dir, ledger_dir))


def campaign_verdicts(spark: SparkSession, source_dir: str,
                      ledger_dir: str | None = None) -> DataFrame:
    """First-run verdicts per shop."""
    inp = Inputs(spark, source_dir)
    return L.campaign_verdicts(_docs(spark, source_dir, ledger_dir),
                               inp.lines_raw(["order_id", "campaign_id"]))


def superseded_documents(spark: SparkSession, source_dir: str,
                         ledger_dir: str | None = None) -> DataFrame:
    """Cancelled auto-imported documents with the manager documents replacing them."""
    inp = Inputs(spark, source_dir)
    return L.superseded_documents(_docs(spark, source_dir, ledger_dir), inp.roles())


def unpaid_document_aging(spark: SparkSession, source_dir: str,
                          ledger_dir: str | None = None) -> DataFrame:
    """Billed documents with nothing settled, by age bucket."""
    return L.unpaid_document_aging(_docs(spark, source_dir, ledger_dir), AGING_AS_OF)


def audit_sample_by_verdict(spark: SparkSession, source_dir: str,
                            ledger_dir: str | None = None) -> DataFrame:
    """A seeded one-percent sample of first-run documents per verdict."""
    return L.audit_sample(_docs(spark, source_dir, ledger_dir), 0.01, seed=7)


def period_pivot(spark: SparkSession, source_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """April-June 2025 entries spread into one zero-filled column per month and kind."""
    ledger = _ledger(spark, source_dir, ledger_dir)
    return L.period_pivot(ledger.docs, ledger.entries, PIVOT_MONTHS)


def _discovered(inp: Inputs) -> DataFrame:
    """Payout batches that the first run discovers."""
    return B.discover_bank_batches(inp.erp_docs().withColumn("run_no", F.lit(FIRST_RUN.run_no)), inp.rollup())


def batch_booking_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per booked payout batch: paid, booked by the ledger, and orders left unbooked."""
    inp = Inputs(spark, source_dir)
    ledger = first_run_ledger(inp)
    return L.batch_booking_summary(B.period_batch_choice(_discovered(inp)), inp.settlements(), ledger.docs, ledger.entries)


def multi_batch_period_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money left unbooked in periods where several payout batches were discovered."""
    inp = Inputs(spark, source_dir)
    discovered = _discovered(inp)
    choice = B.period_batch_choice(discovered)
    doc_orders = (inp.erp_raw(["doc_no", "order_id"])
                  .where(F.col("doc_no").isNotNull() & F.col("order_id").isNotNull())
                  .select("order_id"))
    return L.multi_batch_period_loss(discovered, choice, inp.settlements(), doc_orders)


def monthly_points_booked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty points per report month, summed over documents."""
    inp = Inputs(spark, source_dir)
    return L.monthly_points_booked(first_documents(inp), inp.rollup())


def document_payment_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The netting rows behind each first-run document's accruals and returns."""
    inp = Inputs(spark, source_dir)
    return L.document_payment_trace(first_documents(inp), inp.settlements(), B.period_batch_choice(_discovered(inp)))
