"""Jobs for the staff who follow up what the marketplace owes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.jobs.core import FIRST_RUN, first_documents, first_run_ledger
from payledger.jobs.inputs import Inputs
from payledger.operators import batches as B
from payledger.plans import audits as A
from payledger.plans import claims as C
from payledger.session import fresh_output_dir
from payledger.sources.ledger_store import write_table


def underpayment_claims(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The claims file: orders truly paid short, once each, with their documents."""
    inp = Inputs(spark, source_dir)
    claims = C.underpayment_claims(inp.lines(), inp.settlements_raw(A.SETTLEMENT_RAW_COLUMNS), inp.erp_raw(["doc_no", "order_id"]))
    return write_table(claims, out_dir or fresh_output_dir(spark, "underpayment_claims"))


def month_end_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing balance of what the marketplace owes each shop, per month."""
    inp = Inputs(spark, source_dir)
    return C.month_end_receivables(inp.lines(), inp.settlements_raw(A.SETTLEMENT_RAW_COLUMNS))


def explain_payment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why first-run documents don't add up, so that only money truly missing is chased."""
    inp = Inputs(spark, source_dir)
    ledger = first_run_ledger(inp)
    discovered = B.discover_bank_batches(inp.erp_docs().withColumn("run_no", F.lit(FIRST_RUN.run_no)), inp.rollup())
    return C.explain_payment_gaps(ledger.docs, ledger.entries, inp.lines(), inp.settlements(), discovered,
                                  B.period_batch_choice(discovered))


def match_unlinked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketplace order that a document without an order number probably belongs to."""
    inp = Inputs(spark, source_dir)
    free = A.orders_without_documents(inp.lines(), inp.erp_raw(["doc_no", "order_id"]))
    return C.match_unlinked_documents(first_documents(inp), free)
