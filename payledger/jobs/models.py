"""Jobs for the risk model, the payout forecast and settlement anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.jobs.core import first_run_ledger
from payledger.jobs.inputs import Inputs
from payledger.plans import models as M
from payledger.session import fresh_output_dir
from payledger.sources.ledger_store import write_table


def underpayment_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk that a document ends up underpaid, learned from first-run verdicts."""
    inp = Inputs(spark, source_dir)
    # Written, since each pass of the fit reads them again.
    features = write_table(M.risk_features(first_run_ledger(inp).docs, inp.lines(), inp.roles()), fresh_output_dir(spark, "risk_features"))
    scores, _ = M.underpayment_risk(features)
    return scores


def payout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payout totals per kind with a three-month trend forecast."""
    return M.payout_forecast(Inputs(spark, source_dir).settlements(), horizon=3)


def settlement_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each payout is for its order and payout batch."""
    inp = Inputs(spark, source_dir)
    return M.settlement_anomaly_scores(inp.settlements(), inp.rollup())
