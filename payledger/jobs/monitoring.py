"""Monitoring jobs: approximate statistics and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.jobs.inputs import Inputs
from payledger.plans import monitoring as M


def approx_distinct_orders_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders paid per payout batch."""
    return M.approx_distinct_orders_per_batch(Inputs(spark, source_dir).settlements())


def approx_settlement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount quantiles per settlement kind."""
    return M.approx_settlement_quantiles(Inputs(spark, source_dir).settlements())


def frequent_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers that make up at least one percent of order lines."""
    return M.frequent_items(Inputs(spark, source_dir).lines_raw(["offer_sku"]), "offer_sku", 0.01)
