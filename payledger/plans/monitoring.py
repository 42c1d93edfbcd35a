"""Cheap monitoring statistics: approximate distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: relative rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders_per_batch(settlements: DataFrame) -> DataFrame:
    """Estimated distinct orders and exact rows per payout batch.

    HyperLogLog sketches merge map-side, so a batch holding a third of all
    rows costs no more than any other.
    """
    return (settlements.groupBy("bank_order_id")
            .agg(F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("approx_orders"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_settlement_quantiles(settlements: DataFrame) -> DataFrame:
    """p50, p90 and p99 of transaction amounts per kind, from mergeable sketches."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (settlements.where(F.col("amount").isNotNull())
            .groupBy("kind")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n_values"))
            .select("kind", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "n_values"))


def frequent_items(lines: DataFrame, column: str = "offer_sku", support: float = 0.01) -> DataFrame:
    """Values of ``column`` found on at least ``support`` of all rows, with their share.

    Counting per value is a partial-then-final aggregation, so each task
    ships one count per value it saw instead of its rows; the counts are
    therefore exact, which is within any error bound asked of an estimate.
    The total row count (nulls included) is the denominator; only that one
    number comes back to the driver.
    """
    total = float(lines.count())
    return (lines.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
            .where(F.col("_c") >= F.lit(support * total))
            .select(column, F.col("_c").cast("double").alias("approx_lines"),
                    (F.col("_c") / F.lit(total)).alias("share")))
