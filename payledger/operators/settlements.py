"""Settlement-level operators over typed netting transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X


def settlement_sums(settlements: DataFrame) -> DataFrame:
    """Sum transactions per payout batch, order and kind.

    Rows without an order id are dropped; repeated rows count each time;
    an all-null group sums to 0.  n_rows counts every row of the group.
    """
    return (settlements.where(F.col("order_id").isNotNull())
            .groupBy("bank_order_id", "order_id", "kind")
            .agg(X.to_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"),
                 F.count(F.lit(1)).alias("n_rows")))


def order_period_sums(settlements: DataFrame, batches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order, settlement period and kind: the money of the given batches.

    ``batches`` maps bank_order_id to its settlement_period.  The batch
    filter is applied to the raw rows before the aggregation, so only the
    booked batches' transactions are shuffled.  ``by`` names further columns
    of ``batches`` to sum separately for.
    """
    return (settlements.where(F.col("order_id").isNotNull() & F.col("kind").isNotNull())
            .join(batches.select(*by, "bank_order_id", F.col("settlement_period").alias("period")),
                  "bank_order_id")
            .groupBy(*by, "order_id", "period", "kind")
            .agg(X.to_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount")))
