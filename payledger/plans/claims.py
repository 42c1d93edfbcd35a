"""What the marketplace still owes: claims, payment gaps explained, balances, and documents without an order.

Repeated rows of a report are one row here.  Lines with equal ``line_seq`` are copies, and so are netting rows that
are equal in every column.  Copies are removed by a hash of those columns before anything is summed, so an order with
a large part of all lines is spread over tasks and arrives at its sum as a few partial ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators.joins import left_join_on_key
from payledger.operators.nearest import nearest_earlier
from payledger.operators.orders import first_non_null
from payledger.plans.audits import SETTLEMENT_RAW_COLUMNS, normalised_status

# Netting rows of these types are charges and compensations, not payment for goods.
CHARGE_TYPES = ["compensation", "storage_charge"]


def _sum(amount: Column | str) -> Column:
    return X.to_money(F.coalesce(F.sum(amount), F.lit(0)))


def _money(name: str) -> Column:
    return X.to_money(F.coalesce(F.col(name), F.lit(0)))


def _is_returned() -> Column:
    return F.coalesce(normalised_status() == "RETURNED", F.lit(False))


def _is_charge() -> Column:
    return F.coalesce(F.col("transaction_type").isin(CHARGE_TYPES), F.lit(False))


def single_lines(lines: DataFrame) -> DataFrame:
    """Order lines without copies; ``owed`` and ``points`` are null on returned goods, for which nothing is owed."""
    return (lines.where(F.col("order_id").isNotNull())
            .select("order_id", "line_seq", "campaign_id", "order_date",
                    F.when(~_is_returned(), X.line_amount("qty", "billing_price")).alias("owed"),
                    F.when(~_is_returned(), F.col("points")).alias("points"))
            .dropDuplicates(["order_id", "line_seq"]))


def single_payments(raw: DataFrame) -> DataFrame:
    """Payments and refunds for goods (raw netting rows), without copies and without charges."""
    return (raw.where(F.col("order_id").isNotNull() & ~_is_charge())
            .dropDuplicates(SETTLEMENT_RAW_COLUMNS))


def underpayment_claims(lines: DataFrame, raw_settlements: DataFrame, erp_raw: DataFrame) -> DataFrame:
    """Orders with a document that were paid less than billed, counting every payout batch."""
    documents = (erp_raw.where(F.col("doc_no").isNotNull() & F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.sort_array(F.collect_set("doc_no")).alias("doc_nos")))
    billed = single_lines(lines).groupBy("order_id").agg(_sum("owed").alias("billed"), _sum("points").alias("points"))
    paid = single_payments(raw_settlements).groupBy("order_id").agg(_sum("transaction_sum").alias("paid"))
    return (billed.join(documents, "order_id").join(paid, "order_id", "left")
            .withColumn("paid", _money("paid"))
            .withColumn("claim", X.to_money(F.col("billed") - F.col("paid") - F.col("points")))
            .where(F.col("claim") > 0)
            .select("order_id", "doc_nos", "billed", "paid", "points", "claim"))


def month_end_receivables(lines: DataFrame, raw_settlements: DataFrame) -> DataFrame:
    """What the marketplace owes each shop at the end of every month, rolled forward from month to month.

    An order belongs to the first shop its lines name and is billed in the month of its earliest date; orders without
    any date are left out.  A payment counts in the month it was booked.
    """
    orders = (single_lines(lines).groupBy("order_id")
              .agg(first_non_null("campaign_id").alias("campaign_id"), X.month_start(F.min("order_date")).alias("month"),
                   _sum("owed").alias("billed"), _sum("points").alias("points"))
              .where(F.col("month").isNotNull()))
    payments = (single_payments(raw_settlements)
                .groupBy("order_id", X.month_start(F.coalesce("transaction_ts", "loaded_at")).alias("month"))
                .agg(_sum("transaction_sum").alias("paid"))
                .join(orders.select("order_id", "campaign_id"), "order_id"))
    moved = (orders.unionByName(payments, allowMissingColumns=True).groupBy("campaign_id", "month")
             .agg(*[_sum(c).alias(c) for c in ("billed", "points", "paid")]))
    # From here on there is one row per shop and month.
    everywhere = Window.partitionBy(F.lit(1))
    span = moved.select("campaign_id", F.min("month").over(everywhere).alias("first"), F.max("month").over(everywhere).alias("last"))
    months = span.distinct().select("campaign_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = (moved.unionByName(months, allowMissingColumns=True).groupBy("campaign_id", "month")
              .agg(*[_sum(c).alias(c) for c in ("billed", "points", "paid")]))
    so_far = Window.partitionBy("campaign_id").orderBy("month")
    change = F.col("billed") - F.col("points") - F.col("paid")
    return (filled.withColumn("closing", X.to_money(F.sum(change).over(so_far)))
            .withColumn("opening", X.to_money(F.col("closing") - change))
            .select("campaign_id", "month", "opening", "billed", "points", "paid", "closing"))


def explain_payment_gaps(docs: DataFrame, entries: DataFrame, lines: DataFrame, settlements: DataFrame,
                         discovered: DataFrame, booked: DataFrame) -> DataFrame:
    """Why documents don't add up: each document's gap, split into what explains it and the rest.

    ``discovered`` are the payout batches that documents name, ``booked`` those whose money is in the ledger; both are
    a few rows a month.  The parts are those of the document's order.  Repeated rows count each time, as in the ledger.
    """
    known = (discovered.select("bank_order_id").distinct()
             .join(booked.select("bank_order_id").distinct().withColumn("is_booked", F.lit(True)), "bank_order_id", "left")
             .select("bank_order_id", F.coalesce("is_booked", F.lit(False)).alias("is_booked")))
    in_kind = F.col("kind").isNotNull()
    money = (settlements.where(F.col("order_id").isNotNull())
             .groupBy("order_id", "bank_order_id")
             .agg(F.sum(F.when(in_kind, F.col("amount"))).alias("amount"),
                  F.sum(F.when(_is_charge(), F.col("amount"))).alias("charges"))
             .join(known, "bank_order_id", "left").groupBy("order_id")
             .agg(_sum(F.when(~F.col("is_booked"), F.col("amount"))).alias("ignored_batches"),
                  _sum(F.when(F.col("is_booked").isNull(), F.col("amount"))).alias("undiscovered_batches"),
                  _sum("charges").alias("charges")))
    goods = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(_sum(F.when(_is_returned(), X.line_amount("qty", "billing_price"))).alias("returned_goods"),
                  _sum(F.when(~_is_returned(), F.col("points"))).alias("order_points")))
    booked_points = (entries.where(F.col("kind") == V.KIND_POINTS).groupBy("doc_no").agg(_sum("amount").alias("booked_points")))
    gaps = (docs.where(F.col("marketplace_amount") != F.col("total_settled"))
            .select("doc_no", "order_id", X.to_money(F.col("marketplace_amount") - F.col("total_settled")).alias("gap"))
            .join(booked_points, "doc_no", "left"))
    parts = goods.join(money, "order_id", "full_outer")
    explained = left_join_on_key(gaps, parts, "order_id").select(
        "doc_no", "order_id", "gap", _money("ignored_batches").alias("ignored_batches"),
        _money("undiscovered_batches").alias("undiscovered_batches"), _money("returned_goods").alias("returned_goods"),
        X.to_money(_money("order_points") - _money("booked_points")).alias("points"),
        X.to_money(-_money("charges")).alias("charges"))
    reasons = ["ignored_batches", "undiscovered_batches", "returned_goods", "points", "charges"]
    return explained.withColumn("unexplained", X.to_money(F.col("gap") - sum(F.col(c) for c in reasons)))


def match_unlinked_documents(first_documents: DataFrame, free_orders: DataFrame) -> DataFrame:
    """For documents without an order number, the latest order before them with the same whole-rouble amount.

    ``free_orders`` are the orders that no document names.  Orders worth nothing fit no document.
    """
    unlinked = first_documents.where(F.col("order_id").isNull()).select("doc_no", "doc_ts", "erp_amount")
    amount = X.round_half_even("marketplace_amount")
    orders = (free_orders.where((amount > 0) & F.col("first_order_date").isNotNull())
              .select(amount.alias("key"), F.col("first_order_date").alias("at"), F.col("order_id").alias("value")))
    points = unlinked.select(F.col("erp_amount").alias("key"), F.col("doc_ts").alias("at"))
    found = (nearest_earlier(points, orders, F.to_date("at")).where(F.col("found").isNotNull())
             .select(F.col("key").alias("erp_amount"), F.col("at").alias("doc_ts"), "found"))
    apart = F.expr("doc_ts - found.at")
    hours = F.expr("extract(DAY FROM apart) * 24 + extract(HOUR FROM apart)").cast("bigint")
    return (unlinked.join(found, ["erp_amount", "doc_ts"], "left").withColumn("apart", apart)
            .select("doc_no", "doc_ts", "erp_amount", F.col("found.value").alias("suggested_order_id"), hours.alias("hours_apart")))
