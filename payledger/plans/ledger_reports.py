"""Reports over a reconciled ledger: exceptions, counts, pivots, batch checks.

Every function takes the ledger's documents (one row per doc_no, with
verdicts) and, where needed, its entries and the booked batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators import documents as D
from payledger.operators.joins import left_join_on_key


def underpaid_exceptions(docs: DataFrame) -> DataFrame:
    """Documents paid short, with the positive shortfall, for follow-up."""
    return (docs.where(F.col("verdict") == V.VERDICT_UNDERPAID)
            .select("doc_no", "order_id", "order_status", "marketplace_amount", "total_settled",
                    X.to_money(F.col("marketplace_amount") - F.col("total_settled")).alias("shortfall")))


def top_underpaid(exceptions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest shortfalls (ties by doc_no), ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; only the k kept rows
    meet in one task to be numbered.
    """
    order = [F.col("shortfall").desc(), F.col("doc_no").asc()]
    top = exceptions.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "doc_no", "order_id", "marketplace_amount", "total_settled", "shortfall"))


def verdict_counts_by_month(docs: DataFrame) -> DataFrame:
    """Documents, billed and settled sums per report month and verdict."""
    return (docs.groupBy("report_month", "verdict")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 X.to_money(F.coalesce(F.sum("marketplace_amount"), F.lit(0))).alias("marketplace_total"),
                 X.to_money(F.coalesce(F.sum("total_settled"), F.lit(0))).alias("settled_total")))


def order_campaigns(lines: DataFrame) -> DataFrame:
    """Least campaign id per order."""
    return (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("campaign_id").alias("campaign_id")))


def campaign_verdicts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Verdict counts and shortfall per shop (least campaign of the order)."""
    shortfall = F.when(F.col("verdict") == V.VERDICT_UNDERPAID,
                       F.col("marketplace_amount") - F.col("total_settled")).otherwise(F.lit(0))
    return (left_join_on_key(docs.select("order_id", "verdict", "marketplace_amount", "total_settled"),
                             order_campaigns(lines), "order_id")
            .groupBy("campaign_id", "verdict")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 X.to_money(F.coalesce(F.sum(shortfall), F.lit(0))).alias("shortfall")))


def superseded_documents(docs: DataFrame, roles: DataFrame) -> DataFrame:
    """Cancelled auto-imported documents with the manager documents that replaced them.

    The manager documents of one order are few (people re-enter an order by
    hand once or twice), so listing them per order is bounded.
    """
    with_role = D.with_roles(docs.where(F.col("order_id").isNotNull()), roles)
    managers = (with_role.where(F.col("role") == D.ROLE_MANAGER)
                .groupBy("order_id")
                .agg(F.sort_array(F.collect_list("doc_no")).alias("manager_docs")))
    return (with_role.where((F.col("role") == D.ROLE_INTEGRATION)
                            & (F.col("order_status") == V.STATUS_CANCELLED))
            .join(managers, "order_id")
            .select("doc_no", "order_id", "manager_docs", "verdict", "total_settled"))


AGING_BUCKETS = [(30, "0-30"), (90, "31-90"), (180, "91-180")]


def unpaid_document_aging(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Documents billed but paid nothing, by age bucket of the document date."""
    age = F.datediff(F.lit(as_of), F.col("doc_ts").cast("date"))
    bucket = F.when(F.col("doc_ts").isNull(), F.lit("no date"))
    for limit, name in AGING_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("181+"))
    return (docs.where((F.col("total_settled") == 0) & (F.col("marketplace_amount") > 0))
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 X.to_money(F.coalesce(F.sum("marketplace_amount"), F.lit(0))).alias("amount")))


def audit_sample(docs: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each document drawn with probability ``fraction``; at least one per verdict.

    The draw is a 53-bit hash of (seed, doc_no) scaled to [0, 1), so it is
    the same for the same seed whatever the partitioning.  The document with
    the smallest draw of each verdict is always kept, which only adds a row
    where a verdict drew none.  The smallest draw per verdict is a hash
    aggregation over four groups.
    """
    bits = 53
    u = (F.xxhash64(F.lit(seed), "doc_no").bitwiseAND(F.lit((1 << bits) - 1))
         / F.lit(float(1 << bits)))
    scored = docs.withColumn("_u", u)
    floor = scored.groupBy("verdict").agg(F.min("_u").alias("_floor"))
    # One row per verdict value: four texts, safe to broadcast.
    return (scored.join(F.broadcast(floor), "verdict", "left")
            .where((F.col("_u") < fraction) | (F.col("_u") == F.col("_floor")))
            .select("doc_no", "verdict", "order_id", "marketplace_amount", "total_settled"))


def verdict_totals(docs: DataFrame) -> DataFrame:
    """Documents of each verdict, with what was billed and settled for them; documents of one order count in full."""
    return (docs.groupBy("verdict")
            .agg(F.count("*").alias("n_docs"),
                 X.to_money(F.coalesce(F.sum("marketplace_amount"), F.lit(0))).alias("marketplace_total"),
                 X.to_money(F.coalesce(F.sum("total_settled"), F.lit(0))).alias("settled_total")))


def period_pivot(docs: DataFrame, entries: DataFrame, months: list[dt.date]) -> DataFrame:
    """One column per month and kind, zero-filled, for every document."""
    names = [f"y{m.year}_{m.month:02d}_{k}" for m in months for k in V.KINDS]
    wanted = entries.where(F.col("period").isin(months))
    label = F.concat(F.lit("y"), F.date_format("period", "yyyy_MM"), F.lit("_"), F.col("kind"))
    wide = (wanted.withColumn("_label", label).groupBy("doc_no")
            .pivot("_label", names).agg(F.sum("amount")))
    out = docs.select("doc_no").join(wide, "doc_no", "left")
    return out.select("doc_no", *[X.to_money(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in names])


def batch_booking_summary(booked: DataFrame, settlements: DataFrame, docs: DataFrame,
                          entries: DataFrame) -> DataFrame:
    """Per booked batch: what it paid, what the ledger books for its period, unbooked orders."""
    # One booked batch per settlement month: bounded by the calendar.
    batch_rows = (settlements.where(F.col("order_id").isNotNull())
                  .join(F.broadcast(booked.select("bank_order_id")), "bank_order_id"))
    paid = (batch_rows.groupBy("bank_order_id")
            .agg(X.to_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("batch_total")))
    doc_orders = docs.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    unbooked = (batch_rows.select("bank_order_id", "order_id").distinct()
                .join(doc_orders, "order_id", "left_anti")
                .groupBy("bank_order_id").agg(F.count(F.lit(1)).alias("unbooked_orders")))
    money = entries.where(F.col("kind").isin(V.KIND_ACCRUAL, V.KIND_RETURN))
    per_period = (money.groupBy("period")
                  .agg(X.to_money(F.sum("amount")).alias("booked_total"),
                       F.count_distinct("doc_no").alias("n_docs_booked")))
    return (booked.select("bank_order_id", "settlement_period")
            .join(paid, "bank_order_id", "left")
            .join(unbooked, "bank_order_id", "left")
            .join(per_period, booked["settlement_period"] == per_period["period"], "left")
            .select("bank_order_id", "settlement_period",
                    X.to_money(F.coalesce("batch_total", F.lit(0))).alias("batch_total"),
                    X.to_money(F.coalesce("booked_total", F.lit(0))).alias("booked_total"),
                    F.coalesce("n_docs_booked", F.lit(0)).cast("bigint").alias("n_docs_booked"),
                    F.coalesce("unbooked_orders", F.lit(0)).cast("bigint").alias("unbooked_orders")))


def multi_batch_period_loss(discovered: DataFrame, choice: DataFrame, settlements: DataFrame,
                            doc_orders: DataFrame) -> DataFrame:
    """Money of the ignored batches in periods that discovered several."""
    multi = choice.where(F.col("batches_in_period") >= 2)
    ignored = (discovered.join(multi.select("settlement_period",
                                            F.col("bank_order_id").alias("chosen_batch")),
                               "settlement_period")
               .where(F.col("bank_order_id") != F.col("chosen_batch"))
               .select("bank_order_id", "settlement_period"))
    lost = (settlements.where(F.col("order_id").isNotNull() & F.col("kind").isNotNull())
            .join(ignored, "bank_order_id")
            .join(doc_orders, "order_id", "left_semi")
            .groupBy("settlement_period").agg(F.sum("amount").alias("_lost")))
    return (multi.select("settlement_period", F.col("bank_order_id").alias("chosen_batch"),
                         F.col("batches_in_period").alias("n_batches"))
            .join(lost, "settlement_period", "left")
            .select("settlement_period", "chosen_batch", "n_batches",
                    X.to_money(F.coalesce("_lost", F.lit(0))).alias("ignored_amount")))


def monthly_points_booked(docs: DataFrame, rollup: DataFrame) -> DataFrame:
    """Points a monthly run would book per report month, summed over documents."""
    pts = left_join_on_key(docs.where(F.col("report_month").isNotNull())
                           .select("doc_no", "report_month", "order_id"),
                           rollup.select("order_id", "points"), "order_id")
    p = F.coalesce(F.col("points"), F.lit(0))
    return (pts.groupBy("report_month")
            .agg(X.to_money(F.sum(p)).alias("points"),
                 F.count(F.lit(1)).alias("n_docs"),
                 F.count_if(p != 0).alias("docs_with_points")))


def document_payment_trace(docs: DataFrame, settlements: DataFrame, booked: DataFrame) -> DataFrame:
    """Every netting row behind each document's booked accruals and returns.

    Documents join the booked batches' rows of their order, so the rows of
    one document add up to its accrual and return entries.  A very common
    order is a skewed join key; AQE splits such partitions.
    """
    rows = (settlements.where(F.col("order_id").isNotNull() & F.col("kind").isNotNull())
            .join(booked.select("bank_order_id", F.col("settlement_period").alias("period")),
                  "bank_order_id"))
    return (docs.where(F.col("order_id").isNotNull()).select("doc_no", "order_id")
            .join(rows, "order_id")
            .select("doc_no", "order_id", "bank_order_id", "period", "kind", "transaction_type",
                    "amount", "transaction_ts"))
