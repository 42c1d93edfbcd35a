"""Audits over the landed tables: payment gaps, orphans, repeats, lateness.

They read typed settlements (``kind``, ``amount``), typed order lines and
typed ERP rows, and are single aggregation-and-join plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators import orders as O

DAY_SECONDS = 86_400


def _money_sum(c) -> F.Column:
    return X.to_money(F.coalesce(F.sum(c), F.lit(0)))


def _kind_sum(kind: str) -> F.Column:
    return _money_sum(F.when(F.col("kind") == kind, F.col("amount")))


def order_settlement_totals(settlements: DataFrame) -> DataFrame:
    """Per order: accrued and returned money over every batch, and batch count."""
    return (settlements.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(_kind_sum(V.KIND_ACCRUAL).alias("accrued"),
                 _kind_sum(V.KIND_RETURN).alias("returned"),
                 F.count_distinct("bank_order_id").alias("n_batches")))


def order_payment_gaps(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Billed amount of every order against everything paid or refunded for it."""
    billed = O.order_rollup(lines).select("order_id", "marketplace_amount")
    paid = order_settlement_totals(settlements)
    return (billed.join(paid, "order_id", "left")
            .select("order_id", "marketplace_amount",
                    X.to_money(F.coalesce("accrued", F.lit(0))).alias("accrued"),
                    X.to_money(F.coalesce("returned", F.lit(0))).alias("returned"),
                    F.coalesce("n_batches", F.lit(0)).alias("n_batches"))
            .withColumn("gap", X.to_money(F.col("marketplace_amount")
                                          - (F.col("accrued") + F.col("returned"))))
            .select("order_id", "marketplace_amount", "accrued", "returned", "gap", "n_batches"))


def batch_payout_summary(settlements: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per payout batch: totals, rows, orders, time range and whether its report is known."""
    known = (manifest.where(F.col("report_id").isNotNull()).select("bank_order_id").distinct()
             .withColumn("report_known", F.lit(True)))
    per_batch = (settlements.groupBy("bank_order_id")
                 .agg(_kind_sum(V.KIND_ACCRUAL).alias("accrual_total"),
                      _kind_sum(V.KIND_RETURN).alias("return_total"),
                      F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("order_id").alias("n_orders"),
                      F.count_if(F.col("order_id").isNull()).alias("rows_without_order"),
                      F.min("transaction_ts").alias("first_ts"),
                      F.max("transaction_ts").alias("last_ts"),
                      F.max("loaded_at").alias("last_loaded_at")))
    return (per_batch.join(known, "bank_order_id", "left")
            .withColumn("report_known", F.coalesce("report_known", F.lit(False))))


def settlement_month_totals(settlements: DataFrame) -> DataFrame:
    """Monthly totals of netting transactions by kind (month of the transaction)."""
    return (settlements.groupBy(X.month_start("transaction_ts").alias("month"), "kind")
            .agg(_money_sum("amount").alias("total"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("bank_order_id").alias("n_batches")))


def erp_orders(erp_raw: DataFrame) -> DataFrame:
    """Distinct order ids carried by ERP rows that have a document number."""
    return (erp_raw.where(F.col("doc_no").isNotNull() & F.col("order_id").isNotNull())
            .select("order_id").distinct())


def line_orders(lines_raw: DataFrame) -> DataFrame:
    return lines_raw.where(F.col("order_id").isNotNull()).select("order_id").distinct()


def orphan_settlements(settlements: DataFrame, erp_raw: DataFrame, lines_raw: DataFrame) -> DataFrame:
    """Money paid for orders that no ERP document names."""
    # One row per order before the join, so a bulk order isn't shuffled row by row.
    orphan = (settlements.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), _money_sum("amount").alias("total"),
                   F.count_distinct("bank_order_id").alias("n_batches"))
              .join(erp_orders(erp_raw), "order_id", "left_anti"))
    in_lines = line_orders(lines_raw).withColumn("in_lines", F.lit(True))
    return (orphan.join(in_lines, "order_id", "left")
            .withColumn("in_lines", F.coalesce("in_lines", F.lit(False))))


def documents_without_lines(first_rows: DataFrame, lines_raw: DataFrame) -> DataFrame:
    """First ERP rows whose order is missing or has no marketplace lines."""
    no_id = (first_rows.where(F.col("order_id").isNull())
             .withColumn("reason", F.lit("no_order_id")))
    no_lines = (first_rows.where(F.col("order_id").isNotNull())
                .join(line_orders(lines_raw), "order_id", "left_anti")
                .withColumn("reason", F.lit("no_lines")))
    return (no_id.unionByName(no_lines)
            .select("doc_no", "order_id", "amount", "export_file", "reason"))


def orders_without_documents(lines: DataFrame, erp_raw: DataFrame) -> DataFrame:
    """Marketplace orders that no ERP document names."""
    per_order = (lines.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min("order_date").alias("first_order_date"),
                      F.count(F.lit(1)).alias("n_lines"),
                      _money_sum(X.line_amount("qty", "billing_price")).alias("marketplace_amount"),
                      F.min("campaign_id").alias("campaign_id"))
                 .join(erp_orders(erp_raw), "order_id", "left_anti"))
    return per_order


def erp_marketplace_mismatch(docs: DataFrame, rollup: DataFrame) -> DataFrame:
    """Documents whose whole-rouble ERP amount differs from the rounded billed amount."""
    both = (docs.where(F.col("order_id").isNotNull() & F.col("erp_amount").isNotNull())
            .join(rollup.select("order_id", "marketplace_amount"), "order_id")
            .withColumn("difference",
                        X.to_money(F.col("erp_amount") - X.round_half_even("marketplace_amount"))))
    return (both.where(F.col("difference") != 0)
            .select("doc_no", "order_id", "erp_amount", "marketplace_amount", "difference"))


SETTLEMENT_RAW_COLUMNS = ["bank_order_id", "report_member", "order_id", "offer_sku",
                          "transaction_type", "transaction_sum", "transaction_ts", "loaded_at"]


def repeated_transactions(raw: DataFrame) -> DataFrame:
    """Netting rows that landed more than once (all eight columns equal, nulls equal)."""
    return (raw.groupBy(*SETTLEMENT_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def normalised_status(c: str = "offer_status") -> F.Column:
    """Status with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def return_refund_check(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Returned goods per order against the refunds paid for it."""
    returned = (lines.where(F.col("order_id").isNotNull() & (normalised_status() == "RETURNED"))
                .groupBy("order_id")
                .agg(_money_sum(X.line_amount("qty", "billing_price")).alias("returned_amount")))
    refunds = (settlements.where(F.col("order_id").isNotNull()
                                 & (F.col("transaction_type") == "refund"))
               .groupBy("order_id").agg(_money_sum("amount").alias("refunded")))
    return (returned.join(refunds, "order_id", "left")
            .select("order_id", "returned_amount",
                    X.to_money(F.coalesce("refunded", F.lit(0))).alias("refunded"))
            .withColumn("difference", X.to_money(F.col("returned_amount") + F.col("refunded"))))


def campaign_monthly_billing(lines: DataFrame) -> DataFrame:
    """Lines, orders, billed amount and points per shop and order month."""
    return (lines.groupBy("campaign_id", X.month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("order_id").alias("n_orders"),
                 _money_sum(X.line_amount("qty", "billing_price")).alias("billed"),
                 _money_sum("points").alias("points")))


def settlement_lag_days(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Days from an order's date to its first payout accrual."""
    first_accrual = (settlements.where(F.col("order_id").isNotNull()
                                       & (F.col("kind") == V.KIND_ACCRUAL))
                     .groupBy("order_id").agg(F.min("transaction_ts").alias("first_accrual_ts")))
    ordered = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.min("order_date").alias("order_date")))
    return (first_accrual.join(ordered, "order_id", "left")
            .select("order_id", "order_date", "first_accrual_ts",
                    F.datediff(F.col("first_accrual_ts").cast("date"),
                               F.col("order_date").cast("date")).cast("int").alias("lag_days")))


def status_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines carry two or more distinct normalised statuses.

    The set of statuses per order is bounded by the status vocabulary.
    """
    rollup = O.order_rollup(lines).select("order_id", F.col("order_status").alias("first_status"),
                                          "n_lines")
    sets = (lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_set(normalised_status())).alias("statuses"))
            .where(F.size("statuses") >= 2))
    return sets.join(rollup, "order_id").select("order_id", "statuses", "first_status", "n_lines")


def batches_without_dates(lines: DataFrame, rollup: DataFrame, doc_rows: DataFrame,
                          discovered: DataFrame) -> DataFrame:
    """Payout batches named in order lines that the run never books."""
    per_batch = (lines.where(F.col("bank_order_id").isNotNull()).groupBy("bank_order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.count_if(F.col("bank_order_date").isNull()).alias("lines_without_date")))
    named = (doc_rows.where(F.col("order_id").isNotNull()).select("order_id").distinct()
             .join(rollup.where(F.col("bank_order_id").isNotNull())
                   .select("order_id", "bank_order_id"), "order_id")
             .select("bank_order_id").distinct().withColumn("named_by_document", F.lit(True)))
    found = discovered.select("bank_order_id").withColumn("discovered", F.lit(True))
    return (per_batch.join(named, "bank_order_id", "left").join(found, "bank_order_id", "left")
            .select("bank_order_id", "n_lines", "lines_without_date",
                    F.coalesce("named_by_document", F.lit(False)).alias("named_by_document"),
                    F.coalesce("discovered", F.lit(False)).alias("discovered"))
            .where(~F.col("discovered")))


def reexport_amount_changes(erp_raw: DataFrame) -> DataFrame:
    """Documents exported more than once with differing amounts."""
    return (erp_raw.where(F.col("doc_no").isNotNull())
            .groupBy("doc_no")
            .agg(F.min(F.struct("row_seq", "amount", "export_file")).alias("first"),
                 F.max(F.struct("row_seq", "amount", "export_file")).alias("last"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("amount").alias("_amounts"),
                 F.count_distinct("export_file").alias("n_files"))
            .where((F.col("n_rows") >= 2) & (F.col("_amounts") >= 2))
            .select("doc_no", F.col("first.amount").alias("first_amount"),
                    F.col("last.amount").alias("last_amount"),
                    F.col("first.export_file").alias("first_file"),
                    F.col("last.export_file").alias("last_file"), "n_rows", "n_files"))


COMPENSATION_TYPES = ["compensation", "storage_charge"]


def compensation_summary(settlements: DataFrame) -> DataFrame:
    """Compensations and charges per payout batch and type."""
    return (settlements.where(F.col("transaction_type").isin(COMPENSATION_TYPES))
            .groupBy("bank_order_id", "transaction_type")
            .agg(F.count(F.lit(1)).alias("n_rows"), _money_sum("amount").alias("total"),
                 F.count_if(F.col("order_id").isNull()).alias("rows_without_order")))


def late_settlement_files(settlements: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Payout batches with rows that landed more than ``late_after_days`` after booking."""
    delay = F.timestamp_diff("SECOND", F.col("transaction_ts"), F.col("loaded_at"))
    late = settlements.where(F.col("transaction_ts").isNotNull()
                             & (delay > late_after_days * DAY_SECONDS))
    return (late.groupBy("bank_order_id")
            .agg(F.count(F.lit(1)).alias("n_late"), _money_sum("amount").alias("late_amount"),
                 F.max(F.floor(delay / DAY_SECONDS)).cast("int").alias("max_delay_days")))


def batch_date_conflicts(lines: DataFrame, discovered: DataFrame) -> DataFrame:
    """Payout batches whose order lines give more than one bank date.

    A batch is dated by its first document row, so a conflicting date can
    move its money into another settlement period.  The set of dates per
    batch is bounded by the handful of dates a batch is ever given.
    """
    per_batch = (lines.where(F.col("bank_order_id").isNotNull())
                 .groupBy("bank_order_id")
                 .agg(F.sort_array(F.collect_set("bank_order_date")).alias("dates"),
                      F.count(F.lit(1)).alias("n_lines"))
                 .where(F.size("dates") >= 2))
    return (per_batch.join(discovered.select("bank_order_id",
                                             F.col("bank_order_date").alias("discovered_date")),
                           "bank_order_id", "left")
            .select("bank_order_id", "dates", "n_lines", "discovered_date"))
