"""Payout batches: discovery from documents, one per period, report lookup."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X


def ledger_position(run_no: str = "run_no", row_seq: str = "row_seq") -> F.Column:
    """(run, row) as one number that sorts the same way for any bigint row; fixed-width, so aggregates stay hash-based."""
    run = F.col(run_no).cast("decimal(10,0)") * F.lit(Decimal(1 << 64))
    return (run + F.col(row_seq).cast("decimal(19,0)")).cast("decimal(38,0)")


def discover_bank_batches(doc_rows: DataFrame, rollup: DataFrame) -> DataFrame:
    """Payout batches named by documents, dated by each batch's first document.

    ``doc_rows`` are ledger rows in ledger order (``run_no``, ``row_seq``),
    repeats included; each gets its order's first payout batch and date from
    ``rollup``.  For every batch the first row decides the date, and a batch
    whose first row has no date is dropped even when later rows have one.
    """
    named = (doc_rows.where(F.col("order_id").isNotNull())
             .select("order_id", "run_no", "row_seq", ledger_position().alias("_pos"))
             .join(rollup.where(F.col("bank_order_id").isNotNull())
                   .select("order_id", "bank_order_id", "bank_order_date"), "order_id"))
    return first_named_batches(named)


def first_named_batches(named: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each batch as the first of the rows that name it dates it, separately for every value of ``by``."""
    # min_by returns the first row's date even when it is null, which drops the batch.
    first = (named.groupBy(*by, "bank_order_id")
             .agg(F.min_by("run_no", "_pos").cast("int").alias("first_run_no"),
                  F.min_by("row_seq", "_pos").cast("bigint").alias("first_row_seq"),
                  F.min_by("bank_order_date", "_pos").alias("_date")))
    return (first.where(F.col("_date").isNotNull())
            .select(*by, "bank_order_id", F.col("_date").alias("bank_order_date"),
                    "first_run_no", "first_row_seq")
            .withColumn("settlement_period", X.settlement_period("bank_order_date")))


def period_batch_choice(batches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One payout batch per settlement period (and value of ``by``): the one discovered last.

    A period holds a handful of batches at most (payouts are scheduled per
    month), so listing the ignored ones per period is bounded.
    """
    order = F.struct("first_run_no", "first_row_seq")
    return (batches.groupBy(*by, "settlement_period")
            .agg(F.max_by(F.struct("bank_order_id", "bank_order_date"), order).alias("chosen"),
                 F.count(F.lit(1)).alias("batches_in_period"),
                 F.sort_array(F.collect_list("bank_order_id")).alias("all_batches"))
            .select(*by, "settlement_period",
                    F.col("chosen.bank_order_id").alias("bank_order_id"),
                    F.col("chosen.bank_order_date").alias("bank_order_date"),
                    "batches_in_period",
                    F.filter("all_batches", lambda b: b != F.col("chosen.bank_order_id"))
                    .alias("ignored_batches")))


def resolve_batch_reports(batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Give each batch its known netting report id and the key to request one.

    A batch missing from the manifest, or whose request failed (null id), is
    pending.  request_id / request_date are the id as integer text and the
    bank date at midnight in ISO form.
    """
    known = manifest.select("bank_order_id", "report_id")
    return (batches.join(known, "bank_order_id", "left")
            .select("bank_order_id", "bank_order_date", "report_id",
                    F.col("report_id").isNull().alias("pending"),
                    X.batch_request_id("bank_order_id").alias("request_id"),
                    X.batch_request_date("bank_order_date").alias("request_date")))


def extend_manifest(manifest: DataFrame, resolved: DataFrame, requested_at) -> DataFrame:
    """Manifest plus one row per pending batch that it does not list yet.

    Existing rows, including failed requests, are kept as they are; the new
    rows carry a null report id until the netting report is requested.
    """
    new = (resolved.where("pending").select("bank_order_id")
           .join(manifest.select("bank_order_id"), "bank_order_id", "left_anti")
           .select("bank_order_id", F.lit(None).cast("string").alias("report_id"),
                   F.lit(requested_at).cast("timestamp_ntz").alias("requested_at")))
    return manifest.select("bank_order_id", "report_id",
                           F.col("requested_at").cast("timestamp_ntz")).unionByName(new)


def record_answers(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Manifest after the marketplace answered: an id fills an empty one, and nothing else changes.

    ``answers`` has ``bank_order_id`` and ``report_id`` (null: the request failed), in any order and with repeats; of
    several ids for one batch the least counts.  An answer for an unlisted batch adds it.
    """
    stored = manifest.select("bank_order_id", F.col("report_id").alias("stored_id"), F.col("requested_at").cast("timestamp_ntz"))
    return (stored.unionByName(answers.select("bank_order_id", F.col("report_id").alias("new_id")), allowMissingColumns=True)
            .groupBy("bank_order_id")
            .agg(F.coalesce(F.min("stored_id"), F.min("new_id")).alias("report_id"), F.min("requested_at").alias("requested_at")))
