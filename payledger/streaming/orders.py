"""Streaming refresh of stored order fields as monthly order reports land.

For every order the table keeps, per field, the value from the latest
report month that gave a non-null one (first non-null in line order within
that month), and the billed amount of the latest month that had lines for
the order.  Each stored value carries its month and line position, so
merging is order-independent: a report landing late, or split over several
micro-batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.sources import ingest
from payledger.streaming.keyed_table import KeyedTable
from payledger.streaming.settlements import _run

RAW_SCHEMA = ("order_id bigint, partner_order_id string, campaign_id bigint, "
              "order_date timestamp_ntz, offer_sku string, offer_name string, offer_status string, "
              "delivered_or_returned int, billing_price decimal(18,2), netting_amount decimal(18,2), "
              "bank_order_id bigint, bank_order_date string, report_file string, line_seq bigint")
# Stored field and the order-line column it is taken from.
FIELD_SOURCES = {"order_status": "offer_status", "bank_order_id": "bank_order_id",
                 "bank_order_date": "bank_order_date"}
FIELDS = list(FIELD_SOURCES)
STATE_SCHEMA = ("order_id bigint, amount_month date, marketplace_amount decimal(18,2), "
                "order_status struct<m:date,s:bigint,v:string>, "
                "bank_order_id struct<m:date,s:bigint,v:bigint>, "
                "bank_order_date struct<m:date,s:bigint,v:date>")


def read_reports(spark: SparkSession, landing: str, files_per_trigger: int = 2) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def _pick(field: str) -> F.Column:
    """Value from the latest month, first line within it, among non-null candidates."""
    c = F.col(field)
    return F.max_by(c, F.when(c.isNotNull() & c["v"].isNotNull(),
                              F.struct(c["m"], -c["s"]))).alias(field)


def batch_candidates(lines: DataFrame) -> DataFrame:
    """Per (order, report month): billed amount and each field's first non-null value."""
    def first(field: str) -> F.Column:
        c = F.col(FIELD_SOURCES[field])
        return F.min_by(F.struct(F.col("report_month").alias("m"), F.col("line_seq").alias("s"),
                                 c.alias("v")),
                        F.when(c.isNotNull(), F.col("line_seq"))).alias(field)
    return (lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id", "report_month")
            .agg(F.sum(X.line_amount("qty", "billing_price")).alias("_amount"),
                 *[first(f) for f in FIELDS]))


def merge_state(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fold a batch's per-month candidates into stored order rows."""
    picked = [_pick(f) for f in FIELDS]
    return (candidates.select("order_id", F.col("report_month").alias("m"), "_amount", *FIELDS)
            .unionByName(stored.select("order_id", F.col("amount_month").alias("m"),
                                       F.col("marketplace_amount").alias("_amount"), *FIELDS))
            .groupBy("order_id", "m").agg(F.sum("_amount").alias("_amount"), *picked)
            .groupBy("order_id").agg(F.max_by(F.struct("m", "_amount"), "m").alias("a"), *picked)
            .select("order_id", F.col("a.m").alias("amount_month"),
                    X.to_money(F.coalesce(F.col("a._amount"), F.lit(0))).alias("marketplace_amount"),
                    *FIELDS))


def latest_order_fields(spark: SparkSession, landing: str, table_path: str,
                        checkpoint: str) -> KeyedTable:
    """Stream monthly order reports into the keyed order-fields table."""
    table = KeyedTable(spark, table_path, ["order_id"])
    lines = ingest.order_lines(read_reports(spark, landing).select(*ingest.LINE_COLUMNS))

    def merge(batch: DataFrame, epoch: int) -> None:
        # Used for its keys and for its values; without the cache the landed files would be parsed for each.
        candidates = batch_candidates(batch).persist()
        try:
            stored = table.current_for(candidates, epoch)
            if stored is None:
                stored = spark.createDataFrame([], STATE_SCHEMA)
            table.upsert(merge_state(stored, candidates), epoch)
        finally:
            candidates.unpersist()

    _run(lines.writeStream.foreachBatch(merge), checkpoint)
    return table


def order_fields(table: KeyedTable) -> DataFrame:
    """The stored order fields in their plain form."""
    return table.table().select(
        "order_id", "marketplace_amount",
        F.col("order_status.v").alias("order_status"),
        F.col("bank_order_id.v").alias("bank_order_id"),
        F.col("bank_order_date.v").alias("bank_order_date"),
        F.col("amount_month").alias("last_month"))
