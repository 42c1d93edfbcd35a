"""Streaming jobs over netting reports as they land.

Every job reads a landing folder of netting-report files with the file
stream source, bounded per trigger, and keeps its progress in a checkpoint
folder: stopping and restarting continues after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators import documents as D
from payledger.plans import audits as A
from payledger.sources import ingest
from payledger.streaming.keyed_table import KeyedTable

RAW_SCHEMA = ("bank_order_id bigint, report_member string, order_id bigint, offer_sku string, "
              "transaction_type string, transaction_sum decimal(18,2), "
              "transaction_ts timestamp_ntz, loaded_at timestamp_ntz")
LATE_SECONDS = 7 * 86_400


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int = 4) -> DataFrame:
    """Netting rows from a landing folder of Parquet files, oldest files first."""
    return (spark.readStream.schema(RAW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_settled_totals(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> KeyedTable:
    """Per-order paid and refunded totals, upserted as each batch of reports lands.

    The running sums live in the stream's state store (checkpointed); each
    micro-batch emits the changed orders, which replace their rows in the
    keyed table.
    """
    table = KeyedTable(spark, table_path, ["order_id"])
    rows = ingest.settlements(read_landing(spark, landing)).where(F.col("order_id").isNotNull())
    totals = (rows.groupBy("order_id")
              .agg(F.sum(F.when(F.col("kind") == V.KIND_ACCRUAL, F.col("amount"))).alias("accrued"),
                   F.sum(F.when(F.col("kind") == V.KIND_RETURN, F.col("amount"))).alias("returned"),
                   F.count(F.lit(1)).alias("n_rows")))

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch.select(
            "order_id", X.to_money(F.coalesce("accrued", F.lit(0))).alias("accrued"),
            X.to_money(F.coalesce("returned", F.lit(0))).alias("returned"), "n_rows"), epoch)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return table


def distinct_transactions(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Append each distinct netting row once, however late its copy lands.

    With no delay bound the deduplication state keeps every distinct row
    seen; on a cluster run it with the RocksDB state store provider.
    """
    rows = read_landing(spark, landing).dropDuplicates(A.SETTLEMENT_RAW_COLUMNS)
    _run(rows.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(RAW_SCHEMA).parquet(sink)


def batch_arrivals(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> KeyedTable:
    """How each payout batch's rows arrive: first, last, rows, and rows over 7 days late.

    Exact whatever the arrival order.  Besides the per-batch totals, a second
    keyed table counts the batch's rows per landing second inside its first
    week (at most 604,800 keys per batch).  When rows land that are earlier
    than the batch's first arrival, the week moves back, and the rows that
    fall out of it are counted from that table and become late.
    """
    table = KeyedTable(spark, table_path, ["bank_order_id"])
    window = KeyedTable(spark, f"{table_path}_first_week", ["bank_order_id", "loaded_at"])
    rows = read_landing(spark, landing).select("bank_order_id", "loaded_at")
    empty_summary = ("bank_order_id bigint, first_loaded_at timestamp_ntz, "
                     "last_loaded_at timestamp_ntz, n_rows bigint, late_rows bigint")
    empty_window = "bank_order_id bigint, loaded_at timestamp_ntz, n bigint"

    def merge(batch: DataFrame, epoch: int) -> None:
        seconds = batch.groupBy("bank_order_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
        seen = (seconds.groupBy("bank_order_id")
                .agg(F.min("loaded_at").alias("b_first"), F.max("loaded_at").alias("b_last"),
                     F.sum("n").alias("b_rows")))
        stored = table.current_for(seen, epoch)
        if stored is None:
            stored = spark.createDataFrame([], empty_summary)
        kept = window.current_for(seen, epoch, on=["bank_order_id"])
        if kept is None:
            kept = spark.createDataFrame([], empty_window)
        firsts = (seen.join(stored, "bank_order_id", "left")
                  .withColumn("first", F.least("first_loaded_at", "b_first"))
                  .withColumn("limit", F.col("first") + F.expr(f"INTERVAL {LATE_SECONDS} SECONDS")))
        bounds = firsts.select("bank_order_id", "limit")
        late = F.col("loaded_at") > F.col("limit")
        # New rows beyond the (possibly moved) first week.
        new_late = (seconds.join(bounds, "bank_order_id").where(late)
                    .groupBy("bank_order_id").agg(F.sum("n").alias("b_late")))
        # Stored first-week rows that the moved week no longer covers.
        dropped = (kept.where(F.col("n") > 0).join(bounds, "bank_order_id").where(late)
                   .groupBy("bank_order_id").agg(F.sum("n").alias("dropped")))
        summary = (firsts.join(new_late, "bank_order_id", "left").join(dropped, "bank_order_id", "left")
                   .select("bank_order_id", F.col("first").alias("first_loaded_at"),
                           F.greatest("last_loaded_at", "b_last").alias("last_loaded_at"),
                           (F.coalesce("n_rows", F.lit(0)) + F.col("b_rows")).alias("n_rows"),
                           (F.coalesce("late_rows", F.lit(0)) + F.coalesce("b_late", F.lit(0))
                            + F.coalesce("dropped", F.lit(0))).alias("late_rows")))
        # First-week counts after the batch: stored plus new, and zero for seconds now outside.
        counts = (kept.unionByName(seconds)
                  .groupBy("bank_order_id", "loaded_at").agg(F.sum("n").alias("n"))
                  .join(bounds, "bank_order_id")
                  .select("bank_order_id", "loaded_at",
                          F.when(late, F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("n")))
        window.upsert(counts, epoch)
        table.upsert(summary, epoch)

    _run(rows.writeStream.foreachBatch(merge), checkpoint)
    return table


def verdict_updates(spark: SparkSession, landing: str, docs: DataFrame, booked: DataFrame,
                    table_path: str, checkpoint: str) -> KeyedTable:
    """Keep document verdicts current as netting rows of the booked batches land.

    ``docs`` are refreshed first-run documents (order fields, role, manager
    counts, booked points); ``booked`` maps each booked batch to its period.
    Before the stream starts every document is stored with nothing settled;
    each micro-batch then re-judges the documents of the orders it touched,
    using per-order settled sums kept in the stream's state.
    """
    table = KeyedTable(spark, table_path, ["doc_no"])
    base = docs.select("doc_no", "order_id", "marketplace_amount", "order_status", "role",
                       "manager_docs", F.coalesce("booked_points", F.lit(0)).alias("booked_points"))

    def judged(d: DataFrame, settled) -> DataFrame:
        total = X.to_money(settled + F.col("booked_points"))
        return d.select("doc_no", "order_id", total.alias("total_settled"),
                        X.verdict(total, F.col("marketplace_amount")).alias("verdict"),
                        D.cancellation_status().alias("order_status"))

    if table.current() is None:
        table.upsert(judged(base, F.lit(0)), -1)
    rows = (ingest.settlements(read_landing(spark, landing))
            .where(F.col("order_id").isNotNull() & F.col("kind").isNotNull())
            # One booked batch per settlement month: bounded by the calendar.
            .join(F.broadcast(booked.select("bank_order_id")), "bank_order_id"))
    settled = rows.groupBy("order_id").agg(F.sum("amount").alias("settled"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        touched = base.join(batch, "order_id")
        table.upsert(judged(touched, F.coalesce(F.col("settled"), F.lit(0))), epoch)

    _run(settled.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return table
