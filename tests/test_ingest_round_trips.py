"""Typed ingest written out and read back."""

import datetime as dt

from pyspark.sql import functions as F

import builders as B
from payledger.jobs import core
from payledger.jobs.inputs import Inputs
from payledger.sources import ingest


def test_order_snapshot_replaces_only_its_month(spark, scratch):
    jan = [B.line(1, "DELIVERED", 1, "10.00", None, 7, "10.02.2025", 1, month="2025-01")]
    feb = [B.line(2, "DELIVERED", 1, "20.00", None, 8, "10.03.2025", 2, month="2025-02")]
    feb_again = [B.line(3, "RETURNED", 1, "30.00", None, 8, "10.03.2025", 3, month="2025-02")]
    path = f"{scratch}/snapshots"
    for rows in (jan, feb, feb_again):
        ingest.write_order_snapshot(ingest.order_lines(spark.createDataFrame(rows, B.LINES)
                                                       .select(*ingest.LINE_COLUMNS)), path)
    got = sorted((r.report_month, r.order_id) for r in spark.read.parquet(path).collect())
    assert got == [(dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 3)]


def test_settlements_land_one_folder_per_batch(spark, small_dir, scratch):
    out = core.ingest_settlement_reports(spark, small_dir, out_dir=f"{scratch}/settled")
    raw = Inputs(spark, small_dir).settlements_raw()
    assert out.count() == raw.count()
    assert out.select("bank_order_id").distinct().count() == raw.select("bank_order_id").distinct().count()
    one = raw.select(F.min("bank_order_id")).first()[0]
    folder = spark.read.parquet(f"{scratch}/settled/bank_order_id={one}")
    assert folder.count() == raw.where(F.col("bank_order_id") == one).count()


def test_documents_round_trip_by_export_month(spark, small_dir, scratch):
    out = core.ingest_erp_exports(spark, small_dir, out_dir=f"{scratch}/docs")
    typed = Inputs(spark, small_dir).erp_docs()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, typed.select(*out.columns).collect()))
