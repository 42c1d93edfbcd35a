"""Reading the landed input tables.

Each landed table is one Parquet dataset ``<folder>/<name>.parquet``.  Jobs
name only the columns they need, so the scan's ReadSchema stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ERP_EXPORTS = "erp_exports"
OFFER_TRANSACTIONS = "offer_transactions"
SETTLEMENT_TRANSACTIONS = "settlement_transactions"
REPORT_MANIFEST = "report_manifest"
SAVED_REPORT_CELLS = "saved_report_cells"
AUTHOR_ROLES = "author_roles"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a landed table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
