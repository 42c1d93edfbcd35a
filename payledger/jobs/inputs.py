"""Landed inputs of the jobs, read by name with only the needed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators.joins import broadcast_if_bounded
from payledger.operators.orders import order_rollup
from payledger.session import fresh_output_dir
from payledger.sources import ingest
from payledger.sources import tables as T
from payledger.sources.ledger_store import write_table

# author_roles lists people and service accounts; it does not grow with the data.
MAX_ROLE_ROWS = 10_000
# report_manifest has one row per payout batch ever requested.
MAX_MANIFEST_ROWS = 1_000_000


class Inputs:
    """Lazy readers of one folder of landed tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._roles: DataFrame | None = None
        self._rollup: DataFrame | None = None

    def raw(self, name: str, columns=None) -> DataFrame:
        return T.read_table(self.spark, self.source_dir, name, columns)

    def erp_raw(self, columns=None) -> DataFrame:
        return self.raw(T.ERP_EXPORTS, columns)

    def lines_raw(self, columns=None) -> DataFrame:
        return self.raw(T.OFFER_TRANSACTIONS, columns)

    def settlements_raw(self, columns=None) -> DataFrame:
        return self.raw(T.SETTLEMENT_TRANSACTIONS, columns)

    def cells(self) -> DataFrame:
        return self.raw(T.SAVED_REPORT_CELLS, ["sheet_row", "header", "cell_value"])

    def erp_docs(self) -> DataFrame:
        """Typed ERP rows with a document number."""
        return ingest.erp_documents(self.erp_raw(ingest.ERP_COLUMNS))

    def erp_docs_of_months(self, first=None, last=None) -> DataFrame:
        """Typed ERP rows of exports named for months in [first, last]."""
        month = ingest.export_month()
        cond = F.lit(True)
        if first is not None:
            cond = cond & (month >= F.lit(first))
        if last is not None:
            cond = cond & (month <= F.lit(last))
        return ingest.erp_documents(self.erp_raw(ingest.ERP_COLUMNS).where(cond))

    def lines(self, raw: DataFrame | None = None) -> DataFrame:
        """Typed order lines (all of them, or of a given raw selection)."""
        src = raw if raw is not None else self.lines_raw(ingest.LINE_COLUMNS)
        return ingest.order_lines(src)

    def rollup(self) -> DataFrame:
        """The order rollup of all lines, written once, so that a job that needs it in several places scans them once."""
        if self._rollup is None:
            self._rollup = write_table(order_rollup(self.lines()), fresh_output_dir(self.spark, "order_rollup"))
        return self._rollup

    def settlements(self) -> DataFrame:
        return ingest.settlements(self.settlements_raw(ingest.SETTLEMENT_COLUMNS))

    def roles(self) -> DataFrame:
        if self._roles is None:
            self._roles = broadcast_if_bounded(
                self.raw(T.AUTHOR_ROLES, ["author", "role", "active"]), MAX_ROLE_ROWS)
        return self._roles

    def manifest(self) -> DataFrame:
        return broadcast_if_bounded(
            self.raw(T.REPORT_MANIFEST, ["bank_order_id", "report_id", "requested_at"]),
            MAX_MANIFEST_ROWS)
