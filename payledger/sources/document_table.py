"""A keyed ERP documents table that monthly exports are merged into.

The table is insert-only: the first stored version of a document wins, so
a later export never replaces it.  Each merged month owns one partition
folder in three datasets, rewritten as a whole when the month is merged:

* ``docs/merge_month=M``: documents first seen in month M (their first row);
* ``versions/merge_month=M``: rows per doc_no in month M's exports;
* ``quarantine/merge_month=M``: rows of month M without a doc_no.

Rewriting a month's partitions with dynamic partition overwrite makes a
rerun of the same month a no-op, and months never rewrite each other's
folders.  Months must be merged in ascending order; a backlog of months can
be merged in one pass with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators.documents import keep_first
from payledger.session import is_missing_path

DOC_COLUMNS = ["doc_no", "row_seq", "export_file", "doc_date", "order_id", "amount", "author"]
MONTH = "merge_month"


class DocumentTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def _write(self, df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH).parquet(f"{self.root}/{name}"))

    def stored_docs(self, excluding: list[str] | None = None) -> DataFrame | None:
        docs = self._read("docs")
        if docs is not None and excluding:
            docs = docs.where(~F.col(MONTH).cast("string").isin(excluding))
        return docs

    def merge_months(self, rows: DataFrame) -> None:
        """Merge export rows of one or more months; ``rows`` carry ``merge_month``.

        Equal to merging the months one at a time in ascending order: a
        document goes to the earliest of these months that has it (its
        smallest row_seq there), unless a month stored earlier already holds
        it.  The three datasets are written once for all the months.
        """
        months = [r[0].isoformat() for r in rows.select(MONTH).distinct().collect()]
        self._write(rows.where(F.col("doc_no").isNull()), "quarantine")
        keyed = rows.where(F.col("doc_no").isNotNull())
        self._write(keyed.groupBy("doc_no", MONTH).agg(F.count(F.lit(1)).alias("n_rows")),
                    "versions")
        first = keep_first(keyed.select(*DOC_COLUMNS, MONTH), "doc_no", [MONTH, "row_seq"])
        stored = self.stored_docs(excluding=months)
        if stored is not None:
            first = first.join(stored.select("doc_no"), "doc_no", "left_anti")
        self._write(first, "docs")

    def merge_month(self, rows: DataFrame, month: dt.date) -> None:
        """Merge one month's export rows (raw ERP columns); rerunning it is a no-op."""
        self.merge_months(rows.withColumn(MONTH, F.lit(month)))

    def table(self) -> DataFrame:
        """One row per stored doc_no with the number of rows that carried it."""
        docs = self._read("docs")
        versions = self._read("versions")
        if docs is None or versions is None:
            raise ValueError(f"nothing merged into {self.root} yet")
        total = versions.groupBy("doc_no").agg(F.sum("n_rows").alias("versions"))
        return (docs.join(total, "doc_no", "left")
                .select("doc_no", "row_seq", F.col("export_file").alias("first_file"), "doc_date",
                        "order_id", "amount", "author", F.col("versions").cast("bigint")))

    def quarantine(self) -> DataFrame | None:
        return self._read("quarantine")
