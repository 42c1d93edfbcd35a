"""The history of every document's verdict over the monthly runs."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.session import is_missing_path

HISTORY_SCHEMA = "doc_no string, total_settled decimal(18,2), verdict string, order_status string, run_month date"


class VerdictHistory:
    """One partition per run month, holding the documents whose total, verdict or status that run changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def record(self, month: dt.date, changes: DataFrame) -> None:
        """Add a run's changes.  Recording a month again replaces its own partition, so it changes nothing."""
        (changes.select("doc_no", "total_settled", "verdict", "order_status", F.lit(month).alias("run_month"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(self.root))

    def table(self) -> DataFrame:
        """All changes; each holds from ``run_month`` until ``next_change``, which is null for a document's latest."""
        try:
            changes = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.root)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            changes = self.spark.createDataFrame([], HISTORY_SCHEMA)
        following = F.lead("run_month").over(Window.partitionBy("doc_no").orderBy("run_month"))
        return changes.select("doc_no", "run_month", "total_settled", "verdict", "order_status", following.alias("next_change"))
