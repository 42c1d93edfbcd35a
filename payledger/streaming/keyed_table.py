"""A keyed table that micro-batches upsert into, exactly once.

Each micro-batch writes the new versions of the keys it touched into its
own partition ``_epoch=<batch id>`` with dynamic partition overwrite.  The
current table is the newest version of every key.  When Spark replays a
micro-batch after a failure, the batch recomputes from the versions of
earlier epochs only and overwrites its own partition, so nothing is counted
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.session import is_missing_path

EPOCH = "_epoch"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    @staticmethod
    def _newest(versions: DataFrame, keys: list[str]) -> DataFrame:
        newest = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
        return (versions.withColumn("_rank", F.row_number().over(newest))
                .where(F.col("_rank") == 1).drop("_rank", EPOCH))

    def current(self, before_epoch: int | None = None) -> DataFrame | None:
        """Newest version of every key, optionally only from epochs before one."""
        versions = self._versions()
        if versions is None:
            return None
        if before_epoch is not None:
            versions = versions.where(F.col(EPOCH) < before_epoch)
        return self._newest(versions, self.keys)

    def current_for(self, keys: DataFrame, before_epoch: int,
                    on: Sequence[str] | None = None) -> DataFrame | None:
        """Newest versions (before an epoch) of the given keys only.

        ``on`` may name a leading part of the key (all of it by default).  The
        keys are applied before the newest-version window, so a micro-batch
        reads and ranks only the versions of the keys it touched.
        """
        versions = self._versions()
        if versions is None:
            return None
        match = list(on) if on else self.keys
        touched = (versions.where(F.col(EPOCH) < before_epoch)
                   .join(keys.select(*match).distinct(), match, "left_semi"))
        return self._newest(touched, self.keys)

    def upsert(self, rows: DataFrame, epoch: int) -> None:
        (rows.withColumn(EPOCH, F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(self.path))

    def table(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise ValueError(f"nothing upserted into {self.path} yet")
        return cur
