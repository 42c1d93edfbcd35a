"""A small table that is replaced as a whole, such as the manifest of report ids."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.session import is_missing_path


class VersionedTable:
    """Each version lies in its own folder and counts once the log lists it, so readers never see half a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        try:
            log = self.spark.read.schema("version int, folder string").json(f"{self.root}/_log")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return []
        return sorted((r.version, r.folder) for r in log.collect())

    def read(self) -> DataFrame:
        """The newest version; a table that was never written is an error."""
        versions = self._versions()
        if not versions:
            raise ValueError(f"nothing was written to {self.root}")
        return self.spark.read.parquet(f"{self.root}/{versions[-1][1]}")

    def replace(self, table: DataFrame) -> DataFrame:
        """Write a new version, which may be made from the one before, and return it."""
        version = max((v for v, _ in self._versions()), default=0) + 1
        folder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        table.write.parquet(f"{self.root}/{folder}")
        line = json.dumps({"version": version, "folder": folder})
        self.spark.range(1, numPartitions=1).select(F.lit(line).alias("value")).write.mode("append").text(f"{self.root}/_log")
        return self.spark.read.parquet(f"{self.root}/{folder}")
