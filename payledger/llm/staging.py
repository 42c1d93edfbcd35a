"""Intermediate tables in the shared folder, so that losing an executor repeats one stage only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payledger.session import fresh_output_dir


def staged(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a fresh folder under the shared one and read it back."""
    path = fresh_output_dir(table.sparkSession, name)
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


#: Spark's own limit of 64 MB a batch is held several times over, in the executor and in its Python workers.
BATCH_BYTES = 8 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Send long texts and sets to Python workers in small batches, unless the session has a limit of its own."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
