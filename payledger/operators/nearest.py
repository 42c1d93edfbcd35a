"""Joining each row to the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_earlier(points: DataFrame, events: DataFrame, bucket: Column) -> DataFrame:
    """For each distinct (``key``, ``at``) of ``points``, the latest event with that key at that time or before.

    ``events`` has ``key``, ``at`` and ``value``; of several at one time the least value counts.  Returns ``key``,
    ``at`` and ``found`` (its ``at`` and ``value``), null where no event is early enough.

    Both tables are put in order together and the last event is carried forward, so no pairs are formed.  ``bucket``
    cuts time (an expression on ``at`` that never falls): each bucket of a key is walked by itself, and what comes
    before it is carried over from a table with one row per key and bucket.  So a common key is spread over tasks.
    """
    known = (events.groupBy("key", "at").agg(F.min("value").alias("value"))
             .select("key", "at", F.struct("at", "value").alias("event")))
    asked = points.where(F.col("key").isNotNull() & F.col("at").isNotNull()).select("key", "at").distinct()
    both = (known.withColumn("asks", F.lit(False))
            .unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
            .withColumn("bucket", bucket))
    inside = Window.partitionBy("key", "bucket").orderBy("at", "asks")
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("key", "bucket").agg(F.max("event").alias("event"))
               .select("key", "bucket", F.last("event", ignorenulls=True).over(before).alias("carried")))
    return (both.withColumn("event", F.last("event", ignorenulls=True).over(inside)).where("asks")
            .join(carried, ["key", "bucket"])
            .select("key", "at", F.coalesce("event", "carried").alias("found")))
