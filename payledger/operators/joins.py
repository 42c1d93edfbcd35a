"""Join helpers that keep null keys and bounded dimensions cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEY = "_jk"
KEY_IS_NULL = "_jn"
# Number of distinct spread values given to rows whose key is null.
NULL_SPREAD = 4096


def spread_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Add a join key that equals ``key`` and spreads rows whose key is null.

    Null keys never match, yet a plain hash join sends them all to one task.
    Here a null key is replaced by a hash of the whole row (deterministic, so
    a recomputed task places rows the same way) and flagged, so those rows
    spread over up to ``NULL_SPREAD`` partitions and still match nothing.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_SPREAD))
    return (df.withColumn(KEY_IS_NULL, F.col(key).isNull())
            .withColumn(JOIN_KEY, F.coalesce(F.col(key), spread.cast(df.schema[key].dataType))))


def as_join_side(right: DataFrame, key: str) -> DataFrame:
    """The right side of a join against ``spread_null_keys`` output."""
    return (right.withColumnRenamed(key, JOIN_KEY)
            .withColumn(KEY_IS_NULL, F.lit(False)))


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where rows with a null key spread instead of piling up."""
    joined = spread_null_keys(left, key).join(as_join_side(right, key),
                                              [JOIN_KEY, KEY_IS_NULL], "left")
    return joined.drop(JOIN_KEY, KEY_IS_NULL)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a small input table after checking its size.

    Only for tables read straight from storage (a count is cheap there);
    a table derived from large inputs is left to AQE, which measures the
    materialised side before choosing a broadcast join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
