"""Document-level operators over ERP rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions import vocabulary as V

ROLE_MANAGER = "manager"
ROLE_INTEGRATION = "integration"


def keep_first(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` in ``order``; unlike dropDuplicates it is deterministic.

    ``row_number() == 1`` is planned with a partial WindowGroupLimit before
    the shuffle, so repeated keys are cut down map-side.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def author_roles(roles: DataFrame) -> DataFrame:
    """Author text (exact, trailing spaces count) to its role."""
    return roles.select("author", "role").dropDuplicates(["author"])


def with_roles(docs: DataFrame, roles: DataFrame) -> DataFrame:
    """Attach each document's author role; roles is a small, fixed-size table."""
    return docs.join(F.broadcast(author_roles(roles)), "author", "left")


def manager_document_counts(docs: DataFrame, roles: DataFrame) -> DataFrame:
    """Per order: documents by managers and by the integration account.

    ``docs`` are first rows per doc_no.  Documents without an order id are
    left out.  Counting is an aggregation (partial, then final) rather than a
    window over the order, so a very common order does not land whole in one
    task.
    """
    return (with_roles(docs.where(F.col("order_id").isNotNull()), roles)
            .groupBy("order_id")
            .agg(F.count_if(F.col("role") == ROLE_MANAGER).alias("manager_docs"),
                 F.count_if(F.col("role") == ROLE_INTEGRATION).alias("integration_docs"))
            .withColumn("superseded", (F.col("manager_docs") > 0) & (F.col("integration_docs") > 0)))


def cancellation_status(status: str = "order_status", role: str = "role",
                        manager_docs: str = "manager_docs"):
    """'Отменен' for an integration document whose order has a manager document."""
    cancelled = (F.col(role) == ROLE_INTEGRATION) & (F.coalesce(F.col(manager_docs), F.lit(0)) > 0)
    return F.when(cancelled, F.lit(V.STATUS_CANCELLED)).otherwise(F.col(status))
