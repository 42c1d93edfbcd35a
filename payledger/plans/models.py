"""Learned and statistical checks: underpayment risk, payout forecast, anomalies."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions import expressions as X
from payledger.functions import vocabulary as V
from payledger.operators.joins import left_join_on_key

CATEGORICAL = ["role", "status_group", "campaign"]
NUMERIC = ["log_billed", "erp_gap", "report_month", "n_lines", "has_points", "has_batch",
           "batch_lag_days"]


def risk_features(docs: DataFrame, lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Features known before any money arrives, per first-run document.

    Order-level facts come from the marketplace lines (size, status, shop,
    points, named batch); document facts from the ERP row.  Nothing from the
    settlements enters, so the label cannot leak.
    """
    per_order = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.min("campaign_id").alias("campaign_id"),
                      F.max(F.coalesce(F.col("points"), F.lit(0)) != 0).alias("has_points"),
                      F.max(F.col("bank_order_id").isNotNull()).alias("has_batch"),
                      F.min(F.datediff("bank_order_date", F.col("order_date").cast("date")))
                      .alias("batch_lag_days")))
    with_role = docs.join(F.broadcast(roles.select("author", "role")), "author", "left")
    joined = left_join_on_key(with_role, per_order, "order_id")
    status = F.upper(F.trim(F.col("order_status")))
    billed = F.coalesce(F.col("marketplace_amount"), F.lit(0)).cast("double")
    return joined.select(
        "doc_no", "verdict",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce(status, F.lit("NONE")).alias("status_group"),
        F.coalesce(F.col("campaign_id").cast("string"), F.lit("none")).alias("campaign"),
        F.log1p(F.abs(billed)).alias("log_billed"),
        F.coalesce((F.col("erp_amount") - F.col("marketplace_amount")).cast("double"),
                   F.lit(0.0)).alias("erp_gap"),
        F.coalesce(F.col("report_month"), F.lit(0)).cast("double").alias("report_month"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce(F.col("has_points"), F.lit(False)).cast("double").alias("has_points"),
        F.coalesce(F.col("has_batch"), F.lit(False)).cast("double").alias("has_batch"),
        F.coalesce(F.col("batch_lag_days"), F.lit(-1)).cast("double").alias("batch_lag_days"),
        (F.col("verdict") == V.VERDICT_UNDERPAID).cast("double").alias("label"))


def split_of(key: str, seed: int, test_share: float) -> F.Column:
    """Deterministic train/test assignment from a hash of the key."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000)) / F.lit(1000.0)
    return F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))


def underpayment_risk(features: DataFrame, seed: int = 17, test_share: float = 0.2):
    """Fit a logistic model on the training split and score every document.

    Returns (scores, test AUC).  Training is Spark ML's distributed L-BFGS;
    scoring is a map over the documents.
    """
    data = features.withColumn("split", split_of("doc_no", seed, test_share))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=50, regParam=0.01)]) \
        .fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
        scored.where(F.col("split") == "test"))
    out = scored.select("doc_no", "verdict", "split",
                        vector_to_array("probability")[1].alias("risk_score"),
                        F.col("label").cast("boolean").alias("underpaid"))
    return out, auc


def monthly_payouts(settlements: DataFrame) -> DataFrame:
    """Settled money per month of the transaction and kind."""
    return (settlements.where(F.col("transaction_ts").isNotNull() & F.col("kind").isNotNull())
            .groupBy(X.month_start("transaction_ts").alias("month"), "kind")
            .agg(F.sum("amount").cast("double").alias("total")))


def payout_forecast(settlements: DataFrame, horizon: int = 3) -> DataFrame:
    """Trend forecast of monthly payout totals per kind for the next ``horizon`` months.

    A least-squares line through all complete months
    (``regr_slope`` / ``regr_intercept``, plain aggregates) is extended
    forward.  Rows of the history come back too, with their fitted values,
    so the fit can be judged next to the actuals.  Only the latest month, a
    single value, is read on the driver.
    """
    monthly = monthly_payouts(settlements)
    last = monthly.agg(F.max("month").alias("m")).first().m
    if last is None:
        return monthly.select("kind", "month", F.col("total").alias("actual"),
                              F.col("total").alias("forecast"), F.lit("history").alias("row_kind"))
    t = F.months_between("month", F.lit(last)).cast("int")
    dated = monthly.withColumn("t", t)
    fit = (dated.where(F.col("t") < 0).groupBy("kind")
           .agg(F.regr_slope("total", "t").alias("slope"),
                F.regr_intercept("total", "t").alias("intercept")))
    line = F.col("intercept") + F.col("slope") * F.col("t")
    ahead = (fit.select("kind", "slope", "intercept",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("t"))
             .select("kind", F.add_months(F.lit(last), F.col("t")).alias("month"),
                     F.lit(None).cast("double").alias("actual"), line.alias("forecast"),
                     F.lit("forecast").alias("row_kind")))
    fitted = (dated.join(fit, "kind")
              .select("kind", "month", F.col("total").alias("actual"), line.alias("forecast"),
                      F.when(F.col("t") == 0, F.lit("partial month"))
                      .otherwise(F.lit("history")).alias("row_kind")))
    return fitted.unionByName(ahead)


def settlement_anomaly_scores(settlements: DataFrame, billed: DataFrame,
                              threshold: float = 3.5) -> DataFrame:
    """How unusual each payout (batch, order, kind) is, for review.

    Two signals: the payout's robust z-score against the batch's payouts of
    that kind (median and median absolute deviation from mergeable quantile
    sketches, so one huge batch costs no more than a small one), and how far
    one payout exceeds everything the order was billed (``log`` ratio; a
    payout below the billed amount is normal, orders are often paid over
    several batches).
    """
    payouts = (settlements.where(F.col("order_id").isNotNull() & F.col("kind").isNotNull())
               .groupBy("bank_order_id", "order_id", "kind")
               .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows")))
    x = F.col("amount").cast("double")
    med = (payouts.groupBy("bank_order_id", "kind")
           .agg(F.percentile_approx(x, 0.5, 1000).alias("batch_median")))
    dev = (payouts.join(med, ["bank_order_id", "kind"])
           .withColumn("_dev", F.abs(x - F.col("batch_median"))))
    mad = dev.groupBy("bank_order_id", "kind").agg(
        F.percentile_approx("_dev", 0.5, 1000).alias("batch_mad"))
    scored = (dev.drop("_dev").join(mad, ["bank_order_id", "kind"])
              .join(billed.select("order_id", "marketplace_amount"), "order_id", "left"))
    robust_z = F.when(F.col("batch_mad") > 0,
                      F.lit(0.6745) * (x - F.col("batch_median")) / F.col("batch_mad")).otherwise(F.lit(0.0))
    ratio = F.when((F.col("marketplace_amount") > 0) & (x > 0),
                   F.log(x / F.col("marketplace_amount").cast("double")))
    return (scored.withColumn("robust_z", robust_z)
            .withColumn("billed_log_ratio", ratio)
            .withColumn("score", F.greatest(
                F.abs("robust_z"),
                F.coalesce(F.greatest(F.col("billed_log_ratio"), F.lit(0.0)) * 10, F.lit(0.0))))
            .withColumn("flagged", F.col("score") > threshold)
            .select("bank_order_id", "order_id", "kind", X.to_money("amount").alias("amount"),
                    "n_rows", "marketplace_amount", "batch_median", "batch_mad", "robust_z",
                    "billed_log_ratio", "score", "flagged"))
