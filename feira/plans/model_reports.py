"""Evaluation reports over scored rows: metrics, ROC points, confusion matrix, score
densities and score bins.

The registered jobs evaluate a fixed, transparent scorer: reviews of orders with a
delivery date, labelled positive for scores 4-5, scored by delivery punctuality
(days delivered ahead of the estimate, mapped from [-30, 30] onto [0, 1]). The same
report functions evaluate any model's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.calendar import days_between
from feira.operators.classification import binary_report, confusion_matrix, roc_points, score_bins
from feira.operators.stats import kernel_density
from feira.plans.commerce import distinct_orders
from feira.sources.tables import Market


def punctuality_scored_reviews(m: Market, threshold: float = 0.5) -> DataFrame:
    """One row per review of an order with a customer delivery date: label, score, prediction."""
    orders = (distinct_orders(m.shop_orders).where(F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", days_between("order_delivered_customer_date", "order_estimated_delivery_date")
                      .alias("__ahead")))
    rows = m.order_reviews.select("order_id", "review_score").join(orders, "order_id", "inner")
    score = F.bround(F.least(F.greatest((F.col("__ahead") + 30) / 60.0, F.lit(0.0)), F.lit(1.0)), 2)
    return rows.select((F.col("review_score") >= 4).cast("int").alias("label"), score.alias("score")).withColumn(
        "prediction", (F.col("score") >= threshold).cast("int"))


def holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_report(punctuality_scored_reviews(Market(spark, data_dir)))


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_points(punctuality_scored_reviews(Market(spark, data_dir)))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(punctuality_scored_reviews(Market(spark, data_dir)))


def score_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = punctuality_scored_reviews(Market(spark, data_dir))
    return kernel_density(scored, "score", ["label"]).select("label", "point", "x", "density")


def score_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_bins(punctuality_scored_reviews(Market(spark, data_dir)), 0.1)
