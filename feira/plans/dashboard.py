"""Publish the tables behind the dashboard as one set, so that all its figures show the same state of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans import commerce, customers, delivery, geo, payments, sentiment
from feira.sources.releases import publish_tables

RELEASE = "dashboard"
TABLES = {
    "dashboard_headline": customers.dashboard_headline_job,
    "city_revenue_by_year": commerce.city_revenue_by_year_job,
    "top_categories_by_year": commerce.top_categories_by_year_job,
    "top_state_category_mix": commerce.top_state_category_mix_job,
    "traffic_heatmap": commerce.traffic_heatmap_job,
    "on_time_share": delivery.on_time_share_job,
    "payment_type_share": payments.payment_type_share_job,
    "state_review_summary": geo.state_review_summary_job,
    "review_density": geo.review_density_job,
    "repeat_purchase_distribution": customers.repeat_purchase_distribution_job,
    "sentiment_gap": sentiment.sentiment_gap_job,
}


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all tables, make them current together, and return how many rows each has.

    A reader finds them with ``feira.sources.releases.read_released(spark, "dashboard", table)``. If anything fails, the
    earlier set stays current.
    """
    counts = publish_tables(spark, RELEASE, {name: job(spark, data_dir) for name, job in TABLES.items()})
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")
