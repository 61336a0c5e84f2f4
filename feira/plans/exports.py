"""Export jobs: reviews as header CSV, read back losslessly with the declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feira.session import warehouse_dir
from feira.sources.files import read_csv, write_csv
from feira.sources.tables import SCHEMAS, Market


def review_csv_round_trip(m: Market, path: str) -> DataFrame:
    """Write order_reviews as a header CSV folder at ``path`` and read it back."""
    write_csv(m.order_reviews, path)
    return read_csv(m.spark, path, SCHEMAS["order_reviews"])


def review_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run exports to a folder of its own, so that earlier results stay readable."""
    return review_csv_round_trip(Market(spark, data_dir), f"{warehouse_dir(spark).rstrip('/')}/exports/order_reviews_csv-{uuid.uuid4().hex}")
