"""Declared schemas of the marketplace tables and a lazy accessor over a data folder.

Each table lives in ``<data_dir>/<name>.parquet``. Reads are plain parquet scans, so
Catalyst prunes columns and pushes filters into the scan for every job built on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.StringType()
_MONEY = T.DecimalType(12, 2)
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("customer_id", _ID, False),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", _TS, False),
        T.StructField("order_approved_at", _TS),
        T.StructField("order_delivered_carrier_date", _TS),
        T.StructField("order_delivered_customer_date", _TS),
        T.StructField("order_estimated_delivery_date", _TS, False),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("order_item_id", T.IntegerType(), False),
        T.StructField("product_id", _ID, False),
        T.StructField("seller_id", _ID, False),
        T.StructField("shipping_limit_date", _TS, False),
        T.StructField("price", _MONEY, False),
        T.StructField("freight_value", _MONEY, False),
    ]),
    "buyers": T.StructType([
        T.StructField("customer_id", _ID, False),
        T.StructField("customer_unique_id", _ID, False),
        T.StructField("customer_zip_code_prefix", T.IntegerType(), False),
        T.StructField("customer_city", T.StringType(), False),
        T.StructField("customer_state", T.StringType(), False),
    ]),
    "products": T.StructType([
        T.StructField("product_id", _ID, False),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_lenght", T.FloatType()),
        T.StructField("product_description_lenght", T.FloatType()),
        T.StructField("product_photos_qty", T.ShortType()),
        T.StructField("product_weight_g", T.FloatType()),
        T.StructField("product_length_cm", T.FloatType()),
        T.StructField("product_height_cm", T.FloatType()),
        T.StructField("product_width_cm", T.FloatType()),
    ]),
    "sellers": T.StructType([
        T.StructField("seller_id", _ID, False),
        T.StructField("seller_zip_code_prefix", T.IntegerType(), False),
        T.StructField("seller_city", T.StringType(), False),
        T.StructField("seller_state", T.StringType(), False),
    ]),
    "payments": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("payment_sequential", T.ShortType(), False),
        T.StructField("payment_type", T.StringType(), False),
        T.StructField("payment_installments", T.ShortType(), False),
        T.StructField("payment_value", _MONEY, False),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", _ID, False),
        T.StructField("order_id", _ID, False),
        T.StructField("review_score", T.ShortType(), False),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", _TS, False),
        T.StructField("review_answer_timestamp", _TS, False),
    ]),
    "geolocation": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.IntegerType(), False),
        T.StructField("geolocation_lat", T.DecimalType(9, 6), False),
        T.StructField("geolocation_lng", T.DecimalType(9, 6), False),
        T.StructField("geolocation_city", T.StringType(), False),
        T.StructField("geolocation_state", T.StringType(), False),
    ]),
    "category_translation": T.StructType([
        T.StructField("product_category_name", T.StringType(), False),
        T.StructField("product_category_name_english", T.StringType(), False),
    ]),
    "stem_rules": T.StructType([
        T.StructField("step", T.IntegerType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("suffix", T.StringType(), False),
        T.StructField("min_stem", T.IntegerType(), False),
        T.StructField("replacement", T.StringType(), False),
        T.StructField("exceptions", T.ArrayType(T.StringType()), False),
    ]),
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", _TS, False),
        T.StructField("html", T.StringType(), False),
    ]),
    "review_responses": T.StructType([
        T.StructField("response_id", T.LongType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("product_url", T.StringType(), False),
        T.StructField("review_offset", T.IntegerType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("status_code", T.IntegerType(), False),
        T.StructField("fetched_at", _TS, False),
        T.StructField("body", T.StringType(), False),
    ]),
}

# The nine raw marketplace tables an ETL run loads, in load order.
RAW_MARKET_TABLES = (
    "shop_orders", "order_items", "buyers", "products", "sellers",
    "payments", "order_reviews", "geolocation", "category_translation",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_digest(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A digest of the stored tables' paths, sizes and times, which changes when their files do."""
    jvm = spark.sparkContext._jvm
    digest = hashlib.sha1()
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        digest.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{fs.getFileStatus(path).getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table as parquet."""
    return spark.read.parquet(table_path(data_dir, name))


class Market:
    """Lazy handles on the marketplace tables of one data folder.

    Nothing is read until a table is used; every attribute is a fresh lazy scan
    plan, so unused columns never leave storage.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def buyers(self) -> DataFrame:
        return self.table("buyers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def category_translation(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def stem_rules(self) -> DataFrame:
        return self.table("stem_rules")

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @cached_property
    def review_responses(self) -> DataFrame:
        return self.table("review_responses")
