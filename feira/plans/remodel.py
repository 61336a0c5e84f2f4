"""Convert the raw extracts into a normalised model with integer keys.

Persons, products, sellers and orders get integer keys in shared key tables, and every other table refers to them. A person has
one customers row however many buyer rows they have. Repeated units of an order become one item with a quantity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans.etl import order_lines
from feira.session import cut_lineage
from feira.sources.releases import current, new_location, publish
from feira.sources.tables import Market

RELEASE = "normalised_model"
TABLES = ("customers", "products", "sellers", "orders", "items", "payments", "reviews")


def integer_keys(*ids: DataFrame) -> DataFrame:
    """``(source_id, id)`` for every distinct non-null value of the one-column tables.

    Each task numbers the values that the shuffle gave it, so no task sees them all. Store the result before use: another run may
    number the values otherwise.
    """
    values = reduce(DataFrame.union, ids).toDF("source_id").where("source_id IS NOT NULL").distinct()
    return values.select("source_id", F.monotonically_increasing_id().alias("id"))


def remodel(m: Market) -> dict[str, DataFrame]:
    """Store the seven tables and the quarantined orders, make them current together, and return them.

    Orders without a buyer row are quarantined, with their items, payments and reviews left out. Items may name a product or
    seller that has no row of its own; it gets one without attributes, so that every reference can be followed.
    """
    spark = m.spark
    locations: dict[str, str] = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        locations[name] = new_location(spark, RELEASE)
        rows.write.parquet(locations[name])
        return spark.read.parquet(locations[name])

    def refer(rows: DataFrame, keys: DataFrame, source: str, name: str) -> DataFrame:
        """Replace a source id by the integer key."""
        return rows.join(keys.select(F.col("source_id").alias(source), F.col("id").alias(name)), source).drop(source)

    raw_orders = m.shop_orders.dropDuplicates(["order_id"])
    # Orders with their persons, and below the order lines, are stored, as several tables are built from them.
    bought = cut_lineage(raw_orders.join(m.buyers.select("customer_id", "customer_unique_id"), "customer_id", "left"))
    persons = store("person_keys", integer_keys(m.buyers.select("customer_unique_id")))
    orders = store("order_keys", integer_keys(bought.where("customer_unique_id IS NOT NULL").select("order_id")))
    products = store("product_keys", integer_keys(m.products.select("product_id"), m.order_items.select("product_id")))
    sellers = store("seller_keys", integer_keys(m.sellers.select("seller_id"), m.order_items.select("seller_id")))

    # A person's latest order tells where they live now.
    latest = (m.buyers.join(raw_orders.select("customer_id", "order_purchase_timestamp"), "customer_id", "left")
              .groupBy("customer_unique_id").agg(F.max(F.struct(
                  "order_purchase_timestamp", "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")).alias("at")))
    store("customers", persons.withColumnRenamed("source_id", "source_person_id").join(
        latest.select(F.col("customer_unique_id").alias("source_person_id"), F.col("at.customer_zip_code_prefix").alias("zip_code_prefix"),
                      F.col("at.customer_city").alias("city"), F.col("at.customer_state").alias("state")), "source_person_id"))
    for name, keys, raw, key in (("products", products, m.products, "product_id"), ("sellers", sellers, m.sellers, "seller_id")):
        store(name, keys.withColumnRenamed("source_id", key).join(raw.dropDuplicates([key]), key, "left").withColumnRenamed(key, f"source_{key}"))

    lines = cut_lineage(order_lines(m.order_items))
    totals = lines.groupBy("order_id").agg(F.first("order_total").alias("total"))
    stamps = {"purchase_timestamp": "order_purchase_timestamp", "approved_at": "order_approved_at",
              "delivered_carrier_date": "order_delivered_carrier_date", "delivered_customer_date": "order_delivered_customer_date",
              "estimated_delivery_date": "order_estimated_delivery_date"}
    kept = bought.where("customer_unique_id IS NOT NULL").withColumn("source_person_id", F.col("customer_unique_id")).drop("customer_id")
    kept = refer(kept, persons, "customer_unique_id", "customer_id").join(totals, "order_id", "left")
    kept = kept.join(orders.withColumnRenamed("source_id", "order_id"), "order_id")
    store("orders", kept.select("id", "customer_id", F.col("order_id").alias("source_order_id"), "source_person_id",
                                F.coalesce("order_status", F.lit("created")).alias("status"),
                                *[F.col(old).alias(new) for new, old in stamps.items()], "total"))
    store("orders_quarantine", bought.where("customer_unique_id IS NULL").drop("customer_unique_id"))

    items = refer(refer(refer(lines, orders, "order_id", "order"), products, "product_id", "product"), sellers, "seller_id", "seller")
    store("items", items.select(F.col("order").alias("order_id"), F.col("product").alias("product_id"), F.col("seller").alias("seller_id"),
                                "shipping_limit_date", "price", "quantity", F.col("line_freight").alias("freight")))
    # Dealt out by order, equal rows meet in the task that joins them, so the rows move once.
    store("payments", refer(m.payments.repartition("order_id").distinct(), orders, "order_id", "order").withColumnRenamed("order", "order_id"))
    store("reviews", refer(m.order_reviews.repartition("order_id").distinct(), orders, "order_id", "order").withColumnRenamed("order", "order_id"))
    publish(spark, RELEASE, locations)
    return {name: spark.read.parquet(location) for name, location in current(spark, RELEASE).items()}


def remodel_marketplace_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the normalised model and return its orders."""
    return remodel(Market(spark, data_dir))["orders"]
