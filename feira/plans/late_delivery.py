"""Predict, when an order is placed, whether it will miss its estimated delivery date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.calendar import days_between
from feira.sources.releases import new_location, publish
from feira.sources.tables import Market, input_digest

SPLIT_DATE = dt.datetime(2018, 7, 1)
NUMBERS = ("promised", "promised_squared", "items", "sellers", "price", "freight", "weight", "same_state", "weekend")
STATES = ("customer_state", "seller_state")
INPUTS = ("shop_orders", "order_items", "products", "buyers", "sellers")


def orders_at_purchase(m: Market) -> DataFrame:
    """What is known of every order when it is placed, and ``is_late``, which is null until the buyer has it.

    The days promised count most, so they enter on a logarithmic scale and squared.
    """
    orders = m.shop_orders.dropDuplicates(["order_id"])
    items = (m.order_items.dropDuplicates(["order_id", "order_item_id"])
             .join(m.products.select("product_id", "product_weight_g"), "product_id", "left")
             .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    # The seller of the dearest item stands for the order.
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"), F.sum("product_weight_g").alias("weight"),
        F.max_by("seller_state", F.struct("price", "order_item_id")).alias("seller_state"))
    rows = orders.join(m.buyers.select("customer_id", "customer_state"), "customer_id", "left").join(baskets, "order_id", "left")
    promised = F.log1p(F.greatest(days_between("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0)))
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    sizes = [F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in ("items", "sellers", "price", "freight", "weight")]
    return rows.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", late.cast("int").alias("is_late"),
        promised.alias("promised"), (promised * promised).alias("promised_squared"), *sizes,
        *[F.coalesce(c, F.lit("none")).alias(c) for c in STATES],
        F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)).cast("double").alias("same_state"),
        (F.weekday("order_purchase_timestamp") >= 5).cast("double").alias("weekend"))


def fit_late_delivery(known: DataFrame) -> PipelineModel | None:
    """A logistic model of ``is_late``; None if the rows don't hold both outcomes."""
    if known.select("is_late").distinct().count() < 2:
        return None
    coded = [f"{c}_code" for c in STATES]
    stages = [StringIndexer(inputCols=list(STATES), outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=coded, outputCols=[f"{c}_vector" for c in STATES]),
              VectorAssembler(inputCols=[*NUMBERS, *[f"{c}_vector" for c in STATES]], outputCol="features"),
              LogisticRegression(labelCol="is_late", regParam=1e-3)]
    return Pipeline(stages=stages).fit(known)


def predict_late_delivery(m: Market, split_date: dt.datetime = SPLIT_DATE) -> DataFrame:
    """The probability that each order placed from ``split_date`` on arrives late, learned from orders delivered before it.

    The model is saved, so that later jobs can score new orders. Without both late and punctual orders to learn from, every
    probability is the share of late ones, or 0.
    """
    orders = orders_at_purchase(m)
    known = orders.where((F.col("order_purchase_timestamp") < split_date) & (F.col("order_delivered_customer_date") < split_date)
                         & F.col("is_late").isNotNull()).cache()
    model = fit_late_delivery(known)
    new = orders.where(F.col("order_purchase_timestamp") >= split_date)
    if model:
        name = f"models/late_delivery-{input_digest(m.spark, m.data_dir, INPUTS)}"
        folder = new_location(m.spark, name)
        model.write().save(folder)
        publish(m.spark, name, {"model": folder})
        scored = model.transform(new).withColumn("late_probability", vector_to_array("probability")[1])
    else:
        scored = new.withColumn("late_probability", F.lit(float(known.agg(F.avg("is_late")).first()[0] or 0)))
    known.unpersist()
    return scored.select("order_id", "order_purchase_timestamp", "is_late", "late_probability")


def predict_late_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_late_delivery(Market(spark, data_dir))
