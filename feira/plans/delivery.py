"""Delivery punctuality jobs: day gaps, lateness labels, sellers' hand-over delays.

``delivery_facts`` reproduces the analysis table behind every delivery report: item
rows of delivered orders with three day gaps and three labels, each order's mean review
score, then removal of every row that occurs more than once (so identical units vanish)
and of rows lacking a carrier or customer delivery date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.calendar import days_between, working_days
from feira.functions.numeric import pct
from feira.operators.relational import drop_all_duplicates, share_of_total, top_n_per_group
from feira.operators.stats import box_stats, histogram
from feira.plans.commerce import delivered_facts, delivered_items, delivered_orders
from feira.session import cut_lineage
from feira.sources.tables import Market

LATE_TO_CARRIER = "late deliver to carrier"
IN_TIME_TO_CARRIER = "in time deliver to carrier"
LATE = "late deliver"
ON_TIME = "on time deliver"

FACT_COLUMNS = (
    "order_id", "product_id", "seller_id", "product_category_name", "customer_state",
    "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "shipping_limit_date", "price", "freight_value",
)


def order_scores(order_reviews: DataFrame) -> DataFrame:
    """Mean review score per order, aggregated before any join so reviews never multiply rows."""
    return order_reviews.groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("review_score"))


def lateness_labels() -> list:
    e = F.col("days_est_vs_deliver")
    c = F.col("days_limit_vs_deliver_carrier")
    return [
        F.when(c < 0, LATE_TO_CARRIER).otherwise(IN_TIME_TO_CARRIER).alias("seller_to_carrier"),
        F.when(e < 0, LATE).otherwise(ON_TIME).alias("est_to_deliver"),
        (F.when(e < -10, "late over 10 days").when(e <= -5, "late from 5 days to 10 days")
         .when(e < 0, "late under 5 days").otherwise(ON_TIME)).alias("est_to_deliver_detail"),
    ]


def delivery_facts(m: Market, drop_undated: bool = True, duplicates: str = "all") -> DataFrame:
    """Per delivered item: day gaps, lateness labels and the order's mean review score.

    ``duplicates="all"`` removes every copy of a repeated row (identical units vanish);
    ``"distinct"`` keeps one copy. ``drop_undated`` drops rows without a carrier or
    customer delivery date.
    """
    facts = delivered_facts(m).select(*FACT_COLUMNS)
    gaps = facts.select(
        *FACT_COLUMNS,
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivered_days"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_est_vs_deliver"),
        days_between("order_delivered_carrier_date", "shipping_limit_date").alias("days_limit_vs_deliver_carrier"),
    )
    labelled = gaps.select("*", *lateness_labels())
    scored = labelled.join(order_scores(m.order_reviews), "order_id", "left")
    out = drop_all_duplicates(scored) if duplicates == "all" else scored.distinct()
    if drop_undated:
        out = out.where(F.col("order_delivered_carrier_date").isNotNull()
                        & F.col("order_delivered_customer_date").isNotNull())
    return out


def delivery_time_histogram(m: Market, width: int = 5) -> DataFrame:
    """Orders per ``width``-day bin of delivery time; pairs occurring twice are removed first."""
    pairs = drop_all_duplicates(delivery_facts(m).select("order_id", "delivered_days"))
    # The histogram reads its values several times; stored, they are not built anew from the wide facts each time.
    h = histogram(cut_lineage(pairs.select("delivered_days")), "delivered_days", width, integer=True)
    return h.select("bin_index", "bin_start", "bin_end", F.col("n").alias("n_orders"))


def category_delivery_spread(m: Market, categories: Sequence[str] | None = None, top: int = 5) -> DataFrame:
    """Box statistics of delivery days for chosen categories (default: the ``top`` largest)."""
    triples = drop_all_duplicates(
        delivery_facts(m).select("order_id", "delivered_days", "product_category_name")
        .where(F.col("product_category_name").isNotNull()))
    # Stored, as both the choice of categories and the box statistics read them.
    triples = cut_lineage(triples.select("product_category_name", "delivered_days"))
    if categories is None:
        sizes = triples.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("__rows"))
        chosen = top_n_per_group(sizes, [], [F.desc("__rows"), F.asc("product_category_name")], top)
        triples = triples.join(F.broadcast(chosen.select("product_category_name")), "product_category_name")
    else:
        triples = triples.where(F.col("product_category_name").isin(list(categories)))
    out = box_stats(triples, "delivered_days", ["product_category_name"])
    return out.select("product_category_name", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "n_outliers")


def on_time_share(m: Market) -> DataFrame:
    """Distinct orders per punctuality label, with percent of all orders (2 decimals)."""
    per = delivery_facts(m).groupBy("est_to_deliver").agg(F.countDistinct("order_id").alias("n_orders"))
    # Every order has one label, so the labels add up to all orders.
    return per.select("est_to_deliver", "n_orders", share_of_total("n_orders", (), 2).alias("pct"))


def lateness_bands(m: Market) -> DataFrame:
    """Late orders per band of days missed, with percent of distinct late orders (2 decimals)."""
    late = delivery_facts(m).where(F.col("est_to_deliver") == LATE)
    per = late.groupBy("est_to_deliver_detail").agg(F.countDistinct("order_id").alias("n_orders"))
    return per.select("est_to_deliver_detail", "n_orders", share_of_total("n_orders", (), 2).alias("pct"))


def score_by_punctuality(m: Market) -> DataFrame:
    """Mean order review score of late against on-time orders."""
    rows = (delivery_facts(m).select("order_id", "est_to_deliver", "review_score")
            .where(F.col("review_score").isNotNull()).distinct())
    return rows.groupBy("est_to_deliver").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.avg("review_score").alias("mean_score"))


def late_cause_split(m: Market) -> DataFrame:
    """Of late orders, those with any item handed to the carrier after its limit."""
    late = delivery_facts(m).where(F.col("est_to_deliver") == LATE)
    per_order = late.groupBy("order_id").agg(
        F.bool_or(F.col("seller_to_carrier") == LATE_TO_CARRIER).alias("__late_carrier"))
    causes = per_order.select(F.when(F.col("__late_carrier"), LATE_TO_CARRIER)
                              .otherwise(IN_TIME_TO_CARRIER).alias("cause"))
    per = causes.groupBy("cause").agg(F.count(F.lit(1)).alias("n_orders"))
    return per.select("cause", "n_orders", share_of_total("n_orders", (), 2).alias("pct"))


def seller_lateness(m: Market) -> DataFrame:
    """Per seller: distinct orders, distinct orders handed to the carrier late, and percent."""
    facts = delivery_facts(m)
    per = facts.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.countDistinct(F.when(F.col("seller_to_carrier") == LATE_TO_CARRIER, F.col("order_id"))).alias("n_late"))
    return per.select("seller_id", "n_orders", "n_late", pct("n_late", "n_orders").alias("late_pct"))


def worst_sellers(m: Market, overall: int = 20, qualified: int = 10) -> DataFrame:
    """Sellers with the highest late hand-over share, overall and among sellers with at least
    the mean order count."""
    sellers = cut_lineage(seller_lateness(m))
    order = [F.desc("late_pct"), F.desc("n_orders"), F.asc("seller_id")]
    big = sellers.where(F.col("n_orders") >= sellers.select(F.avg("n_orders")).scalar())
    a = top_n_per_group(sellers, [], order, overall).withColumn("list", F.lit("overall"))
    b = top_n_per_group(big, [], order, qualified).withColumn("list", F.lit("qualified"))
    return a.unionByName(b).select("list", F.col("rank").cast("int"), "seller_id", "n_orders", "n_late",
                                   "late_pct")


def delivery_working_days(shop_orders: DataFrame) -> DataFrame:
    """Per delivered order: calendar and working days to delivery and delivery vs estimate."""
    o = delivered_orders(shop_orders)
    return o.select(
        "order_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_deliver"),
        working_days("order_purchase_timestamp", "order_delivered_customer_date").alias("working_days_to_deliver"),
        working_days("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("working_days_vs_estimate"),
    )


def seller_state_delivery_matrix(m: Market) -> DataFrame:
    """Orders, late orders and mean delivery days per (seller state, buyer state) route.

    Delivered orders with a customer delivery date count once per route their items
    travel; an order is late when delivered on a later day than estimated. Orders are
    first reduced to one row per (order, route), so the route totals are plain counts
    and sums that combine map-side, and a route holding most orders stays cheap.
    """
    items = delivered_items(m.shop_orders, m.order_items, [
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"])
    items = items.where(F.col("order_delivered_customer_date").isNotNull())
    sellers = m.sellers.select("seller_id", "seller_state")
    buyers = m.buyers.select("customer_id", "customer_state")
    routed = items.join(sellers, "seller_id", "inner").join(buyers, "customer_id", "inner")
    per_order = routed.groupBy("order_id", "seller_state", "customer_state").agg(
        F.max((days_between("order_delivered_customer_date", "order_estimated_delivery_date") < 0).cast("int"))
        .alias("late"),
        F.max(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("days"))
    per_route = per_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("late").alias("n_late"), F.avg("days").alias("mean_delivered_days"))
    return per_route.select("seller_state", "customer_state", "n_orders", F.col("n_late").cast("bigint"),
                            pct("n_late", "n_orders", 2).alias("late_pct"), "mean_delivered_days")



# Upper bounds (exclusive, grams) of the product weight bands; the last band has no upper bound.
WEIGHT_BAND_BOUNDS = (500, 2000, 10000)


def freight_share_by_route(m: Market, bounds=WEIGHT_BAND_BOUNDS) -> DataFrame:
    """Freight as a percent of item price per (seller state, buyer state) route and product
    weight band, over delivered items whose product weight is known, to see where shipping
    cost weighs most on an order.

    Bands are numbered from 1 and labelled ``lo-hi g`` (``hi`` excluded), the last ``lo+ g``.
    """
    weight = F.col("product_weight_g")
    band, label = None, None
    lows = [0, *bounds]
    for i, hi in enumerate(bounds):
        cond = weight < F.lit(hi)
        band = F.when(cond, i + 1) if band is None else band.when(cond, i + 1)
        label = F.when(cond, f"{lows[i]}-{hi} g") if label is None else label.when(cond, f"{lows[i]}-{hi} g")
    band = band.otherwise(len(bounds) + 1)
    label = label.otherwise(f"{bounds[-1]}+ g")
    items = delivered_items(m.shop_orders, m.order_items, ["customer_id"])
    products = m.products.select("product_id", "product_weight_g").where(weight.isNotNull())
    routed = (items.join(products, "product_id", "inner")
              .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
              .join(m.buyers.select("customer_id", "customer_state"), "customer_id", "inner"))
    per = routed.groupBy("seller_state", "customer_state", band.alias("band"), label.alias("weight_band")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight"))
    return per.select("seller_state", "customer_state", F.col("band").cast("int"), "weight_band", "n_items",
                      "revenue", "freight", pct("freight", "revenue", 2).alias("freight_pct"))


def freight_share_by_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight_share_by_route(Market(spark, data_dir))



def delivery_estimate_accuracy(m: Market) -> DataFrame:
    """How far the promised delivery date is from the actual one, per buyer state and
    purchase month: delivered orders, mean and population spread of the margin in days
    (estimated date minus delivery date, positive when early) and the percent delivered late.
    """
    orders = delivered_orders(m.shop_orders).where(F.col("order_delivered_customer_date").isNotNull())
    margin = days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    rows = orders.select("order_id", "customer_id", margin.alias("margin"),
                         F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"))
    located = rows.join(m.buyers.select("customer_id", "customer_state"), "customer_id", "inner") \
        .select("order_id", "customer_state", "purchase_month", "margin").distinct()
    per = located.groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("margin").alias("mean_margin_days"),
        F.stddev_pop("margin").alias("std_margin_days"), F.count_if(F.col("margin") < 0).alias("n_late"))
    return per.select("customer_state", "purchase_month", "n_orders", "mean_margin_days", "std_margin_days",
                      pct("n_late", "n_orders", 2).alias("late_pct"))


def delivery_estimate_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_estimate_accuracy(Market(spark, data_dir))


def seller_state_delivery_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_state_delivery_matrix(Market(spark, data_dir))


def delivery_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_facts(Market(spark, data_dir))


def delivery_time_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_time_histogram(Market(spark, data_dir))


def category_delivery_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_delivery_spread(Market(spark, data_dir))


def on_time_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_share(Market(spark, data_dir))


def lateness_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_bands(Market(spark, data_dir))


def score_by_punctuality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_by_punctuality(Market(spark, data_dir))


def late_cause_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_cause_split(Market(spark, data_dir))


def seller_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_lateness(Market(spark, data_dir))


def worst_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_sellers(Market(spark, data_dir))


def delivery_working_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_working_days(Market(spark, data_dir).shop_orders)
