"""Repeat-purchase and buyer-level jobs, and the dashboard headline row.

The person behind an order is ``customer_unique_id`` (a buyer row exists per order's
``customer_id``; one person may have many).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.numeric import pct, ratio
from feira.operators.relational import share_of_total, top_n_per_group
from feira.operators.sequence import sequence_number
from feira.plans.commerce import delivered_facts, delivered_items, record_day, ytd_growth
from feira.plans.delivery import order_scores
from feira.sources.tables import Market


def person_orders(m: Market) -> DataFrame:
    """Delivered orders with the person behind them and the order's item total."""
    items = delivered_items(m.shop_orders, m.order_items, ["customer_id", "order_purchase_timestamp"])
    orders = items.groupBy("order_id", "customer_id", "order_purchase_timestamp").agg(
        F.sum("price").cast("decimal(22,2)").alias("order_total"))
    return orders.join(m.buyers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def purchase_sequence(m: Market) -> DataFrame:
    """Each person's delivered orders numbered 1, 2, ... by purchase time, then order id,
    with the order's item total."""
    numbered = sequence_number(person_orders(m), ["customer_unique_id"], ["order_purchase_timestamp", "order_id"], "seq")
    return numbered.select("customer_unique_id", "order_id", "order_purchase_timestamp",
                           F.year("order_purchase_timestamp").alias("purchase_year"), "order_total",
                           F.col("seq").cast("int"))


def repeat_purchase_distribution(m: Market) -> DataFrame:
    """People by number of delivered orders, with percent of all people."""
    per_person = person_orders(m).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("order_count"))
    dist = per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("n_customers"))
    return dist.select("order_count", "n_customers", share_of_total("n_customers").alias("pct"))


def buyer_cohort_retention(m: Market) -> DataFrame:
    """Of the people who first bought in a month, how many bought again in each later month.

    Orders are reduced to one row per person and month first, so a person with very many
    orders weighs no more than the calendar.
    """
    months = person_orders(m).select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("n_active"))
    since = F.months_between("month", "cohort_month").cast("int")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_active"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", since.alias("months_since"), size.alias("cohort_size"), "n_active",
                         (100.0 * F.col("n_active") / size).alias("active_pct"))


def category_worst_score(m: Market, k: int = 20) -> DataFrame:
    """Per English category: worst order-level review score and distinct buyers, top ``k`` by buyers."""
    facts = (delivered_facts(m).select("order_id", "product_category_name_english", "customer_unique_id")
             .where(F.col("product_category_name_english").isNotNull()))
    scored = facts.join(order_scores(m.order_reviews), "order_id", "left")
    per = scored.groupBy("product_category_name_english").agg(
        F.min("review_score").alias("min_score"), F.countDistinct("customer_unique_id").alias("n_customers"))
    ranked = top_n_per_group(per, [], [F.desc("n_customers"), F.asc("product_category_name_english")], k)
    return ranked.select(F.col("rank").cast("int"), "product_category_name_english", "min_score", "n_customers")


def dashboard_headline(m: Market, month: str = "Nov-17") -> DataFrame:
    """One row: part-year revenue, orders, size and growth; record day; one-time vs repeat buyers."""
    ytd = ytd_growth(m).select(
        F.col("revenue_new").alias("revenue_ytd"), F.col("orders_new").alias("orders_ytd"),
        ratio("revenue_new", "orders_new").alias("order_size_ytd"), "growth_pct")
    rec = record_day(m, month)
    dist = repeat_purchase_distribution(m)
    buyers = dist.agg(
        F.coalesce(F.max(F.when(F.col("order_count") == 1, F.col("n_customers"))), F.lit(0)).alias("customers_one"),
        F.coalesce(F.max(F.when(F.col("order_count") == 2, F.col("n_customers"))), F.lit(0)).alias("customers_two"),
        F.bround(F.max(F.when(F.col("order_count") == 1, F.col("pct"))), 2).alias("pct_one"),
        F.bround(F.max(F.when(F.col("order_count") == 2, F.col("pct"))), 2).alias("pct_two"),
    )
    # One scalar subquery per source, each returning a struct of its figures.
    r = rec.select(F.struct("purchase_date", "revenue")).scalar()
    b = buyers.select(F.struct("customers_one", "customers_two", "pct_one", "pct_two")).scalar()
    return ytd.select(
        "revenue_ytd", "orders_ytd", "order_size_ytd", "growth_pct",
        r["purchase_date"].alias("record_date"), r["revenue"].alias("record_revenue"),
        b["customers_one"].cast("bigint").alias("customers_one"),
        b["customers_two"].cast("bigint").alias("customers_two"),
        b["pct_one"].alias("pct_one"), b["pct_two"].alias("pct_two"),
    )


def seller_repeat_buyers(m: Market) -> DataFrame:
    """Per seller: distinct buyers (people) of delivered orders, those who bought from the
    seller in two or more orders, and their percent, to rank seller loyalty.

    Orders are reduced to (seller, person, order) triples and counted per (seller, person)
    before the per-seller totals, so a seller holding a large share of all items is
    combined map-side at every step.
    """
    items = delivered_items(m.shop_orders, m.order_items, ["customer_id"])
    people = m.buyers.select("customer_id", "customer_unique_id")
    triples = items.join(people, "customer_id", "inner").select("seller_id", "customer_unique_id", "order_id") \
        .distinct()
    per_person = triples.groupBy("seller_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("n_orders"))
    per_seller = per_person.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count_if(F.col("n_orders") >= 2).alias("n_repeat_buyers"))
    return per_seller.select("seller_id", "n_buyers", "n_repeat_buyers",
                             pct("n_repeat_buyers", "n_buyers", 2).alias("repeat_pct"))


def category_score_trend(m: Market) -> DataFrame:
    """Reviews and mean review score per product category and review creation month, to
    spot categories whose satisfaction is slipping.

    A review counts once for each category among its order's items (products without a
    category are left out). Orders are reduced to distinct (order, category) pairs before
    the reviews join, so an order with many items of one category adds one row.
    """
    items = m.order_items.select("order_id", "product_id").distinct()
    categories = items.join(m.products.select("product_id", "product_category_name")
                            .where(F.col("product_category_name").isNotNull()), "product_id", "inner") \
        .select("order_id", "product_category_name").distinct()
    reviews = m.order_reviews.where(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull()) \
        .select("review_id", "order_id", "review_score", "review_creation_date").distinct()
    joined = reviews.join(categories, "order_id", "inner")
    per = joined.groupBy("product_category_name",
                         F.date_format("review_creation_date", "yyyy-MM").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(F.col("review_score").cast("double")).alias("mean_score"))
    return per


def review_answer_delay(m: Market) -> DataFrame:
    """Hours from review creation to the shop's answer, per review score and creation month.

    A review answering several orders counts once. The median is taken over whole hours
    (exact, interpolated), which keeps one counter per distinct hour rather than per
    timestamp, so a month holding most reviews does not grow the aggregation buffer.
    """
    reviews = m.order_reviews.select("review_id", "review_score", "review_creation_date",
                                     "review_answer_timestamp").distinct()
    reviews = reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
                            & F.col("review_score").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    hours = reviews.select(F.col("review_score").cast("int").alias("review_score"),
                           F.date_format("review_creation_date", "yyyy-MM").alias("creation_month"),
                           (micros / F.lit(3_600_000_000.0)).alias("hours"))
    return hours.groupBy("review_score", "creation_month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("hours").alias("mean_answer_hours"),
        F.percentile(F.floor("hours"), F.lit(0.5)).alias("median_answer_hours"))


def seller_category_concentration(m: Market) -> DataFrame:
    """Per seller: categories sold, delivered revenue, and the top category with its percent of that
    revenue, to tell specialists from generalists. Items without a category are left out."""
    items = delivered_items(m.shop_orders, m.order_items, [])
    categories = m.products.select("product_id", "product_category_name").where("product_category_name is not null")
    revenue = (items.join(categories, "product_id").groupBy("seller_id", "product_category_name")
               .agg(F.sum("price").cast("decimal(22,2)").alias("revenue")))
    # The smallest (minus revenue, name) is the highest revenue, and of equal ones the first name.
    top = F.min(F.struct((-F.col("revenue")).alias("minus"), F.col("product_category_name").alias("name"), "revenue"))
    sellers = revenue.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_categories"),
                                               F.sum("revenue").cast("decimal(22,2)").alias("revenue"), top.alias("top"))
    share = 100 * F.col("top.revenue").cast("double") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0))
    return sellers.select("seller_id", "n_categories", "revenue", F.col("top.name").alias("top_category"),
                          F.col("top.revenue").alias("top_revenue"), share.alias("top_pct"))


def seller_category_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_category_concentration(Market(spark, data_dir))


def seller_repeat_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_repeat_buyers(Market(spark, data_dir))


def category_score_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_score_trend(Market(spark, data_dir))


def review_answer_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_answer_delay(Market(spark, data_dir))


def purchase_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_sequence(Market(spark, data_dir))


def repeat_purchase_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_distribution(Market(spark, data_dir))


def category_worst_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_worst_score(Market(spark, data_dir))


def dashboard_headline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_headline(Market(spark, data_dir))


def buyer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_cohort_retention(Market(spark, data_dir))
