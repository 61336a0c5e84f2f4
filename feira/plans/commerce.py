"""Order, revenue and ranking jobs over delivered marketplace orders.

Definitions used throughout:

* An order is one distinct ``order_id`` of ``shop_orders`` (copies of a row are identical).
* Delivered items are the distinct ``order_items`` rows whose order has status
  ``delivered``; a null status is not delivered, items of unknown orders are dropped.
* Revenue is the sum of item ``price`` (freight excluded), orders are distinct order ids
  and order size is revenue over orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.calendar import PERIODS, WEEKDAYS, calendar_columns, day_period, order_by_list, week_part
from feira.functions.numeric import growth_pct, pct, ratio
from feira.operators.relational import extremes, lookup, share_of_total, top_n_per_group, translate
from feira.operators.stats import box_stats, histogram
from feira.sources.tables import Market

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_estimated_delivery_date", "order_delivered_customer_date", "order_delivered_carrier_date",
)
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")


# ---------------------------------------------------------------- building blocks

def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order id; copies sharing an id are identical, so any copy stands for all."""
    return shop_orders.dropDuplicates(["order_id"])


def enrich_orders(shop_orders: DataFrame) -> DataFrame:
    """The enriched order table: seven raw columns plus seven purchase calendar columns.

    A missing status becomes ``created``, the loader's default.
    """
    return with_calendar(distinct_orders(shop_orders))


def with_calendar(orders: DataFrame) -> DataFrame:
    """The columns of the enriched order table for every given row, copies included."""
    return orders.select(
        "order_id", "customer_id",
        F.coalesce(F.col("order_status"), F.lit("created")).alias("order_status"),
        "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", "order_delivered_carrier_date",
        *calendar_columns("order_purchase_timestamp"),
    )


def delivered_orders(shop_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders. The status filter reaches the parquet scan."""
    return distinct_orders(shop_orders.where(F.col("order_status") == "delivered"))


def delivered_items(shop_orders: DataFrame, order_items: DataFrame, order_columns: Sequence[str] = ()) -> DataFrame:
    """Distinct item rows of delivered orders, with the requested order columns attached.

    The join is on ``order_id`` and the item de-duplication keys start with it, so the
    de-duplication reuses the join's partitioning instead of shuffling again.
    """
    cols = ["order_id", *[c for c in order_columns if c != "order_id"]]
    orders = delivered_orders(shop_orders).select(*cols)
    return order_items.join(orders, "order_id", "inner").dropDuplicates(["order_id", "order_item_id"])


def delivered_items_with_calendar(m: Market) -> DataFrame:
    """Delivered items with the purchase timestamp and its calendar columns."""
    items = delivered_items(m.shop_orders, m.order_items, ["order_purchase_timestamp"])
    return items.select("*", *calendar_columns("order_purchase_timestamp"))


def delivered_facts(m: Market) -> DataFrame:
    """One row per distinct item of a delivered order with order, calendar, product,
    category and buyer attributes (left joins: missing dimensions give nulls)."""
    orders = delivered_orders(m.shop_orders).select(*ORDER_COLUMNS[:2], *ORDER_COLUMNS[3:])
    items = m.order_items.join(orders, "order_id", "inner").dropDuplicates(["order_id", "order_item_id"])
    products = m.products.select("product_id", "product_category_name")
    buyers = m.buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    facts = (items
             .join(products, "product_id", "left")
             .join(buyers, "customer_id", "left"))
    names = m.category_translation.select("product_category_name", "product_category_name_english")
    facts = lookup(facts, names.dropDuplicates(["product_category_name"]), "product_category_name")
    return facts.select(
        *ITEM_COLUMNS, "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", "order_delivered_carrier_date",
        *calendar_columns("order_purchase_timestamp"),
        week_part("order_purchase_timestamp").alias("week_part"),
        "product_category_name", "product_category_name_english",
        "customer_unique_id", "customer_city", "customer_state",
    )


def month_bounds(label: str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a month label such as 'Nov-17' and of the following month."""
    start = dt.datetime.strptime(label, "%b-%y")
    nxt = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, nxt


def _revenue_aggs():
    return [F.countDistinct("order_id").alias("n_orders"),
            F.sum("price").cast("decimal(22,2)").alias("revenue")]


def _order_size():
    return ratio("revenue", "n_orders").alias("order_size")


# ---------------------------------------------------------------- jobs

def status_share_by_year(shop_orders: DataFrame) -> DataFrame:
    """Orders per purchase year and status, zero-filled across every status seen, with the
    percent of the year's orders (half-even, 2 decimals)."""
    orders = enrich_orders(shop_orders).select("purchase_year", "order_status")
    counts = orders.groupBy("purchase_year", "order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    # Every year with every status; both lists come from the counted rows and stay short.
    grid = counts.select("purchase_year").distinct().crossJoin(counts.select("order_status").distinct())
    long = (grid.join(counts, ["purchase_year", "order_status"], "left")
            .withColumn("n_orders", F.coalesce("n_orders", F.lit(0)).cast("bigint")))
    return long.select("purchase_year", "order_status", "n_orders",
                       share_of_total("n_orders", ["purchase_year"], 2).alias("pct"))


def monthly_revenue(m: Market) -> DataFrame:
    """Delivered orders and revenue per purchase year and month, also in thousands."""
    items = delivered_items_with_calendar(m)
    out = items.groupBy("purchase_year", "purchase_month", "purchase_mmyyyy").agg(*_revenue_aggs())
    return out.select("purchase_year", "purchase_month", "purchase_mmyyyy", "n_orders", "revenue",
                      (F.col("revenue").cast("double") / 1000.0).alias("revenue_k"))


def ytd_growth(m: Market, year_old: int = 2017, year_new: int = 2018, through_month: int = 8) -> DataFrame:
    """Revenue and orders of months 1..through_month in two years and the percent growth."""
    ts = F.col("order_purchase_timestamp")
    orders = m.shop_orders.where(
        ((ts >= dt.datetime(year_old, 1, 1)) & (ts < dt.datetime(year_old + 1, 1, 1)))
        | ((ts >= dt.datetime(year_new, 1, 1)) & (ts < dt.datetime(year_new + 1, 1, 1))))
    items = delivered_items(orders, m.order_items, ["order_purchase_timestamp"])
    items = items.where(F.month(ts) <= through_month).withColumn("y", F.year(ts))
    per_year = items.groupBy("y").agg(*_revenue_aggs())
    one = per_year.agg(
        F.max(F.when(F.col("y") == year_old, F.col("revenue"))).alias("revenue_old"),
        F.max(F.when(F.col("y") == year_new, F.col("revenue"))).alias("revenue_new"),
        F.max(F.when(F.col("y") == year_old, F.col("n_orders"))).alias("orders_old"),
        F.max(F.when(F.col("y") == year_new, F.col("n_orders"))).alias("orders_new"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return one.select(
        F.lit(year_old).alias("year_old"), F.lit(year_new).alias("year_new"),
        F.lit(through_month).alias("through_month"),
        F.coalesce("revenue_old", zero).alias("revenue_old"),
        F.coalesce("revenue_new", zero).alias("revenue_new"),
        F.coalesce("orders_old", F.lit(0).cast("bigint")).alias("orders_old"),
        F.coalesce("orders_new", F.lit(0).cast("bigint")).alias("orders_new"),
        growth_pct(F.col("revenue_new"), F.col("revenue_old")).alias("growth_pct"),
    )


def daily_revenue(m: Market, month: str = "Nov-17") -> DataFrame:
    """Orders, revenue and order size per purchase day of one month (label like 'Nov-17').

    The month becomes a timestamp range on the order scan, so parquet skips other months.
    """
    start, end = month_bounds(month)
    ts = F.col("order_purchase_timestamp")
    orders = m.shop_orders.where((ts >= start) & (ts < end))
    items = delivered_items(orders, m.order_items, ["order_purchase_timestamp"])
    out = items.groupBy(F.to_date(ts).alias("purchase_date")).agg(*_revenue_aggs())
    return out.select("purchase_date", "n_orders", "revenue", _order_size())


def record_day(m: Market, month: str = "Nov-17") -> DataFrame:
    """The day of a month with the largest delivered revenue; the earliest date wins a tie."""
    days = daily_revenue(m, month)
    return days.orderBy(F.desc("revenue"), F.asc("purchase_date")).limit(1).select(
        "purchase_date", "revenue", "n_orders")


def daily_order_profile(m: Market) -> DataFrame:
    """Orders, revenue and order size for every purchase day, with its workday/weekend label."""
    items = delivered_items(m.shop_orders, m.order_items, ["order_purchase_timestamp"])
    out = items.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(*_revenue_aggs())
    return out.select("purchase_date", week_part("purchase_date").alias("week_part"),
                      "n_orders", "revenue", _order_size())


def daily_order_histogram(m: Market, widths: dict | None = None) -> DataFrame:
    """Histograms of days by daily order count (width 50) and daily order size (width 20)."""
    widths = widths or {"n_orders": 50.0, "order_size": 20.0}
    days = daily_order_profile(m)
    parts = []
    for metric, width in widths.items():
        h = histogram(days, metric, width)
        parts.append(h.select(F.lit(metric).alias("metric"), "bin_index", "bin_start", "bin_end",
                              F.col("n").alias("n_days")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orders_per_date_period(m: Market) -> DataFrame:
    items = delivered_items(m.shop_orders, m.order_items, ["order_purchase_timestamp"])
    ts = F.col("order_purchase_timestamp")
    return (items.groupBy(F.to_date(ts).alias("purchase_date"), day_period(F.hour(ts)).alias("purchase_time"))
            .agg(*_revenue_aggs()))


def traffic_heatmap(m: Market) -> DataFrame:
    """Mean daily orders and order size per weekday and day period, truncated to integers.

    Slots without orders on a date are not counted as zero.
    """
    slots = _orders_per_date_period(m).select(
        F.date_format("purchase_date", "EEEE").alias("purchase_day"), "purchase_time",
        "n_orders", _order_size())
    out = slots.groupBy("purchase_day", "purchase_time").agg(
        F.avg("n_orders").alias("mo"), F.avg("order_size").alias("ms"))
    return out.select(
        "purchase_day", order_by_list("purchase_day", WEEKDAYS).alias("weekday_order"),
        "purchase_time", order_by_list("purchase_time", PERIODS).alias("period_order"),
        F.col("mo").cast("bigint").alias("mean_orders"), F.col("ms").cast("bigint").alias("mean_order_size"))


def weekend_comparison(m: Market) -> DataFrame:
    """Mean daily orders and mean of daily order size, workdays against weekends."""
    days = daily_order_profile(m)
    return days.groupBy("week_part").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("n_orders").alias("mean_orders"),
        F.avg("order_size").alias("mean_order_size"))


def period_order_spread(m: Market) -> DataFrame:
    """Box statistics of daily order counts per day period."""
    slots = _orders_per_date_period(m)
    out = box_stats(slots, "n_orders", ["purchase_time"], count_name="n_days")
    return out.select("purchase_time", "n_days", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def _categorised_items(m: Market, order_columns: Sequence[str] = ()) -> DataFrame:
    items = delivered_items(m.shop_orders, m.order_items, order_columns)
    products = m.products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull())
    return items.join(products, "product_id", "inner")


def category_ranking(m: Market, k: int = 20) -> DataFrame:
    """Top ``k`` categories by delivered revenue, with orders, order size and English name."""
    per_cat = _categorised_items(m).groupBy("product_category_name").agg(*_revenue_aggs())
    ranked = top_n_per_group(per_cat, [], [F.desc("revenue"), F.asc("product_category_name")], k)
    ranked = translate(ranked, m.category_translation, "product_category_name",
                       "product_category_name_english", "category_english")
    return ranked.select(F.col("rank").cast("int"), "product_category_name", "category_english",
                         "revenue", "n_orders", _order_size())


# Upper bounds (exclusive) of the item price bands; the last band has no upper bound.
PRICE_BAND_BOUNDS = (50, 100, 200, 500)


def category_price_bands(m: Market, bounds: Sequence[int] = PRICE_BAND_BOUNDS) -> DataFrame:
    """Delivered items and revenue per category and price band, with each band's percent
    of the category's revenue, to compare the product mix of categories.

    Bands are numbered from 1 and labelled ``lo-hi`` (``hi`` excluded), the last ``lo+``.
    """
    price = F.col("price")
    band, label = None, None
    lows = [0, *bounds]
    for i, hi in enumerate(bounds):
        cond = price < F.lit(hi)
        band = F.when(cond, i + 1) if band is None else band.when(cond, i + 1)
        text = f"{lows[i]}-{hi}"
        label = F.when(cond, text) if label is None else label.when(cond, text)
    band = band.otherwise(len(bounds) + 1)
    label = label.otherwise(f"{bounds[-1]}+")
    items = _categorised_items(m).where(price.isNotNull())
    per = items.groupBy("product_category_name", band.alias("band"), label.alias("price_band")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").cast("decimal(22,2)").alias("revenue"))
    return per.select("product_category_name", F.col("band").cast("int"), "price_band", "n_items", "revenue",
                      share_of_total("revenue", ["product_category_name"], 2).alias("revenue_pct"))


def city_revenue_by_year(m: Market, cities: Sequence[str] = ("porto claro", "santa ilara", "vale dourado"),
                         from_year: int = 2017) -> DataFrame:
    """Delivered orders and revenue per year for named buyer cities.

    A stored city matches a listed name after lower-casing and trimming white space.
    """
    ts = F.col("order_purchase_timestamp")
    orders = m.shop_orders.where(ts >= dt.datetime(from_year, 1, 1))
    items = delivered_items(orders, m.order_items, ["customer_id", "order_purchase_timestamp"])
    norm = F.lower(F.regexp_replace(F.col("customer_city"), r"^\s+|\s+$", ""))
    names = [c.lower().strip() for c in cities]
    buyers = (m.buyers.select("customer_id", norm.alias("city")).where(F.col("city").isin(names)))
    joined = items.join(buyers, "customer_id", "inner")
    out = joined.groupBy(F.year(ts).alias("purchase_year"), "city").agg(*_revenue_aggs())
    return out.select(F.col("purchase_year").cast("int"), "city", "n_orders", "revenue")


def top_categories_by_year(m: Market, n: int = 5, last_years: int = 2) -> DataFrame:
    """Best ``n`` categories by revenue in each of the latest ``last_years`` purchase years."""
    items = _categorised_items(m, ["order_purchase_timestamp"])
    per = items.groupBy(F.year("order_purchase_timestamp").alias("purchase_year"),
                        "product_category_name").agg(*_revenue_aggs())
    years = per.select("purchase_year").distinct().orderBy(F.desc("purchase_year")).limit(last_years)
    per = per.join(F.broadcast(years), "purchase_year", "inner")
    ranked = top_n_per_group(per, ["purchase_year"], [F.desc("revenue"), F.asc("product_category_name")], n)
    ranked = translate(ranked, m.category_translation, "product_category_name",
                       "product_category_name_english", "category_english")
    return ranked.select(F.col("purchase_year").cast("int"), F.col("rank").cast("int"), "product_category_name",
                         "category_english", "revenue", "n_orders")


def top_state_category_mix(m: Market, n: int = 5, states: int = 3) -> DataFrame:
    """Revenue and items of each state's top ``n`` categories, for the ``states`` states whose
    top-``n`` subtotal is largest."""
    items = _categorised_items(m, ["customer_id"])
    buyers = m.buyers.select("customer_id", "customer_state")
    per = (items.join(buyers, "customer_id", "inner")
           .groupBy("customer_state", "product_category_name")
           .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("n_items")))
    top = top_n_per_group(per, ["customer_state"], [F.desc("revenue"), F.asc("product_category_name")], n,
                          "category_rank")
    sub = top.groupBy("customer_state").agg(F.sum("revenue").cast("decimal(22,2)").alias("subtotal"))
    best = top_n_per_group(sub, [], [F.desc("subtotal"), F.asc("customer_state")], states, "state_rank")
    out = top.join(F.broadcast(best), "customer_state", "inner")
    return out.select("customer_state", F.col("state_rank").cast("int"), F.col("category_rank").cast("int"),
                      "product_category_name", "revenue", "n_items", "subtotal")


def mean_and_sum(m: Market) -> DataFrame:
    """Mean and total item price per category, ranked by mean (1 = highest)."""
    per = _categorised_items(m).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg(F.col("price").cast("double")).alias("mean_price"),
        F.sum("price").cast("decimal(22,2)").alias("sum_price"))
    w = Window.orderBy(F.desc("mean_price"), F.asc("product_category_name"))
    return per.withColumn("rank_by_mean", F.row_number().over(w).cast("int"))


def metric_extremes(m: Market, k: int = 5) -> DataFrame:
    """Per category metric (revenue, orders, order size): top and bottom ``k`` categories
    and the metric's mean over categories."""
    per = _categorised_items(m).groupBy("product_category_name").agg(*_revenue_aggs())
    per = per.select("product_category_name",
                     F.col("revenue").cast("double").alias("revenue"),
                     F.col("n_orders").cast("double").alias("n_orders"),
                     _order_size())
    long = per.unpivot(["product_category_name"], ["revenue", "n_orders", "order_size"], "metric", "value")
    return extremes(long, "product_category_name", k)


def state_trade_extremes(m: Market, k: int = 5) -> DataFrame:
    """The states that buy and sell most and least, against the average state.

    Metrics are revenue by the buyer's state, revenue by the seller's state and the number of
    sellers. States without any trade count in the mean but not among the lowest.
    """
    items = delivered_items(m.shop_orders, m.order_items, ["customer_id"])
    buyers = m.buyers.select("customer_id", F.col("customer_state").alias("state"))
    sellers = m.sellers.select("seller_id", F.col("seller_state").alias("state"))

    def part(rows: DataFrame, metric: str, value) -> DataFrame:
        return rows.select("state", F.lit(metric).alias("metric"), value.cast("decimal(12,2)").alias("value"))

    zeros = buyers.select("state").unionByName(sellers.select("state")).distinct().select(
        "state", F.explode(F.array(F.lit("bought"), F.lit("sold"), F.lit("sellers"))).alias("metric"),
        F.lit(0).cast("decimal(12,2)").alias("value"))
    rows = (part(items.join(buyers, "customer_id"), "bought", F.col("price"))
            .unionByName(part(items.join(sellers, "seller_id"), "sold", F.col("price")))
            .unionByName(part(sellers, "sellers", F.lit(1))).unionByName(zeros))
    per = rows.groupBy("state", "metric").agg(F.sum("value").cast("double").alias("value"))
    return extremes(per, "state", k, positive_only=True)


def category_demand_by_state(m: Market, drop_rarest: int = 5) -> DataFrame:
    """Each category's share of the items bought in a state against its share overall, without
    the ``drop_rarest`` categories that sell fewest items."""
    items = delivered_items(m.shop_orders, m.order_items, ["customer_id"])
    products = m.products.select("product_id", "product_category_name").where("product_category_name IS NOT NULL")
    per = (items.join(m.buyers.select("customer_id", "customer_state"), "customer_id").join(products, "product_id")
           .groupBy("customer_state", "product_category_name").agg(F.count(F.lit(1)).alias("n_items")))
    totals = per.groupBy("product_category_name").agg(F.sum("n_items").alias("n_total"))
    rarest = totals.orderBy(F.asc("n_total"), F.desc("product_category_name")).limit(drop_rarest)
    kept = totals.join(rarest, "product_category_name", "left_anti").select(
        "product_category_name", share_of_total("n_total").alias("overall_pct"))
    return per.join(kept, "product_category_name").select(
        "customer_state", "product_category_name", "n_items",
        share_of_total("n_items", ["customer_state"]).alias("state_pct"), "overall_pct")


# Lower edges of the photo-count and description-length bands.
PHOTO_BANDS = (0, 2, 4)
DESCRIPTION_BANDS = (0, 250, 500, 1000)


def _band(column: str, edges: Sequence[int]) -> F.Column:
    """The highest edge that the value reaches; values below the first edge belong to it."""
    return F.greatest(F.lit(edges[0]), *[F.when(F.col(column) >= e, F.lit(e)) for e in edges[1:]])


def listing_quality_effect(m: Market) -> DataFrame:
    """Products, delivered revenue and mean review score per band of photo count and description
    length, to see whether richer listings sell and rate better."""
    measures = ("product_photos_qty", "product_description_lenght")
    bands = ["photos_from", "description_from"]
    products = m.products.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in measures)).select(
        "product_id", _band(measures[0], PHOTO_BANDS).alias(bands[0]),
        _band(measures[1], DESCRIPTION_BANDS).alias(bands[1]))
    reviews = m.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    orders = (delivered_items(m.shop_orders, m.order_items).join(products, "product_id")
              .groupBy("order_id", *bands).agg(F.sum("price").alias("price")))
    sold = orders.join(reviews, "order_id", "left").groupBy(*bands).agg(
        F.sum("price").alias("revenue"), F.count("score").alias("n_scored_orders"), F.avg("score").alias("mean_score"))
    listed = products.groupBy(*bands).agg(F.count(F.lit(1)).alias("n_products"))
    return listed.join(sold, bands, "left").select(
        *bands, "n_products", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("n_scored_orders", F.lit(0)).cast("bigint").alias("n_scored_orders"), "mean_score")


# ---------------------------------------------------------------- entries

def delivered_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_facts(Market(spark, data_dir))


def enrich_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_orders(Market(spark, data_dir).shop_orders)


def status_share_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_share_by_year(Market(spark, data_dir).shop_orders)


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(Market(spark, data_dir))


def ytd_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ytd_growth(Market(spark, data_dir))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(Market(spark, data_dir))


def record_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_day(Market(spark, data_dir))


def daily_order_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_profile(Market(spark, data_dir))


def daily_order_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_histogram(Market(spark, data_dir))


def traffic_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_heatmap(Market(spark, data_dir))


def weekend_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_comparison(Market(spark, data_dir))


def period_order_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_order_spread(Market(spark, data_dir))


def category_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_ranking(Market(spark, data_dir))


def category_price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_bands(Market(spark, data_dir))


def city_revenue_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_revenue_by_year(Market(spark, data_dir))


def top_categories_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_by_year(Market(spark, data_dir))


def top_state_category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_state_category_mix(Market(spark, data_dir))


def mean_and_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_and_sum(Market(spark, data_dir))


def metric_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_extremes(Market(spark, data_dir))


def state_trade_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_trade_extremes(Market(spark, data_dir))


def category_demand_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_demand_by_state(Market(spark, data_dir))


def listing_quality_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_quality_effect(Market(spark, data_dir))
