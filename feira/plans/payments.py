"""Payment jobs: per-order payment table, type shares, value statistics and samples.

Exact repeated payment rows count once throughout (``(order_id, payment_sequential)``
identifies a payment; rows sharing it are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.numeric import ratio
from feira.operators.relational import map_values, share_of_total
from feira.operators.stats import box_stats, letter_values
from feira.sources.catalog import save_table
from feira.sources.tables import Market

# Payment types as stored, in report order.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# Display names of the payment types.
DISPLAY_NAMES = {"credit_card": "Credit Card", "boleto": "Ticket", "voucher": "Voucher",
                 "debit_card": "Debit Card", "not_defined": "Not Defined"}


def distinct_payments(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates(["order_id", "payment_sequential"])


def order_payments(payments: DataFrame, agg: str = "mean") -> DataFrame:
    """One row per order: mean (or sum) paid per payment type (0 when absent), the largest
    payment sequence number and the total paid. One grouped aggregation, no pivot shuffle."""
    p = distinct_payments(payments)
    fn = F.avg if agg == "mean" else F.sum
    per_type = [F.coalesce(fn(F.when(F.col("payment_type") == t, F.col("payment_value").cast("double"))),
                           F.lit(0.0)).alias(t) for t in PAYMENT_TYPES]
    return p.groupBy("order_id").agg(
        *per_type,
        F.max("payment_sequential").alias("max_sequential"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_value"))


def reconcile_payments(m: Market) -> DataFrame:
    """Every order whose distinct payments don't add up to its distinct items and freight, with the difference to settle."""
    money = "decimal(22,2)"
    owed = (m.order_items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id")
            .agg(F.sum(F.col("price") + F.col("freight_value")).cast(money).alias("item_total")))
    paid = distinct_payments(m.payments).groupBy("order_id").agg(F.sum("payment_value").cast(money).alias("paid_total"))
    both = owed.join(paid, "order_id", "full").withColumn(
        "difference", (F.coalesce("paid_total", F.lit(0)) - F.coalesce("item_total", F.lit(0))).cast(money)).where("difference <> 0")
    status = m.shop_orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    return both.join(status, "order_id", "left").select("order_id", "order_status", "item_total", "paid_total", "difference")


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Payment rows and percent per type, with display names, and rows per order overall."""
    p = distinct_payments(payments)
    per = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n_rows"))
    rows_per_order = ratio(p.select(F.count(F.lit(1))).scalar(), p.select(F.countDistinct("order_id")).scalar())
    return per.select("payment_type", map_values("payment_type", DISPLAY_NAMES).alias("display_name"),
                      "n_rows", share_of_total("n_rows", (), 2).alias("pct"),
                      rows_per_order.alias("rows_per_order"))


def payment_stats(payments: DataFrame) -> DataFrame:
    """Descriptive and box statistics of payment values, plus per-order means."""
    p = distinct_payments(payments)
    v = F.col("payment_value").cast("double")
    desc = p.agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_pop"))
    box = box_stats(p, "payment_value", count_name="n_rows")
    per_order = order_payments(payments).agg(
        F.avg(F.col("total_value").cast("double")).alias("mean_order_total"),
        F.avg("max_sequential").alias("mean_max_sequential"))
    d = desc.select(F.struct("mean", "std_pop")).scalar()
    o = per_order.select(F.struct("mean_order_total", "mean_max_sequential")).scalar()
    return box.select(
        "n_rows", d["mean"].alias("mean"), "median", d["std_pop"].alias("std_pop"), "q1", "q3",
        "whisker_low", "whisker_high", "n_outliers", o["mean_order_total"].alias("mean_order_total"),
        o["mean_max_sequential"].alias("mean_max_sequential"))


def multi_payment_detail(payments: DataFrame) -> DataFrame:
    """All payment rows of orders whose largest sequence number exceeds 1."""
    p = distinct_payments(payments)
    multi = p.groupBy("order_id").agg(F.max("payment_sequential").alias("__max")).where("__max > 1")
    return p.join(multi.select("order_id"), "order_id", "left_semi").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def payment_letter_values(payments: DataFrame, depth: int = 5) -> DataFrame:
    """Letter-value quantiles of payment values per payment type."""
    return letter_values(distinct_payments(payments), "payment_value", ["payment_type"], depth)


def point_sample(payments: DataFrame, n: int = 200, seed: int = 7) -> DataFrame:
    """A repeatable sample of min(n, rows) payment rows per type for strip and scatter plots.

    Rows are ranked by a seeded hash of their values, so the sample does not depend on
    partitioning or row order; the ``WindowGroupLimit`` keeps only ``n`` rows per type and
    task before the final ranking.
    """
    p = distinct_payments(payments)
    h = F.xxhash64(F.lit(seed), "order_id", "payment_sequential")
    w = Window.partitionBy("payment_type").orderBy(h, "order_id", "payment_sequential")
    return (p.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
            .select("payment_type", "order_id", "payment_sequential", "payment_installments", "payment_value"))


def approx_payment_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th/99th percentiles of payment value per type from bounded-memory sketches."""
    p = distinct_payments(payments)
    q = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("payment_value", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return q.select("payment_type", "n_rows", *[F.col("__q")[i].cast("decimal(12,2)").alias(name)
                                                for i, name in enumerate(("p50", "p90", "p99"))])


def buyer_state_payment_mix(m: Market) -> DataFrame:
    """Payment rows, their percent of the state's payments, mean installments and total
    value per (buyer state, payment type), to plan payment offers by region.

    Payments are joined to the state through their order's buyer; order statuses are
    ignored. The percent is taken over the already aggregated rows.
    """
    orders = m.shop_orders.select("order_id", "customer_id").distinct()
    states = orders.join(m.buyers.select("customer_id", "customer_state"), "customer_id", "inner") \
        .select("order_id", "customer_state").distinct()
    rows = distinct_payments(m.payments).join(states, "order_id", "inner")
    per = rows.groupBy("customer_state", "payment_type").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.avg(F.col("payment_installments").cast("double")).alias("mean_installments"),
        F.sum("payment_value").cast("decimal(22,2)").alias("total_value"))
    return per.select("customer_state", "payment_type", "n_payments",
                      share_of_total("n_payments", ["customer_state"], 2).alias("payment_pct"),
                      "mean_installments", "total_value")


def buyer_state_payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_state_payment_mix(Market(spark, data_dir))


def order_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-order payment table and store it as a catalog table."""
    out = order_payments(Market(spark, data_dir).payments)
    return save_table(out, "order_payments")


def payment_type_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_share(Market(spark, data_dir).payments)


def payment_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_stats(Market(spark, data_dir).payments)


def multi_payment_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_payment_detail(Market(spark, data_dir).payments)


def letter_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_letter_values(Market(spark, data_dir).payments)


def point_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_sample(Market(spark, data_dir).payments)


def approx_payment_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_payment_quantiles(Market(spark, data_dir).payments)


def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_payments(Market(spark, data_dir))
