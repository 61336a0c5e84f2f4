"""Loading the raw marketplace tables: declared constraints, violation counts, a
quarantining load into typed catalog tables, and consolidated order lines.

Constraints (per raw table):

* required -- every column except ``order_approved_at``, both delivery dates, the review
  title and message, and the product columns other than ``product_id``;
* maximum length in characters -- ids 32, ``order_status`` 15, ``customer_city`` 32,
  ``seller_city`` 50, ``geolocation_city`` 40, ``product_category_name`` 50,
  ``review_comment_title`` 100, ``payment_type`` 20, state columns 2;
* primary keys -- ``shop_orders.order_id``, ``buyers.customer_id``, ``products.product_id``,
  ``sellers.seller_id``, ``category_translation.product_category_name``;
* foreign keys -- order ids of items, payments and reviews in orders; item products and
  sellers; order customers in buyers.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.cumulative import running_sums
from feira.plans.commerce import with_calendar
from feira.sources.catalog import save_table
from feira.sources.tables import RAW_MARKET_TABLES, SCHEMAS, Market

OPTIONAL = {
    "shop_orders": {"order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"},
    "order_reviews": {"review_comment_title", "review_comment_message"},
    "products": {c.name for c in SCHEMAS["products"].fields if c.name != "product_id"},
}
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")
LENGTH_LIMITS = {
    **{c: 32 for c in ID_COLUMNS},
    "order_status": 15, "customer_city": 32, "seller_city": 50, "geolocation_city": 40,
    "product_category_name": 50, "review_comment_title": 100, "payment_type": 20,
    "customer_state": 2, "seller_state": 2, "geolocation_state": 2,
}
PRIMARY_KEYS = {
    "shop_orders": "order_id", "buyers": "customer_id", "products": "product_id", "sellers": "seller_id",
    "category_translation": "product_category_name",
}
# Keys that the load enforces. Buyers are loaded with repeated ids; validate_constraints reports them.
LOADED_KEYS = {table: key for table, key in PRIMARY_KEYS.items() if table != "buyers"}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "customer_id", "buyers", "customer_id"),
)
# Raw table -> loaded catalog table.
TARGETS = {
    "shop_orders": "orders_t", "order_items": "order_items", "buyers": "customers", "products": "products",
    "sellers": "sellers", "payments": "payments", "order_reviews": "order_reviews",
    "geolocation": "geolocation", "category_translation": "category_translation",
}

_RESULT = "table_name string, rule string, column_name string, violations bigint"


def required_columns(table: str, columns: list[str]) -> list[str]:
    return [c for c in columns if c not in OPTIONAL.get(table, set())]


def _row_checks(table: str, df: DataFrame) -> list[tuple[str, str, F.Column]]:
    """(rule, column, violated?) for the per-row rules of a table."""
    checks = [("not_null", c, F.col(c).isNull()) for c in required_columns(table, df.columns)]
    types = dict(df.dtypes)
    checks += [("max_length", c, F.char_length(F.col(c)) > LENGTH_LIMITS[c])
               for c in df.columns if c in LENGTH_LIMITS and types[c] == "string"]
    return checks


def _key_counts(child: DataFrame, column: str) -> DataFrame:
    """Rows per distinct foreign-key value, combined map-side, so the anti join against the
    parent keys moves one row per value and a value held by many rows is not a hot spot."""
    return child.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))


def _key_violations(m: Market) -> DataFrame:
    """Rows that repeat a primary key or refer to none, for all keys at once.

    Every key and every reference to it becomes a row tagged with its table. One count per value, combined before the shuffle, then
    tells how often a key is declared and how often each table refers to it.
    """
    uses = {table: [(table, key)] for table, key in PRIMARY_KEYS.items()}
    for child, column, parent, _ in FOREIGN_KEYS:
        uses.setdefault(child, []).append((parent, column))
    tagged = [m.table(table).select(F.lit(table).alias("source"), F.explode(F.array(*[
        F.struct(F.lit(parent).alias("parent"), F.col(column).alias("key")) for parent, column in own])).alias("use")).select("source", "use.*")
        for table, own in uses.items()]
    declared = F.count_if(F.col("source") == F.col("parent"))
    children = sorted({child for child, *_ in FOREIGN_KEYS})
    values = reduce(DataFrame.union, tagged).groupBy("parent", "key").agg(
        declared.alias("declared"), *[F.count_if((F.col("source") == c) & (F.col("parent") != c)).alias(c) for c in children])
    lost = (F.col("declared") == 0) | F.col("key").isNull()
    sums = values.groupBy("parent").agg(F.sum(F.when(F.col("declared") > 1, F.col("declared")).otherwise(0)).alias("repeated"),
                                        *[F.sum(F.when(lost, F.col(c)).otherwise(0)).alias(c) for c in children])
    rules = [(table, table, "primary_key", key, "repeated") for table, key in PRIMARY_KEYS.items()]
    rules += [(parent, child, "foreign_key", column, child) for child, column, parent, _ in FOREIGN_KEYS]
    found = F.explode(F.array(*[F.when(F.col("parent") == parent, F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(count).alias("violations")))
        for parent, table, rule, column, count in rules]))
    return sums.select(found.alias("r")).where("r IS NOT NULL").select("r.*")


def validate_constraints(m: Market) -> DataFrame:
    """Rows of the raw tables breaking each rule; one row per (table, rule, column) with at least one violation.

    Each table is read once for its per-row rules and once for its keys.
    """
    parts = [_key_violations(m)]
    for table in RAW_MARKET_TABLES:
        df = m.table(table)
        checks = _row_checks(table, df)
        wide = df.agg(*[F.count_if(v).alias(f"__c{i}") for i, (_, _, v) in enumerate(checks)])
        rows = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                            F.col(f"__c{i}").alias("violations"))
                                   for i, (rule, col, _) in enumerate(checks)]))
        parts.append(wide.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0).select(
        "table_name", "rule", "column_name", F.col("violations").cast("bigint"))


def _target_rows(m: Market, table: str) -> DataFrame:
    """Raw rows as the loaded table keeps them: every table distinct, orders enriched. Rows that
    disagree about an order all stay, so that the key check finds them."""
    rows = m.table(table).distinct()
    return with_calendar(rows) if table == "shop_orders" else rows


def checked_rows(table: str, rows: DataFrame) -> DataFrame:
    """Rows with ``__rules``: the rules each one breaks (empty when it is clean). A key
    held by two or more distinct rows puts all of them in quarantine."""
    checks = _row_checks(table, rows)
    broken = [F.when(v, F.lit(f"{rule}:{col}")) for rule, col, v in checks]
    key = LOADED_KEYS.get(table)
    if key:
        dup = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(
            key, F.lit(True).alias("__dup"))
        rows = rows.join(dup, key, "left")
        broken.append(F.when(F.col("__dup"), F.lit(f"primary_key:{key}")))
    out = rows.withColumn("__rules", F.filter(F.array(*broken), lambda x: x.isNotNull()))
    return out.drop("__dup") if key else out


def etl_load_marketplace(m: Market, database: str = "feira") -> DataFrame:
    """Load the nine raw tables into typed catalog tables (replacing earlier contents),
    quarantine rows that break a rule (with the rules), and report foreign-key orphans
    of the loaded tables without dropping them. Returns per-table row counts."""
    spark = m.spark
    summary = []
    for table in RAW_MARKET_TABLES:
        target = TARGETS[table]
        rows_read = m.table(table).count()
        checked = checked_rows(table, _target_rows(m, table)).persist(StorageLevel.DISK_ONLY)
        clean = save_table(checked.where(F.size("__rules") == 0).drop("__rules"), target, database)
        quarantine = save_table(checked.where(F.size("__rules") > 0).withColumnRenamed("__rules", "rules"),
                                f"{target}_quarantine", database)
        checked.unpersist()
        summary.append((target, rows_read, clean.count(), quarantine.count()))
    orphans = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        c = spark.table(f"{database}.{TARGETS[child]}")
        p = spark.table(f"{database}.{TARGETS[parent]}").select(F.col(pcol).alias(ccol)).distinct()
        orphans.append(_key_counts(c, ccol).join(p, ccol, "left_anti").agg(
            F.coalesce(F.sum("__n"), F.lit(0)).alias("orphans")).select(
            F.lit(TARGETS[child]).alias("table_name"), F.lit(ccol).alias("column_name"),
            F.lit(TARGETS[parent]).alias("parent_table"), "orphans"))
    report = orphans[0]
    for o in orphans[1:]:
        report = report.unionByName(o)
    save_table(report, "foreign_key_orphans", database)
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_written bigint, "
                                          "rows_quarantined bigint")


def order_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with a quantity (repeated units of one order collapsed), scaled freight
    and order totals.

    Every step is an aggregation that combines map-side: units per line, then line
    totals per order joined back on the order id, so even an order holding a large share
    of all rows is split across tasks rather than gathered into one.
    """
    items = order_items.dropDuplicates(["order_id", "order_item_id"])
    line_keys = ["order_id", "product_id", "seller_id", "price", "freight_value", "shipping_limit_date"]
    lines = items.groupBy(*line_keys).agg(F.countDistinct("order_item_id").alias("quantity"))
    lines = lines.withColumn("line_price", (F.col("price") * F.col("quantity")).cast("decimal(22,2)")) \
        .withColumn("line_freight", (F.col("freight_value") * F.col("quantity")).cast("decimal(22,2)"))
    totals = lines.groupBy("order_id").agg(
        F.sum(F.col("line_price") + F.col("line_freight")).cast("decimal(22,2)").alias("order_total"))
    return lines.join(totals, "order_id", "left")


def order_keys(order_items: DataFrame) -> DataFrame:
    """A dense integer key per order."""
    ids = order_items.select("order_id").distinct().withColumn("__one", F.lit(1))
    return running_sums(ids, ["order_id"], ["__one"], prefix="key").select(
        "order_id", F.col("key__one").cast("bigint").alias("order_key"))


def consolidate_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-key map and the consolidated lines as tables; return the lines."""
    items = Market(spark, data_dir).order_items
    keys = save_table(order_keys(items), "order_keys")
    out = order_lines(items).join(keys, "order_id", "inner").select(
        "order_id", "order_key", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        "quantity", "line_price", "line_freight", "order_total")
    return save_table(out, "order_lines")


def validate_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_constraints(Market(spark, data_dir))


def etl_load_marketplace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl_load_marketplace(Market(spark, data_dir))
