"""Table profiling and chart-data jobs: column overviews, value shares, cross tabs,
densities, correlations and indicator encodings.

Each chart of an exploratory notebook becomes the small table it would draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.numeric import pct
from feira.operators.relational import share_of_total
from feira.operators.stats import kernel_density, pearson
from feira.plans.commerce import distinct_orders
from feira.sources.tables import Market

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def column_overview(df: DataFrame, label: str | None = None, max_null_fraction: float | None = None) -> DataFrame:
    """Per column: type, null count and fraction, distinct text values, correlation with ``label``.

    One pass computes every statistic as a single wide aggregation, then the row is
    turned into one row per column. ``max_null_fraction`` optionally keeps only columns
    at or below that null fraction.
    """
    fields = df.schema.fields
    numeric = set(numeric_columns(df))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"__null{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.countDistinct(f.name).alias(f"__dist{i}"))
        if label is not None and f.name in numeric and label in numeric:
            aggs.append(pearson(f.name, label).alias(f"__corr{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__null{i}").alias("null_count"),
            F.try_divide(F.col(f"__null{i}").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
            (F.col(f"__dist{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint"))
            .alias("distinct_count"),
            (F.col(f"__corr{i}") if f"__corr{i}" in wide.columns else F.lit(None).cast("double")).alias("label_corr"),
        ))
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if max_null_fraction is not None:
        out = out.where(F.col("null_fraction") <= max_null_fraction)
    return out


def value_counts(df: DataFrame, column: str, hue: str | None = None, top: int | None = None, drop_rarest: int = 0,
                 count_name: str = "n_rows") -> DataFrame:
    """Rows and percent per value of a column; nulls are left out of both.

    ``drop_rarest`` leaves that many of the rarest values out before percents are taken. ``top`` returns only the most frequent
    values, but percents still refer to all. With ``hue``, each value is split by this second column, in percent of the value.
    """
    present = df.where(F.col(column).isNotNull())
    totals = present.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    if drop_rarest:
        rarest = totals.orderBy(F.asc(count_name), F.desc(column)).limit(drop_rarest)
        totals = totals.join(rarest, column, "left_anti")
    shares = totals.select(column, count_name, share_of_total(count_name).alias("pct"))
    if top is not None:
        shares = shares.orderBy(F.desc(count_name), F.asc(column)).limit(top)
    if hue is None:
        return shares
    split = present.join(shares.select(column), column, "left_semi").groupBy(column, hue).agg(F.count(F.lit(1)).alias(count_name))
    return split.select(column, hue, count_name, share_of_total(count_name, [column]).alias("pct"))


def value_shares(shop_orders: DataFrame, top: int | None = None) -> DataFrame:
    """Orders and percent per order status."""
    return value_counts(distinct_orders(shop_orders), "order_status", top=top, count_name="n_orders")


def crosstab_shares(m: Market) -> DataFrame:
    """Review scores within each order status, as row-normalised percentages."""
    status = distinct_orders(m.shop_orders).select("order_id", "order_status").where(
        F.col("order_status").isNotNull())
    reviews = m.order_reviews.select("order_id", "review_score").join(status, "order_id", "inner")
    per = reviews.groupBy("order_status", "review_score").agg(F.count(F.lit(1)).alias("n_reviews"))
    return per.select("order_status", "review_score", "n_reviews",
                      share_of_total("n_reviews", ["order_status"]).alias("pct_of_status"))


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of several text columns in one long result, with percent of non-null rows."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("r")).select("r.*").where(F.col("value").isNotNull())
    per = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("column_name", "value", "n_rows", share_of_total("n_rows", ["column_name"]).alias("pct"))


def feature_density(df: DataFrame, features: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density curves of numeric features (long form: feature, point, x, density)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features
    ])).alias("r")).select("r.*")
    return kernel_density(long, "value", ["feature"], points).select("feature", "point", "x", "density")


def top_correlations(df: DataFrame, label: str, n: int = 10, sign: str = "positive") -> DataFrame:
    """The ``n`` numeric columns most (or least) correlated with ``label`` and their pairwise matrix.

    The ranking needs one value per column (bounded by the schema), so it is fetched with
    one aggregation; the matrix is a second single aggregation over the kept columns.
    """
    candidates = [c for c in numeric_columns(df) if c != label]
    corr_row = df.agg(*[pearson(c, label).alias(c) for c in candidates]).first().asDict()
    present = [(c, corr_row[c]) for c in candidates if corr_row[c] is not None]
    missing = sorted(c for c in candidates if corr_row[c] is None)
    ordered = sorted(present, key=lambda kv: (-kv[1] if sign == "positive" else kv[1], kv[0]))
    kept = ([c for c, _ in ordered] + missing)[:n]
    ranks = {label: 0, **{c: i + 1 for i, c in enumerate(kept)}}
    names = [label, *kept]
    pairs = [(a, b) for a in names for b in names]
    wide = df.agg(*[pearson(a, b).alias(f"__c{i}") for i, (a, b) in enumerate(pairs)])
    rows = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.lit(ranks[a]).alias("rank_a"),
                     F.col(f"__c{i}").alias("corr")) for i, (a, b) in enumerate(pairs)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def one_hot(df: DataFrame, key: str, column: str, dummy_na: bool = True) -> DataFrame:
    """Long-form indicators ``column=value`` (plus ``column=null``) per row of ``df``.

    The distinct values are one array, which every row expands against without a join.
    """
    values = df.select(F.sort_array(F.collect_set(column))).scalar()
    if dummy_na:
        values = F.concat(values, F.array(F.lit(None).cast("string")))
    out = df.select(key, F.col(column).alias("__own"), F.explode(values).alias("__value"))
    return out.select(key, F.concat(F.lit(f"{column}="), F.coalesce("__value", F.lit("null"))).alias("feature"),
                      F.col("__own").eqNullSafe(F.col("__value")).cast("int").alias("value"))


PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def column_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_overview(Market(spark, data_dir).products, label="product_weight_g")


def value_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_shares(Market(spark, data_dir).shop_orders)


def crosstab_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab_shares(Market(spark, data_dir))


def categorical_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical_profile(Market(spark, data_dir).buyers, ["customer_state", "customer_city"])


def feature_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_density(Market(spark, data_dir).products, PRODUCT_MEASURES)


def top_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_correlations(Market(spark, data_dir).products, "product_weight_g")


def one_hot_product_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot(Market(spark, data_dir).products, "product_id", "product_category_name")
