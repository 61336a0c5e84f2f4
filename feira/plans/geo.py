"""Location jobs: reviews placed on the map, postal-prefix reference points and
k-means clusters of coordinates, plus approximate per-state and per-month figures."""

from __future__ import annotations

import unicodedata
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.calendar import days_between
from feira.plans.commerce import delivered_orders, distinct_orders
from feira.session import cut_lineage
from feira.sources.files import geojson_lookup
from feira.sources.tables import Market

# Bounds of the country's territory used to discard misplaced points.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def lowest_point_per_prefix(geolocation: DataFrame) -> DataFrame:
    """The point of each postal prefix that is lowest by (lat, lng); aggregated before any join."""
    g = geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.min(F.struct("geolocation_lat", "geolocation_lng")).alias("__p"))
    return g.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                    F.col("__p.geolocation_lat").alias("geolocation_lat"),
                    F.col("__p.geolocation_lng").alias("geolocation_lng"))


def located_reviews(m: Market) -> DataFrame:
    """Each review with its buyer's state, postal prefix and one coordinate of that prefix."""
    orders = distinct_orders(m.shop_orders).select("order_id", "customer_id")
    buyers = m.buyers.select("customer_id", "customer_state", "customer_zip_code_prefix")
    reviews = (m.order_reviews.select("review_id", "order_id", "review_score")
               .join(orders, "order_id", "inner").join(buyers, "customer_id", "inner"))
    located = reviews.join(lowest_point_per_prefix(m.geolocation), "customer_zip_code_prefix", "left")
    return located.select("review_id", "order_id", "review_score", "customer_state", "customer_zip_code_prefix",
                          "geolocation_lat", "geolocation_lng")


def state_review_summary(m: Market) -> DataFrame:
    """Per buyer state: review count, mean score and the state's lowest (prefix, lat, lng) point."""
    per = located_reviews(m).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(F.col("review_score").cast("double")).alias("mean_score"))
    points = m.geolocation.groupBy("geolocation_state").agg(
        F.min(F.struct("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")).alias("__p"))
    points = points.select(F.col("geolocation_state").alias("customer_state"),
                           F.col("__p.geolocation_lat").alias("lat"), F.col("__p.geolocation_lng").alias("lng"))
    return per.join(points, "customer_state", "left").select("customer_state", "n_reviews", "mean_score", "lat", "lng")


def state_review_map(m: Market, map_path: str) -> DataFrame:
    """Review count and mean score per buyer state with the state's region id, for a choropleth.

    ``map_path`` is a GeoJSON file whose features name their state (``sigla``) and region (``id``).
    """
    regions = geojson_lookup(m.spark, map_path, "sigla", "id").select(
        F.col("key").alias("customer_state"), F.col("feature_id").cast("bigint").alias("region_id"))
    per = located_reviews(m).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(F.col("review_score").cast("double")).alias("mean_score"))
    return per.join(regions, "customer_state", "left").select("customer_state", "region_id", "n_reviews", "mean_score")


def review_density(m: Market, cell: float = 1.0) -> DataFrame:
    """Review count and score-weighted density per map cell of ``cell`` degrees."""
    size = F.lit(Decimal(str(cell)))
    rows = located_reviews(m).where(F.col("geolocation_lat").isNotNull())
    cells = rows.select(F.floor(F.col("geolocation_lat") / size).cast("int").alias("cell_lat"),
                        F.floor(F.col("geolocation_lng") / size).cast("int").alias("cell_lng"),
                        F.col("review_score").cast("bigint").alias("s"))
    per = cells.groupBy("cell_lat", "cell_lng").agg(F.count(F.lit(1)).alias("n_reviews"),
                                                     F.sum("s").alias("score_sum"))
    return per.select("cell_lat", "cell_lng", "n_reviews", "score_sum",
                      (F.col("score_sum") / F.col("n_reviews")).alias("mean_score"))


@F.pandas_udf(T.StringType())
def normalize_place_name(names: pd.Series) -> pd.Series:
    """Compatibility-decompose, drop combining marks, lower-case, trim and squeeze spaces."""
    def one(s):
        if s is None:
            return None
        d = unicodedata.normalize("NFKD", s)
        d = "".join(ch for ch in d if not unicodedata.combining(ch))
        return " ".join(d.lower().split())
    return names.map(one)


def _mode(counts: DataFrame, key: str, value: str) -> DataFrame:
    # Most frequent value per key; ties go to the smallest value.
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("__n")).alias("k"), F.col(value).alias("v"))).alias("__b"))
    return best.select(key, F.col("__b.v").alias(value))


def zip_reference(geolocation: DataFrame) -> DataFrame:
    """One reference row per postal prefix: distinct points, mean in-country coordinate,
    usual normalised city name and usual state.

    Names are counted per (prefix, raw name) first, so the Python normaliser only sees
    the aggregated rows, never the raw point rows.
    """
    key = "geolocation_zip_code_prefix"
    pts = geolocation.select(key, F.col("geolocation_lat").cast("double").alias("lat"),
                             F.col("geolocation_lng").cast("double").alias("lng")).distinct()
    inside = F.col("lat").between(*LAT_RANGE) & F.col("lng").between(*LNG_RANGE)
    coords = pts.groupBy(key).agg(F.count(F.lit(1)).alias("n_points"),
                                  F.avg(F.when(inside, F.col("lat"))).alias("lat"),
                                  F.avg(F.when(inside, F.col("lng"))).alias("lng"))
    raw_cities = geolocation.groupBy(key, "geolocation_city").agg(F.count(F.lit(1)).alias("__c"))
    cities = (raw_cities.withColumn("city", normalize_place_name("geolocation_city"))
              .groupBy(key, "city").agg(F.sum("__c").alias("__n")))
    states = geolocation.groupBy(key, F.col("geolocation_state").alias("state")).agg(F.count(F.lit(1)).alias("__n"))
    out = coords.join(_mode(cities, key, "city"), key, "left").join(_mode(states, key, "state"), key, "left")
    return out.select(F.col(key).alias("zip_code_prefix"), "n_points", "lat", "lng", "city", "state")


def cluster_points(geolocation: DataFrame) -> DataFrame:
    """Distinct in-country (lat, lng) pairs as doubles, with a feature vector."""
    pts = (geolocation.select(F.col("geolocation_lat").cast("double").alias("lat"),
                              F.col("geolocation_lng").cast("double").alias("lng")).distinct()
           .where(F.col("lat").between(*LAT_RANGE) & F.col("lng").between(*LNG_RANGE)))
    return VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(pts)


MOST_ITERATIONS = 10_000


def fit_kmeans(points: DataFrame, k: int, seed: int, most_iterations: int = MOST_ITERATIONS) -> KMeansModel:
    """Clusters whose centres are the means of their points: iterates until no centre moves, or raises an error.

    Sums that are added up in another order differ in their last digits, so moves below a billionth of a degree don't count.
    """
    model = KMeans(k=k, seed=seed, maxIter=most_iterations, tol=1e-9, initMode="k-means||", featuresCol="features").fit(points)
    if model.summary.numIter >= most_iterations:
        raise RuntimeError(f"{k} clusters still move after {most_iterations} iterations")
    return model


def kmeans_elbow(geolocation: DataFrame, k_min: int = 1, k_max: int = 10, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for k = k_min .. k_max (both ends included).

    k = 1 is the total sum of squares about the mean, computed exactly by aggregation;
    larger k come from converged k-means fits on the stored points.
    """
    spark = geolocation.sparkSession
    # A fit keeps its points in memory, ready to use, only if its input isn't cached; from a cached table it would decode every
    # point again in each of its many iterations. The stored points also lie in fewer, larger parts than a cached table has.
    pts = cut_lineage(cluster_points(geolocation))

    def wcss(k: int) -> tuple[int, float]:
        if k == 1:
            tss = pts.agg((F.var_pop("lat") * F.count("lat") + F.var_pop("lng") * F.count("lng")).alias("w")).first()[0]
            return 1, float(tss or 0.0)
        return k, float(fit_kmeans(pts, k, seed).summary.trainingCost)

    # The fits are independent Spark jobs; running a few at once keeps the executors busy
    # while each fit's small per-iteration jobs wait on the driver.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(wcss, range(k_min, k_max + 1)))
    return spark.createDataFrame(rows, "k int, wcss double")


def kmeans_assign(geolocation: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster of every distinct in-country point and the centre of its cluster."""
    spark = geolocation.sparkSession
    pts = cluster_points(geolocation)
    model = fit_kmeans(pts, k, seed)
    centres = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre_lat double, centre_lng double")
    assigned = model.transform(pts).select("lat", "lng", F.col("prediction").cast("int").alias("cluster"))
    return assigned.join(F.broadcast(centres), "cluster", "inner").select(
        "lat", "lng", "cluster", "centre_lat", "centre_lng")


def approx_delivery_days_by_state(m: Market, accuracy: int = 10_000) -> DataFrame:
    """Exact delivered orders and sketch-based median and 90th percentile of delivery days per state."""
    o = delivered_orders(m.shop_orders).where(F.col("order_delivered_customer_date").isNotNull())
    o = o.select("customer_id", days_between("order_purchase_timestamp", "order_delivered_customer_date")
                 .alias("d"))
    rows = o.join(m.buyers.select("customer_id", "customer_state"), "customer_id", "inner")
    q = rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"),
                                           F.percentile_approx("d", [0.5, 0.9], accuracy).alias("__q"))
    return q.select("customer_state", "n_orders", F.col("__q")[0].cast("int").alias("p50"),
                    F.col("__q")[1].cast("int").alias("p90"))


def approx_distinct_buyers_by_month(m: Market, rsd: float = 0.01) -> DataFrame:
    """Exact delivered orders and HyperLogLog++ distinct buyers per purchase month."""
    o = delivered_orders(m.shop_orders).select("order_id", "customer_id", "order_purchase_timestamp")
    rows = o.join(m.buyers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    ts = F.col("order_purchase_timestamp")
    per = rows.groupBy(F.year(ts).alias("purchase_year"), F.month(ts).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("approx_buyers"))
    return per.select(F.col("purchase_year").cast("int"), F.col("purchase_month").cast("int"), "n_orders",
                      "approx_buyers")


def located_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_reviews(Market(spark, data_dir))


def state_review_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_review_summary(Market(spark, data_dir))


def review_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_density(Market(spark, data_dir))


def zip_reference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_reference(Market(spark, data_dir).geolocation)


def kmeans_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_elbow(Market(spark, data_dir).geolocation)


def kmeans_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_assign(Market(spark, data_dir).geolocation)


def approx_delivery_days_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_delivery_days_by_state(Market(spark, data_dir))


def approx_distinct_buyers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_month(Market(spark, data_dir))
