"""Scoring of own and competitor reviews with the published sentiment model, and their comparison by category."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.operators.classification import confusion_counts, threshold_metrics
from feira.operators.relational import map_values, translate
from feira.plans.pages import external_reviews
from feira.plans.review_text import MESSAGE
from feira.plans.sentiment_model import TEXT, model_name
from feira.plans.sentiment_search import train_sentiment
from feira.sources.catalog import save_table
from feira.sources.releases import current
from feira.sources.tables import Market


def sentiment_model(spark: SparkSession, data_dir: str, kind: str = "published") -> PipelineModel:
    """The current model of this folder's reviews, trained now if there is none; ``trained`` asks for that of the training job."""
    found = current(spark, model_name(spark, data_dir, kind))
    return PipelineModel.load(found["model"]) if found else train_sentiment(Market(spark, data_dir)).model


def chosen_params(spark: SparkSession, data_dir: str) -> dict:
    """The classifier settings chosen by the search for this folder's reviews."""
    found = current(spark, model_name(spark, data_dir, "trained"))
    return spark.read.json(found["params"]).first().asDict() if found else train_sentiment(Market(spark, data_dir)).params


def sentiment_columns(prediction: str = "prediction", probability: str = "probability") -> list:
    p = F.col(prediction).cast("int")
    conf = F.bround(100.0 * F.get(vector_to_array(probability), p), 2)
    return [p.alias("sentiment"), F.when(p == 1, "positive").otherwise("negative").alias("sentiment_label"),
            conf.alias("confidence")]


def score_reviews(model: PipelineModel, m: Market) -> DataFrame:
    """Score each review with a message, then fan out to its order's categorised items."""
    reviews = m.order_reviews.where(F.col(MESSAGE).isNotNull()).select(
        "review_id", "order_id", "review_score", F.col(MESSAGE).alias(TEXT))
    s = model.transform(reviews).select("review_id", "order_id", "review_score", *sentiment_columns())
    items = m.order_items.select("order_id", "order_item_id", "product_id").dropDuplicates(["order_id", "order_item_id"])
    products = m.products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull())
    cat_items = items.join(products, "product_id", "inner")
    return s.join(cat_items, "order_id", "inner").select(
        "review_id", "order_id", "order_item_id", "product_category_name", "review_score", "sentiment",
        "sentiment_label", "confidence")


def score_external(model: PipelineModel, external: DataFrame) -> DataFrame:
    rows = external.where(F.col("comment").isNotNull()).withColumn(TEXT, F.col("comment"))
    return model.transform(rows).select("category", "product_id", "review_offset", "score", *sentiment_columns())


def external_sentiment_accuracy(model: PipelineModel, external: DataFrame, positive_from: int = 4) -> DataFrame:
    """Per category, how well the model predicts whether a competitor review is positive. Each
    distinct comment and true label counts once."""
    rows = external.where("score IS NOT NULL AND comment IS NOT NULL").select(
        "category", F.col("comment").alias(TEXT), (F.col("score") >= positive_from).cast("int").alias("label")).distinct()
    counts = confusion_counts(model.transform(rows), by=("category",))
    kept = ("category", "tp", "tn", "fn")
    return threshold_metrics(counts, rounded=False, by=kept).select(
        "category", F.col("n_rows").alias("n_reviews"), (F.col("tp") + F.col("fn")).alias("n_positive"),
        F.col("tp").alias("true_positive"), F.col("tn").alias("true_negative"), "accuracy", "precision", "recall", "f1")


def external_sentiment_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_sentiment_accuracy(sentiment_model(spark, data_dir), external_reviews(Market(spark, data_dir)))


def score_review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return save_table(score_reviews(sentiment_model(spark, data_dir), m), "scored_reviews")


def score_external_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return save_table(score_external(sentiment_model(spark, data_dir), external_reviews(m)), "scored_external_reviews")


def sentiment_by_category(own: DataFrame, external: DataFrame, min_reviews: int = 400) -> DataFrame:
    """Mean 0/1 sentiment and label shares per category and source; own categories need
    at least ``min_reviews`` rows."""
    def summarise(df, cat):
        return df.groupBy(F.col(cat).alias("category")).agg(
            F.count(F.lit(1)).alias("n_reviews"), F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"),
            F.bround(100.0 * F.avg((F.col("sentiment") == 1).cast("double")), 2).alias("positive_pct"),
            F.bround(100.0 * F.avg((F.col("sentiment") == 0).cast("double")), 2).alias("negative_pct"))
    o = summarise(own, "product_category_name").where(F.col("n_reviews") >= min_reviews)
    e = summarise(external, "category")
    return (o.select(F.lit("own").alias("source"), "*").unionByName(e.select(F.lit("external").alias("source"), "*")))


# Competitor category keys that name a different own category key.
CATEGORY_ALIASES = {"esporte": "esporte_aventura"}


def sentiment_gap(by_category: DataFrame, translation: DataFrame, aliases: dict | None = None, k: int = 5) -> DataFrame:
    """External minus own mean sentiment per matched category, with ranks and spread."""
    aliases = CATEGORY_ALIASES if aliases is None else aliases
    own = by_category.where(F.col("source") == "own").select("category", F.col("mean_sentiment").alias("own_mean"))
    ext = by_category.where(F.col("source") == "external").select(
        F.coalesce(map_values("category", aliases), F.col("category")).alias("category"),
        F.col("mean_sentiment").alias("__m"), F.col("n_reviews").alias("__n"))
    ext = ext.groupBy("category").agg((F.sum(F.col("__m") * F.col("__n")) / F.sum("__n")).alias("external_mean"))
    both = own.join(ext, "category", "inner").withColumn("gap", F.col("external_mean") - F.col("own_mean"))
    both = translate(both, translation, "category", "product_category_name_english", "category_english",
                     table_key="product_category_name")
    all_rows = Window.partitionBy()
    out = both.select(
        "category", "category_english", "own_mean", "external_mean", "gap",
        F.row_number().over(Window.orderBy(F.asc("gap"), F.asc("category"))).alias("rank_best"),
        F.row_number().over(Window.orderBy(F.desc("gap"), F.asc("category"))).alias("rank_worst"),
        F.min("gap").over(all_rows).alias("gap_min"), F.max("gap").over(all_rows).alias("gap_max"),
        F.avg("gap").over(all_rows).alias("gap_mean"))
    return out.select("category", "category_english", "own_mean", "external_mean", "gap",
                      F.col("rank_best").cast("int"), F.col("rank_worst").cast("int"),
                      (F.col("rank_best") <= k).alias("is_best"), (F.col("rank_worst") <= k).alias("is_worst"),
                      "gap_min", "gap_max", "gap_mean")


def _scored_sources(spark: SparkSession, data_dir: str):
    m = Market(spark, data_dir)
    model = sentiment_model(spark, data_dir)
    return score_reviews(model, m), score_external(model, external_reviews(m)), m


def sentiment_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    own, ext, _ = _scored_sources(spark, data_dir)
    return sentiment_by_category(own, ext)


def sentiment_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    own, ext, m = _scored_sources(spark, data_dir)
    return sentiment_gap(sentiment_by_category(own, ext), m.category_translation)
