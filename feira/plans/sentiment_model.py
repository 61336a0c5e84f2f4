"""The parts of a sentiment model of review text: corpus, preparation, TF-IDF, classifier and evaluation.

A fitted model is one ``PipelineModel``:

1. ``SQLTransformer`` -- cleaning, stop words, rule-table stemming and term extraction,
   all as one SQL expression (so the saved model carries its preparation);
2. ``CountVectorizerModel`` -- the vocabulary, fitted on training rows only;
3. ``ElementwiseProduct`` -- smoothed inverse document frequency ln((1+N)/(1+df)) + 1;
4. ``Normalizer`` -- Euclidean length 1 per document;
5. the classifier (logistic regression by default).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.functions.text import clean_text_sql, terms_sql, tokens_sql
from feira.operators.classification import confusion_counts, exact_auc, threshold_metrics
from feira.operators.relational import top_n_per_group
from feira.operators.sequence import sequence_number
from feira.operators.stemming import load_rules, stem_tokens_sql
from feira.plans.review_text import MESSAGE, label_reviews, split_column
from feira.session import cut_lineage
from feira.sources.catalog import save_table
from feira.sources.releases import new_location, publish
from feira.sources.tables import input_digest

TEXT = "text"


@dataclass(frozen=True)
class SentimentSettings:
    """Settings of the sentiment model and its evaluation."""
    max_features: int = 300
    min_df: int = 7
    max_df: float = 0.8
    positive_from: int = 4
    test_size: float = 0.2
    seed: int = 42
    folds: int = 5
    search_draws: int = 10
    parallelism: int = 8


# ---------------------------------------------------------------- corpus

def labelled_corpus(order_reviews: DataFrame, s: SentimentSettings) -> DataFrame:
    """Distinct (message, label) documents with their train/test split."""
    docs = label_reviews(order_reviews, s.positive_from)
    return docs.select(F.col(MESSAGE).alias(TEXT), "label", split_column(s.test_size, s.seed).alias("split"))


def with_folds(train: DataFrame, s: SentimentSettings) -> DataFrame:
    """Stratified folds: rows of each label are ordered by a seeded hash and dealt out
    round-robin, so every fold's share of label 1 is within one row of the overall share."""
    keyed = train.withColumn("__h", F.xxhash64(F.lit(s.seed + 1), F.col(TEXT), F.col("label")))
    numbered = sequence_number(keyed, ["label"], ["__h", TEXT], "__i")
    return numbered.withColumn("fold", F.pmod(F.col("__i") - 1, F.lit(s.folds)).cast("int")).drop("__h", "__i")


# ---------------------------------------------------------------- pipeline pieces

def preparation_stage(stem_rules: DataFrame) -> SQLTransformer:
    rules = load_rules(stem_rules)
    terms = terms_sql(stem_tokens_sql(tokens_sql(clean_text_sql(f"`{TEXT}`")), rules))
    return SQLTransformer(statement=f"SELECT *, {terms} AS terms FROM __THIS__")


# Texts that one task prepares, and feature rows that it scores.
TEXTS_PER_TASK = 20_000


def store_terms(prep: SQLTransformer, rows: DataFrame) -> DataFrame:
    """The rows with the terms of their texts in place of the texts, stored once.

    The rows are dealt out by their number: cleaning and stemming take far longer than the size of the texts suggests, and by
    size alone Spark would give them all to one task. There are two parts at least, because Spark joins a union of tables with
    a single part each into one task.
    """
    dealt = rows.repartition(max(2, math.ceil(rows.count() / TEXTS_PER_TASK)))
    return cut_lineage(prep.transform(dealt).drop(TEXT))


def vocabularies(prepared: DataFrame, s: SentimentSettings, fold_col: str | None = None, folds: int | None = None,
                 level_col: str | None = None, levels: int = 1) -> dict:
    """Vocabulary and smoothed IDF weights, for all rows, for each fold's complement (key: the fold), or for nested parts
    of each complement (key: fold and level): the rows with at most that level, counted from 1.

    One aggregation gives the documents that contain a term and its total count, per fold, level and term. Each such row is
    credited to the other folds and to all levels from its own upwards. Eligible terms (min_df <= df <= max_df * N) are ranked
    by count, ties by term, and the first ``max_features`` kept: at most that many rows per key reach the driver.
    """
    docs = prepared.select((F.col(fold_col) if fold_col else F.lit(-2)).alias("__g"),
                           (F.col(level_col) if level_col else F.lit(1)).alias("__l"), "terms")
    n_docs = {(r["__g"], r["__l"]): r["count"] for r in docs.groupBy("__g", "__l").count().collect()}
    marks = (docs.select("__g", "__l", F.explode(F.array_distinct("terms")).alias("term"), F.lit(1).alias("df"), F.lit(0).alias("tf"))
             .unionByName(docs.select("__g", "__l", F.explode("terms").alias("term"), F.lit(0).alias("df"), F.lit(1).alias("tf"))))
    stats = marks.groupBy("__g", "__l", "term").agg(F.sum("df").alias("df"), F.sum("tf").alias("tf"))
    targets = list(range(folds)) if fold_col else [-1]
    credited = stats.select(F.explode(F.filter(F.array(*[F.lit(k) for k in targets]), lambda k: k != F.col("__g"))).alias("__k"),
                            "__l", "term", "df", "tf")
    sums = credited.groupBy("__k", "term").agg(F.array(*[F.struct(*[
        F.sum(F.when(F.col("__l") <= level, F.col(c)).otherwise(0)).alias(c) for c in ("df", "tf")]) for level in range(1, levels + 1)]).alias("at"))
    n_of = {(k, level): sum(n for (g, at), n in n_docs.items() if g != k and at <= level) for k in targets for level in range(1, levels + 1)}
    n = F.element_at(F.create_map(*[F.lit(v) for (k, level), n in n_of.items() for v in (k * levels + level, n)]), F.col("target"))
    eligible = (sums.select("__k", "term", F.posexplode("at").alias("__i", "at"))
                .select((F.col("__k") * levels + F.col("__i") + 1).alias("target"), "term", "at.df", "at.tf").withColumn("n", n)
                .where((F.col("df") >= s.min_df) & (F.col("df") <= F.lit(s.max_df) * F.col("n"))))
    found: dict = {}
    for r in top_n_per_group(eligible, ["target"], [F.desc("tf"), F.asc("term")], s.max_features).collect():
        found.setdefault(r["target"], []).append((r["rank"], r["term"], r["df"]))
    result = {}
    for k, level in n_of:
        # Without eligible terms, one that no text holds leaves the classifier its intercept alone.
        entries = sorted(found.get(k * levels + level, [])) or [(1, "", 0)]
        key = None if not fold_col else (k, level) if level_col else k
        result[key] = ([t for _, t, _ in entries], [math.log((1.0 + n_of[k, level]) / (1.0 + d)) + 1.0 for _, _, d in entries])
    return result


def vectorizer_stages(vocabulary: list[str], idf: list[float]) -> list:
    """Term counts over a fixed vocabulary, IDF scaling and Euclidean normalisation."""
    return [CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="tf"),
            ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="tfidf"),
            Normalizer(p=2.0, inputCol="tfidf", outputCol="features")]


def fit_vectorizer(prepared: DataFrame, s: SentimentSettings) -> list:
    """Fit vocabulary and smoothed IDF on ``prepared`` (training rows) and return the stages."""
    vocab, idf = vocabularies(prepared, s)[None]
    return vectorizer_stages(vocab, idf)


# Training rows per partition of the cached feature table: iterative fits run one Spark
# job per iteration, so inputs should not be spread over many tiny tasks. Fits of a search
# run side by side and keep the cores busy with few partitions each.
ROWS_PER_PARTITION = 300_000


def partitions(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / ROWS_PER_PARTITION))


def balanced_weights(df: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
    """Add balanced class weights n / (2 n_class) and unit weights, on compactly partitioned rows sized to the data.

    ``counts`` are the rows of each label, if the caller knows them.
    """
    counts = counts or {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    total = sum(counts.values())
    weight = F.when(F.col("label") == 1, total / (2.0 * max(counts.get(1, 0), 1))).otherwise(total / (2.0 * max(counts.get(0, 0), 1)))
    return (df.withColumn("balanced_weight", weight).withColumn("unit_weight", F.lit(1.0))
            .repartition(partitions(total)))


def logistic(params: dict) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=params["regParam"],
                              elasticNetParam=params["elasticNetParam"], weightCol=params["weightCol"],
                              standardization=False, maxIter=100)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")


def fit_prepared(prepared: DataFrame, s: SentimentSettings, params: dict, classifier=None) -> list:
    """Fit vectoriser and classifier on rows that already carry ``terms``; return the
    fitted stages that follow the text preparation."""
    stages = fit_vectorizer(prepared, s)
    feats = balanced_weights(PipelineModel(stages).transform(prepared).select("label", "features")).cache()
    est = classifier if classifier is not None else logistic(params)
    model = est.fit(feats)
    feats.unpersist()
    return [*stages, model]


def fit_pipeline(prep: SQLTransformer, train: DataFrame, s: SentimentSettings, params: dict,
                 classifier=None) -> PipelineModel:
    """Fit vectoriser and classifier on ``train`` (raw text rows) and return the whole model."""
    prepared = store_terms(prep, train)
    return PipelineModel([prep, *fit_prepared(prepared, s, params, classifier)])


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (0/1) and ``score`` (probability of class 1)."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array("probability")[1]).withColumn(
        "prediction", F.col("prediction").cast("int"))


# ---------------------------------------------------------------- evaluation

def fit_all(fits: dict[Hashable, Callable], parallelism: int) -> dict:
    """Run independent fits side by side: key to fitted model."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(fits, pool.map(lambda fit: fit(), fits.values())))


def fit_counts(parts: dict[tuple, DataFrame], side: str | None = None) -> dict[tuple, dict]:
    """Accuracy and F1 of class 1 for many scored tables (``label``, ``prediction``) at once, in one grouped job.

    ``side`` names a column by which the rows of each table are counted apart; its value then ends the key.
    """
    by = ("fit", side) if side else ("fit",)
    keys = list(parts)
    rows = [parts[key].select(F.lit(i).alias("fit"), *by[1:], "label", "prediction") for i, key in enumerate(keys)]
    while len(rows) > 1:
        rows = [a.union(b[0]) if b else a for a, *b in (rows[i:i + 2] for i in range(0, len(rows), 2))]
    metrics = threshold_metrics(confusion_counts(rows[0], by=by), rounded=False, by=by)
    return {(*keys[r.fit], r[side]) if side else keys[r.fit]: r.asDict() for r in metrics.collect()}


def training_parts(prepared: DataFrame, s: SentimentSettings, level_col: str | None = None, levels: int = 1) -> dict:
    """For each fold, or fold and level, the vectoriser of the other folds' rows up to that level, and these rows with features and weights.

    Two counts over the prepared rows serve all parts. A part without rows is left out.
    """
    level = F.col(level_col) if level_col else F.lit(1)
    counts = {(r[0], r[1], r[2]): r["count"] for r in prepared.groupBy("fold", level.alias("__l"), "label").count().collect()}
    parts = {}
    for key, (terms, idf) in vocabularies(prepared, s, "fold", s.folds, level_col, levels).items():
        k, most = key if level_col else (key, 1)
        labels = {y: sum(n for (fold, at, label), n in counts.items() if fold != k and at <= most and label == y) for y in (0, 1)}
        if sum(labels.values()):
            vectors = PipelineModel(vectorizer_stages(terms, idf))
            parts[key] = vectors, balanced_weights(vectors.transform(prepared.where((F.col("fold") != k) & (level <= most))), labels)
    return parts


def out_of_fold(prep: SQLTransformer | None, folded: DataFrame, s: SentimentSettings, params: dict,
                classifier_factory=None) -> DataFrame:
    """Every training row scored once, by the pipeline fitted on the other folds.

    The text is prepared once for all folds and stored, unless ``prep`` is None and the rows are prepared already; each fold
    then fits and scores from the stored terms.
    """
    prepared = store_terms(prep, folded) if prep else folded
    parts = training_parts(prepared, s)
    models = fit_all({k: lambda rows=rows: (classifier_factory() if classifier_factory else logistic(params)).fit(rows)
                      for k, (_, rows) in parts.items()}, s.parallelism)
    return reduce(DataFrame.unionByName, [
        scored(models[k], vectors.transform(prepared.where(F.col("fold") == k))).select("fold", "label", "prediction", "score")
        for k, (vectors, _) in parts.items()])


def fold_metrics(oof: DataFrame) -> DataFrame:
    """Rows fold 1..k with per-fold metrics, and fold 0 with their means and the pooled AUC."""
    oof = cut_lineage(oof)
    per = threshold_metrics(confusion_counts(oof, by=("fold",)), rounded=False, by=("fold",))
    per = per.withColumn("fold", (F.col("fold") + 1).cast("int"))
    auc = exact_auc(oof).select("auc").scalar()
    mean = per.agg(F.sum("n_rows").alias("n_rows"), *[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1")])
    rows = (per.select("fold", "n_rows", "accuracy", "precision", "recall", "f1", F.lit(None).cast("double").alias("auc"))
            .unionByName(mean.select(F.lit(0).alias("fold"), "n_rows", "accuracy", "precision", "recall", "f1",
                                     auc.alias("auc"))))
    return rows.select("fold", "n_rows", *[F.bround(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1", "auc")])


def metric_rows(spark: SparkSession, rows: list[dict], run_time) -> DataFrame:
    """Metric-log rows stamped with the run date (yyyyMMdd) and the run time."""
    schema = T.StructType([
        T.StructField("anomesdia", T.StringType()), T.StructField("anomesdia_datetime", T.TimestampNTZType()),
        T.StructField("model", T.StringType()), T.StructField("approach", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("acc", "precision", "recall", "f1", "auc", "total_time")]])
    data = [(run_time.strftime("%Y%m%d"), run_time, r["model"], r["approach"], r["acc"], r["precision"],
             r["recall"], r["f1"], r["auc"], r["total_time"]) for r in rows]
    return spark.createDataFrame(data, schema)


def log_metrics(spark: SparkSession, rows: list[dict], run_time, overwrite: bool = False,
                table: str = "model_metrics") -> DataFrame:
    """Append (or, when asked, replace) stamped metric rows in the metrics log table."""
    return save_table(metric_rows(spark, rows, run_time), table, mode="overwrite" if overwrite else "append")



# ---------------------------------------------------------------- storage

PARAMS = "c double, penalty string, class_weight string, regParam double, elasticNetParam double, weightCol string"


def model_name(spark: SparkSession, data_dir: str, kind: str) -> str:
    """The name under which models of these reviews are stored; it changes with the files, so that an old model is not reused."""
    return f"models/{kind}-{input_digest(spark, data_dir, ('order_reviews', 'stem_rules'))}"


def save_model(spark: SparkSession, names: list[str], model: PipelineModel, params: dict | None = None) -> str:
    """Store a model with its classifier settings and make it the current one under each name; return its folder."""
    folder = new_location(spark, names[0])
    model.write().save(f"{folder}/model")
    row = tuple((params or {}).get(field.split()[0]) for field in PARAMS.split(", "))
    spark.createDataFrame([row], PARAMS).coalesce(1).write.json(f"{folder}/params")
    for name in names:
        publish(spark, name, {"model": f"{folder}/model", "params": f"{folder}/params"})
    return folder
