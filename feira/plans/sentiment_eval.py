"""Further sentiment-model jobs: fold metrics, learning curve, feature importances,
naive Bayes, vectoriser tuning, the model report and a save/reload check."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.classification import binary_report
from feira.plans.sentiment import chosen_params, sentiment_model
from feira.plans.sentiment_model import (TEXT, SentimentSettings, balanced_weights, fit_all, fit_counts, fit_pipeline, fit_vectorizer,
                                         fold_metrics, labelled_corpus, log_metrics, logistic, metric_rows, model_name, naive_bayes,
                                         out_of_fold, preparation_stage, save_model, scored, store_terms, training_parts, with_folds)
from feira.plans.sentiment_search import TEXT_GRID, tune_text_settings
from feira.sources.tables import Market


def _train_test(m: Market, s: SentimentSettings):
    corpus = labelled_corpus(m.order_reviews, s)
    return corpus.where(F.col("split") == "train").drop("split"), corpus.where(F.col("split") == "test").drop("split")


def cross_validated_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of training rows, each scored once by the pipeline fitted on
    the other four; fold rows plus a fold-0 summary with pooled out-of-fold AUC."""
    s = SentimentSettings()
    m = Market(spark, data_dir)
    train, _ = _train_test(m, s)
    prep = preparation_stage(m.stem_rules)
    params = chosen_params(spark, data_dir)
    return fold_metrics(out_of_fold(prep, with_folds(train, s), s, params))


LEVELS = 10


def learning_curve(m: Market, params: dict, s: SentimentSettings = SentimentSettings()) -> DataFrame:
    """Training and validation accuracy as the fitted share of each fold's training part grows from a tenth to all of it.

    A seeded hash puts every row on a level, and a share of f tenths holds the levels up to f. One count gives the vocabularies
    of all 50 nested subsets, and one grouped job scores all fits.
    """
    train, _ = _train_test(m, s)
    level = F.pmod(F.xxhash64(F.lit(s.seed + 2), F.col(TEXT), F.col("label")), F.lit(LEVELS)) + 1
    folded = with_folds(train, s).withColumn("level", level.cast("int"))
    prepared = store_terms(preparation_stage(m.stem_rules), folded)
    subsets = training_parts(prepared, s, "level", LEVELS)
    fits = fit_all({key: lambda rows=rows: logistic(params).fit(rows) for key, (_, rows) in subsets.items()}, s.parallelism)
    parts = {}
    for (k, f), fit in fits.items():
        held = F.col("fold") == k
        parts[k, f] = fit.transform(subsets[k, f][0].transform(prepared.where(held | (F.col("level") <= f)).withColumn("held", held)))
    found = fit_counts(parts, "held")
    rows = [(f / LEVELS, found[k, f, False]["n_rows"], found[k, f, False]["accuracy"], found.get((k, f, True), {}).get("accuracy"))
            for k, f in fits]
    fitted = m.spark.createDataFrame(rows, "fraction double, n bigint, train_acc double, val_acc double")
    return fitted.groupBy("fraction").agg(
        F.avg("n").alias("train_size"), F.avg("train_acc").alias("train_mean"), F.stddev_pop("train_acc").alias("train_std"),
        F.avg("val_acc").alias("val_mean"), F.stddev_pop("val_acc").alias("val_std"))


def learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning_curve(Market(spark, data_dir), chosen_params(spark, data_dir))


def _training_features(m: Market, s: SentimentSettings):
    train, test = _train_test(m, s)
    prep = preparation_stage(m.stem_rules)
    prepared = prep.transform(train).cache()
    stages = fit_vectorizer(prepared, s)
    feats = balanced_weights(PipelineModel(stages).transform(prepared)).cache()
    return prep, stages, feats, test


def feature_importance_job(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """Ranked term importances of fitted models that provide them (a random forest on the
    same training features); the logistic model has none and is skipped."""
    s = SentimentSettings()
    m = Market(spark, data_dir)
    prep, stages, feats, _ = _training_features(m, s)
    vocab = stages[0].vocabulary
    models = {"random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50,
                                                      maxDepth=8, seed=s.seed).fit(feats)}
    rows = []
    for name, model in models.items():
        imp = getattr(model, "featureImportances", None)
        if imp is None:
            continue
        values = imp.toArray()
        ranked = sorted(range(len(vocab)), key=lambda i: (-values[i], vocab[i]))[:top_n]
        rows += [(name, r + 1, vocab[i], float(values[i])) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, term string, importance double")


def fit_naive_bayes(spark: SparkSession, data_dir: str, s: SentimentSettings = SentimentSettings()) -> DataFrame:
    m = Market(spark, data_dir)
    train, test = _train_test(m, s)
    prep = preparation_stage(m.stem_rules)
    model = fit_pipeline(prep, train, s, {}, naive_bayes())
    return binary_report(scored(model, test))


def fit_naive_bayes_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the same TF-IDF features and split; hold-out metrics."""
    return fit_naive_bayes(spark, data_dir)


def tune_sentiment_vectorizer_job(spark: SparkSession, data_dir: str, grid=TEXT_GRID) -> DataFrame:
    """Five-fold mean F1 of the whole pipeline per vectoriser setting; the best one is
    refitted on all labelled rows and published for scoring jobs."""
    base = SentimentSettings()
    m = Market(spark, data_dir)
    train, _ = _train_test(m, base)
    prep = preparation_stage(m.stem_rules)
    params = chosen_params(spark, data_dir)
    rows = tune_text_settings(prep, with_folds(train, base), base, params, grid)
    s = replace(base, max_features=rows[0][0], min_df=rows[0][1], max_df=rows[0][2])
    refit = fit_pipeline(prep, labelled_corpus(m.order_reviews, s).drop("split"), s, params)
    save_model(spark, [model_name(spark, data_dir, "published")], refit, params)
    return spark.createDataFrame([(*row, rank) for rank, row in enumerate(rows, 1)],
                                 "max_features int, min_df int, max_df double, mean_f1 double, rank int")


def model_report_job(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Cross-validation and test rows for the logistic and naive Bayes models, with
    elapsed seconds, appended to the metrics log."""
    s = SentimentSettings()
    m = Market(spark, data_dir)
    train, test = _train_test(m, s)
    prep = preparation_stage(m.stem_rules)
    params = chosen_params(spark, data_dir)
    run_time = dt.datetime.now().replace(microsecond=0)
    rows = []
    for name, factory in (("logistic_regression", None),
                          ("gaussian_naive_bayes", naive_bayes)):
        t0 = time.perf_counter()
        cv = fold_metrics(out_of_fold(prep, with_folds(train, s), s, params, factory)).where("fold = 0").first()
        cv_time = time.perf_counter() - t0
        model = fit_pipeline(prep, train, s, params, factory() if factory else None)
        t0 = time.perf_counter()
        te = binary_report(scored(model, test)).first()
        te_time = time.perf_counter() - t0
        for approach, r, secs in (("cross_validation", cv, cv_time), ("test", te, te_time)):
            rows.append({"model": name, "approach": approach, "acc": r["accuracy"], "precision": r["precision"],
                         "recall": r["recall"], "f1": r["f1"], "auc": r["auc"], "total_time": float(secs)})
    log_metrics(spark, rows, run_time, overwrite=overwrite)
    return metric_rows(spark, rows, run_time)


def keep_top_features(model: PipelineModel, k: int = 50):
    """Positions of the ``k`` vocabulary terms with the largest absolute classifier
    weight, in vocabulary order (ties at the cut go to the earlier position)."""
    vocab = model.stages[1].vocabulary
    coef = model.stages[-1].coefficients.toArray()
    order = sorted(range(len(vocab)), key=lambda i: (-abs(coef[i]), i))[:k]
    return sorted(order), vocab, coef


def keep_top_features_job(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    model = sentiment_model(spark, data_dir, "trained")
    kept, vocab, coef = keep_top_features(model, k)
    return spark.createDataFrame([(i, vocab[i], float(abs(coef[i]))) for i in kept],
                                 "position int, term string, importance double")


def select_top_features(features: DataFrame, model: PipelineModel, k: int = 50, column: str = "features",
                        out: str = "top_features") -> DataFrame:
    """Slice a feature-vector column down to the model's ``k`` most weighted terms."""
    kept, _, _ = keep_top_features(model, k)
    return VectorSlicer(inputCol=column, outputCol=out, indices=kept).transform(features)


def save_and_reload_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and predict again: both predictions side by side."""
    s = SentimentSettings()
    m = Market(spark, data_dir)
    train, _ = _train_test(m, s)
    prep = preparation_stage(m.stem_rules)
    params = chosen_params(spark, data_dir)
    model = fit_pipeline(prep, train, s, params)
    path = save_model(spark, [model_name(spark, data_dir, "reloaded")], model, params)
    docs = labelled_corpus(m.order_reviews, s).drop("split")
    before = model.transform(docs).select(F.col(TEXT).alias("review_comment_message"), "label",
                                          F.col("prediction").cast("int").alias("prediction_before"))
    # A new session loads the stored stages without refitting and writes its predictions;
    # the original session reads them back for the side-by-side comparison.
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(f"{path}/model")
    docs_fresh = labelled_corpus(Market(fresh, data_dir).order_reviews, s).drop("split")
    after_path = f"{path}/predictions"
    (loaded.transform(docs_fresh)
     .select(F.col(TEXT).alias("review_comment_message"), "label",
             F.col("prediction").cast("int").alias("prediction_after"))
     .write.parquet(after_path))
    after = spark.read.parquet(after_path)
    return before.join(after, ["review_comment_message", "label"], "inner")
