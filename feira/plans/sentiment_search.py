"""Search named classifiers over their settings, and build the sentiment model that scoring jobs use."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.classification import binary_report
from feira.plans.sentiment_model import (SentimentSettings, fit_all, fit_counts, fit_prepared, fold_metrics, labelled_corpus,
                                         log_metrics, logistic, model_name, naive_bayes, out_of_fold, partitions, preparation_stage, save_model,
                                         scored, store_terms, training_parts, with_folds)
from feira.session import cut_lineage
from feira.sources.tables import Market

LOGISTIC, BAYES = "logistic_regression", "naive_bayes"
# The values of each classifier's settings. C is the inverse strength of regularisation.
SPACES: dict[str, dict[str, Sequence]] = {
    LOGISTIC: {"c": [0.1 + i * (10.0 - 0.1) / 19 for i in range(20)], "penalty": ("l1", "l2"), "class_weight": ("balanced", None)},
    BAYES: {},
}
TEXT_GRID = ((500, 7, 0.4),)        # (max_features, min_df, max_df)
METRICS = ("accuracy", "precision", "recall", "f1", "auc")
REPORT = "approach string, " + ", ".join(f"{m} double" for m in METRICS) + ", n_rows bigint"


def draw_settings(space: Mapping[str, Sequence], draws: int, seed: int) -> list[dict]:
    """Distinct random combinations of settings, or all if there are fewer; one empty one for a classifier without settings."""
    combinations = list(product(*space.values()))
    return [dict(zip(space, values)) for values in random.Random(seed).sample(combinations, min(draws, len(combinations)))]


def logistic_params(settings: Mapping, n_rows: int) -> dict:
    """Spark's parameters for settings by C, whose penalty is shared out over the rows."""
    return {**settings, "regParam": 1.0 / (settings["c"] * max(n_rows, 1)), "elasticNetParam": 1.0 if settings["penalty"] == "l1" else 0.0,
            "weightCol": "balanced_weight" if settings["class_weight"] else "unit_weight"}


def estimator(model: str, settings: Mapping, n_rows: int):
    return logistic(logistic_params(settings, n_rows)) if model == LOGISTIC else naive_bayes()


@dataclass
class Search:
    """The outcome of a search: one entry per model and draw, best first within each model."""

    n_rows: int
    ranked: dict[str, list[dict]]
    fits: dict[tuple, object]
    held: dict[int, DataFrame]
    cached: list[DataFrame]

    def best(self, model: str = LOGISTIC) -> dict:
        return self.ranked[model][0]

    def out_of_fold(self, model: str = LOGISTIC) -> DataFrame:
        """Every row scored once, by the best settings fitted on the other folds."""
        draw = self.best(model)["draw"]
        return reduce(DataFrame.unionByName, [scored(self.fits[model, draw, k], rows).select("fold", "label", "prediction", "score")
                                              for k, rows in self.held.items()])

    def release(self) -> None:
        for part in self.cached:
            part.unpersist()


def search_classifiers(prepared: DataFrame, s: SentimentSettings, spaces: Mapping[str, Mapping] = SPACES) -> Search:
    """Cross-validate random settings of each named classifier on prepared rows with a ``fold``.

    Each fold's features come from a vocabulary of the other folds and are shared by all settings. The fits run side by side,
    and one grouped job scores all of them. Settings are ranked by their mean accuracy over folds, ties by draw.
    """
    n_rows = prepared.count()
    fit_parts, held = {}, {}
    for k, (vectors, rows) in training_parts(prepared, s).items():
        fit_parts[k] = rows.select("label", "features", "balanced_weight", "unit_weight").cache()
        held[k] = (vectors.transform(prepared.where(F.col("fold") == k)).select("fold", "label", "features")
                   .coalesce(max(2, partitions(n_rows // s.folds))).cache())
    draws = {name: draw_settings(space, s.search_draws, s.seed) for name, space in spaces.items()}
    tries = {(name, d, k): settings for name, own in draws.items() for d, settings in enumerate(own, 1) for k in fit_parts}
    fits = fit_all({key: lambda key=key, own=own: estimator(key[0], own, n_rows).fit(fit_parts[key[2]]) for key, own in tries.items()}, s.parallelism)
    found = fit_counts({key: fit.transform(held[key[2]]) for key, fit in fits.items()})
    ranked = {}
    for name, own in draws.items():
        rows = [{"draw": d, "settings": settings, "mean_accuracy": sum(found[name, d, k]["accuracy"] for k in held if (name, d, k) in found) / s.folds}
                for d, settings in enumerate(own, 1)]
        ranked[name] = sorted(rows, key=lambda r: (-r["mean_accuracy"], r["draw"]))
    return Search(n_rows, ranked, fits, held, [*fit_parts.values(), *held.values()])


def _training_rows(m: Market, s: SentimentSettings):
    """The text preparation, and the prepared training rows with their folds, stored once."""
    prep = preparation_stage(m.stem_rules)
    train = labelled_corpus(m.order_reviews, s).where("split = 'train'").drop("split")
    return prep, store_terms(prep, with_folds(train, s))


def search_sentiment_classifiers(m: Market, s: SentimentSettings = SentimentSettings(), spaces: Mapping[str, Mapping] = SPACES) -> DataFrame:
    """Every setting tried, with its mean accuracy and rank. The best fit of each model is saved under the model's name."""
    prep, prepared = _training_rows(m, s)
    search = search_classifiers(prepared, s, spaces)
    search.release()
    for name in spaces:
        settings = search.best(name)["settings"]
        params = logistic_params(settings, search.n_rows) if name == LOGISTIC else {}
        stages = fit_prepared(prepared.drop("fold"), s, params, None if name == LOGISTIC else estimator(name, settings, search.n_rows))
        save_model(m.spark, [model_name(m.spark, m.data_dir, name)], PipelineModel([prep, *stages]), params)
    rows = [(name, r["draw"], r["settings"].get("c"), r["settings"].get("penalty"), r["settings"].get("class_weight"), r["mean_accuracy"], rank)
            for name, own in search.ranked.items() for rank, r in enumerate(own, 1)]
    return m.spark.createDataFrame(rows, "model string, draw int, c double, penalty string, class_weight string, mean_accuracy double, rank int")


def tune_text_settings(prep, folded: DataFrame, s: SentimentSettings, params: dict, grid: Sequence[tuple]) -> list[tuple]:
    """(max_features, min_df, max_df, mean F1 over folds) of each point of the grid, best first."""
    rows = []
    for max_features, min_df, max_df in grid:
        own = replace(s, max_features=max_features, min_df=min_df, max_df=max_df)
        folds = fold_metrics(out_of_fold(prep, folded, own, params)).where("fold > 0")
        mean_f1 = folds.agg(F.avg(F.coalesce(F.col("f1"), F.lit(0.0)))).first()[0]
        rows.append((max_features, min_df, float(max_df), float(mean_f1)))
    return sorted(rows, key=lambda r: (-r[3], *r[:3]))


def _report_row(approach: str, metrics, seconds: float) -> dict:
    return {"approach": approach, **{name: metrics[name] for name in METRICS}, "n_rows": metrics["n_rows"], "seconds": seconds}


def report_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([(r["approach"], *[r[m] for m in METRICS], r["n_rows"]) for r in rows], REPORT)


def _log(spark: SparkSession, rows: list[dict]) -> None:
    log_metrics(spark, [{"model": LOGISTIC, "approach": r["approach"], "acc": r["accuracy"], "total_time": r["seconds"],
                         **{name: r[name] for name in METRICS[1:]}} for r in rows], dt.datetime.now().replace(microsecond=0))


@dataclass
class Trained:
    prep: object
    model: PipelineModel
    params: dict
    rows: list[dict]


def _search_and_evaluate(m: Market, s: SentimentSettings) -> Trained:
    """The best logistic classifier of a search, fitted on the training rows, with its fold and hold-out metrics."""
    begun = time.perf_counter()
    prep, prepared = _training_rows(m, s)
    search = search_classifiers(prepared, s, {LOGISTIC: SPACES[LOGISTIC]})
    rows = [_report_row("cross_validation", fold_metrics(search.out_of_fold()).where("fold = 0").first(), time.perf_counter() - begun)]
    search.release()
    params = logistic_params(search.best()["settings"], search.n_rows)
    model = PipelineModel([prep, *fit_prepared(prepared.drop("fold"), s, params)])
    begun = time.perf_counter()
    test = labelled_corpus(m.order_reviews, s).where("split = 'test'").drop("split")
    rows.append(_report_row("holdout", binary_report(cut_lineage(scored(model, test).select("label", "prediction", "score"))).first(),
                            time.perf_counter() - begun))
    return Trained(prep, model, params, rows)


def train_sentiment(m: Market, s: SentimentSettings = SentimentSettings()) -> Trained:
    """Search, evaluate and fit on training rows; save the model, make it the current one, and log its metrics."""
    trained = _search_and_evaluate(m, s)
    save_model(m.spark, [model_name(m.spark, m.data_dir, kind) for kind in ("trained", "published")], trained.model, trained.params)
    _log(m.spark, trained.rows)
    return trained


def release_sentiment_model(m: Market, s: SentimentSettings = SentimentSettings(), grid: Sequence[tuple] = TEXT_GRID) -> DataFrame:
    """Search the classifier, tune the text settings, evaluate the result on all rows, refit it on them and publish it.

    Scoring jobs that start afterwards use the new model. Those that run, and all jobs if this one fails, keep the old one.
    """
    trained = _search_and_evaluate(m, s)
    labelled = labelled_corpus(m.order_reviews, s)
    train = with_folds(labelled.where("split = 'train'").drop("split"), s)
    # A single point needs no comparison.
    best = tune_text_settings(trained.prep, train, s, trained.params, grid)[0] if len(grid) > 1 else grid[0]
    final = replace(s, max_features=best[0], min_df=best[1], max_df=best[2])
    begun = time.perf_counter()
    prepared = store_terms(trained.prep, with_folds(labelled.drop("split"), s))
    params = logistic_params(trained.params, prepared.count())
    metrics = fold_metrics(out_of_fold(None, prepared, final, params)).where("fold = 0").first()
    rows = [*trained.rows, _report_row("final", metrics, time.perf_counter() - begun)]
    model = PipelineModel([trained.prep, *fit_prepared(prepared.drop("fold"), final, params)])
    save_model(m.spark, [model_name(m.spark, m.data_dir, "published")], model, params)
    _log(m.spark, rows)
    return report_table(m.spark, rows)


def train_sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and log the sentiment model; return its two metric rows."""
    return report_table(spark, train_sentiment(Market(spark, data_dir)).rows)


def search_sentiment_classifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_sentiment_classifiers(Market(spark, data_dir))


def release_sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_sentiment_model(Market(spark, data_dir))
