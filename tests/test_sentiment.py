"""The sentiment model: its vocabulary rule against brute force, stratified folds,
out-of-fold coverage, held-out accuracy and an exact save/reload round trip.

The term lists below are made up for the tests.
"""

import math
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feira.plans import sentiment, sentiment_eval, sentiment_search
from feira.plans.sentiment_model import (TEXT, SentimentSettings, fit_prepared, labelled_corpus, out_of_fold, preparation_stage, scored,
                                         vocabularies, with_folds)
from feira.sources.tables import Market

# (fold, terms): repeated terms, a one-term document and an empty one included.
DOCS = [
    (0, ["bom", "produto", "bom"]), (1, ["otimo", "produto", "entrega"]),
    (2, ["ruim", "atraso", "negacao", "chegou"]), (0, ["bom", "entrega", "chegou"]),
    (1, ["produto", "ruim", "produto"]), (2, ["otimo", "bom", "entrega"]), (0, ["atraso", "atraso", "ruim"]),
    (1, ["chegou", "bom"]), (2, ["produto", "entrega", "negacao"]), (0, ["otimo"]), (1, []),
    (2, ["bom", "bom", "bom", "produto"]),
]


def _brute_force(docs, s):
    n = len(docs)
    df, tf = Counter(), Counter()
    for terms in docs:
        tf.update(terms)
        df.update(set(terms))
    eligible = [t for t in df if s.min_df <= df[t] <= s.max_df * n]
    ranked = sorted(eligible, key=lambda t: (-tf[t], t))[:s.max_features]
    return ranked, [math.log((1 + n) / (1 + df[t])) + 1 for t in ranked]


def test_vocabulary_and_idf_match_brute_force(spark):
    s = SentimentSettings(max_features=4, min_df=2, max_df=0.8, folds=3)
    rows = spark.createDataFrame(DOCS, "fold int, terms array<string>")
    whole = vocabularies(rows, s)[None]
    expected = _brute_force([t for _, t in DOCS], s)
    assert whole[0] == expected[0]
    assert whole[1] == pytest.approx(expected[1])
    per_fold = vocabularies(rows, s, "fold", 3)
    levelled = rows.withColumn("level", F.when(F.size("terms") < 3, 1).otherwise(F.size("terms") - 1))
    nested = vocabularies(levelled, s, "fold", 3, "level", 3)
    for k, level in nested:
        expected = _brute_force([t for f, t in DOCS if f != k and len(t) <= level + 1], s)
        assert nested[k, level][0] == (expected[0] or [""])
    for k in range(3):
        expected = _brute_force([t for f, t in DOCS if f != k], s)
        assert per_fold[k][0] == expected[0]
        assert per_fold[k][1] == pytest.approx(expected[1])


@pytest.fixture(scope="module")
def corpus(spark, medium):
    s = SentimentSettings()
    train = labelled_corpus(Market(spark, medium).order_reviews, s).where("split = 'train'").drop("split")
    return s, train.cache()


def test_folds_are_stratified_and_cover_every_row_once(corpus):
    s, train = corpus
    folded = with_folds(train, s)
    assert folded.count() == train.count()
    assert folded.select(TEXT, "label").distinct().count() == train.count()
    per = {(r["fold"], r["label"]): r["count"] for r in folded.groupBy("fold", "label").count().collect()}
    for label in (0, 1):
        sizes = [per.get((k, label), 0) for k in range(s.folds)]
        assert max(sizes) - min(sizes) <= 1


def test_out_of_fold_scores_each_training_row_once(spark, medium, corpus):
    s, train = corpus
    params = {"regParam": 0.01, "elasticNetParam": 0.0, "weightCol": "unit_weight"}
    prep = preparation_stage(Market(spark, medium).stem_rules)
    oof = out_of_fold(prep, with_folds(train, s), s, params)
    assert oof.count() == train.count()
    assert oof.where(F.col("score").isNull() | ~F.col("prediction").isin(0, 1)).count() == 0


def test_trained_model_beats_majority_on_held_out_rows(spark, medium):
    report = {r["approach"]: r for r in sentiment_search.train_sentiment_model_job(spark, medium).collect()}
    test = labelled_corpus(Market(spark, medium).order_reviews, SentimentSettings()).where("split = 'test'")
    majority = max(test.where("label = 1").count(), test.where("label = 0").count()) / test.count()
    assert report["holdout"]["accuracy"] > majority
    assert report["holdout"]["auc"] > 0.85
    assert report["holdout"]["n_rows"] == test.count()


def test_saved_model_predicts_the_same_after_reload(spark, medium):
    both = sentiment_eval.save_and_reload_model_job(spark, medium)
    n = labelled_corpus(Market(spark, medium).order_reviews, SentimentSettings()).count()
    assert both.count() == n
    assert both.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_too_few_documents_for_any_term_fit_an_intercept(spark):
    s = SentimentSettings(min_df=50)
    rows = spark.createDataFrame([(["bom"], 1), (["otimo"], 1), (["ruim"], 0)], "terms array<string>, label int")
    params = {"regParam": 0.1, "elasticNetParam": 0.0, "weightCol": "unit_weight"}
    model = PipelineModel(fit_prepared(rows, s, params))
    assert [r.prediction for r in scored(model, rows).collect()] == [1, 1, 1]


def test_draws_are_distinct_and_repeatable():
    space = sentiment_search.SPACES["logistic_regression"]
    draws = sentiment_search.draw_settings(space, 10, 1)
    assert len({tuple(d.items()) for d in draws}) == 10 and draws == sentiment_search.draw_settings(space, 10, 1)
    assert len(sentiment_search.draw_settings(space, 500, 1)) == 80
    assert sentiment_search.draw_settings({}, 10, 1) == [{}]


def test_search_ranks_every_setting_and_saves_the_best_fits(spark, medium):
    found = sentiment_search.search_sentiment_classifiers_job(spark, medium).collect()
    assert sorted((r.model, r.draw) for r in found) == [*[("logistic_regression", d) for d in range(1, 11)], ("naive_bayes", 1)]
    own = sorted((r for r in found if r.c), key=lambda r: r["rank"])
    assert own == sorted(own, key=lambda r: (-r.mean_accuracy, r.draw)) and [r["rank"] for r in own] == list(range(1, 11))
    labels = Market(spark, medium).order_reviews
    train = labelled_corpus(labels, SentimentSettings()).where("split = 'train'")
    share = train.where("label = 1").count() / train.count()
    assert own[0].mean_accuracy > max(share, 1 - share)
    for name, kind in (("logistic_regression", "LogisticRegression"), ("naive_bayes", "NaiveBayes")):
        assert type(sentiment.sentiment_model(spark, medium, name).stages[-1]).__name__.startswith(kind)


def test_released_model_is_used_from_then_on(spark, medium):
    before = sentiment.sentiment_model(spark, medium)
    report = {r.approach: r for r in sentiment_search.release_sentiment_model_job(spark, medium).collect()}
    after = sentiment.sentiment_model(spark, medium)
    assert after.uid != before.uid == sentiment.sentiment_model(spark, medium, "trained").uid
    corpus = labelled_corpus(Market(spark, medium).order_reviews, SentimentSettings())
    n = corpus.count()
    positive = corpus.where("label = 1").count() / n
    assert report["final"].n_rows == n == report["cross_validation"].n_rows + report["holdout"].n_rows
    assert report["final"].accuracy > max(positive, 1 - positive)


def test_learning_curve_grows_over_nested_parts(spark, medium):
    rows = sentiment_eval.learning_curve_job(spark, medium).orderBy("fraction").collect()
    assert [r.fraction for r in rows] == [k / 10 for k in range(1, 11)]
    sizes = [r.train_size for r in rows]
    assert sizes == sorted(set(sizes))
    train = labelled_corpus(Market(spark, medium).order_reviews, SentimentSettings()).where("split = 'train'").count()
    assert sizes[-1] == 0.8 * train
    assert all(0.5 < r.val_mean <= 1 and r.val_std >= 0 for r in rows) and rows[-1].val_mean > rows[0].val_mean


def test_reports_keep_their_laws(spark, medium):
    folds = {r.fold: r for r in sentiment_eval.cross_validated_metrics_job(spark, medium).collect()}
    assert sorted(folds) == [0, 1, 2, 3, 4, 5] and folds[0].auc > 0.7
    assert folds[0].n_rows == sum(folds[k].n_rows for k in range(1, 6))
    assert folds[0].accuracy == pytest.approx(sum(folds[k].accuracy for k in range(1, 6)) / 5, abs=1e-4)
    assert sentiment_eval.fit_naive_bayes_sentiment_job(spark, medium).first().auc > 0.6
    report = sentiment_eval.model_report_job(spark, medium).collect()
    assert sorted((r.model, r.approach) for r in report) == sorted(
        (m, a) for m in ("logistic_regression", "gaussian_naive_bayes") for a in ("cross_validation", "test"))
    assert all(r.anomesdia == r.anomesdia_datetime.strftime("%Y%m%d") and r.total_time > 0 for r in report)


def test_term_importances(spark, medium):
    terms = sentiment.sentiment_model(spark, medium, "trained").stages[1].vocabulary
    kept = sentiment_eval.keep_top_features_job(spark, medium, k=7).orderBy("position").collect()
    weights = [abs(w) for w in sentiment.sentiment_model(spark, medium, "trained").stages[-1].coefficients.toArray()]
    assert [(r.term, r.importance) for r in kept] == [(terms[r.position], weights[r.position]) for r in kept] and len(kept) == 7
    assert min(r.importance for r in kept) >= max(w for i, w in enumerate(weights) if i not in {r.position for r in kept})
    ranked = sentiment_eval.feature_importance_job(spark, medium).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, min(30, len(terms)) + 1)) and {r.term for r in ranked} <= set(terms)
    assert all(a.importance >= b.importance >= 0 for a, b in zip(ranked, ranked[1:]))


def test_tuned_model_is_published_and_scores_reviews(spark, medium):
    before = sentiment.sentiment_model(spark, medium).uid
    grid = sentiment_eval.tune_sentiment_vectorizer_job(spark, medium, ((500, 7, 0.4), (5, 7, 0.4))).orderBy("rank").collect()
    assert [r["rank"] for r in grid] == [1, 2] and grid[0].mean_f1 >= grid[1].mean_f1 > 0
    assert sentiment.sentiment_model(spark, medium).uid != before
    own = sentiment.score_review_sentiment_job(spark, medium)
    right = own.where((F.col("sentiment") == 1) == (F.col("review_score") >= 4)).count()
    assert right >= 0.8 * own.count() and own.where("confidence NOT BETWEEN 50 AND 100").count() == 0
    by = sentiment.external_sentiment_accuracy_job(spark, medium).collect()
    assert all(r.accuracy == (r.true_positive + r.true_negative) / r.n_reviews for r in by) and by
