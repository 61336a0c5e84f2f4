"""Work is dealt out by what it costs, and steps that several results need run once."""

import math

from feira.plans import delivery, geo, sentiment_model
from feira.plans.sentiment_model import preparation_stage, store_terms
from feira.sources.tables import Market


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_prepared_in_parts_of_bounded_length(spark, small, monkeypatch):
    monkeypatch.setattr(sentiment_model, "TEXTS_PER_TASK", 10)
    # Texts made up for the test.
    rows = spark.createDataFrame([(f"produto numero {i} chegou bem", i % 2) for i in range(95)], "text string, label int").coalesce(1)
    stored = store_terms(preparation_stage(Market(spark, small).stem_rules), rows)
    assert stored.rdd.getNumPartitions() == math.ceil(95 / 10)
    assert stored.count() == 95 and stored.columns == ["label", "terms"]
    # Tables of a single part would be joined into one task by a union.
    few = store_terms(preparation_stage(Market(spark, small).stem_rules), rows.limit(3))
    assert few.union(few).rdd.getNumPartitions() == 4


def test_fits_sum_large_training_tables_in_few_tasks(spark):
    rows = spark.createDataFrame([(0, 1.0), (1, 2.0)], "label int, features double")
    # A fit sums over all parts in each of its iterations; a single part needs no further stage for that.
    assert sentiment_model.balanced_weights(rows, {0: 90_000, 1: 210_000}).rdd.getNumPartitions() == 1
    assert sentiment_model.balanced_weights(rows, {0: 900_000, 1: 2_100_000}).rdd.getNumPartitions() == 10


def test_delivery_histogram_builds_the_facts_once(spark, small):
    assert "freight_value" not in _plan(delivery.delivery_time_histogram(Market(spark, small)))


def test_category_spread_builds_the_facts_once(spark, small):
    assert "freight_value" not in _plan(delivery.category_delivery_spread(Market(spark, small)))


def test_cluster_fits_share_stored_points_and_keep_them_decoded(spark, small, monkeypatch):
    points, fit = [], geo.fit_kmeans
    monkeypatch.setattr(geo, "fit_kmeans", lambda pts, *settings: points.append(pts) or fit(pts, *settings))
    assert geo.kmeans_elbow(Market(spark, small).geolocation, 2, 3).count() == 2
    # A fit keeps its points in memory by itself only when they come from a table that isn't cached.
    assert [p.storageLevel.useMemory for p in points] == [False, False]
    assert not any("Aggregate" in _plan(p) for p in points)
