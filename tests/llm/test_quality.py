"""Quality scores: rules from trees, and accuracy on labels that the model never saw."""

import os

import pytest
from pyspark.sql import functions as F

from feira.llm.quality import Rule, fit_quality, quality_scores_job, score_quality, text_statistics, tree_rules


def test_paths_of_a_tree_become_rules():
    printed = """RandomForestClassificationModel: uid=x, numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     If (feature 0 <= 0.75)
      Predict: 0.0
     Else (feature 0 > 0.75)
      Predict: 1.0
"""
    assert tree_rules(printed, ["x", "y"]) == [
        Rule((("x", None, 0.5),)), Rule((("x", None, 0.5), ("y", None, 2e-4))), Rule((("x", None, 0.5), ("y", 2e-4, None))),
        Rule((("x", 0.5, None),)), Rule((("x", 0.5, 0.75),)), Rule((("x", 0.75, None),))]


def test_statistics(spark):
    rows = [(1, "Ab ab ab 12!!\nAb."), (2, None), (3, ""), (4, " \n\t "), (5, "x" * 300_000), (6, "same same " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in docs.select("doc_id", *[v.alias(k) for k, v in text_statistics(F.col("text")).items()]).collect()}
    assert found[1].upper == 2 / 17 and found[1].digits == 2 / 17 and found[1].symbols == 3 / 17
    assert found[1].distinct == 4 / 5 and found[1].repeats == 1 / 5 and found[1].lines == 1
    assert found[2][1:] == found[3][1:] == (0.0,) * len(text_statistics(F.col("text")))
    assert found[5].letters == 300_000 and found[6].repeats == 0.5


def test_clear_cases_are_learned(spark):
    # Made-up texts: plain sentences are good, shouting is not.
    rows = [(f"This is sentence {k} of a calm text." * (1 + k % 4), 1, 1.0) for k in range(60)]
    rows += [(f"BUY {k} NOW!!! NOW!!! NOW!!! " * (1 + k % 4), 0, 1.0) for k in range(60)]
    model = fit_quality(spark.createDataFrame(rows, "text string, quality int, stands_for double"))
    docs = spark.createDataFrame([(1, "A new and calm sentence of another text.", 0.0), (2, "GO AWAY!!! AWAY!!! AWAY!!!", 0.0), (3, None, 0.0), (4, "", 0.0)],
                                 "doc_id long, text string, upper double")
    found = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert found[1] > 0.7 > 0.3 > found[2] and found[3] == found[4] and 0 <= found[3] <= 1


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1, 1], 0.98), ([0], 0.02)])
def test_without_both_labels(spark, labels, score):
    rows = spark.createDataFrame([("text", label, 1.0) for label in labels], "text string, quality int, stands_for double")
    docs = spark.createDataFrame([(1, "any")], "doc_id long, text string")
    assert round(score_quality(docs, fit_quality(rows)).first().score, 2) == score
    assert score_quality(docs.limit(0), fit_quality(rows)).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = quality_scores_job(spark, folder).join(labels, "doc_id").where("held_out and quality is not null").collect()
    bad = [r.score for r in found if r.quality == 0]
    good = [r.score for r in found if r.quality == 1]
    assert sum((g > b) + 0.5 * (g == b) for g in good for b in bad) > 0.95 * len(good) * len(bad)
    assert sum(r.predicted == r.quality for r in found) > 0.93 * len(found)
