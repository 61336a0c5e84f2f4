"""Operators checked against brute force, exact examples and invariants.

Texts and rows below are made up for the tests.
"""

import datetime as dt
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feira.functions.calendar import working_days
from feira.functions.text import clean_text, tokens
from feira.operators.classification import confusion_matrix, exact_auc, roc_points, score_bins
from feira.operators.cumulative import running_sums
from feira.operators.sequence import sequence_number
from feira.operators.stats import box_stats, histogram, kernel_density
from feira.operators.stemming import load_rules, stem_tokens_sql
from feira.plans.review_text import label_reviews, ngram_expr, split_train_test
from feira.sources.files import read_csv, write_csv
from feira.sources.tables import SCHEMAS

from table_helpers import sf_dir


def test_cleaning_examples(spark):
    texts = ["Não chegou 12/03/2018, paguei R$ 59,90!", "R$ 50", "año", "Ótimo\r\nproduto  ", "veja https://x.com/a#b"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(clean_text("m")).collect()]
    assert got == [" negação chegou data paguei dinheiro", "R numero", "a negação o", "Ótimo produto",
                   "veja link b"]


def test_tokens_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("Muito BOM muito bom e de a",), ("",)], "m string")
    assert [r[0] for r in df.select(tokens("m")).collect()] == [["muito", "bom", "muito", "bom"], []]


def test_stemming_examples(spark):
    rules = load_rules(spark.read.parquet(os.path.join(sf_dir("sf0.001"), "stem_rules.parquet")))
    df = spark.createDataFrame([(["casinha", "janela", "alunos", "mais", "s"],)], "t array<string>")
    assert df.select(F.expr(stem_tokens_sql("t", rules))).first()[0] == ["cas", "janel", "alun", "mai", "s"]


def test_label_threshold_is_a_parameter(spark, tmp_path):
    df = spark.createDataFrame([("ok", 3), ("bom", 5), (None, 1)], "review_comment_message string, review_score smallint")
    assert {tuple(r) for r in label_reviews(df).collect()} == {("ok", 0), ("bom", 1)}
    assert {tuple(r) for r in label_reviews(df, positive_from=3).collect()} == {("ok", 1), ("bom", 1)}


def test_ngrams_include_the_last_one(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],)], "t array<string>")
    assert [r[0] for r in df.select(ngram_expr("t", 2)).collect()] == [["a b", "b c"], []]


def test_split_is_stable_under_repartitioning(spark):
    rows = [(f"m{i}", i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "review_comment_message string, label int").withColumn("review_score", F.lit(5))
    a = {tuple(r) for r in split_train_test(df.repartition(7)).collect()}
    b = {tuple(r) for r in split_train_test(df.repartition(3).orderBy(F.rand(1))).collect()}
    assert a == b
    share = sum(1 for r in a if r[2] == "test") / len(a)
    assert 0.18 <= share <= 0.22


@settings(max_examples=60, deadline=None)
@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.integers(-60, 60))
def test_working_days_match_numpy(spark, start, delta):
    end = start + dt.timedelta(days=delta)
    got = spark.range(1).select(working_days(F.lit(start), F.lit(end))).first()[0]
    expected = int(np.busday_count(start, end)) if end >= start else -int(
        np.busday_count(end + dt.timedelta(days=1), start + dt.timedelta(days=1)))
    assert got == expected


def test_sequence_number_splits_hot_groups_exactly(spark):
    rows = [("hot", i * 7 % 101, f"o{i:03d}") for i in range(101)] + [("cold", i, f"c{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "k string, ts int, id string")
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("ts", "id")))
    split = sequence_number(df, ["k"], ["ts", "id"], "seq", slices=9)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def test_running_sums_in_slices_equal_one_window(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "k int, v int")
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.withColumn("cum_v", F.sum("v").over(w))
    sliced = running_sums(df, ["k"], ["v"], slices=7)
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, plain.collect()))


def test_auc_example_and_roc_end(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    assert exact_auc(df).first().auc == pytest.approx(0.875)
    roc = sorted(roc_points(df).collect(), key=lambda r: r.threshold)
    assert (roc[0].fpr, roc[0].tpr) == (1.0, 1.0)


def test_auc_matches_pairwise_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 200)
    scores = np.round(rng.random(200), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "label int, score double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert exact_auc(df).first().auc == pytest.approx(brute)


def test_score_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.1), (1, 0.11)], "label int, score double")
    got = {(r.bin, r.label): r.n_rows for r in score_bins(df, 0.1).collect()}
    assert got == {(1, 0): 0, (1, 1): 1, (2, 0): 0, (2, 1): 1}


def test_confusion_matrix_has_four_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    got = {(r.label, r.prediction): (r.n_rows, r.pct_of_label) for r in confusion_matrix(df).collect()}
    assert got == {(0, 0): (0, 0.0), (0, 1): (1, 100.0), (1, 0): (0, 0.0), (1, 1): (2, 100.0)}


def test_box_stats_match_numpy(spark):
    values = [1, 2, 2, 3, 4, 5, 6, 40, -30]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    r = box_stats(df, "v").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    iqr = q3 - q1
    inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (min(inside), max(inside), len(values) - len(inside))


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    got = [(r.bin_index, r.n) for r in histogram(df, "v", 5.0).orderBy("bin_index").collect()]
    assert got == [(0, 1), (1, 2)]


def test_kernel_density_matches_brute_force(spark):
    xs = [1.0, 2.0, 2.5, 4.0]
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    rows = kernel_density(df, "v", [], points=5).orderBy("point").collect()
    s = np.std(xs, ddof=1)
    h = s * len(xs) ** -0.2
    grid = np.linspace(min(xs) - 3 * h, max(xs) + 3 * h, 5)
    dens = [np.mean(np.exp(-0.5 * ((g - np.array(xs)) / h) ** 2) / np.sqrt(2 * np.pi)) / h for g in grid]
    assert [r.x for r in rows] == pytest.approx(list(grid))
    assert [r.density for r in rows] == pytest.approx(dens)



def test_kernel_density_with_repeats_and_groups_matches_brute_force(spark):
    # Group "a" repeats values and holds a null; group "b" has one value and gives no rows.
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("a", None), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = kernel_density(df, "v", ["g"], points=4).orderBy("g", "point").collect()
    xs = np.array([v for g, v in rows if g == "a" and v is not None])
    h = np.std(xs, ddof=1) * len(xs) ** -0.2
    grid = np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 4)
    dens = [np.mean(np.exp(-0.5 * ((x - xs) / h) ** 2) / np.sqrt(2 * np.pi)) / h for x in grid]
    assert {r.g for r in got} == {"a"}
    assert [r.x for r in got] == pytest.approx(list(grid))
    assert [r.density for r in got] == pytest.approx(dens)


def test_csv_round_trip_keeps_quotes_and_line_breaks(spark, tmp_path):
    rows = [("r1", "o1", 5, 'diz "ótimo"', "linha 1\r\nlinha 2, fim ", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2, 3, 4, 5, 6)),
            ("r2", "o2", 1, None, "", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)),
            ("r3", "o3", 3, "  ", None, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2))]
    df = spark.createDataFrame(rows, SCHEMAS["order_reviews"])
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMAS["order_reviews"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
