"""Binary classification metrics over scored rows, for class 1.

Inputs are DataFrames with an integer ``label`` (0/1), a ``prediction`` (0/1) and/or a
numeric ``score``. Counts are conditional aggregates; the exact AUC and the ROC curve
aggregate by distinct score first and take running sums in parallel slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.cumulative import running_sums


def _r4(c):
    return F.bround(c, 4)


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: tuple = ()) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def threshold_metrics(counts: DataFrame, rounded: bool = True, by: tuple = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from tp/fp/fn/tn; null when undefined."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    acc = F.try_divide(tp + tn, tp + fp + fn + tn)
    prec = F.try_divide(tp, tp + fp)
    rec = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(2 * tp, 2 * tp + fp + fn)
    r = _r4 if rounded else (lambda c: c)
    return counts.select(*by, "n_rows", r(acc).alias("accuracy"), r(prec).alias("precision"),
                         r(rec).alias("recall"), r(f1).alias("f1"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def exact_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row, column ``auc``: the chance that a random positive scores above a random
    negative, ties counting one half; null without positives or negatives."""
    per = running_sums(score_counts(scored, label, score), ["score"], ["neg"])
    agg = per.agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("__u"),
                  F.sum("pos").alias("__p"), F.sum("neg").alias("__n"))
    return agg.select(F.try_divide(F.col("__u"), F.col("__p").cast("double") * F.col("__n")).alias("auc"))


def binary_report(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  score: str | None = "score") -> DataFrame:
    """One row: n_rows, accuracy, precision, recall, f1 and exact AUC (4 decimals)."""
    m = threshold_metrics(confusion_counts(scored, label, prediction))
    if score is None:
        return m.withColumn("auc", F.lit(None).cast("double"))
    auc = exact_auc(scored, label, score).select("auc").scalar()
    return m.withColumn("auc", _r4(auc))


def roc_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False- and true-positive rates at every distinct score threshold (score >= s)."""
    per = score_counts(scored, label, score)
    cum = running_sums(per, [F.desc("score")], ["pos", "neg"])
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_all = totals.select("P").scalar().cast("double")
    n_all = totals.select("N").scalar().cast("double")
    ok = (p_all > 0) & (n_all > 0)
    return cum.select(F.col("score").cast("double").alias("threshold"),
                      (F.col("pos") + F.col("neg")).alias("n_at_threshold"),
                      F.when(ok, F.col("cum_neg") / n_all).alias("fpr"),
                      F.when(ok, F.col("cum_pos") / p_all).alias("tpr"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (label, prediction) with counts (0 allowed) and percent of the label's rows."""
    c = confusion_counts(scored, label, prediction)
    cells = F.explode(F.array(*[
        F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(name).alias("n_rows"),
                 F.col(row_total).alias("__tot"))
        for y, p, name, row_total in ((0, 0, "tn", "__neg"), (0, 1, "fp", "__neg"), (1, 0, "fn", "__pos"),
                                      (1, 1, "tp", "__pos"))]))
    c = c.withColumn("__neg", F.col("tn") + F.col("fp")).withColumn("__pos", F.col("tp") + F.col("fn"))
    out = c.select(cells.alias("x")).select("x.*")
    return out.select("label", "prediction", "n_rows",
                      F.when(F.col("__tot") > 0, 100.0 * F.col("n_rows") / F.col("__tot")).alias("pct_of_label"))


def score_bins(scored: DataFrame, width: float = 0.1, label: str = "label", score: str = "score") -> DataFrame:
    """Count and share of each class per right-closed score bin (ceil(score / width), exact decimals)."""
    w = F.lit(str(width)).cast("decimal(20,10)")
    b = F.ceil(F.col(score).cast("decimal(20,10)") / w).cast("int")
    binned = scored.select(b.alias("bin"), F.col(label).alias("__y")).where(F.col("bin") >= 1)
    per = binned.groupBy("bin").agg(F.count_if(F.col("__y") == 0).alias("n0"), F.count_if(F.col("__y") == 1).alias("n1"))
    rows = F.explode(F.array(F.struct(F.lit(0).alias("label"), F.col("n0").alias("n_rows")),
                             F.struct(F.lit(1).alias("label"), F.col("n1").alias("n_rows"))))
    out = per.select("bin", (F.col("n0") + F.col("n1")).alias("__t"), rows.alias("x"))
    return out.select("bin", ((F.col("bin") - 1) * w).cast("double").alias("bin_low"),
                      (F.col("bin") * w).cast("double").alias("bin_high"),
                      F.col("x.label").alias("label"), F.col("x.n_rows").alias("n_rows"),
                      (100.0 * F.col("x.n_rows") / F.col("__t")).alias("pct_in_bin"))
