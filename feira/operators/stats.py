"""Descriptive statistics as aggregations: box statistics, histograms, letter values,
kernel densities and guarded correlations.

Every function is a grouped aggregation (partial then final), followed where needed
by attaching the per-group summary to the values; no group is collected to the
driver or to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.cumulative import running_sums


def _attach(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's summary to its rows: by a join, or as a subquery if all rows are one group."""
    if by:
        return df.join(summary, list(by), "inner")
    return df.withColumn("__summary", summary.select(F.struct("*")).scalar()).select("*", "__summary.*").drop("__summary")


def ranked_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Distinct values ``__v`` per group with their count ``__n``, the group's size ``__size`` and
    the value's positions in the sorted group, from ``__from`` up to, not including, ``__to``."""
    values = df.select(*by, F.col(value).cast("double").alias("__v")).where("__v IS NOT NULL")
    counts = values.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__n"))
    summed = running_sums(counts, [*by, "__v"], ["__n"], prefix="__upto")
    groups = summed.groupBy(*by).agg(F.min(F.col("__upto__n") - F.col("__n")).alias("__start"),
                                     F.sum("__n").alias("__size"))
    to = F.col("__upto__n") - F.col("__start")
    return _attach(summed, groups, by).select(*by, "__v", "__n", "__size", (to - F.col("__n")).alias("__from"),
                                              to.alias("__to"))


def quantiles(ranked: DataFrame, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Named quantiles of ``ranked_values`` at (n - 1) * p with linear interpolation, and the count ``n``."""
    def at(position):
        return F.max(F.when((F.col("__from") <= position) & (position < F.col("__to")), F.col("__v")))

    found = []
    for name, p in probs.items():
        position = (F.col("__size") - 1) * F.lit(float(p))
        low, high = at(F.floor(position)), at(F.ceil(position))
        found.append((low + (high - low) * F.max(position - F.floor(position))).alias(name))
    return ranked.groupBy(*by).agg(F.sum("__n").alias("n"), *found)


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), count_name: str = "n") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count per group.

    whisker_low is the smallest value at least q1 - 1.5 IQR, whisker_high the largest at
    most q3 + 1.5 IQR; values outside those fences are outliers.
    """
    ranked = ranked_values(df, value, by)
    boxes = quantiles(ranked, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumnRenamed("n", count_name)
    columns = [count_name, "q1", "median", "q3"]
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v, low, high = F.col("__v"), F.col("q1") - reach, F.col("q3") + reach
    return _attach(ranked, boxes, by).groupBy(*by, *columns).agg(
        F.min(F.when(v >= low, v)).alias("whisker_low"), F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < low) | (v > high), F.col("__n"))), F.lit(0)).alias("n_outliers"))


def histogram(df: DataFrame, value: str, width: float, by: Sequence[str] = (), integer: bool = False) -> DataFrame:
    """Counts in fixed-width bins starting at the group's minimum, empty bins included.

    Bins are [m + i w, m + (i + 1) w) for i = 0 .. B - 1 with B = max(1, ceil((M - m) / w));
    the maximum falls in the last bin. Output: by..., bin_index, bin_start, bin_end, n.
    """
    v = F.col(value) if integer else F.col(value).cast("double")
    vals = df.select(*by, v.alias("__v")).where(F.col("__v").isNotNull())
    w = F.lit(width)
    bounds = vals.groupBy(*by).agg(F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    bounds = bounds.withColumn(
        "__B", F.greatest(F.lit(1), F.ceil((F.col("__max") - F.col("__min")) / w).cast("int")))
    binned = _attach(vals, bounds, by)
    binned = binned.withColumn(
        "bin_index", F.least(F.floor((F.col("__v") - F.col("__min")) / w).cast("int"), F.col("__B") - 1))
    counts = binned.groupBy(*by, "bin_index").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*by, "__min", F.explode(F.sequence(F.lit(0), F.col("__B") - 1)).alias("bin_index"))
    start = F.col("__min") + F.col("bin_index") * w
    end = F.col("__min") + (F.col("bin_index") + 1) * w
    if integer:
        start, end = start.cast("int"), end.cast("int")
    out = (grid.join(counts, [*by, "bin_index"], "left")
           .select(*by, "bin_index", start.alias("bin_start"), end.alias("bin_end"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return out


def letter_values(df: DataFrame, value: str, by: Sequence[str], depth: int = 5) -> DataFrame:
    """Letter-value quantiles p = 2^-d and 1 - p for d = 1 .. depth, per group (long form)."""
    probs = {}
    for d in range(1, depth + 1):
        probs |= {f"lower{d}": 2.0 ** -d, f"upper{d}": 1.0 - 2.0 ** -d}
    rows = F.explode(F.array(*[
        F.struct(F.lit(d).alias("depth"), F.lit(2.0 ** -d).alias("p"), F.col(f"lower{d}").alias("lower"),
                 F.col(f"upper{d}").alias("upper"))
        for d in range(1, depth + 1)]))
    return quantiles(ranked_values(df, value, by), by, probs).select(*by, rows.alias("__r")).select(*by, "__r.*")


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density per group with Scott's bandwidth h = s * n^(-1/5).

    The grid has ``points`` evenly spaced positions from min - 3h to max + 3h. Groups with
    fewer than two values or zero spread give no rows. The per-group moments are joined
    to the distinct values, each contributes (times its count) to every grid point, and
    the contributions are summed by (group, point): work grows with distinct values x
    points, state stays per group.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    mom = (vals.groupBy(*by)
           .agg(F.count("__x").alias("__n"), F.stddev_samp("__x").alias("__s"),
                F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
           .where((F.col("__n") >= 2) & (F.col("__s") > 0))
           .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    # Equal values contribute alike, so each distinct value is evaluated once, weighted by its count.
    distinct_vals = vals.groupBy(*by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    step = (F.col("__hi") - F.col("__lo") + 6 * F.col("__h")) / (points - 1)
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.col("__lo") - 3 * F.col("__h") + i * step)
    contrib = _attach(distinct_vals, mom, by).select(
        *by, "__x", "__c", "__n", "__h", F.posexplode(grid).alias("point", "x"))
    z = (F.col("x") - F.col("__x")) / F.col("__h")
    dens = contrib.groupBy(*by, "point", "x", "__n", "__h").agg(
        F.sum(F.col("__c") * F.exp(-0.5 * z * z) * _INV_SQRT_2PI).alias("__k"))
    out = dens.select(*by, F.col("point").cast("int"), "x",
                      (F.col("__k") / (F.col("__n") * F.col("__h"))).alias("density"))
    return out


def pearson(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are non-null; null for constant columns or n < 2."""
    x = F.col(a).cast("double")
    y = F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    n = F.count(xs)
    cov = F.covar_pop(xs, ys)
    vx = F.var_pop(xs)
    vy = F.var_pop(ys)
    return F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(cov, F.sqrt(vx * vy)))
