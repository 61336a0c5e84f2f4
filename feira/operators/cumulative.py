"""Running totals over a global order, computed in parallel slices.

A window ``orderBy`` without ``partitionBy`` moves every row into one task. Here the
rows are range-partitioned on the order key, each slice computes its local running
totals with a window, and the totals of earlier slices (one small row per slice) are
added as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.session import cut_lineage


def in_slices(df: DataFrame, order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """Rows with ``__slice``, numbered along ``order``; by default as many as Spark finds fit.

    The slices are stored once, so that every later step sees the same ones even if a task is re-run.
    """
    ranged = df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order)
    return cut_lineage(ranged.withColumn("__slice", F.spark_partition_id()))


def running_sums(df: DataFrame, order: Sequence, values: Sequence[str], prefix: str = "cum_",
                 slices: int | None = None) -> DataFrame:
    """Add ``prefix + v``: the inclusive running sum of each ``v`` under ``order``.

    ``order`` must be a total order (unique keys) so the result is deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sliced = in_slices(df, order_cols, slices)
    local_w = Window.partitionBy("__slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    local = sliced.select("*", *[F.sum(v).over(local_w).alias("__l_" + v) for v in values])
    totals = sliced.groupBy("__slice").agg(*[F.sum(v).alias("__t_" + v) for v in values])
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__slice", *[F.coalesce(F.sum("__t_" + v).over(before), F.lit(0)).alias("__o_" + v)
                                         for v in values])
    out = local.join(offsets, "__slice", "inner")
    return out.select(*df.columns, *[(F.col("__l_" + v) + F.col("__o_" + v)).alias(prefix + v) for v in values])
