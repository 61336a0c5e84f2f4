"""Row numbering within groups that may be very large.

``row_number()`` over ``Window.partitionBy(key)`` sends each group to one task. When a
single key holds a large share of all rows (one buyer with very many orders, one hot
seller), that task becomes the job. ``sequence_number`` cuts all rows into slices along
(key, order), numbers the slices in parallel, and shifts a group that began in an
earlier slice by its rows there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.cumulative import in_slices


def sequence_number(df: DataFrame, by: Sequence[str], order: Sequence, out: str = "seq",
                    slices: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group under ``order``.

    ``order`` must be a total order within a group (end it with a unique key), so the
    numbering is deterministic.
    """
    keys = [F.col(c) for c in by]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rows = in_slices(df, [*keys, *order_cols], slices).withColumn("__group", F.struct(*keys))
    # Only the first group of a slice can have begun earlier: at most one group per slice is counted.
    split = rows.groupBy("__slice").agg(F.min("__group").alias("__first")).select("__first").distinct()
    counts = rows.join(split, F.col("__group").eqNullSafe(F.col("__first")), "left_semi").groupBy(
        F.col("__slice").alias("__s"), F.col("__group").alias("__g")).agg(F.count(F.lit(1)).alias("__c"))
    earlier = Window.partitionBy("__g").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__s", "__g", F.sum("__c").over(earlier).alias("__before"))
    local = F.row_number().over(Window.partitionBy("__slice", *by).orderBy(*order_cols))
    numbered = rows.withColumn("__local", local).join(
        offsets, (F.col("__slice") == F.col("__s")) & F.col("__group").eqNullSafe(F.col("__g")), "left")
    return numbered.select(*df.columns, (F.col("__local") + F.coalesce("__before", F.lit(0))).cast("int").alias(out))
