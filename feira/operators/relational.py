"""Relational building blocks: de-duplication rules, shares, rankings and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def drop_all_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove every copy of a row that occurs more than once (nulls compare equal).

    Unlike ``distinct`` no copy survives, so two identical units of one order vanish.
    One aggregation keyed on the compared columns; partial counts are combined
    map-side before the shuffle.
    """
    cols = list(cols or df.columns)
    kept = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")).where("__copies = 1")
    return kept.select(*cols)


def share_of_total(value, by: Sequence[str] = (), scale: int | None = None) -> Column:
    """100 * value / sum(value) within ``by`` (or over all rows), as a double.

    Meant for already aggregated rows; optional half-to-even rounding.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    out = F.lit(100.0) * F.try_divide(v.cast("double"), F.sum(v).over(w).cast("double"))
    return F.bround(out, scale) if scale is not None else out


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group after sorting; the ordering must end with a key.

    Spark plans this as a ``WindowGroupLimit`` below the window, so each task keeps
    only its running top ``n`` per group before the final rank.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def extremes(df: DataFrame, key: str, k: int, positive_only: bool = False) -> DataFrame:
    """The ``k`` highest and lowest keys per metric of ``(key, metric, value)`` rows, with the
    metric's mean over all keys. ``positive_only`` keeps keys without any value off the bottom.

    For already aggregated rows: each metric is ranked in one task.
    """
    metric = Window.partitionBy("metric")
    listed = F.col("value") > 0 if positive_only else F.lit(True)
    ranked = df.select(
        "metric", key, "value", F.avg("value").over(metric).alias("metric_mean"), listed.alias("__listed"),
        F.row_number().over(metric.orderBy(F.desc("value"), F.asc(key))).alias("top"),
        F.row_number().over(metric.orderBy(F.desc(listed), F.asc("value"), F.asc(key))).alias("bottom"))
    sides = ranked.unpivot(["metric", key, "value", "metric_mean", "__listed"], ["top", "bottom"], "side", "rank")
    return sides.where((F.col("rank") <= k) & ((F.col("side") == "top") | F.col("__listed"))).select(
        "metric", "side", F.col("rank").cast("int"), key, "value", "metric_mean")


def lookup(df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a lookup table (translations, aliases, display names).

    No broadcast hint: Spark broadcasts the table when its measured size is under the
    session's broadcast threshold (from file sizes when planning, from the shuffled
    size under adaptive execution) and joins it normally otherwise.
    """
    return df.join(table, on, how)


def translate(df: DataFrame, translation: DataFrame, key: str, value: str, out: str,
              table_key: str | None = None) -> DataFrame:
    """Attach a translated name, falling back to the key itself when it has none."""
    t = translation.select(F.col(table_key or key).alias("__k"), F.col(value).alias("__v")).dropDuplicates(["__k"])
    joined = df.join(t, F.col(key) == F.col("__k"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__v"), F.col(key))).drop("__k", "__v")


def map_values(c, mapping: dict, default=None, strict: bool = False) -> Column:
    """Dictionary recode of a column. A value missing from the mapping gives ``default``, or with ``strict`` an error; null stays null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    col = F.col(c) if isinstance(c, str) else c
    table = F.create_map(*pairs)
    if strict:
        unknown = F.raise_error(F.concat(F.lit("no mapping for "), col.cast("string")))
        return F.when(col.isNull() | F.map_contains_key(table, F.coalesce(col, F.lit(next(iter(mapping))))), F.try_element_at(table, col)).otherwise(unknown)
    out = F.try_element_at(table, col)
    return F.coalesce(out, F.lit(default)) if default is not None else out


def binary_target(df: DataFrame, column: str, positive, out: str = "target") -> DataFrame:
    """Replace a column by 1 where it has the positive value and 0 elsewhere, nulls included."""
    return df.withColumn(out, F.col(column).eqNullSafe(F.lit(positive)).cast("int")).drop(*({column} - {out}))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name and replace inner spaces with ``_``; two
    names that become equal are an error rather than a silent overwrite."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after normalising: {clashes}")
    return df.toDF(*names)


def split_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text columns and all other columns of a table, as two projections."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType))]
    other = [c for c in df.columns if c not in text]
    return df.select(*[F.col(f"`{c}`") for c in text]), df.select(*[F.col(f"`{c}`") for c in other])


def pivot_table(df: DataFrame, index: Sequence[str], column: str, value: str, agg: str = "mean",
                values: Sequence | None = None, fill=None) -> DataFrame:
    """Long to wide: one row per ``index`` value, one column per ``column`` value holding the
    ``agg`` (mean, sum, count, count_distinct, min or max) of ``value``. Rows with a null
    pivot value are left out. Passing ``values`` fixes the output columns and saves the
    extra pass that finds them."""
    funcs = {"mean": F.avg, "sum": F.sum, "count": F.count, "count_distinct": F.countDistinct,
             "min": F.min, "max": F.max}
    grouped = df.where(F.col(column).isNotNull()).groupBy(*index)
    grouped = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    out = grouped.agg(funcs[agg](value))
    return out.na.fill(fill) if fill is not None else out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (ties broken by the
    remaining columns). An aggregation, so each task keeps one candidate per key and a
    hot key never sends its rows to a single sort."""
    rest = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__{c}") for c in rest]))
    picked = df.groupBy(*keys).agg(best.alias("__best"))
    return picked.select(*keys, *[F.col(f"__best.__{c}").alias(c) for c in rest])
