"""Mix text sources to target weights, each source cut at its exact budget of words.

Rows get a hash-random key and are range-sorted by (source, key). Running sums of their sizes are
taken in parallel slices, and each source is cut where its running sum meets the budget. A budget
above the source's own size repeats the whole source first. The cut is a key per source, so the
texts themselves are neither sorted nor shuffled to decide what stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.session import cut_lineage
from feira.sources.tables import table_path

WEIGHT_CYCLE = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
RESULT = ("source_size", "target", "taken")

_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The targets sum to ``share`` of all sizes and follow the weights; none exceeds
    ``most_repeats`` times its source, and what that cuts off is shared again by weight. Sources fill
    up in the order of their limit per weight, so the common level follows from two running sums over
    the table of sources, which has one row each.
    """
    whole, order = Window.partitionBy(), Window.orderBy(F.col("_limit") / F.col("weight"), "_place")
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(order.rowsBetween(*_BEFORE)), F.lit(0.0))) / \
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumns({"_limit": F.col("source_size") * F.lit(float(most_repeats)),
                               "_total": F.sum("source_size").over(whole) * F.lit(float(share)),
                               "_place": F.xxhash64("source")})
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level")))
                        .over(whole))
            .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_total", "_place", "_level"))


def cycled_weights(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of the cycle in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*map(F.lit, cycle))[place % len(cycle)].cast("double"))


def mix_sources(docs: DataFrame, size: Column, weigh=cycled_weights, id_col: str = "doc_id",
                source_col: str = "source", share: float = SHARE, most_repeats: float = MOST_REPEATS,
                seed: int = 17) -> DataFrame:
    """Every input row with ``source_size``, ``target`` and ``taken``, the words that the mix takes of it.

    ``weigh`` adds ``weight`` to the table of (source, source_size). Each source's taken words sum to
    its target, rounded. Whole repeats count in full; the row at the cut gives its first words only. Rows with
    the same id and source share a key and are cut in proportion. A null source is a source, a null id
    is an id. Input columns named like a result column are replaced. Reruns agree.
    """
    docs = docs.drop(*RESULT)
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(source_col).alias("source"), key.alias("key"), size.alias("size"))
    ordered = (rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
               .repartitionByRange(F.col("source").asc_nulls_last(), "key")
               .withColumn("slice", F.spark_partition_id()))
    ordered = cut_lineage(ordered)      # so that totals and running sums see the same slices
    slices = ordered.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_source = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(by_source.rowsBetween(*_BEFORE)), F.lit(0)))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    plan = (source_targets(weigh(sizes), share, most_repeats)
            .withColumn("_budget", F.round("target").cast("long"))
            .withColumn("_repeats", F.when(F.col("source_size") > 0, F.floor(F.col("_budget") / F.col("source_size"))).otherwise(0))
            .withColumn("_rest", F.col("_budget") - F.col("_repeats") * F.col("source_size"))
            .drop("weight", "_budget").withColumnRenamed("source", "_source"))
    # Only the slice in which a source's running sum meets its budget has to be sorted.
    cut_slice = (slices.join(plan, F.col("source").eqNullSafe(F.col("_source")))
                 .where((F.col("before") < F.col("_rest")) & (F.col("before") + F.col("slice_size") >= F.col("_rest")))
                 .select(F.col("source").alias("_of"), F.col("slice").alias("_in"), "before", "_rest"))
    inside = Window.partitionBy("source").orderBy("key").rowsBetween(*_BEFORE)
    cuts = (ordered.join(cut_slice, F.col("source").eqNullSafe(F.col("_of")) & (F.col("slice") == F.col("_in")))
            .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .where((F.col("start") < F.col("_rest")) & (F.col("start") + F.col("size") >= F.col("_rest")))
            .select(F.col("source").alias("_of"), F.col("key").alias("_cut"), F.col("size").alias("_cut_size"),
                    (F.col("_rest") - F.col("start")).alias("_cut_taken")))
    plan = cut_lineage(plan.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"))
    own = docs.withColumns({"_size": size, "_key": key})
    last = (F.when(F.col("_key") < F.col("_cut"), F.col("_size"))
            .when(F.col("_key") == F.col("_cut"), F.expr("_size * _cut_taken div _cut_size")).otherwise(0))
    return (own.join(plan, own[source_col].eqNullSafe(plan["_source"]))
            .withColumn("taken", (F.col("_repeats") * F.col("_size") + last).cast("long"))
            .select(*docs.columns, "source_size", "target", "taken"))


def repeat_taken(mixed: DataFrame, size: Column, text_col: str = "text") -> DataFrame:
    """The mixed corpus: each row as often as it is taken, and once more with the first words still due."""
    words = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    repeats = F.when(size > 0, F.floor(F.col("taken") / size)).otherwise(0).cast("int")
    sized = mixed.withColumns({"_repeats": repeats, "_due": (F.col("taken") - repeats * size).cast("int")})
    # Copy 0 is the cut one, copies 1, 2, ... are whole.
    first = F.when(F.col("_due") > 0, 0).otherwise(1)
    return (sized.where("taken > 0").withColumn("_copy", F.explode(F.sequence(first, F.col("_repeats"))))
            .withColumn(text_col, F.when(F.col("_copy") > 0, F.col(text_col))
                        .otherwise(F.array_join(F.slice(words, 1, F.col("_due")), "")))
            .drop("_repeats", "_due", "_copy"))


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mixture takes of each document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")
