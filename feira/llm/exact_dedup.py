"""Exact duplicates by distributed radix partitioning: texts are split by successive bytes.

The bytes compared are a text's length followed by the text without white space. Each level
splits every remaining group by its next bytes (32, then eight times as many each time). A group
of one is unique and leaves; a group whose texts have ended holds equal texts. Members are only
ever compared by their own bytes, so no digest can confuse two texts.

Levels aggregate before they shuffle, so a group that holds a large share of all rows is counted
in every task, and the joins back to the rows are ordinary ones that Spark splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import cut_lineage
from feira.sources.tables import table_path

FIRST_DIGIT = 32
GROWTH = 8
RESULT = ("keep_id", "group_size", "kept")


def without_spaces(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they agree after deleting white space; null counts as empty. Of equal
    texts the one with most characters stays, then the smallest id (a null id comes last); of
    fully repeated rows one stays. Input columns named like a result column are replaced. An empty
    table gives an empty result.
    """
    docs = docs.drop(*RESULT)
    columns = docs.columns
    body = F.encode(without_spaces(F.col(text_col)), "UTF-8")
    keyed = docs.withColumns({"_radix_length": F.length(body), "_radix_digit": F.substring(body, 1, FIRST_DIGIT)})
    groups = _shared(keyed, ["_radix_length", "_radix_digit"])
    on = ["_radix_length", "_radix_digit"]
    unique = (keyed.join(groups, on, "left_anti")
              .select(*columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                      F.lit(True).alias("kept")))
    level = cut_lineage(keyed.join(groups, on).drop("_radix_digit")
                        .withColumn("_radix_row", F.monotonically_increasing_id()))
    at, width, results = FIRST_DIGIT, FIRST_DIGIT * GROWTH, [unique]
    while True:
        results.append(_equal_texts(level.where(F.col("_radix_length") <= at), columns, id_col, text_col))
        rest = level.where(F.col("_radix_length") > at)
        if rest.isEmpty():
            break
        digits = (rest.withColumnRenamed("_radix_group", "_radix_parent")
                  .withColumn("_radix_digit", F.substring(body, at + 1, width)))
        groups = _shared(digits, ["_radix_parent", "_radix_digit"])
        split = cut_lineage(digits.join(groups, ["_radix_parent", "_radix_digit"], "left")
                            .drop("_radix_parent", "_radix_digit"))
        results.append(split.where(F.col("_radix_group").isNull())
                       .select(*columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                               F.lit(True).alias("kept")))
        level = split.where(F.col("_radix_group").isNotNull())
        at, width = at + width, width * GROWTH
    marked = results[0]
    for part in results[1:]:
        marked = marked.unionByName(part)
    return marked


def _shared(rows: DataFrame, key: list[str]) -> DataFrame:
    """The keys that several rows have, each with a number of its own."""
    return cut_lineage(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
                       .withColumn("_radix_group", F.monotonically_increasing_id()))


def _equal_texts(level: DataFrame, columns: list[str], id_col: str, text_col: str) -> DataFrame:
    rank = F.struct((-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("chars"),
                    F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_radix_row").alias("row"))
    best = (level.groupBy("_radix_group").agg(F.min(rank).alias("_best"), F.count(F.lit(1)).alias("group_size")))
    return (level.join(best, "_radix_group")
            .select(*columns, F.col("_best.id").alias("keep_id"), "group_size",
                    (F.col("_best.row") == F.col("_radix_row")).alias("kept")))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts, for all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256"))
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
