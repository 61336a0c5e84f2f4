"""File edges: header CSV and JSON readers and writers with lossless text settings,
tagged multi-file reads, and a partitioned JDBC reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that keep text exactly: quoted fields may span lines, inner quotes are
# doubled, surrounding spaces are kept, null and empty text stay distinct, and
# timestamps keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a header CSV folder with the lossless text settings."""
    df.write.mode(mode).options(**{**CSV_OPTIONS, **options}).csv(path)


# On read, an unquoted empty field is null and a quoted empty field ("") is empty text.
# The parser reports the unquoted empty field as this marker, which only matches it.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, columns=None, **options) -> DataFrame:
    """Read a header CSV folder or file with a declared schema (no inference)."""
    opts = {**CSV_OPTIONS, "nullValue": _UNQUOTED_EMPTY, "emptyValue": "", **options}
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.select(*columns) if columns else df


def read_tagged_files(spark: SparkSession, paths, schema: T.StructType, tag: str = "source", fmt: str = "csv",
                      **options) -> DataFrame:
    """One scan over many files, each row tagged with its file's stem (e.g. a category)."""
    reader = spark.read.schema(schema).options(**({**CSV_OPTIONS, **options} if fmt == "csv" else options))
    df = reader.format(fmt).load(paths)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.withColumn(tag, stem)


def write_json(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Whole-table read over JDBC, split into ``partitions`` range queries on a numeric
    column when one is given, so executors read in parallel."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def read_csv_narrowed(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a header CSV with each column in the smallest type that keeps all of its values.

    One aggregation over the file tries 32-bit and 64-bit whole numbers, then 32-bit and 64-bit
    floats; a column with any other value, or without values, stays text. A type counts only if
    every value comes back unchanged, so the result does not depend on the order of the rows.
    """
    opts = {**CSV_OPTIONS, "nullValue": _UNQUOTED_EMPTY, "emptyValue": "", **options}
    raw = spark.read.options(**opts).option("inferSchema", "false").csv(path)
    checks = []
    for i, name in enumerate(raw.columns):
        v = F.col(f"`{name}`")
        number = v.try_cast("double")
        whole = v.rlike(r"^[+-]?[0-9]+$")
        # A 32-bit float keeps a value if its shortest decimal form is still the same number.
        fits = {"int": whole & v.try_cast("int").isNotNull(), "bigint": whole & v.try_cast("bigint").isNotNull(),
                "float": number.cast("float").cast("string").cast("double").eqNullSafe(number) & number.isNotNull(),
                "double": number.isNotNull()}
        checks += [F.bool_and(F.when(v.isNotNull(), ok)).alias(f"{kind}{i}") for kind, ok in fits.items()]
    kept = raw.agg(*checks).first()
    kinds = [next((k for k in ("int", "bigint", "float", "double") if kept[f"{k}{i}"]), "string")
             for i in range(len(raw.columns))]
    return raw.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(raw.columns, kinds)])


def geojson_lookup(spark: SparkSession, path: str, key_property: str, id_property: str | None = None) -> DataFrame:
    """``(key, feature_id)`` pairs of a GeoJSON feature collection, keyed by one property of
    each feature (e.g. a state code), for joining map regions onto a table.

    The id is the feature's own or, if named, one of its properties. The last feature of a key counts.
    """
    schema = "features array<struct<id: string, properties: map<string, string>>>"
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    found = F.col(f"f.properties.{id_property}") if id_property else F.col("f.id")
    features = doc.select(F.posexplode("features").alias("position", "f"))
    keyed = features.select(F.col(f"f.properties.{key_property}").alias("key"), "position", found.alias("feature_id"))
    return keyed.groupBy("key").agg(F.max_by("feature_id", "position").alias("feature_id"))
