"""Catalog tables: typed parquet tables below the warehouse folder, replaced or appended.

Appended tables lie in ``<warehouse>/<database>.db/<name>``, so that the next application adds to
them. Replaced tables get a new folder beside it for each version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feira.session import warehouse_dir

DEFAULT_DATABASE = "feira"


def qualified(name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"{database}.{name}"


def table_location(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    return f"{warehouse_dir(spark).rstrip('/')}/{database}.db/{name}"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def save_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table (replacing it by default, or appending) and return a
    scan of the stored rows, so later actions read the files instead of recomputing.

    A replacement is written to a new folder, and the table points there once it is complete.
    Readers of the earlier version keep their files, also when several runs write at once.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    location = table_location(spark, name, database)
    if mode == "overwrite":
        location = f"{location}-{uuid.uuid4().hex}"
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    full = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=location, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")
    return spark.read.parquet(location)
