"""Releases: stored tables and models that become current together, in one step.

A release is prepared in new folders. A manifest then names them all, and it counts once its success marker exists. Until
then, and whenever a run fails on the way, readers go on with the release before it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from feira.session import warehouse_dir


def _root(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark).rstrip('/')}/feira_releases/{name}"


def new_location(spark: SparkSession, name: str) -> str:
    """A folder of its own for one part of the next release."""
    return f"{_root(spark, name)}/parts/{uuid.uuid4().hex}"


def publish(spark: SparkSession, name: str, locations: dict[str, str]) -> None:
    """Make these parts, stored completely, the current release."""
    manifest = f"{_root(spark, name)}/manifests/{time.time_ns():020d}-{uuid.uuid4().hex}"
    spark.createDataFrame(list(locations.items()), "part string, location string").coalesce(1).write.json(manifest)


def completed(spark: SparkSession, parent: str) -> list[str]:
    """The folders below ``parent`` that were written to the end, in the order of their names."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def current(spark: SparkSession, name: str) -> dict[str, str]:
    """Where the parts of the current release are; empty before the first one."""
    manifests = completed(spark, f"{_root(spark, name)}/manifests")
    return {r.part: r.location for r in spark.read.schema("part string, location string").json(manifests[-1]).collect()} if manifests else {}


def publish_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Store all tables and make them current together; return their numbers of rows."""
    locations = {}
    for table, rows in tables.items():
        locations[table] = new_location(spark, name)
        rows.write.parquet(locations[table])
    counts = {table: spark.read.parquet(location).count() for table, location in locations.items()}
    publish(spark, name, locations)
    return counts


def read_released(spark: SparkSession, name: str, table: str) -> DataFrame:
    return spark.read.parquet(current(spark, name)[table])
