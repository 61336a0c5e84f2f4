"""Tables that are kept up to date by key: rows lie in hash buckets, and an update rewrites only the buckets it touches.

Every update is a numbered version with a small manifest that says where each bucket lies. A version counts once its manifest is
complete, so a stopped update leaves the version before it, and one that is run again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.releases import completed

BUCKETS = 256
_MANIFEST = "bucket int, location string"


def _version(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[1].split("-")[0])


def _locations(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """Where each bucket lies in the newest version, or in the newest one before a number."""
    found = [path for path in completed(spark, f"{table_dir}/versions") if before is None or _version(path) < before]
    return {r.bucket: r.location for r in spark.read.schema(_MANIFEST).json(found[-1]).collect()} if found else {}


def replace_rows(stored: DataFrame, news: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The news, and the stored rows with other keys."""
    return stored.join(news.select(*keys), list(keys), "left_anti").select(*news.columns).unionByName(news)


def upsert(news: DataFrame, table_dir: str, keys: Sequence[str], version: int, buckets: int = BUCKETS) -> None:
    """Put ``news``, one row per key, in place of the stored rows with these keys, as a version of the table.

    Versions must come in order. One that is complete already is left alone. ``buckets`` must stay the same for a table.
    """
    spark = news.sparkSession
    if any(_version(path) == version for path in completed(spark, f"{table_dir}/versions")):
        return
    marked = news.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    touched = [r[0] for r in marked.select("__bucket").distinct().collect()]
    before = _locations(spark, table_dir, version)
    folder = f"{table_dir}/data/{version:020d}-{uuid.uuid4().hex}"
    old = [before[b] for b in touched if b in before]
    if old:
        stored = spark.read.schema(news.schema).parquet(*old).withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        rows = replace_rows(stored, marked, keys)
    else:
        rows = marked
    rows.repartition("__bucket").write.partitionBy("__bucket").parquet(folder)
    marked.unpersist()
    after = {**before, **{b: f"{folder}/__bucket={b}" for b in touched}}
    (spark.createDataFrame(list(after.items()), _MANIFEST).coalesce(1)
     .write.json(f"{table_dir}/versions/{version:020d}-{uuid.uuid4().hex}"))


def read_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the newest version."""
    return spark.read.parquet(*_locations(spark, table_dir).values())
