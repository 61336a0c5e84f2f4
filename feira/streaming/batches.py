"""Idempotent micro-batch output: each batch writes its own ``batch_id=N`` folder.

A retried batch overwrites exactly the folder it wrote before, so replays after a
failure or restart never duplicate rows. Readers take, per key, the row of the latest
batch (upsert semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def latest_per_key(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """For each key, the row of the latest batch that wrote it (without the batch column).

    One aggregation; each task keeps one candidate per key.
    """
    df = spark.read.parquet(table_dir)
    cols = [c for c in df.columns if c != BATCH]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(BATCH)).alias("__r"))
    return best.select(*keys, "__r.*").select(*cols)
