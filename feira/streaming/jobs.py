"""The streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feira.plans.commerce import enrich_orders
from feira.plans.review_text import MESSAGE, clean_reviews
from feira.plans.sentiment import sentiment_columns, sentiment_model
from feira.plans.sentiment_model import TEXT
from feira.session import shared_dir
from feira.sources.buckets import read_buckets, upsert
from feira.sources.tables import SCHEMAS, table_path
from feira.streaming.batches import latest_per_key, write_batch

# When a row's file landed, and its path.
_LANDED = "__landed"


def _source(spark: SparkSession, table: str, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The files of a landing folder as a stream. Unless their number is limited, all that have landed make one micro-batch, so
    that a long history costs one pass, not one for each of its files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


def enrich_orders_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Enrich order rows as files land and upsert them by ``order_id``.

    A micro-batch reads and rewrites only the hash buckets of its orders, however long the history. Of an order's rows in one
    batch, that of the latest file counts. A repeated batch changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != _LANDED]
        latest = batch.groupBy("order_id").agg(F.max_by(F.struct(*columns), _LANDED).alias("__row")).select("__row.*")
        upsert(enrich_orders(latest), table_dir, ["order_id"], batch_id)

    orders = _source(spark, "shop_orders", source_dir, max_files_per_trigger)
    landed = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    writer = (orders.select("*", landed.alias(_LANDED)).writeStream
              .foreachBatch(update).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def enriched_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current enriched order table: the latest version of every order."""
    return read_buckets(spark, table_dir)


def clean_reviews_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Clean review messages as files land and append them exactly once (file sink with
    a commit log in the checkpoint)."""
    out = clean_reviews(_source(spark, "order_reviews", source_dir, max_files_per_trigger))
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .option("path", table_dir).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def cleaned_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed rows of the cleaned-review table."""
    return spark.read.parquet(table_dir)


def daily_review_scores_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               interval: str | None = None) -> StreamingQuery:
    """Per-day review counts and score sums, updated as reviews land.

    The running aggregates live in the state store (one small row per calendar day, so
    no watermark is needed and no late row is dropped); each micro-batch writes the
    days it changed.
    """
    src = _source(spark, "order_reviews", source_dir, max_files_per_trigger)
    agg = src.groupBy(F.to_date("review_creation_date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("review_comment_message").alias("n_with_message"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def daily_review_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-day figures: the latest update of every day."""
    days = latest_per_key(spark, table_dir, ["review_date"])
    return days.select("review_date", "n_reviews", "n_with_message",
                       (F.col("score_sum") / F.col("n_reviews")).alias("mean_score"))


def score_reviews_stream(spark: SparkSession, model: PipelineModel, source_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Score review messages with a fitted sentiment model as files land, and append each row
    exactly once (file sink with a commit log in the checkpoint)."""
    reviews = _source(spark, "order_reviews", source_dir, max_files_per_trigger).where(F.col(MESSAGE).isNotNull())
    rows = reviews.select("review_id", "order_id", "review_score", F.col(MESSAGE).alias(TEXT))
    out = model.transform(rows).select("review_id", "order_id", "review_score", *sentiment_columns())
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .option("path", table_dir).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------- entries

def _stored_table(spark: SparkSession, data_dir: str, table: str, start: Callable[..., StreamingQuery]) -> str:
    """Stream a stored table into a new folder; return that folder.

    The pattern covers tables stored as one file and as a folder of files. The job is started
    a second time to pick up files that landed during the first run.
    """
    root = shared_dir(spark, f"stream-{table}-{uuid.uuid4().hex}")
    for _ in range(2):
        start(spark, f"{table_path(data_dir, table)}*", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return f"{root}/table"


def enrich_orders_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_orders(spark, _stored_table(spark, data_dir, "shop_orders", enrich_orders_stream))


def clean_reviews_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_reviews(spark, _stored_table(spark, data_dir, "order_reviews", clean_reviews_stream))


def daily_review_scores_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_review_scores(spark, _stored_table(spark, data_dir, "order_reviews", daily_review_scores_stream))


def score_reviews_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored reviews, by the model trained before the stream starts."""
    model = sentiment_model(spark, data_dir)

    def start(session: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
        return score_reviews_stream(session, model, source_dir, table_dir, checkpoint_dir)

    return spark.read.parquet(_stored_table(spark, data_dir, "order_reviews", start))
