"""Turn raw documents into packed training sequences.

Toxic documents go first, then exact and near copies. What stays is mixed to the sources' target
weights and packed. Every stage reads what the one before it has written.

Null and empty texts count as copies of each other, and the one that stays is left out when the sources are mixed by their
words. Texts are read whole, and further columns are carried along up to packing. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.exact_dedup import mark_exact_duplicates
from feira.llm.mixing import mix_sources, repeat_taken, word_count
from feira.llm.near_dedup import near_duplicates
from feira.llm.packing import VOCABULARY, pack_documents
from feira.llm.toxicity import REJECT, draw_training_rows, fit_toxicity, score_toxicity
from feira.session import shared_dir
from feira.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_toxicity(draw_training_rows(docs, labels))
    return score_toxicity(docs, model, keep=True).where(F.col("score") < REJECT).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_exact_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: documents repeated or left out until every source meets its target."""
    size = word_count(F.col("text"))
    mixed = repeat_taken(mix_sources(docs, size), size)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of fixed length, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_exact_copies), ("near dedup", drop_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
