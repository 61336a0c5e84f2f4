"""Review-text jobs: cleaning, tokens, stems, n-gram and term counts, labels, splits and
TF-IDF weights over the labelled review corpus.

All text work is per-row JVM expressions; only the counting steps shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.text import STOP_WORDS, clean_text_sql, terms_sql, tokens_sql
from feira.operators.sequence import sequence_number
from feira.operators.stemming import load_rules, stem_tokens_sql
from feira.sources.tables import Market

MESSAGE = "review_comment_message"


def clean_reviews(order_reviews: DataFrame) -> DataFrame:
    """Reviews with a message, with the message normalised."""
    return (order_reviews.where(F.col(MESSAGE).isNotNull())
            .select("review_id", "order_id", F.expr(clean_text_sql(f"`{MESSAGE}`")).alias("clean_text")))


def review_tokens(order_reviews: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Lower-case tokens of each cleaned review, stop words removed, order and repeats kept."""
    cleaned = order_reviews.where(F.col(MESSAGE).isNotNull()).select(
        "review_id", "order_id", F.expr(tokens_sql(clean_text_sql(f"`{MESSAGE}`"), stop_words)).alias("tokens"))
    return cleaned


def review_stems(order_reviews: DataFrame, stem_rules: DataFrame) -> DataFrame:
    """One stem per token of each review, from the suffix-rule table."""
    rules = load_rules(stem_rules)
    tok = tokens_sql(clean_text_sql(f"`{MESSAGE}`"))
    return order_reviews.where(F.col(MESSAGE).isNotNull()).select(
        "review_id", "order_id", F.expr(stem_tokens_sql(tok, rules)).alias("stems"))


def ngram_expr(tokens_col: str, n: int):
    """All runs of ``n`` consecutive tokens, joined by single spaces."""
    t = F.col(tokens_col)
    grams = F.transform(F.sequence(F.lit(0), F.size(t) - n), lambda i: F.array_join(F.slice(t, i + 1, n), " "))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def review_ngram_counts(order_reviews: DataFrame, ns: Iterable[int] = (1, 2, 3)) -> DataFrame:
    """Frequency of 1-, 2- and 3-grams per sentiment label, ranked within (label, n).

    Counts combine map-side before the shuffle; the ranking splits very large
    (label, n) groups into range slices instead of sorting each in one task.
    """
    reviews = order_reviews.where(F.col(MESSAGE).isNotNull()).select(
        F.when(F.col("review_score") >= 4, "positive").otherwise("negative").alias("label"),
        F.expr(tokens_sql(clean_text_sql(f"`{MESSAGE}`"))).alias("tokens"))
    grams = reviews.select("label", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), ngram_expr("tokens", n).alias("g")) for n in ns])).alias("x"))
    grams = grams.select("label", F.col("x.n").alias("n"), F.explode("x.g").alias("ngram"))
    counts = grams.groupBy("label", "n", "ngram").agg(F.count(F.lit(1)).alias("n_occurrences"))
    ranked = sequence_number(counts, ["label", "n"], [F.desc("n_occurrences"), F.asc("ngram")], "rank")
    return ranked.select("label", F.col("n").cast("int"), "ngram", "n_occurrences", F.col("rank").cast("int"))


def document_term_counts(order_reviews: DataFrame, stem_rules: DataFrame) -> DataFrame:
    """Long-form (review, term, occurrences) counts of stemmed tokens."""
    stems = review_stems(order_reviews, stem_rules)
    exploded = stems.select("review_id", "order_id", F.explode("stems").alias("term"))
    return exploded.groupBy("review_id", "order_id", "term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def label_reviews(order_reviews: DataFrame, positive_from: int = 4) -> DataFrame:
    """Distinct (message, 0/1 label) pairs of reviews with a message; label 1 when
    the score is at least ``positive_from``."""
    return (order_reviews.where(F.col(MESSAGE).isNotNull())
            .select(MESSAGE, (F.col("review_score") >= positive_from).cast("int").alias("label"))
            .distinct())


def split_column(test_size: float = 0.2, seed: int = 42):
    """'train' or 'test' from a seeded hash of the row's message and label: independent
    of partitioning and row order."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(MESSAGE), F.col("label")), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < test_size, "test").otherwise("train")


def split_train_test(order_reviews: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return label_reviews(order_reviews).withColumn("split", split_column(test_size, seed))


def review_tfidf(order_reviews: DataFrame, stem_rules: DataFrame, max_features: int = 300, min_df: int = 7,
                 max_df: float = 0.8) -> DataFrame:
    """TF-IDF weights of the most frequent eligible terms over the labelled corpus, long form.

    weight = tf * (ln((1 + N) / (1 + df)) + 1), L2-normalised per document. The kept
    vocabulary has at most ``max_features`` terms, so it is broadcast to the join.
    """
    rules = load_rules(stem_rules)
    docs = label_reviews(order_reviews)
    terms = terms_sql(stem_tokens_sql(tokens_sql(clean_text_sql(f"`{MESSAGE}`")), rules))
    exploded = docs.select(MESSAGE, "label", F.explode(F.expr(terms)).alias("term"))
    tf = exploded.groupBy(MESSAGE, "label", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    eligible = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs))
    vocab = (eligible.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
             .select("term", (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("idf")))
    weighted = tf.join(F.broadcast(vocab), "term", "inner").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(MESSAGE, "label")))
    return weighted.select(MESSAGE, "label", "term", (F.col("w") / norm).alias("weight"))


def clean_review_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(Market(spark, data_dir).order_reviews)


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_tokens(Market(spark, data_dir).order_reviews)


def stem_review_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return review_stems(m.order_reviews, m.stem_rules)


def review_ngram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_ngram_counts(Market(spark, data_dir).order_reviews)


def document_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return document_term_counts(m.order_reviews, m.stem_rules)


def label_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_reviews(Market(spark, data_dir).order_reviews)


def split_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_train_test(Market(spark, data_dir).order_reviews)


def review_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Market(spark, data_dir)
    return review_tfidf(m.order_reviews, m.stem_rules)
