"""Score text quality with a sparse ensemble of rules over statistics of the text.

Small decision trees propose rules: each path from a root is a conjunction of limits on statistics. A logistic model with a
lasso penalty keeps few of them and weighs them. The fitted model is a Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.session import cut_lineage
from feira.sources.tables import table_path

FIT_ROWS = 4000         # texts of each label that the model is fitted on
TREES, DEPTH = 24, 3
PENALTY = 0.002
GOOD = 0.3

SHARES = {"upper": r"\p{Lu}", "digits": r"\p{N}", "symbols": r"[^\p{L}\p{N}\s]", "ends": r"[.!?](?=\s|\z)"}
REPEATS = r"(?<!\S)(\S+)\s+\1(?!\S)"


def text_statistics(text: Column) -> dict[str, Column]:
    """Measures of one text, all 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    per_word = {"letters": F.length(text), "distinct": F.size(F.array_distinct(words)), "repeats": F.regexp_count(text, F.lit(REPEATS))}
    found = {name: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1)) for name, pattern in SHARES.items()}
    found |= {name: value / F.size(words) for name, value in per_word.items()}
    found |= {"words": F.log1p(F.size(words)), "lines": F.size(F.array_distinct(lines)) / F.size(lines)}
    return {name: F.when(text == "", 0.0).otherwise(value.cast("double")) for name, value in found.items()}


@dataclass(frozen=True)
class Rule:
    """A statistic-by-statistic range: ``limits`` holds (statistic, above, up to), with None for no limit."""

    limits: tuple[tuple[str, float | None, float | None], ...]

    def column(self) -> Column:
        return reduce(and_, [c for name, low, high in self.limits for c in (
            *([F.col(name) > low] if low is not None else []), *([F.col(name) <= high] if high is not None else []))])


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """The probability of good quality, from columns with the text's statistics."""
        total = reduce(lambda a, b: a + b, [F.when(rule.column(), w).otherwise(0.0) for rule, w in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths in the printed form of Spark's tree models, from the root to every other node."""
    path: list[tuple[int, str, str, float]] = []
    found = {}
    for depth, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [step for step in path if step[0] < len(depth)] + [(len(depth), names[int(feature)], sign, float(limit))]
        limits = []
        for name in sorted({step[1] for step in path}):
            above = [step[3] for step in path if step[1:3] == (name, ">")]
            up_to = [step[3] for step in path if step[1:3] == (name, "<=")]
            limits.append((name, max(above, default=None), min(up_to, default=None)))
        found[Rule(tuple(limits))] = None
    return list(found)


def fit_quality(rows: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on ``rows(text, quality, stands_for)``. Without both labels, every text gets the share of good ones, or a half."""
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    sample = cut_lineage(rows.select(F.col("quality").cast("double").alias("label"), F.col("stands_for").cast("double").alias("weight"),
                                     *[value.alias(name) for name, value in statistics.items()]).coalesce(4))
    share = sample.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
    if share is None or share in (0.0, 1.0):
        return QualityModel(0.0 if share is None else 8 * share - 4)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, weightCol="weight", seed=seed).fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:       # the statistics don't tell the labels apart
        return QualityModel(log(share / (1 - share)))
    fired = cut_lineage(sample.select("label", "weight", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, weightCol="weight").fit(fired)
    return QualityModel(float(lasso.intercept), tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if w))


def draw_quality_rows(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """About ``fit_rows`` texts of each label (all, if there are fewer), with the rows that each stands for.

    Rows are drawn by a hash of their id. A fifth of all ids is held out, and rows without a label are left out.
    """
    learn = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in learn.groupBy("quality").count().collect()}
    stands_for = [F.lit(max(1.0, counts.get(k, 0) / fit_rows)) for k in (0, 1)]
    weighted = learn.withColumn("stands_for", F.when(F.col("quality") == 0, stands_for[0]).otherwise(stands_for[1]))
    drawn = weighted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / F.col("stands_for"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")      # bounded by fit_rows


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, the probability of good quality. Null texts are scored as empty ones.

    Texts are read whole. Other columns are left out, so their names can't clash.
    """
    statistics = [value.alias(name) for name, value in text_statistics(F.col(text_col)).items()]
    return docs.select(F.col(id_col).alias("_id"), *statistics).select(F.col("_id").alias(id_col), model.score().alias("score"))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the rows marked that the model never saw."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_quality(draw_quality_rows(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
