"""Grading the severity of toxic documents by ordinal regression.

A cumulative-link model predicts ordered grades from the words of a text: one
weight per word, shared by all grade borders, and one threshold per border. Its
output is the expected grade. The model is fitted on a bounded sample of
labelled documents; every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.tables import small_python_batches
from vigilo.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
# A toxic document's grade is 1, plus 1 for each of these numbers of telling words that it reaches.
GRADE_STEPS = (2, 4)
REJECT_FROM = 0.5


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and ascending thresholds; grade > k has odds exp(score - thresholds[k])."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected_grade(self, text: str | None) -> float:
        score = sum(self.weights[w] for w in distinct_words(text) & self.weights.keys())
        return float(sum(1 / (1 + np.exp(t - score)) for t in self.thresholds))


def fit_ordinal(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, n_cols: int,
                ridge: float = 3e-4, steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by gradient descent with momentum.

    ``rows`` and ``cols`` list the features that are present. Thresholds start
    at the log-odds of the grades' shares and stay ordered, since each is the
    one before plus a positive gap.
    """
    n, borders = len(grades), int(grades.max(initial=0))
    above = np.array([(grades > k).mean() for k in range(borders)])
    start = np.log((1 - above + 1 / n) / (above + 1 / n))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    params = np.concatenate([np.zeros(n_cols), start[:1], gaps])
    mean, var = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gap = params[:n_cols], np.exp(params[n_cols + 1:])
        thresholds = params[n_cols] + np.concatenate([[0.0], np.cumsum(gap)])
        score = np.bincount(rows, weights[cols], n)
        above = 1 / (1 + np.exp(np.clip(np.concatenate([[-np.inf], thresholds, [np.inf]]) - score[:, None], -500, 500)))
        slope = above * (1 - above)
        here = np.arange(n)
        chance = np.maximum(above[here, grades] - above[here, grades + 1], 1e-12)
        pull = -(slope[here, grades] - slope[here, grades + 1]) / chance / n
        by_border = np.zeros((n, borders + 2))
        by_border[here, grades] += slope[here, grades] / chance / n
        by_border[here, grades + 1] -= slope[here, grades + 1] / chance / n
        border = by_border.sum(0)[1:-1]
        grad = np.concatenate([np.bincount(cols, pull[rows], n_cols) + ridge * weights, [border.sum()],
                               gap * border[::-1].cumsum()[::-1][1:]])
        mean, var = 0.9 * mean + 0.1 * grad, 0.999 * var + 0.001 * grad**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.999**step)) + 1e-8)
    return params[:n_cols], params[n_cols] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_cols + 1:]))])


def _telling_words(words: DataFrame, n_docs: int, n_toxic: int, most: int) -> list[str]:
    """Words that stand in toxic documents more often than chance allows, strongest first.

    A word counts when its likelihood-ratio statistic exceeds what the luckiest
    of all tested words would reach.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("k"))
    share = n_toxic / n_docs
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    gain = 2 * (part(k, n * share) + part(n - k, n * (1 - share)))
    needed = 2 * np.log(max(counts.count(), 1) / 0.05)
    found = counts.where((k > n * share) & (gain > needed)).orderBy(gain.desc(), "word").limit(most)
    return [r["word"] for r in found.select("word").collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 2_000) -> SeverityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored). It
    does not grade severity, so a toxic document is graded by how many telling
    words it has. Without toxic labels every document gets grade 0.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    small_python_batches(docs.sparkSession)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "words": [sorted(distinct_words(t)) for t in batch["text"]]})

    sample = sample.mapInPandas(split, "doc_id long, toxic int, words array<string>").persist()
    n_docs, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        sample.unpersist()
        return SeverityModel({}, ())
    telling = _telling_words(sample.select("toxic", F.explode("words").alias("word")), n_docs, n_toxic, max_words)
    found = sample.select("toxic", F.array_intersect("words", F.lit(telling).cast("array<string>")).alias("words")).toPandas()
    sample.unpersist()
    index = {w: i for i, w in enumerate(telling)}
    held = found["words"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(found)), held)
    cols = np.array([index[w] for words in found["words"] for w in words], dtype=int)
    grades = np.where(found["toxic"] > 0, 1 + sum((held >= step).astype(int) for step in GRADE_STEPS), 0)
    weights, thresholds = fit_ordinal(rows, cols, grades, len(telling))
    return SeverityModel(dict(zip(telling, weights.tolist())), tuple(thresholds.tolist()))


def grade_severity(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Columns of ``docs`` plus ``severity`` (expected grade) and ``toxic`` (severity from ``reject_from``).

    A null or empty text has no telling words. Input columns named like the
    added ones are replaced.
    """

    small_python_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        return texts.map(model.expected_grade).astype("float64")

    return docs.withColumn("severity", severity("text")).withColumn("toxic", F.col("severity") >= reject_from)


def grade_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document and whether it is rejected as toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return grade_severity(docs, fit_severity(docs, read_table(spark, root, "labels"))).select("doc_id", "severity", "toxic")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not rejected as toxic, with their columns."""
    model = fit_severity(docs, read_table(spark, root, "labels"))
    graded = grade_severity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return graded.where(~F.col("toxic")).select("doc.*")
