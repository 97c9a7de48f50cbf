"""Score the quality of texts with a regularised quadratic discriminant.

Each text is described by a few transformed statistics.  Both classes get a mean
and a covariance that is shrunk towards a multiple of the identity; the score
follows from the difference of their log densities, each a Mahalanobis distance
under a Cholesky factor that is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hourbook.llm.storage import read_table, stored
from hourbook.llm.words import joined, slices, split_words, text_buffers

SHRINKAGE = 0.1
THRESHOLD = 0.3
FOLDS = 5
FEATURES = 10

CAPITAL, DIGIT, MARK, STOP, LINE, OTHER = range(6)
KIND = np.full(256, OTHER, np.uint8)
KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
KIND[list(b"0123456789")] = DIGIT
KIND[list(b"!#$%&*+/<=>@[]^_`{|}~\\")] = MARK
KIND[list(b".,;:?'\"()-")] = STOP
KIND[ord("\n")] = LINE


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: lengths, shares of kinds of characters, and repetition."""
    data, bounds = text_buffers(texts)
    words = split_words(texts)
    size, count = np.diff(bounds), np.diff(words.texts)
    kinds = KIND[data]

    def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[ends])

    characters = np.maximum(size, 1)
    shares = [np.sqrt(per_text(kinds == kind, bounds) / characters) for kind in (CAPITAL, DIGIT, MARK, STOP, LINE)]
    lengths = (words.ends - words.starts).astype(float)
    again = np.append(False, words.hashes[1:] == words.hashes[:-1])
    again[words.texts[:-1][count > 0]] = False
    some = np.maximum(count, 1)
    mean = per_text(lengths, words.texts) / some
    spread = np.sqrt(np.maximum(per_text(lengths**2, words.texts) / some - mean**2, 0))
    marked = np.isin(data[words.ends - 1], np.flatnonzero(KIND == MARK))
    out = [np.log1p(count), *shares, np.log1p(mean), np.log1p(spread)]
    return np.column_stack([*out, np.sqrt(per_text(again, words.texts) / some), np.sqrt(per_text(marked, words.texts) / some)])


def statistics(text: Column) -> Column:
    def describe(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(some) for some in slices(texts)]
        kind = pa.list_(pa.float64())
        return joined([pa.FixedSizeListArray.from_arrays(pa.array(r.ravel()), FEATURES).cast(kind) for r in rows], kind)

    return F.arrow_udf(describe, "array<double>")(text)


@dataclass
class Density:
    """Log density of a class, with its prior, up to a constant that all classes share."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten) ** 2).sum(1)


def fit_density(count: int, total: int, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Density:
    mean = sums / count
    covariance = products / count - np.outer(mean, mean)
    level = max(np.trace(covariance) / len(mean), 1e-6)
    factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * level * np.eye(len(mean)))
    return Density(mean, np.linalg.inv(factor).T, np.log(count / total) - np.log(np.diag(factor)).sum())


def fit_classes(labelled: DataFrame, shrinkage: float) -> dict[int, Density]:
    """Densities of the labels 0 and 1, from sums over all rows of (label, stats)."""
    pairs = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
    x = F.col("stats")
    sums = [F.sum(x[i]) for i in range(FEATURES)] + [F.sum(x[i] * x[j]) for i, j in pairs]
    found = labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()
    total, out = sum(r["n"] for r in found), {}
    for row in found:
        products = np.zeros((FEATURES, FEATURES))
        for (i, j), value in zip(pairs, row["sums"][FEATURES:]):
            products[i, j] = products[j, i] = value
        out[row["label"]] = fit_density(row["n"], total, np.array(row["sums"][:FEATURES]), products, shrinkage)
    return out


def described(documents: DataFrame) -> DataFrame:
    """doc_id, held_out and the statistics of every text."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    return documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), statistics(F.col("text")).alias("stats"))


def learn_quality(rows: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, Density]:
    """Densities of both labels, learned from described documents that are not held out."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_classes(rows.where("not held_out").join(known, "doc_id"), shrinkage)


def quality_score(stats: Column, classes: dict[int, Density]) -> Column:
    """Probability of label 1.  With labels of one kind only it is that label; without any, 0.5."""
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))

    def score(stats: pa.Array) -> pa.Array:
        rows = stats.flatten().to_numpy().reshape(-1, FEATURES)
        margin = classes[1].log(rows) - classes[0].log(rows)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -50, 50))))

    return F.arrow_udf(score, "double")(stats)


def score_quality(documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Score every text: doc_id, held_out and score, the probability of label 1.

    `labels` has doc_id and quality.  Documents whose checksum of doc_id is
    divisible by FOLDS are held out: their labels teach nothing.  Scores rest on
    the text alone; null texts count as empty.  Repeated rows are scored alike.
    Other columns are not read.
    """
    rows = stored(described(documents), "statistics")
    return rows.select("doc_id", "held_out", quality_score(F.col("stats"), learn_quality(rows, labels, shrinkage)).alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
