"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and its result is
written before the next stage reads it.

Every row is judged by itself, also those that share a doc_id or have none.
Language identification drops texts without letters
and those in no known or declared language.  Of near copies and repeated
rows, one row stays.  Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hourbook.llm.languages import document_evidence, identify, learn_languages
from hourbook.llm.near_copies import near_copies
from hourbook.llm.packing import packed
from hourbook.llm.passages import without_repeats
from hourbook.llm.quality import THRESHOLD, described, learn_quality, quality_score, statistics
from hourbook.llm.storage import read_table, stored


def row_key() -> Column:
    """A key that every row has; rows with equal doc_id and text share it."""
    return F.xxhash64("doc_id", F.xxhash64("text"))


def rows_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `docs` whose key is among `keys`, as key and whole row."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("whole")).join(keys, "key", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; all texts with letters if no declared language could be learned."""
    languages = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"[a-zA-Z\x{80}-\x{10ffff}]"))
    found = identify(document_evidence(docs).withColumn("key", row_key()), "key", languages)
    return rows_of(docs, found.where("accepted").select("key")).select("whole.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good enough."""
    classes = learn_quality(described(docs), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(statistics(F.col("text")), classes) >= THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, repeated rows included: that with the smallest doc_id.

    Rows count by their text, also those that share a doc_id or have none.  Texts without words all stay.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    worded, text_hash = docs.where(has_words), F.xxhash64("text").alias("text_hash")
    groups = near_copies(worded.select(text_hash.alias("doc_id"), "text")).select(F.col("doc_id").alias("text_hash"), "class_id")
    owners = worded.groupBy(text_hash).agg(F.min("doc_id").alias("doc_id")).join(groups, "text_hash")
    first = owners.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    first = first.select(F.xxhash64("first.doc_id", "first.text_hash").alias("key"))
    rows = rows_of(worded, first).groupBy("key").agg(F.first("whole").alias("whole"))
    return rows.select("whole.*").union(docs.where(~has_words))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that also stand elsewhere; the others stay as they were."""
    changed = without_repeats(docs).where("n_removed > 0").groupBy("doc_id", "text_hash").agg(F.min("kept").alias("kept"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("whole"))
    new = {"text": F.coalesce("kept", "whole.text"), "n_chars": F.coalesce(F.length("kept").cast("bigint"), "whole.n_chars")}
    joined = whole.join(changed, ["doc_id", "text_hash"], "left")
    return joined.select([new.get(c, F.col(f"whole.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packed(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-copy join", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
