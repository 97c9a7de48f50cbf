"""Identify the language of texts by combining several kinds of evidence.

The text itself is judged by how well the letter pairs of each language predict
it.  Three more sources count as far as they have proved right: the language that
the markup declares, the suffix of the address and the host.  Hosts with few
texts lean on their suffix, and suffixes on the whole table.  A text that no language
fits, by how well its letter pairs are predicted at all, is not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hourbook.llm.storage import read_table, stored
from hourbook.llm.words import joined, slices, text_buffers

PAIRS = 1 << 16
BLANKS = 32 * 256 + 32
TEXT_WEIGHT = 0.2
PRIOR_ROWS = 20.0
LEAST_PAIRS = 1000
LEAST_PROBABILITY = 0.5
# How many spreads of a language's letter pairs a text's mean may lie below theirs, and how many more a single pair may.
MOST_BELOW = 1.0
MOST_BELOW_ALONE = 5.0
EVIDENCE = "struct<seen:array<double>,fits:array<boolean>>"
EVIDENCE_TYPE = pa.struct([("seen", pa.list_(pa.float64())), ("fits", pa.list_(pa.bool_()))])

SMALL = np.arange(256, dtype=np.uint16)
SMALL[ord("A") : ord("Z") + 1] += 32
SMALL[: ord("A")] = 32
SMALL[ord("Z") + 1 : ord("a")] = 32
SMALL[ord("z") + 1 : 128] = 32


@dataclass
class Language:
    """Log probabilities of the second letter of each pair, with their mean and spread over all texts of the language."""

    logs: np.ndarray
    mean: float
    spread: float


def letter_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring bytes with letters made small and all else blank, and where each text's begin."""
    data, bounds = text_buffers(texts)
    small = SMALL[data]
    following = np.full_like(small, 32)
    following[:-1] = small[1:]
    following[bounds[1:][np.diff(bounds) > 0] - 1] = 32
    return small * 256 + following, bounds


def count_pairs(documents: DataFrame) -> DataFrame:
    """How often each language has each letter pair: lang, pair, n."""

    def count(batches):
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for language in set(languages):
                own = batch["text"].filter(pa.array([x == language for x in languages]))
                n = sum((np.bincount(letter_pairs(some)[0], minlength=PAIRS) for some in slices(own)), np.zeros(PAIRS, np.int64))
                pairs = np.flatnonzero(n)
                yield pa.record_batch([pa.array([language] * len(pairs), pa.string()), pa.array(pairs), pa.array(n[pairs])], ["lang", "pair", "n"])

    rows = documents.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(count, "lang string, pair bigint, n bigint").groupBy("lang", "pair").agg(F.sum("n").alias("n"))


def learn_languages(documents: DataFrame) -> dict[str, Language]:
    """What the letter pairs of every declared language with LEAST_PAIRS pairs of text are like.

    Pairs of blanks don't count.  The amount is fixed, so a language stays known however large the table grows.
    """
    size = F.sum(F.when(F.col("pair") != BLANKS, F.col("n")))
    found = count_pairs(documents).groupBy("lang").agg(size.alias("size"), F.collect_list(F.struct("pair", "n")).alias("pairs"))
    out = {}
    for row in sorted(found.where(F.col("size") >= LEAST_PAIRS).collect(), key=lambda r: r["lang"]):
        pairs, n = np.array(row["pairs"]).T
        counts = np.bincount(pairs, n, PAIRS)
        table = counts.reshape(256, 256) + 0.01
        logs = np.log(table / table.sum(1, keepdims=True)).ravel()
        counts[BLANKS] = 0
        mean = np.average(logs, weights=counts)
        out[row["lang"]] = Language(logs.astype(np.float32), mean, np.sqrt(np.average((logs - mean) ** 2, weights=counts)))
    return out


def text_evidence(text: Column, languages: dict[str, Language]) -> Column:
    """Log likelihood of each text under every language, relative to the best one, and which ones fit; null without letters."""
    known = list(languages.values())
    logs_of_blanks, means, spreads = np.array([(x.logs[BLANKS], x.mean, x.spread) for x in known]).T

    def judge(texts: pa.Array) -> pa.Array:
        return joined([one(some) for some in slices(texts)], EVIDENCE_TYPE)

    def one(texts: pa.Array) -> pa.Array:
        pairs, bounds = letter_pairs(texts)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[bounds])

        rows = np.column_stack([per_text(x.logs[pairs]) for x in known])
        letters, blanks = per_text(pairs >> 8 != 32), per_text(pairs == BLANKS)
        count = np.maximum(np.diff(bounds) - blanks, 1)[:, None]
        below = means - (rows - blanks[:, None] * logs_of_blanks) / count
        fits = below <= spreads * (MOST_BELOW + MOST_BELOW_ALONE / np.sqrt(count))
        rows -= rows.max(1, keepdims=True)
        seen = [row if n else None for row, n in zip(rows.tolist(), letters.tolist())]
        return pa.StructArray.from_arrays([pa.array(seen, pa.list_(pa.float64())), pa.array(fits.tolist(), pa.list_(pa.bool_()))], fields=list(EVIDENCE_TYPE))

    return F.arrow_udf(judge, EVIDENCE)(text)


def identify(rows: DataFrame, key: str, languages: dict[str, Language]) -> DataFrame:
    """The most probable language of each row: `key`, language, probability and accepted.

    `rows` has the key, text, declared, suffix and host; the last three may be
    null.  Texts without letters get no language and are not accepted; nor are
    those whose best language stays under LEAST_PROBABILITY or doesn't fit the
    text, such as texts in unknown languages and random letters.  But where a text
    declares a language that had too little text to be learned, and no learned one
    fits, nothing speaks against the declaration: it stands, and the text is
    accepted.  Repeated rows get equal answers, and ties go to the first language
    by name.
    """
    names = list(languages)
    if not names:
        return rows.select(key, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    rows = rows.select(key, "declared", "suffix", "host", text_evidence(F.col("text"), languages).alias("e")).select("*", "e.*").drop("e")
    rows = stored(rows.withColumn("top", F.array_position("seen", F.array_max("seen")) - 1), "evidence")
    judged = rows.where("seen is not null")
    counts = [F.count_if(F.col("top") == k).cast("double").alias(f"n{k}") for k in range(len(names))]
    total = judged.agg(*counts).first()
    overall = [(n + 1) / (sum(total) + len(names)) for n in total]

    def shares(own: str, above: list[Column]) -> list[Column]:
        """Shares of a group's texts, as if PRIOR_ROWS more texts followed the level above."""
        n = [F.coalesce(F.col(f"{own}.n{k}"), F.lit(0.0)) for k in range(len(names))]
        size = F.coalesce(F.col(f"{own}.size"), F.lit(0.0))
        return [(x + PRIOR_ROWS * p) / (size + PRIOR_ROWS) for x, p in zip(n, above)]

    counts.append(F.count("*").cast("double").alias("size"))
    suffixes = judged.groupBy("suffix").agg(*counts).alias("by_suffix")
    hosts = judged.groupBy("host").agg(*counts).alias("by_host")
    declared = judged.groupBy("declared").agg(*counts).alias("by_declared")
    joined_rows = rows.alias("r").join(suffixes, F.col("r.suffix") == F.col("by_suffix.suffix"), "left")
    joined_rows = joined_rows.join(hosts, F.col("r.host") == F.col("by_host.host"), "left")
    joined_rows = joined_rows.join(declared, F.col("r.declared") == F.col("by_declared.declared"), "left")
    base = [F.lit(p) for p in overall]
    prior = shares("by_host", shares("by_suffix", base))
    # What a declaration adds is how much likelier it makes a language than the table as a whole does.
    said = [p / q for p, q in zip(shares("by_declared", base), base)]
    logs = [TEXT_WEIGHT * F.col("r.seen")[k] + F.log(prior[k]) + F.log(said[k]) for k in range(len(names))]
    fused = joined_rows.select(F.col(f"r.{key}").alias(key), F.array(*logs).alias("logs"), "r.fits", F.col("r.declared").alias("said"))
    best = F.array_max("logs")
    weight = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("logs")))
    place = F.array_position("logs", best).cast("int")
    probability = F.coalesce(1 / weight, F.lit(0.0))
    told = (probability >= LEAST_PROBABILITY) & F.element_at("fits", place)
    rare = ~told & F.col("said").isNotNull() & ~F.col("said").isin(names)
    return fused.select(
        key,
        F.when(best.isNotNull(), F.when(rare, F.col("said")).otherwise(F.element_at(F.array(*map(F.lit, names)), place))).alias("language"),
        probability.alias("probability"),
        F.when(best.isNotNull(), told | rare).otherwise(False).alias("accepted"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents as rows to identify: they declare `lang`, and their source stands for the host."""
    return documents.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    documents = read_table(spark, root, "documents")
    return identify(document_evidence(documents), "doc_id", learn_languages(documents))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as rows to identify: visible text, language of the html tag, address suffix and host."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    hidden = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&[a-zA-Z#0-9]+;"
    return pages.select(
        "page_id",
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-zA-Z]{2,3})", 1)), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([^.\d][^.]*)\.?$", 1), F.lit("")).alias("suffix"),
        F.nullif(host, F.lit("")).alias("host"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, html tag, address suffix and host."""
    languages = learn_languages(read_table(spark, root, "documents"))
    return identify(page_evidence(read_table(spark, root, "pages")), "page_id", languages)
