"""Find passages that repeat themselves over and over, through a dictionary of basic factors.

The basic factors of a text are its passages of 1, 2, 4, ... words, each named so
that equal ones share a name.  A run with period q begins with a factor of m words,
q/2 < m <= q, that returns q words later.  Occurrences of a factor that overlap by
half or more form an arithmetic progression, so all distances that matter are those
between a member of one progression and the first member of another nearby.  Each of
these proposes a period, which is then extended as far as it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hourbook.llm.words import BASE, Words, joined, mix, powers, slices, split_words

LEAST = 12
# Progressions of one factor lie more than half its length apart, so three steps reach twice its length.
STEPS = 3
RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = f"struct<n_words:bigint,runs:{RUN},collapsed:string>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("runs", RUN_TYPE), ("collapsed", pa.string())])


def proposals(names: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which factors of `size` words return; `names` are in order, with their places in order."""
    new = np.append(True, (names[1:] != names[:-1]) | (2 * np.diff(places) > size))
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    again = first[np.append(np.diff(first), len(names) - first[-1]) > 1]
    at, distance = [places[again]], [places[again + 1] - places[again]]
    for step in range(1, STEPS + 1):
        for other, members in ((group + step, group + step < len(first)), (group - step, group >= step)):
            members = np.flatnonzero(members)
            start = first[other[members]]
            near = (names[start] == names[members]) & (np.abs(places[start] - places[members]) <= 2 * size)
            a, b = places[start[near]], places[members[near]]
            at.append(np.minimum(a, b))
            distance.append(np.abs(a - b))
    return np.concatenate(at), np.concatenate(distance)


def returning_factors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All proposals of all texts, each once.  Only factors that occur twice in a text are made longer."""
    lengths = np.diff(words.texts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    names, places, size = mix(words.hashes + mix(text)), np.arange(len(text)), 1
    found = []
    while len(places):
        order = np.lexsort((places, names))
        ordered = names[order]
        same = ordered[1:] == ordered[:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        if not len(order):
            break
        found.append(np.column_stack(proposals(names[order], places[order], size)))
        order.sort()
        names, places = names[order], places[order]
        following = np.searchsorted(places, places + size)
        both = np.flatnonzero(places[np.minimum(following, len(places) - 1)] == places + size)
        both = both[text[places[both]] == text[places[both] + size]]
        names, places = mix(names[both] * BASE + names[following[both]]), places[both]
        size *= 2
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.unique(np.concatenate(found), axis=0).T)


def reach(sums: np.ndarray, power: np.ndarray, a: np.ndarray, gap: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from `a` on (or before it) equal those `gap` words later, by bisection over passage hashes."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        start = a - middle if back else a
        one = (sums[start + middle] - sums[start]) * power[gap]
        equal = one == sums[start + middle + gap] - sums[start + gap]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def find_runs(words: Words, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (among all words), length and smallest period of every run, by start, then period.

    A run is as long as its period holds, and at least `least` words and twice its period.
    """
    at, period = returning_factors(words)
    text = np.searchsorted(words.texts, at, side="right") - 1
    power = powers(BASE, len(words.hashes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(words.hashes * power[:-1], dtype=np.uint64))
    after = reach(sums, power, at, period, words.texts[text + 1] - at - period, False)
    before = reach(sums, power, at, period, at - words.texts[text], True)
    start, length = at - before, before + after + period
    long = length >= np.maximum(least, 2 * period)
    start, length, period = start[long], length[long], period[long]
    # A multiple of a period holds over the same words.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    kept = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[kept], length[kept], period[kept]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def describe(texts: pa.Array, least: int) -> pa.Array:
    words = split_words(texts)
    start, length, period = find_runs(words, least)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    raw, starts, ends = words.data.tobytes(), words.starts, words.ends
    collapsed = []
    for a, b in zip(words.texts[:-1].tolist(), words.texts[1:].tolist()):
        left = np.flatnonzero(kept[a:b]) + a
        collapsed.append(b" ".join([raw[i:j] for i, j in zip(starts[left].tolist(), ends[left].tolist())]).decode())
    owner = np.searchsorted(words.texts, start, side="right") - 1
    columns = [pa.array(x.astype(np.int64)) for x in (start - words.texts[owner], length, period)]
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE.value_type)))
    return pa.StructArray.from_arrays([pa.array(np.diff(words.texts)), runs, pa.array(collapsed, pa.string())], fields=list(FOUND_TYPE))


def runs_of(text: Column, least: int = LEAST) -> Column:
    """n_words, runs and collapsed of whole texts, as `periodic_runs` returns them."""
    return F.arrow_udf(lambda texts: joined([describe(some, least) for some in slices(texts)], FOUND_TYPE), FOUND)(text)


def periodic_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """The runs of every text: doc_id, n_words, runs and collapsed.

    A run is a longest stretch of at least `least` words in which each word equals
    the one `period` words later, for the smallest such period, at least twice over.
    Its start counts from word 0.  `collapsed` is the text with only the first period of
    each run, its words joined by one space.  Words end at ASCII white space and are
    compared by 64-bit hashes.  Null, empty and blank texts have no words and no
    runs.  Every row gets its own answer, also repeated ones and those without
    doc_id; other columns are not read.
    """
    return documents.select("doc_id", runs_of(F.col("text"), least).alias("found")).select("doc_id", "found.*")


def longest_runs(documents: DataFrame) -> DataFrame:
    """Per text: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs, the earliest counts, then that with the smallest period.
    exponent_milli is how many thousandths of its period the run is long.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = periodic_runs(documents).withColumn("best", best)
    length, period = F.col("best.length"), -F.col("best.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.back")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
