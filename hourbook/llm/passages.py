"""Remove passages that occur more than once in a corpus, by recompression.

1. Every task names the runs and pairs of its texts round by round.  Names are
   drawn from content, so a repeated passage has the same inner names everywhere.
2. Names that occur once rule out all windows around them.
3. The few windows that are left are compared by a hash of all their words, and
   the words that repeated windows cover are removed.

Texts are handled in blocks.  A block sends each distinct name once, in arrays
dealt out by name, so that a passage with millions of copies costs one entry a
block.  What comes back are the names that also occur elsewhere.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.recompression import parse
from hourbook.llm.storage import read_table
from hourbook.llm.words import Words, mix, rolling_hashes, split_words

WINDOW = 35
ROUNDS = 6
BYTES_PER_BLOCK = 2_500_000
NAMES = "block bigint, part bigint, names binary"
KEPT = "doc_id bigint, text_hash bigint, n_words bigint, n_removed bigint, kept string"


def names_by_part(block: int, names: np.ndarray, parts: int) -> pa.Table:
    """Each distinct name once, or twice if the block has it more often, dealt to parts by value."""
    names, counts = np.unique(names, return_counts=True)
    names = np.repeat(names, np.minimum(counts, 2))
    part = ((names >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    present, first = np.unique(part, return_index=True)
    cuts = np.append(first, len(names)).tolist()
    rows = [(p, names[a:b].tobytes()) for p, a, b in zip(present.astype(np.int64).tolist(), cuts, cuts[1:])]
    columns = [[block] * len(rows), [p for p, _ in rows], [data for _, data in rows]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["block", "part", "names"])


def unpacked(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["names"].to_pylist()), np.uint64)


def repeated_names(table: pa.Table) -> pa.Table:
    """Of one part's names, those that occur at least twice, returned to each block that has them."""
    values, counts = np.unique(unpacked(table), return_counts=True)
    values = values[counts > 1]
    found = []
    for data in table["names"].to_pylist():
        names = np.unique(np.frombuffer(data, np.uint64))
        found.append(names[is_among(names, values)].tobytes())
    return table.set_column(2, "names", pa.array(found, pa.binary()))


def is_among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a window within one text starts at each word."""
    ends = np.repeat(words.texts[1:], np.diff(words.texts))
    return np.arange(len(ends)) + window <= ends


def undecided_windows(words: Words, repeated: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """Windows that hold no symbol whose name occurs only once."""
    symbols = parse(words.hashes, words.texts, rounds)
    single = (symbols.high - symbols.low <= window) & ~is_among(symbols.names, repeated)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, np.maximum(symbols.high[single] - window, 0), 1)
    np.add.at(change, symbols.low[single] + 1, -1)
    return window_starts(words, window) & (np.cumsum(change[:-1]) == 0)


def window_names(words: Words, window: int) -> np.ndarray:
    """A name for the window that starts at each word; zero near the end of the block."""
    names = np.zeros(len(words.hashes), np.uint64)
    rolled = rolling_hashes(words.hashes, window)
    names[: len(rolled)] = mix(rolled)
    return names


def covered(starts: np.ndarray, window: int) -> np.ndarray:
    """Words that lie in a window from one of the marked starts."""
    change = np.append(starts.astype(np.int64), 0)
    ends = np.flatnonzero(starts) + window
    change[ends] -= 1
    return np.cumsum(change[:-1]) > 0


def text_blocks(documents: DataFrame, bytes_per_block: int = BYTES_PER_BLOCK) -> tuple[DataFrame, int]:
    """doc_id, text, text_hash and the block of every row, and how many blocks there are.

    Blocks hold about `bytes_per_block` of text each, more only where one text is longer.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / bytes_per_block))
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks))), blocks


def without_repeats(documents: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Drop every word covered by a run of `window` words that also starts anywhere else.

    Returns doc_id, text_hash (xxhash64 of the text, which tells apart rows that
    share a doc_id), n_words, n_removed and kept (the other words, joined by one
    space).  Null and empty texts have no words; texts shorter than the window
    lose none; repeated rows lose all words that a window covers.  Other columns
    are not read.  Words are compared by 64-bit hashes of the whole window.
    """
    hashed, blocks = text_blocks(documents)
    texts, parts = hashed.select("text", "block"), max(64, blocks)

    def symbol_names(key: tuple, table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        symbols = parse(words.hashes, words.texts, rounds)
        return names_by_part(key[0].as_py(), symbols.names[symbols.high - symbols.low <= window], parts)

    def candidate_names(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        undecided = undecided_windows(words, np.sort(unpacked(repeated)), window, rounds)
        return names_by_part(key[0].as_py(), window_names(words, window)[undecided], parts)

    def kept_words(table: pa.Table, repeated: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        among = is_among(window_names(words, window), np.sort(unpacked(repeated)))
        removed = covered(among & window_starts(words, window), window)
        raw = words.data.tobytes()
        starts, ends = words.starts, words.ends
        kept = []
        for a, b in zip(words.texts[:-1].tolist(), words.texts[1:].tolist()):
            left = np.flatnonzero(~removed[a:b]) + a
            kept.append(b" ".join([raw[i:j] for i, j in zip(starts[left].tolist(), ends[left].tolist())]).decode())
        total = np.append(0, np.cumsum(removed))
        counts = [pa.array(np.diff(words.texts)), pa.array(np.diff(total[words.texts]))]
        columns = [table["doc_id"], table["text_hash"], *counts, pa.array(kept, pa.string())]
        return pa.table(columns, ["doc_id", "text_hash", "n_words", "n_removed", "kept"])

    def repeated(names: DataFrame) -> DataFrame:
        return names.groupBy("part").applyInArrow(repeated_names, NAMES)

    symbols = repeated(texts.groupBy("block").applyInArrow(symbol_names, NAMES))
    windows = repeated(texts.groupBy("block").cogroup(symbols.groupBy("block")).applyInArrow(candidate_names, NAMES))
    return hashed.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(kept_words, KEPT)


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document before and after its repeated passages go, with a digest of what is left."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
