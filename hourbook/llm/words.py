"""Split a whole Arrow column of texts into words and hash them with numpy.

Words are maximal runs of bytes other than ASCII white space, so they are the
matches of `[^\\x20\\x09-\\x0D]+`.  Hashes are 64 bits wide and the same in every
process, which lets tasks compare words and passages without sharing a
vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = np.uint64(0x9E3779B97F4A7C15)
WORDS_PER_STEP = 1 << 18
# Tokenizers encode distinct words once for each run of texts, so longer runs save them work.
BYTES_PER_RUN = 12_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64) + BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
BYTE_VALUES = mix(np.arange(256))


def distinct(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first occurrence of each distinct value, and each value's number among them."""
    number = values.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.empty(int(number.max(initial=-1)) + 1, np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    return first, number


@dataclass
class Words:
    """The words of a column of texts; those of text i are `texts[i]:texts[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Position of one occurrence of each distinct word, and each word's number among them."""
        return distinct(pa.array(self.hashes))

    def bytes_at(self, positions: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.starts[positions].tolist(), self.ends[positions].tolist())]

    def strings_at(self, positions: np.ndarray) -> list[str]:
        return [word.decode() for word in self.bytes_at(positions)]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_buffers(texts)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.zeros(len(starts), np.uint64)
    power = powers(BASE, int((ends - starts).max(initial=0)))
    for a in range(0, len(starts), WORDS_PER_STEP):
        b = min(a + WORDS_PER_STEP, len(starts))
        lengths = ends[a:b] - starts[a:b]
        offsets = np.cumsum(lengths) - lengths
        letters = data[starts[a] : ends[b - 1]][inside[starts[a] : ends[b - 1]]]
        place = np.arange(len(letters)) - np.repeat(offsets, lengths)
        hashes[a:b] = np.add.reduceat(BYTE_VALUES[letters] * power[place], offsets) + lengths.astype(np.uint64)
    return Words(data, starts, ends, np.searchsorted(starts, bounds), mix(hashes))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive 64-bit values, in order."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= BASE
        out += values[k : k + count]
    return mix(out)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs start..start+length, one after the other."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - offsets, lengths)


def slices(texts: pa.Array, max_bytes: int = 2_000_000):
    """The column in runs of whole texts of about `max_bytes` each.

    Temporary arrays take many bytes for each one of text, so small runs keep a task's memory low.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = text_buffers(texts)[1][1:]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def joined(arrays: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(arrays) if arrays else pa.array([], kind)
