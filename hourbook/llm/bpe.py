"""Byte-pair encoding of whole text columns through an index of pair occurrences.

All distinct words of an Arrow batch are merged together: an index maps each
mergeable pair to all its positions in the batch, the ranks present are applied
in ascending order, and each merge adds the pairs that it creates to the index.
The work per rank is vectorised, so its cost is shared by all words of the batch.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from hourbook.llm.storage import read_table, tokenizer_file
from hourbook.llm.words import BYTES_PER_RUN, WORDS_PER_STEP, distinct, gather_runs, joined, slices, split_words, text_buffers

DEAD = -2
TEXTS_PER_STEP = 256
# Characters that need more than small letters: other scripts, combining marks, rare white space.
UNUSUAL = re.compile("[^\0-\x84\x86-\x9f\xa1-\u024f]")


class PairMerger:
    """Applies a merge list to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        made = np.full(self.size, -1)
        made[self.merged] = np.arange(len(merges))
        rank = np.arange(len(merges))
        if len(set(self.merged.tolist())) < len(merges) or (np.maximum(made[self.left], made[self.right]) >= rank).any():
            raise ValueError("each merge must make a new token from tokens made before it")
        keys = self.left * self.size + self.right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], -1)
        self.by_key = np.append(order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it has none."""
        keys = left * self.size + right
        found = np.searchsorted(self.keys[:-1], keys)
        hit = (self.keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(hit, self.by_key[found], -1)

    def merge(self, symbols: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words' symbols; returns the tokens and how many each word has."""
        n = len(symbols)
        symbols = np.append(symbols, -1)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        last = np.append(word_starts[1:], n) - 1
        after[last], before[word_starts] = n, n
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(ranks: np.ndarray, positions: np.ndarray) -> None:
            known = ranks >= 0
            ranks, positions = ranks[known], positions[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for a, b, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(positions[a:b])

        every = np.arange(n)
        add(self.ranks(symbols[every], symbols[after[every]]), every)
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            left, right, token = self.left[rank], self.right[rank], self.merged[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols the leftmost pairs merge first, without overlap.
                at = np.sort(at)
                joined = np.append(False, after[at[:-1]] == at[1:])
                run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = token, DEAD
            after[at] = following
            before[following] = at
            previous = before[at]
            previous = previous[(symbols[previous] != token) & (previous < n)]
            at = at[following < n]
            positions = np.concatenate((previous, at))
            if len(positions):
                add(self.ranks(symbols[positions], symbols[after[positions]]), positions)
        alive = symbols[:n] != DEAD
        return symbols[:n][alive], np.add.reduceat(alive, word_starts, dtype=np.int64) if n else np.zeros(0, np.int64)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes as the tokenizers library does with the same file.

    Covers files with byte-level words, an end-of-word suffix and no decoder
    step, in which white space only separates words.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        if model["type"] != "BPE" or settings["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("expected a BPE file with word ends and no decoder step")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Normalised texts hold no white space but blanks.
        self.splitter = regex.compile(pattern.replace(r"\s", " "))
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in byte_letters()], np.int64)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.is_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = PairMerger(vocabulary, merges)
        names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        tokens = [f" {names.get(i, '')}".encode() for i in range(max(names) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words without white space between them, and how many each has."""
        special = {i for i, word in enumerate(words) if "<" in word and self.is_special.search(word)}
        units, counts = self.split_units(["" if i in special else word for i, word in enumerate(words)] if special else words)
        first, numbers = distinct(units)
        tokens, lengths = self.merger.merge(*self.symbols(units.take(first)))
        ids = tokens[gather_runs((np.cumsum(lengths) - lengths)[numbers], lengths[numbers])]
        bounds = np.append(0, np.cumsum(lengths[numbers]))[np.append(0, np.cumsum(counts))]
        if not special:
            return ids, np.diff(bounds)
        out = np.split(ids, bounds[1:-1])
        for i in special:
            parts = [np.array([self.special[p]]) if p in self.special else self.encode_words([p])[0] for p in self.is_special.split(words[i])]
            out[i] = np.concatenate(parts)
        return np.concatenate(out), np.array([len(x) for x in out])

    def split_units(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The units that merges stay within, and how many each word has.

        Words with unusual characters go through the library itself, whose Unicode tables differ from those of `regex`.
        """
        text = "".join(words)
        mark = next(c for c in map(chr, [*range(1, 9), *range(0xE000, 0x110000)]) if c not in text)
        unusual = [i for i, word in enumerate(words) if UNUSUAL.search(word)] if UNUSUAL.search(text) else []
        others = words.copy() if unusual else words
        for i in unusual:
            others[i] = ""
        units = pa.array(self.splitter.findall(f" {mark} ".join(others).lower()), pa.string())
        marked = pc.equal(units, mark).to_numpy(zero_copy_only=False)
        counts = np.diff(np.concatenate(([-1], np.flatnonzero(marked), [len(units)]))) - 1
        units = units.filter(pa.array(~marked))
        if not unusual:
            return units, counts
        starts, more = np.cumsum(counts) - counts, []
        for i in unusual:
            word = self.normalizer.normalize_str(words[i])
            found = [word[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(word)]
            starts[i], counts[i] = len(units) + len(more), len(found)
            more += found
        return pa.concat_arrays([units, pa.array(more, pa.string())]).take(pa.array(gather_runs(starts, counts))), counts

    def symbols(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First symbols of units, one for each byte, and where each unit starts."""
        letters, bounds = text_buffers(units)
        out = self.inner[letters]
        out[bounds[1:] - 1] = self.final[letters[bounds[1:] - 1]]
        return out, bounds[:-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        words = split_words(texts)
        first, number = words.distinct()
        ids, counts = self.encode_words(words.strings_at(first))
        ids, starts = ids.astype(np.int32), np.cumsum(counts) - counts
        bounds = np.append(0, np.cumsum(counts[number]))[words.texts]
        out = np.empty(bounds[-1], np.int32)
        for a in range(0, len(number), WORDS_PER_STEP):
            some = number[a : a + WORDS_PER_STEP]
            runs = ids[gather_runs(starts[some], counts[some])]
            done = len(runs) if not a else done + len(runs)
            out[done - len(runs) : done] = runs
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(out))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by one space; unknown ids and null lists give nothing."""
        out = []
        for a in range(0, len(ids), TEXTS_PER_STEP):
            some = ids[a : a + TEXTS_PER_STEP]
            flat = some.flatten().to_numpy(zero_copy_only=False)
            lengths = np.array(some.value_lengths().fill_null(0))
            sizes = self.token_lengths[flat]
            text = self.token_bytes[gather_runs(self.token_starts[flat], sizes)].tobytes()
            bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(lengths))].tolist()
            out += [text[i + 1 : j].decode() for i, j in zip(bounds, bounds[1:])]
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(text: Column, definition: str) -> Column:
    """Token ids of whole texts under the tokenizer file's contents `definition`.

    Null and blank texts give an empty list.  Equal texts give equal lists.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return joined([codec(definition).encode(some) for some in slices(texts, BYTES_PER_RUN)], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Token ids of whole texts and the texts that these decode to, as a struct of `ids` and `decoded`."""

    def both(texts: pa.Array) -> pa.Array:
        ids = joined([codec(definition).encode(some) for some in slices(texts, BYTES_PER_RUN)], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([ids, codec(definition).decode(ids)], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids:array<int>,decoded:string>")(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """The text that lists of token ids stand for; empty and null lists give an empty text."""
    return F.arrow_udf(lambda lists: codec(definition).decode(lists), "string")(ids)


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of the text that they decode to."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json"))
    encoded = read_table(spark, root, "documents").select("doc_id", encode_and_decode(F.col("text"), definition).alias("e"))
    return encoded.select(
        "doc_id",
        F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("e.ids", " "), 256).alias("ids_sha256"),
        F.sha2("e.decoded", 256).alias("decoded_sha256"),
    )
