"""Count the tokens of texts under a unigram vocabulary without producing them.

An Aho-Corasick automaton lists all vocabulary pieces in a word; a Viterbi pass
keeps, for each position, only the best score and the number of pieces on its
path.  Every distinct word of a batch is counted once.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from hourbook.llm.storage import read_table, tokenizer_file
from hourbook.llm.words import BYTES_PER_RUN, joined, slices, split_words

BLANK = "▁"
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts pieces as a unigram tokenizer with byte fallback splits words.

    Of equally good paths to a position, the one whose last piece begins first
    wins.  A character without a piece of its own costs a penalty below the worst
    score and counts one token for each of its bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        scores, counts = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        if self.single.issuperset(word):
            matches = self.automaton.iter(word)
        else:
            matches = self.with_unknown(word)
        # Matches come by their end, the longest first, so a later one must be strictly better.
        for end, (length, score) in matches:
            before = end + 1 - length
            total = scores[before] + score
            if scores[end + 1] is None or total > scores[end + 1]:
                scores[end + 1] = total
                counts[end + 1] = counts[before] + (1 if score != self.unknown else len(word[end].encode()))
        return counts[-1]

    def with_unknown(self, word: str) -> list[tuple[int, tuple[int, float]]]:
        missing = [(i, (1, self.unknown)) for i, letter in enumerate(word) if letter not in self.single]
        return sorted([*self.automaton.iter(word), *missing], key=lambda match: (match[0], -match[1][0]))

    def count_texts(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        first, number = words.distinct()
        counts = np.array([self.count(BLANK + word) for word in words.strings_at(first)], np.int64)
        return pa.array(np.diff(np.append(0, np.cumsum(counts[number]))[words.texts]), pa.int64())


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    library = SentencePieceProcessor(model_proto=model)
    special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
    return [(library.id_to_piece(i), library.get_score(i)) for i in range(library.get_piece_size()) if not any(f(i) for f in special)]


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(read_pieces(model))


def count_tokens(text: Column, model: bytes) -> Column:
    """Tokens of whole texts under the pieces and scores of a SentencePiece model's contents.

    White space only separates words.  Null and blank texts have no tokens.
    """

    def count(texts: pa.Array) -> pa.Array:
        return joined([counter(model).count_texts(some) for some in slices(texts, BYTES_PER_RUN)], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return read_table(spark, root, "documents").select("doc_id", count_tokens(F.col("text"), model).alias("n_tokens"))
