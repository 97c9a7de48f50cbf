"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan is made on the histogram of piece lengths, which has at most as many
rows as a sequence has tokens, whatever the size of the corpus.  Pieces above a
third of the capacity share a sequence with at most one other such piece; a
greedy matching pairs them.  Smaller pieces then fill the tightest gaps.  Every
piece finds its slot from its rank among the pieces of equal length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hourbook.llm.bpe import codec, read_definition
from hourbook.llm.storage import read_table, stored, tokenizer_file
from hourbook.llm.words import joined, slices

CAPACITY = 4096
END_ID = 1
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
RANKED_PER_GROUP = 1_000_000
# Encoding takes about 9 bytes for each one of text; short runs leave room for what earlier steps still hold.
BYTES_PER_RUN = 4_000_000


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, ended by `end_id` and cut where they exceed `capacity`.

    Returns doc_id, piece, start, length and ids (unsigned little-endian 32-bit).
    A null or empty text is one piece that holds only `end_id`.  Repeated rows
    are packed as often as they occur.  Other columns are not read.
    """

    def cut(texts: pa.Array) -> pa.Array:
        return encoded_pieces(texts, definition, capacity, end_id)

    pieces = documents.select("doc_id", F.explode(F.arrow_udf(cut, PIECES)("text")).alias("p"))
    return pieces.select("doc_id", "p.*")


PIECE_TYPE = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
)


def encoded_pieces(texts: pa.Array, definition: str, capacity: int, end_id: int) -> pa.Array:
    return joined([pieces_of(codec(definition).encode(some), capacity, end_id) for some in slices(texts, BYTES_PER_RUN)], PIECE_TYPE)


def pieces_of(ids: pa.ListArray, capacity: int, end_id: int) -> pa.Array:
    offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
    ended = np.insert(flat.astype("<u4"), offsets[1:], end_id)
    starts = offsets + np.arange(len(offsets))
    counts = -(-np.diff(starts) // capacity)
    bounds = np.append(0, np.cumsum(counts))
    number = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    begin = number * capacity
    length = np.minimum(np.repeat(np.diff(starts), counts) - begin, capacity)
    cuts = pa.array(np.append(0, np.cumsum(length * 4)), pa.int32())
    values = pa.Array.from_buffers(pa.binary(), len(number), [None, cuts.buffers()[1], pa.py_buffer(ended.tobytes())])
    fields = [pa.array(number, pa.int32()), pa.array(begin), pa.array(length), values]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(PIECE_TYPE.value_type)))


class Gaps:
    """Runs of equally filled sequences by the room that is left in them."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.runs[room]:
                insort(self.sizes, room)
            self.runs[room].append((first, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        at = bisect_left(self.sizes, length)
        if at == len(self.sizes):
            return None
        room = self.sizes[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.sizes[at]
        return room, first, count


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for all pieces, given how many there are of each length.

    Rows are (length, first rank, sequence of that rank, offset): the pieces of
    a length from that rank on go to consecutive sequences at that offset.
    """
    left = {length: count for length, count in histogram.items() if count}
    used = dict.fromkeys(left, 0)
    slots: list[tuple[int, int, int, int]] = []
    gaps = Gaps()
    sequences = 0

    def put(length: int, count: int, first: int, offset: int) -> None:
        slots.append((length, used[length], first, offset))
        used[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_right(large, capacity - length) - 1
        if at >= 0 and large[at] == length and left[length] < 2:
            at -= 1
        if at < 0:
            count, partner = left[length], 0
        else:
            partner = large[at]
            count = left[length] // 2 if partner == length else min(left[length], left[partner])
        put(length, count, sequences, 0)
        if partner:
            put(partner, count, sequences, length)
        gaps.add(capacity - length - partner, sequences, count)
        sequences += count
        large = [x for x in large if left[x]] if not left[length] or partner and not left[partner] else large
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            found = gaps.tightest(length)
            if not found:
                count = -(-left[length] // (capacity // length))
                found = (capacity, sequences, count)
                sequences += count
            room, first, count = found
            each = room // length
            full = min(count, left[length] // each)
            some = left[length] - full * each if full < count else 0
            for k in range(each if full else 0):
                put(length, full, first, capacity - room + k * length)
            for k in range(some):
                put(length, 1, first + full, capacity - room + k * length)
            gaps.add(room - each * length, first, full)
            gaps.add(room - some * length, first + full, 1 if some else 0)
            gaps.add(room, first + full + bool(some), count - full - bool(some))
    return np.array(slots, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    Pieces of a sequence follow each other without gaps from offset 0.  Lengths
    must lie between 1 and `capacity`.  An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_slots(histogram, capacity)
    width = max(histogram.values(), default=0) + 1
    keys = slots[:, 0] * width + slots[:, 1]
    order = np.argsort(keys)
    keys, slots = keys[order], slots[order]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        slot = slots[np.searchsorted(keys, lengths.to_numpy() * width + ranks, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 2] + ranks - slot[:, 1]), pa.array(slot[:, 3])], ["sequence_id", "offset"])

    # Equal lengths are ranked in groups of bounded size, since copies share a length.
    groups = max(64, math.ceil(width / RANKED_PER_GROUP))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(within)).join(sizes, ["length", "part"])
    slot = F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")("length", F.col("before") + F.col("rank") - 1)
    return ranked.withColumn("slot", slot).select(*[c for c in pieces.columns if c != "part"], "slot.*")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    return packed(read_table(spark, root, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    pieces = token_pieces(documents, read_definition(tokenizer_file("word_bpe_49k.json")))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
