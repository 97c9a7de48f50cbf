"""Write tokenised documents as binary shards in the order in which training reads them.

Sequences of equal length are numbered, and a keyed permutation gives each number
a slot in the training order.  Shard s holds the slots from s * per_shard on, each
as many bytes long as the others, so a reader can start or resume at any slot.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.bpe import codec, read_definition
from hourbook.llm.storage import read_table, stored, tokenizer_file
from hourbook.llm.words import BYTES_PER_RUN, mix, slices
from hourbook.session import fresh_folder

LENGTH = 4096
PER_SHARD = 1024
END_ID = 1
TOKEN = np.dtype("<u2")
ROUNDS = 6
SEQUENCES = "part int, number bigint, doc_ids array<bigint>, n_tokens int, tokens binary"
WRITTEN = "slot bigint, shard bigint, byte_offset bigint, n_tokens int, tokens_crc32 bigint, doc_ids array<bigint>"


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. count-1: Feistel rounds over the next even power of two, repeated until in range."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + turn]))) & mask)
        out[walking] = left << half | right
        walking = out >= count
    return out.astype(np.int64)


def cut_sequences(documents: DataFrame, definition: str, length: int, end_id: int) -> DataFrame:
    """Token ids of documents, one after the other within a task, in rows of `length`; the last is filled with `end_id`."""

    def row(number: int, ids: np.ndarray, owners: np.ndarray, named: np.ndarray) -> pa.RecordBatch:
        full = np.full(length, end_id, TOKEN)
        full[: len(ids)] = ids
        data = pa.compress(full.tobytes(), "zstd", asbytes=True)
        doc_ids = np.unique(owners[named]).tolist() + [None] * (not named.all())
        values = [TaskContext.get().partitionId(), number, doc_ids, len(ids), data]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], ["part", "number", "doc_ids", "n_tokens", "tokens"])

    def cut(batches):
        ids, owners, named, number = np.zeros(0, TOKEN), np.zeros(0, np.int64), np.zeros(0, bool), 0
        for batch in batches:
            keys, valid = (x.to_numpy(zero_copy_only=False) for x in (batch["doc_id"].fill_null(0), batch["doc_id"].is_valid()))
            done = 0
            for texts in slices(batch["text"], BYTES_PER_RUN):
                lists = codec(definition).encode(texts)
                bounds = lists.offsets.to_numpy()
                ended = np.insert(lists.values.to_numpy(), bounds[1:], end_id)
                ids = np.concatenate((ids, ended.astype(TOKEN)))
                sizes = np.diff(bounds) + 1
                owners = np.concatenate((owners, np.repeat(keys[done : done + len(texts)], sizes)))
                named = np.concatenate((named, np.repeat(valid[done : done + len(texts)], sizes)))
                done += len(texts)
                full = len(ids) // length
                for k in range(full):
                    yield row(number + k, *(x[k * length : (k + 1) * length] for x in (ids, owners, named)))
                number += full
                ids, owners, named = (x[full * length :] for x in (ids, owners, named))
        if len(ids):
            yield row(number, ids, owners, named)

    return documents.select("doc_id", "text").mapInArrow(cut, SEQUENCES)


def shard_path(folder: str, shard: int) -> tuple[pa.fs.FileSystem, str]:
    system, path = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")
    return system, f"{path}/tokens-{shard:08d}.bin"


def write_shards(
    documents: DataFrame, definition: str, folder: str, key: int = 0, length: int = LENGTH, per_shard: int = PER_SHARD, end_id: int = END_ID
) -> DataFrame:
    """Write shards into `folder` and list their sequences.

    Returns slot, shard, byte_offset, n_tokens (without filling), tokens_crc32 and
    doc_ids.  Ids are unsigned little-endian 16-bit numbers.  Every document ends
    with `end_id`; null and empty texts consist of it.  Rows without doc_id
    put a null into doc_ids, repeated ones are written as often as they occur.
    An empty table writes nothing.  A task that runs again writes the same bytes.
    A vocabulary whose ids need more than 16 bits is an error.
    """
    if len(codec(definition).token_starts) > 1 << 8 * TOKEN.itemsize:
        raise ValueError("this vocabulary has ids above 65535")
    sequences = stored(cut_sequences(documents, definition, length, end_id), "sequences")
    # As many rows as tasks have read documents.
    sizes = {r["part"]: r["count"] for r in sequences.groupBy("part").count().collect()}
    starts = np.zeros(max(sizes, default=0) + 1, np.int64)
    total = 0
    for part, size in sizes.items():
        starts[part], total = total, total + size

    def slot(parts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(permute(starts[parts.to_numpy()] + numbers.to_numpy(), total, key))

    def write(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("slot")
        tokens = [pa.decompress(x, length * TOKEN.itemsize, "zstd", asbytes=True) for x in table["tokens"].to_pylist()]
        system, path = shard_path(folder, group[0].as_py())
        system.create_dir(path.rpartition("/")[0])
        attempt = f"{path}.{TaskContext.get().taskAttemptId()}"
        with system.open_output_stream(attempt) as out:
            for data in tokens:
                out.write(data)
        system.move(attempt, path)
        place = pa.array([k * length * TOKEN.itemsize for k in range(len(tokens))], pa.int64())
        sums = pa.array([zlib.crc32(data) for data in tokens], pa.int64())
        columns = [table["slot"], table["shard"], place, table["n_tokens"], sums, table["doc_ids"]]
        return pa.table(columns, ["slot", "shard", "byte_offset", "n_tokens", "tokens_crc32", "doc_ids"])

    slots = sequences.withColumn("slot", F.arrow_udf(slot, "bigint")("part", "number"))
    slots = slots.withColumn("shard", F.floor(F.col("slot") / per_shard)).drop("part", "number")
    return stored(slots.groupBy("shard").applyInArrow(write, WRITTEN), "shards")


def read_sequences(folder: str, first_slot: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD):
    """Yield the token ids of `count` slots from `first_slot` on, in training order."""
    for slot in range(first_slot, first_slot + count):
        system, path = shard_path(folder, slot // per_shard)
        with system.open_input_file(path) as file:
            file.seek(slot % per_shard * length * TOKEN.itemsize)
            yield np.frombuffer(file.read(length * TOKEN.itemsize), TOKEN)


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards under the checkpoint folder and list the sequences."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json"))
    return write_shards(read_table(spark, root, "documents"), definition, fresh_folder(spark, "token_shards"))
