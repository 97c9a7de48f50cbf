"""Join documents whose sets of word n-grams overlap, by MinHash bands and exact verification.

Texts with the same words in the same order form one class, which takes part
once.  Classes that share a band are candidates; candidates that hang together
are compared on their full n-gram sets.  A large group is dealt to sides.  Each
side is compared within itself, then packed: the n-grams that most of its members
have are kept once, and each member as its difference from them.  The packs meet
two by two, so a large group spreads over many tasks, never becomes a table of
pairs, and sends what its members share once for each side, not for each member.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourbook.llm.components import join_spread, stars
from hourbook.llm.storage import read_table, stored
from hourbook.llm.words import joined, mix, rolling_hashes, slices, split_words

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 320
PER_SIDE = 512
GRAMS_PER_SIDE = 4_000_000
COLUMNS_PER_STEP = 8192
SIGNATURE = "struct<words:bigint,grams:bigint,bands:array<bigint>>"
SIGNATURE_TYPE = pa.struct([("words", pa.int64()), ("grams", pa.int64()), ("bands", pa.list_(pa.int64()))])
LINK = "id bigint, root bigint, links bigint"
PACK = "struct<ids:array<bigint>,copies:array<bigint>,common:binary,changes:array<binary>>"
PACK_TYPE = pa.struct(
    [("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("common", pa.binary()), ("changes", pa.list_(pa.binary()))]
)
WITHIN = f"{LINK}, group_id bigint, side bigint, sides bigint, pack {PACK}"
WITHIN_TYPE = pa.schema([(c, pa.int64()) for c in ("id", "root", "links", "group_id", "side", "sides")] + [("pack", PACK_TYPE)])


def band_plan(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that still find pairs at `similarity` with that recall."""
    for rows in range(max_hashes, 0, -1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, where each text's begin, and a hash of its whole word sequence.

    A text of fewer words than `width` has one n-gram of all its words; an empty text has none.
    """
    words = split_words(texts)
    lengths = np.diff(words.texts)
    place = np.arange(len(words.hashes)) - np.repeat(words.texts[:-1], lengths)
    full = np.zeros(len(words.hashes), np.uint64)
    rolled = rolling_hashes(words.hashes, width)
    full[: len(rolled)] = rolled
    spread = mix(words.hashes + mix(place.astype(np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(spread, dtype=np.uint64))[words.texts]
    whole = mix(np.diff(sums) + lengths.astype(np.uint64))
    short = (lengths > 0) & (lengths < width)
    full[words.texts[:-1][short]] = whole[short]
    counts = np.where(short, 1, np.maximum(lengths - width + 1, 0))
    kept = place < np.repeat(counts, lengths)
    return full[kept], np.append(0, np.cumsum(counts)), whole


def signatures(texts: pa.Array, width: int, bands: int, rows: int) -> pa.Array:
    grams, bounds, whole = ngrams(texts, width)
    some = np.flatnonzero(np.diff(bounds))
    short = (grams >> np.uint64(32)).astype(np.uint32)
    factors = (mix(np.arange(bands * rows)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    keys = np.zeros((len(some), bands), np.uint64)
    for k, factor in enumerate(factors if len(some) else []):
        least = np.minimum.reduceat(short * factor, bounds[some])
        keys[:, k // rows] = mix(keys[:, k // rows] + least + np.uint64(k))
    ends = np.append(0, np.cumsum(np.diff(bounds) > 0)) * bands
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(whole.view(np.int64)), pa.array(np.diff(bounds)), lists], ["words", "grams", "bands"])


def gram_sets(texts: pa.Array, width: int) -> pa.Array:
    grams, bounds, _ = ngrams(texts, width)
    return pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary())


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column, owners = (np.cumsum(shared) - 1)[column[shared[column]]], owners[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS_PER_STEP):
        a, b = np.searchsorted(column, (first, first + COLUMNS_PER_STEP))
        held = np.zeros((len(sets), column[b - 1] - first + 1), np.float32)
        held[owners[a:b], column[a:b] - first] = 1
        total += held @ held.T
    return total


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least `similarity`; a set isn't linked to itself."""
    shared, sizes = overlaps(sets).astype(np.float64), np.array([len(x) for x in sets])
    links = shared >= similarity * (sizes[:, None] + sizes[None] - shared) - 1e-9
    np.fill_diagonal(links, False)
    return links


def nearest_root(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it hangs together with."""
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root[None], len(root)).min(axis=1, initial=len(root)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def pack(ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]) -> dict:
    """A side's sets as the members that most of them have, and each one's difference from these."""
    members, counts = np.unique(np.concatenate(sets), return_counts=True)
    common = members[counts * 2 > len(sets)]
    changes = [np.setxor1d(x, common, assume_unique=True).tobytes() for x in sets]
    return {"ids": ids.tolist(), "copies": copies.tolist(), "common": common.tobytes(), "changes": changes}


def unpack(packed: dict) -> list[np.ndarray]:
    common = np.frombuffer(packed["common"], np.uint64)
    return [np.setxor1d(np.frombuffer(x, np.uint64), common, assume_unique=True) for x in packed["changes"]]


def compare_within(table: pa.Table, similarity: float) -> pa.Table:
    """Links within each group of candidates, and the pack of a side that has others to meet."""
    groups, ids, copies = (table[c].to_numpy() for c in ("group_id", "id", "copies"))
    sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
    order = np.lexsort((ids, groups))
    out = []
    for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        links = linked([sets[i] for i in rows], similarity)
        out.append((ids[rows], ids[rows][nearest_root(links)], links @ copies[rows]))
    found = pa.table(dict(zip(("id", "root", "links"), map(np.concatenate, zip(*out)))))
    side = {c: table[c][0].as_py() for c in ("group_id", "side", "sides")}
    if side["sides"] == 1:
        return pa.concat_tables([found, WITHIN_TYPE.empty_table()], promote_options="default").select(WITHIN_TYPE.names)
    packed = pa.Table.from_pylist([side | {"pack": pack(ids, copies, sets)}], WITHIN_TYPE)
    return pa.concat_tables([found, packed], promote_options="default").select(WITHIN_TYPE.names)


def compare_between(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the members of two sides of one group."""
    packs = table["pack"].to_pylist()
    ids, copies = (np.concatenate([np.array(p[c], np.int64) for p in packs]) for c in ("ids", "copies"))
    side = np.repeat(np.arange(len(packs)), [len(p["ids"]) for p in packs])
    order = np.argsort(ids)
    sets = [x for p in packs for x in unpack(p)]
    links = linked([sets[i] for i in order], similarity) & (side[order][:, None] != side[order][None])
    ids = ids[order]
    return pa.table({"id": ids, "root": ids[nearest_root(links)], "links": links @ copies[order]})


def near_copies(documents: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group documents that are near copies of each other.

    Returns doc_id, class_id (the smallest doc_id of its group) and n_links (how
    many other documents have a similarity of at least `similarity` with it).
    Documents without words stand alone.  Rows with a null doc_id are left out
    and those that repeat one count once, with their smallest text.  Other
    columns are not read.
    """
    documents = documents.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    bands, rows = band_plan(similarity, recall, MAX_HASHES)

    def sign(texts: pa.Array) -> pa.Array:
        return joined([signatures(some, width, bands, rows) for some in slices(texts)], SIGNATURE_TYPE)

    signed = documents.select("doc_id", F.arrow_udf(sign, SIGNATURE)("text").alias("s")).select("doc_id", "s.*")
    signed = stored(signed, "signatures")
    classes = signed.where(F.size("bands") > 0).groupBy("words").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min("grams").alias("grams"), F.min("bands").alias("bands")
    )
    classes = stored(classes, "classes")

    keys = classes.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    meetings = join_spread(keys, hubs, "band", classes.count() * bands)
    candidates = stars(meetings.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    roots = candidates.select("root").distinct()
    candidates = candidates.union(roots.select("root", "root")).toDF("id", "group_id")
    candidates = stored(candidates.join(classes.select("id", "copies", F.col("grams").alias("size")), "id"), "candidates")

    count, size = candidates.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    sides = F.ceil(F.greatest(F.count("*") / PER_SIDE, F.sum("size") / GRAMS_PER_SIDE))
    groups = candidates.groupBy("group_id").agg(F.count("*").alias("n"), sides.alias("sides"))
    # Small groups share a block; each side of a large one has its own.
    shared = F.pmod(F.xxhash64("group_id"), F.lit(max(64, math.ceil(count / PER_SIDE), math.ceil(size / GRAMS_PER_SIDE))))
    blocks = join_spread(candidates.drop("size"), groups, "group_id", count).select(
        "*", F.pmod(F.xxhash64("id"), "sides").alias("side"), F.when(F.col("sides") == 1, shared).otherwise(F.col("group_id")).alias("block")
    )

    def grams(texts: pa.Array) -> pa.Array:
        return joined([gram_sets(some, width) for some in slices(texts)], pa.binary())

    texts = documents.withColumnRenamed("doc_id", "id").join(blocks, "id")
    texts = texts.withColumn("grams", F.arrow_udf(grams, "binary")("text")).drop("text")
    within = texts.groupBy("block", "side", F.col("sides") > 1).applyInArrow(lambda t: compare_within(t, similarity), WITHIN)
    within = stored(within, "within")
    packs = within.where("pack is not null").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("sides") - 1)))
    packs = packs.where("side <> other").groupBy("group_id", F.least("side", "other"), F.greatest("side", "other"))
    between = packs.applyInArrow(lambda t: compare_between(t, similarity), LINK)
    compared = stored(within.where("pack is null").select("id", "root", "links").union(between), "links")

    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stars(compared.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    found = classes.select("words", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "words",
        F.col("copies").alias("n"),
        F.coalesce("root", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    some = F.size("bands") > 0
    alone = signed.where(~some).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return join_spread(signed.where(some).select("doc_id", "words"), found, "words", signed.count()).drop("words").unionByName(alone)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near copies and how many documents it is linked to."""
    return near_copies(read_table(spark, root, "documents"))
