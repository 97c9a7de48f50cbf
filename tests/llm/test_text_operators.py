"""Text operators against brute force, the public libraries and held-out labels (texts are made up for the tests)."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from hourbook.llm import bpe, components, languages, near_copies, packing, passages, quality, shards, token_counts
from hourbook.llm.components import stars
from hourbook.llm.storage import tokenizer_file

SCHEMA = "doc_id bigint, text string, ids string, kept string"
ODD = ["", None, "  \n ", "Hello, world!! it's 1234", "aaaaaaa abab", "a<|endoftext|>b", "\xa0x\xa0", "ΑΣ İ é", "日本語 国語", "ß\x1c1"]


def table(spark, texts, first=0):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts, first)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeor") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 300))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    made += [f"{made[k]} {passage} {made[k + 1]}" for k in range(4)] + [made[0]] * 3
    for k in range(12):
        words = made[59].split() + ["end"] * 40
        words[k * 3 % len(words)] = "changed"
        made.append(" ".join(words))
    return made + ODD + [" ".join(draw.choices(vocabulary, k=9000))]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(tokenizer_file("word_bpe_49k.json"))


def test_ids_and_decoded_texts_equal_the_library(spark, texts, definition):
    library = Tokenizer.from_str(definition)
    rows = table(spark, texts).withColumn("tokens", bpe.encode_texts(F.col("text"), definition))
    for row in rows.withColumn("back", bpe.decode_ids(F.col("tokens"), definition)).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["tokens"] == expected
        assert row["back"] == library.decode(expected, skip_special_tokens=False)


def test_every_character_is_split_as_the_library_does(definition):
    library = Tokenizer.from_str(definition)
    characters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    # Some characters in each text, between letters and digits; made up for the test.
    texts = ["".join(f"a{c}b1{c} " for c in characters[k : k + 64]) for k in range(0, len(characters), 64)]
    some = [text for k, text in enumerate(texts) if k < 1100 or k % 40 == 0]
    expected = [x.ids for x in library.encode_batch(some, add_special_tokens=False)]
    wrong = [k for k, ids in enumerate(bpe.codec(definition).encode(pa.array(some)).to_pylist()) if ids != expected[k]]
    assert not wrong


def test_pieces_fill_sequences_without_gaps(spark, texts, definition):
    pieces = packing.token_pieces(table(spark, texts), definition, capacity=256)
    rows = packing.pack(pieces.select("doc_id", "piece", "start", "length"), 256).collect()
    library = Tokenizer.from_str(definition)
    lengths = Counter()
    sequences = {}
    for row in rows:
        lengths[row["doc_id"]] += row["length"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert lengths == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.05 * sum(lengths.values()) / 256 + 1


def test_plan_pairs_large_pieces_and_fills_gaps():
    # 304 tokens need four sequences: two pairs of 60 and 40, one for 34 with six of the tens, one for the last.
    slots = packing.plan_slots({60: 2, 40: 2, 34: 1, 10: 7}, 100)
    assert slots[:, 2].max() == 3
    assert len(packing.plan_slots({}, 100)) == 0


def test_repeated_windows_go_and_the_rest_stays(spark, texts):
    words = {i: re.findall("[^\x20\x09-\x0d]+", text or "") for i, text in enumerate(texts)}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in passages.without_repeats(table(spark, texts)).collect():
        own = words[row["doc_id"]]
        gone = {j for k in range(len(own) - 34) if seen[tuple(own[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (row["n_words"], row["n_removed"], row["kept"]) == (len(own), len(gone), kept)


def test_blocks_of_texts_are_bounded_by_bytes(spark):
    # Made up for the test: long texts without doc_id.
    rows = spark.createDataFrame([(None, f"{k} " * 2000) for k in range(200)], "doc_id bigint, text string")
    dealt, blocks = passages.text_blocks(rows, 50_000)
    sizes = [row["size"] for row in dealt.groupBy("block").agg(F.sum(F.octet_length("text")).alias("size")).collect()]
    assert blocks == 28 and len(sizes) > 20 and max(sizes) < 200_000


def test_names_are_dealt_to_the_parts_that_occur():
    names = np.array([5, 1 << 63, 5, 5], np.uint64)
    dealt = passages.names_by_part(3, names, 1 << 20)
    assert dealt["part"].to_pylist() == [0, 1 << 19] and dealt["block"].to_pylist() == [3, 3]
    assert [len(data) // 8 for data in dealt["names"].to_pylist()] == [2, 1]


def test_links_and_classes_equal_brute_force(spark, texts):
    def grams(text):
        own = (text or "").split()
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    # The words of the join end at ASCII white space only; these texts have no other.
    plain = [text for text in texts if text is None or "\xa0" not in text and "\x1c" not in text]
    sets = [grams(text) for text in plain]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    rows = {row["doc_id"]: row for row in near_copies.near_copies(table(spark, plain)).collect()}
    assert {i: row["n_links"] for i, row in rows.items()} == {i: len(found) for i, found in links.items()}
    for i in links:
        group, new = {i}, {i}
        while new:
            new = {k for j in new for k in links[j]} - group
            group |= new
        assert rows[i]["class_id"] == min(group)


def test_repeated_rows_are_no_copies_of_themselves(spark, scratch):
    # Made up for the test: one document three times, and one doc_id with two texts.
    texts = [(1, "a b c d e f g")] * 3 + [(2, "h i j k l m n"), (2, "o p q r s t u"), (3, "h i j k l m n")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, near_copies.near_copy_classes(spark, scratch).collect())) == [(1, 1, 0), (2, 2, 1), (3, 2, 1)]


def test_large_groups_are_compared_side_by_side(spark, monkeypatch, texts):
    whole = near_copies.near_copies(table(spark, texts)).collect()
    monkeypatch.setattr(near_copies, "PER_SIDE", 4)
    monkeypatch.setattr(components, "LEAST_HOT", 2)
    assert sorted(near_copies.near_copies(table(spark, texts)).collect()) == sorted(whole)
    monkeypatch.setattr(near_copies, "PER_SIDE", 512)
    monkeypatch.setattr(near_copies, "GRAMS_PER_SIDE", 700)
    assert sorted(near_copies.near_copies(table(spark, texts)).collect()) == sorted(whole)


def test_packed_sides_hold_shared_grams_once():
    shared = np.arange(1000, dtype=np.uint64)
    sets = [np.union1d(np.delete(shared, k), np.uint64([5000 + k])) for k in range(100)]
    packed = near_copies.pack(np.arange(100), np.ones(100, np.int64), sets)
    assert all((a == b).all() for a, b in zip(near_copies.unpack(packed), sets, strict=True))
    assert len(packed["common"]) + sum(map(len, packed["changes"])) == 8 * (1000 + 2 * 100)


def test_rows_of_frequent_keys_join_like_the_others(spark, monkeypatch):
    monkeypatch.setattr(components, "LEAST_HOT", 5)
    rows = spark.createDataFrame([(k, i) for k in range(4) for i in range(3 * k)] + [(None, 0), (9, 0)], "key bigint, i bigint")
    per_key = rows.where("key < 9").groupBy("key").agg(F.count("*").alias("n"), F.max("i").alias("last"))
    found = components.join_spread(rows, per_key, "key", rows.count())
    assert sorted(map(tuple, found.collect())) == [(k, i, 3 * k - 1) for k in range(4) for i in range(3 * k)]


def test_stars_point_to_the_smallest_node(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50), (7, 7), (None, 3)], "a bigint, b bigint")
    assert {(r["node"], r["root"]) for r in stars(edges).collect()} == {(k, 1) for k in range(2, 31)} | {(50, 40)}


def test_token_counts_equal_the_library(texts):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counter, pieces = token_counts.counter(model), token_counts.read_pieces(model)
    special = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    library = Tokenizer(models.Unigram([*special, *pieces], 0, True))
    blanks = pre_tokenizers.Split(Regex(r"[ \t-\r]+"), "removed")
    library.pre_tokenizer = pre_tokenizers.Sequence([blanks, pre_tokenizers.Metaspace()])
    expected = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert counter.count_texts(pa.array(texts)).to_pylist() == expected


def test_shards_hold_every_sequence_once_in_a_keyed_order(spark, texts, definition, tmp_path):
    write = lambda key: shards.write_shards(table(spark, texts), definition, str(tmp_path / str(key)), key, length=128, per_shard=16)
    library = Tokenizer.from_str(definition)
    for key in (1, 2):
        rows = write(key).orderBy("slot").collect()
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        read = list(shards.read_sequences(str(tmp_path / str(key)), 0, len(rows), length=128, per_shard=16))
        held = Counter(token for row, ids in zip(rows, read) for token in ids[: row["n_tokens"]].tolist())
        assert held == Counter(t for text in texts for t in [*library.encode(text or "", add_special_tokens=False).ids, 1])
    assert os.listdir(tmp_path / "1") and (tmp_path / "1" / "tokens-00000000.bin").read_bytes() != (tmp_path / "2" / "tokens-00000000.bin").read_bytes()


def test_shards_hold_texts_without_doc_id(spark, definition, tmp_path):
    rows = spark.createDataFrame([(None, "some text"), (0, "more text")], "doc_id bigint, text string").coalesce(1)
    (row,) = shards.write_shards(rows, definition, str(tmp_path)).collect()
    (ids,) = shards.read_sequences(str(tmp_path), 0, 1)
    expected = [t for text in ("some text", "more text") for t in [*Tokenizer.from_str(definition).encode(text).ids, 1]]
    assert (row["doc_ids"], ids[: row["n_tokens"]].tolist()) == ([0, None], expected)


def test_quality_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.98


def test_quality_without_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {row["score"] for row in quality.score_quality(table(spark, ODD), none).collect()} == {0.5}


def test_languages_follow_the_text_before_a_wrong_declaration(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = languages.learn_languages(documents)
    wrong = languages.document_evidence(documents).withColumn("declared", F.when(F.col("doc_id") % 50 == 0, "en").otherwise(F.col("declared")))
    found = languages.identify(wrong, "doc_id", learnt).join(documents, "doc_id")
    assert found.where("language = lang").count() > 0.99 * documents.count()
    odd = languages.identify(languages.document_evidence(documents.limit(2).withColumn("text", F.lit(None).cast("string"))), "doc_id", learnt)
    assert [(row["language"], row["accepted"]) for row in odd.collect()] == [(None, False)] * 2


def made_up_texts(letters, count, words=80):
    draw = random.Random(letters)
    vocabulary = ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(50)]
    return [" ".join(draw.choices(vocabulary, k=words)) for _ in range(count)]


def test_rare_languages_stay_known_in_large_tables(spark):
    rows = [(text, "aa") for text in made_up_texts("abcdefg", 6000, 20)] + [(text, "zz") for text in made_up_texts("tuvwxyz", 5)]
    documents = spark.createDataFrame([(i, *row, "site") for i, row in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    found = languages.identify(languages.document_evidence(documents), "doc_id", languages.learn_languages(documents))
    assert {(row["doc_id"], row["language"]) for row in found.where("doc_id >= 5999").collect()} == {(5999, "aa")} | {(6000 + k, "zz") for k in range(5)}


def test_texts_that_no_language_fits_are_not_accepted(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = languages.learn_languages(documents)
    # Sentences of languages that no document declares, and random letters, made up for the test.
    unknown = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
        *made_up_texts("abcdefghijklmnopqrstuvwxyz", 3),
    ]
    rows = spark.createDataFrame([(-k, text, "en", "src0") for k, text in enumerate(unknown, 1)], "doc_id bigint, text string, lang string, source string")
    rows = documents.select(rows.columns).union(rows)
    found = languages.identify(languages.document_evidence(rows), "doc_id", learnt)
    assert found.where("doc_id < 0 and accepted").count() == 0
    assert found.where("doc_id >= 0 and accepted").count() > 0.998 * documents.count()


def test_suffix_of_an_address_is_its_last_label(spark):
    urls = ["https://www.foo.de/a.html", "http://Bar.DE:80", "https://a.example.com?x=b.fr", "http://10.0.0.1/", "http://localhost/", None]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    assert [row["suffix"] for row in languages.page_evidence(pages).orderBy("page_id").collect()] == ["de", "de", "com", None, None, None]


def test_empty_tables(spark, definition, tmp_path):
    empty = table(spark, []).withColumn("lang", F.col("text")).withColumn("source", F.col("text"))
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for found in (
        near_copies.near_copies(empty),
        passages.without_repeats(empty),
        packing.packed(empty),
        quality.score_quality(empty, labels),
        languages.identify(languages.document_evidence(empty), "doc_id", languages.learn_languages(empty)),
        shards.write_shards(empty, definition, str(tmp_path)),
    ):
        assert found.count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    clashing = {name: F.lit("x") for name in ("kept", "n_removed", "score", "class_id", "accepted")}
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumns(clashing)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert left.columns == docs.columns
        assert 0.7 * docs.count() < left.count() <= docs.count()
        docs = left
    assert corpus_pipeline.pack_sequences(spark, docs, root).select("doc_id").distinct().count() == docs.count()


def test_stages_take_repeated_rows_and_nulls(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    plain = spark.read.parquet(f"{root}/documents.parquet").where("text is not null").orderBy(F.desc(F.length("text"))).limit(40)
    rows = [tuple(row) for row in plain.collect()]
    passage = " ".join(f"shared{k}" for k in range(50))
    # A row three times, one doc_id with two texts, and rows without some or all values; all made up for the test.
    odd = [(-1, f"{rows[0][1]} {passage}", "en", "a", 1)] * 3 + [(-2, f"one {passage}", "en", "a", 1), (-2, f"two {passage} end", "en", "a", 1)]
    odd += [(-3, None, None, None, None), (-4, "", "en", None, None), (None, rows[1][1], "en", "a", 1), (None,) * 5]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    for _, stage in corpus_pipeline.STAGES[:2]:
        left = Counter(tuple(row) for row in stage(spark, docs, root).collect())
        assert all(left[tuple(row)] in (0, n) for row, n in Counter(rows + odd).items()) and left.keys() <= set(rows + odd)
        assert left[(None, rows[1][1], "en", "a", 1)] == 1
    cut = Counter(tuple(row) for row in corpus_pipeline.cut_repeated_passages(spark, docs, root).collect())
    assert sum(cut.values()) == docs.count()
    assert cut[(-1, "", "en", "a", 0)] == 3
    assert cut[(-2, "one", "en", "a", 3)] == cut[(-2, "two end", "en", "a", 7)] == 1
    assert cut[(-3, None, None, None, None)] == cut[(-4, "", "en", None, None)] == cut[(None,) * 5] == 1
    packed = corpus_pipeline.pack_sequences(spark, docs, root).where("piece = 0").groupBy("doc_id").count()
    assert {row["doc_id"]: row["count"] for row in packed.collect()} == Counter(row[0] for row in rows + odd)


def test_texts_stay_where_no_language_is_declared(spark):
    import corpus_pipeline

    texts = ["a text", "été", "日本語", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, text, None, "a") for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    assert {row["text"] for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(texts[:3])


def test_texts_in_a_language_with_little_text_stay(spark, data_dir):
    import corpus_pipeline

    # Sentences in a language that nothing else declares.
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Każdy człowiek ma prawo do życia, wolności i bezpieczeństwa swej osoby.",
        "Nikt nie może być arbitralnie zatrzymany lub wygnany z kraju.",
    ]
    plain = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = plain.union(spark.createDataFrame([(-k, text, "pl", "src0", len(text)) for k, text in enumerate(texts, 1)], plain.schema))
    assert corpus_pipeline.keep_known_languages(spark, rows, "").where("doc_id < 0").count() == 3
    found = languages.identify(languages.document_evidence(rows), "doc_id", languages.learn_languages(rows))
    assert {row["language"] for row in found.where("doc_id < 0").collect()} == {"pl"}


def test_one_full_text_of_repeated_rows_survives(spark):
    import corpus_pipeline

    # Made up for the test: a row three times, its text under another and no doc_id, one doc_id with two texts, and no words.
    text, other, third = (" ".join(f"{name}{k}" for k in range(60)) for name in ("word", "other", "third"))
    rows = [(5, text, 1)] * 3 + [(7, text, 2), (None, text, 3), (8, other, 4), (8, third, 5), (9, None, 6), (10, " ", 7), (11, " ", 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    left = corpus_pipeline.stored(corpus_pipeline.keep_one_of_near_copies(spark, docs, ""), "stage")
    left = corpus_pipeline.cut_repeated_passages(spark, left, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, left)) == Counter([(5, text), (8, other), (8, third), (9, None), (10, " "), (11, " ")])


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_a_whole_table(spark, data_dir, definition):
    root = os.path.join(data_dir, "sf0.001")
    library = Tokenizer.from_str(definition)
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in bpe.encoding_digests(spark, root).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), digest(" ".join(map(str, ids))))
        assert row["decoded_sha256"] == digest(library.decode(ids, skip_special_tokens=False))
