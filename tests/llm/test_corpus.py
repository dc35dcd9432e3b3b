"""Corpus operators against brute force on small tables with nulls, empty texts, ties and repeats."""

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditflow.llm import bpe, exact_dedup, fingerprints, language_id, license_scan, near_dedup, packing, quality, substring_dedup
from creditflow.llm.blocks import pack
from creditflow.llm.token_counts import count_tokens, read_token_files
from creditflow.llm.tokens import encoding, pieces, read_vocabulary
from creditflow.sources.storage import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, digest string"


def _texts():
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "ru") for b in ("sta", "ver", "pol", "dim", "ges", "tor")]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = draw(30), draw(300)
    texts = [None, "", "  \n", "one two", "Ünder the MIT License, version", draw(6), long, long, long + " more", "x " * 40]
    texts += [draw(20) + "  " + passage + "\n\n" + draw(9) for _ in range(4)] + [draw(40) for _ in range(12)]
    return texts + ["Released under the MIT License. All rights reserved. under the mit license", "no<|endoftext|>token don't"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, text, ("en", "de", None)[k % 3], ("a", None)[k % 2], None, "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_dedup_keeps_the_largest_id_and_survives_a_second_run(spark, docs, texts):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "test-index"), buckets=4)
    for _ in range(2):
        rows = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs, index, "first").collect()}
        for k, text in enumerate(texts):
            same = [3 * j for j, other in enumerate(texts) if (other or "") == (text or "")]
            assert (rows[3 * k]["keep_id"], rows[3 * k]["group_size"], rows[3 * k]["kept"]) == (max(same), len(same), 3 * k == max(same))
    assert exact_dedup.deduplicate(docs, index, "second").where("kept").isEmpty()


def test_near_dedup_links_equal_and_similar_texts(docs, texts):
    rows = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert [rows[3 * k]["component_id"] for k in (6, 7, 8)] == [18, 18, 18]
    assert [rows[3 * k]["n_shingles"] for k in range(4)] == [0, 0, 0, 1]
    assert sum(r["kept"] for r in rows.values()) == len(texts) - 2


def test_near_dedup_finds_groups_within_a_large_family_of_variants(spark):
    """Every text is an edited copy of an earlier one, so many share buckets but only some are alike enough."""
    rng = random.Random(3)
    family = [[f"w{rng.randrange(10**6)}" for _ in range(70)]]
    for _ in range(150):
        copy = list(rng.choice(family))
        for _ in range(rng.choice((1, 1, 2, 3))):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
        family.append(copy)
    sets = [{tuple(words[at : at + 5]) for at in range(66)} for words in family]
    group = list(range(len(sets)))
    for k, own in enumerate(sets):
        for other in range(k):
            if group[k] != group[other] and 100 * len(own & sets[other]) >= 85 * len(own | sets[other]):
                low, high = sorted((group[k], group[other]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(family)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert len(set(group)) > 12
    assert found == dict(enumerate(group))


def test_near_dedup_finds_every_pair_in_a_family_of_tens_of_thousands(spark):
    """Texts made up for the test keep some 70% of one source text's passages; only the planted pairs are alike enough."""
    rng = random.Random(11)
    source = [[f"s{k}-{at}" for at in range(6)] for k in range(40)]
    family = [[word for passage in source if rng.random() < 0.7 for word in passage] for _ in range(20_000)]
    planted = {len(family) + k: own for k, own in enumerate(rng.sample(range(len(family)), 500))}
    family += [[*family[own][:-8], f"p{copy}", *family[own][-7:]] for copy, own in planted.items()]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(family)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert [copy for copy, own in planted.items() if found[copy] != found[own]] == []


def test_near_dedup_pairs_what_leaders_leave_apart(spark, monkeypatch):
    """With the second look taken away, pairs within a large bucket are still found (texts made up for the test)."""
    monkeypatch.setattr(near_dedup, "_regrouped", lambda classes, *_: classes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))
    monkeypatch.setattr(near_dedup, "PART", 16)
    rng = random.Random(4)
    source = [f"s{k}" for k in range(80)]
    family = [[*source, *(f"w{rng.randrange(10**9)}" for _ in range(20))] for _ in range(300)]
    family += [[*words[:-1], "end"] for words in family[:150]]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(family)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == {k: k if k < 300 else k - 300 for k in range(len(family))}


def test_last_look_gives_the_alike_and_few_others(spark):
    """A made-up family in one bucket: copies of one text with words of their own, all some 70% alike, and planted pairs."""
    rng = random.Random(6)
    source = [f"s{k}" for k in range(300)]

    def copy(words, changes):
        return [rng.random() if at in changes else word for at, word in enumerate(words)]

    family = [copy(source, rng.sample(range(300), 6)) for _ in range(600)]
    family += [copy(words, [rng.randrange(300)]) for words in family[:50]]
    docs = spark.createDataFrame([(k, " ".join(map(str, words))) for k, words in enumerate(family)], "doc_id long, text string")
    stars = docs.select(F.lit(1).alias("key"), F.col("doc_id").alias("id"))
    apart = docs.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    found = {(r["a"], r["b"]) for r in near_dedup._remaining(docs, stars, apart, 85).collect()}
    sets = [{tuple(words[at : at + 5]) for at in range(296)} for words in family]
    alike = {(a, b) for b in range(650) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert {(k, 600 + k) for k in range(50)} <= alike <= found
    assert len(found) < 20 * len(family) < len(family) ** 2 / 20


def test_bpe_round_trip(docs, texts):
    vocabulary = read_vocabulary()
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()}
    for k, text in enumerate(texts):
        assert rows[3 * k]["ids"] == encoding(vocabulary).encode_ordinary(text or "")
        assert bytes(rows[3 * k]["decoded"]).decode() == (text or "")


def test_the_words_of_many_blocks_are_encoded_in_little_memory():
    vocabulary = read_vocabulary()
    encoding(vocabulary)
    lists = [pa.array([f"w{block}x{k}" for k in range(1500)]) for block in range(120)]
    asked = pa.table({"block": range(120), "bucket": [0] * 120, "words": [pack(words=words) for words in lists]})
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        answers = bpe._encode(asked, vocabulary).column("words").to_pylist()
    finally:
        pa.set_memory_pool(usual)
    assert counted.max_memory() < 15 * sum(words.nbytes for words in lists)
    for words, answer in zip(lists[::40], answers[::40], strict=True):
        ids = bpe.unpack(answer).column("ids").to_pylist()
        assert ids == [encoding(vocabulary).encode_ordinary(" " + word) for word in words.to_pylist()]


def test_texts_are_cut_into_words_in_little_memory():
    texts = pa.array([" ".join(f"w{row * place % 997}" for place in range(300)) for row in range(3000)])
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        pieces(texts)
    finally:
        pa.set_memory_pool(usual)
    assert counted.max_memory() < 3 * texts.nbytes
    starts, codes, words, firsts = pieces(texts)
    known = pa.concat_arrays([words, firsts]).to_pylist()
    for row in (0, 1, 1499, 2999):
        assert " ".join(known[code] for code in codes[starts[row] : starts[row + 1]]) == texts[row].as_py()


def test_repeated_passages_are_found_in_little_memory():
    def peak(texts):
        table = pa.table({"block": pa.array([0] * texts, pa.int32()), "doc_id": range(texts), "text": [text] * texts})
        tracemalloc.start()
        substring_dedup._send_symbols(table, 4)
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    text = " ".join(f"w{k * k % 977}" for k in range(20_000))
    assert peak(160) < 1.5 * peak(40)


def test_repeated_passages_do_not_depend_on_how_a_block_is_taken(monkeypatch, texts):
    table = pa.table({"block": pa.array([0] * len(texts), pa.int32()), "doc_id": range(len(texts)), "text": [text or "" for text in texts]})

    def steps():
        asked = substring_dedup._send_symbols(table, 3)
        windows = substring_dedup._send_windows(table, substring_dedup._shared_symbols(asked), 3)
        return asked, windows, substring_dedup._cut(table, substring_dedup._first_documents(windows))

    whole = steps()
    assert np.sum(whole[2].column("n_removed")) > 0
    slices = substring_dedup.slices
    monkeypatch.setattr(substring_dedup, "slices", lambda batches, rows: slices(batches, rows=2))
    assert all(one.equals(other) for one, other in zip(whole, steps(), strict=True))


def test_repeated_passages_are_cut_as_by_brute_force(docs, texts):
    rows, first = {r["doc_id"]: r for r in substring_dedup.without_repeats(docs).collect()}, {}
    for k, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), k) < k:
                gone.update(range(at, at + 13))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (rows[3 * k]["n_words"], rows[3 * k]["n_removed"], rows[3 * k]["kept"]) == (len(words), len(gone), kept)


def test_packing_places_every_id_once(docs, texts):
    vocabulary, window = read_vocabulary(), 64
    pieces = packing.pack_documents(docs, vocabulary, window=window).collect()
    for k, text in enumerate(texts):
        ids = [*encoding(vocabulary).encode_ordinary(text or ""), 0]
        own = sorted((p for p in pieces if p["doc_id"] == 3 * k), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        for p in own:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert sorted(filled.values())[1:] == [window] * (len(filled) - 1)


def test_licences_are_found_at_their_places(docs, texts):
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    found = rows[3 * (len(texts) - 2)]
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (2, 1, 8, "mit")
    assert found["labels"] == "all-rights-reserved,mit"
    assert [rows[3 * k]["n_words"] for k in range(5)] == [0, 0, 0, 2, 5]
    assert rows[12]["n_base"] == 0


def test_licences_are_found_by_their_own_headers_and_titles(spark):
    gnu = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General"
        " Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your"
        " option) any later version."
    )
    notices = {
        gnu.format("", 3): "gpl-3",
        gnu.format("", 2): "",
        gnu.format("Lesser ", 3): "",
        "Released under the GNU General Public License v3": "gpl-3",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "gpl-3",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "MIT License\n\nCopyright (c) 2020": "mit",
        "BSD 3-Clause License": "bsd",
        "Mozilla Public License Version 2.0\n==================================": "mpl",
        "Creative Commons Attribution 4.0 International Public License": "cc-by",
    }
    docs = spark.createDataFrame([*enumerate(notices), *((k, "plain words") for k in range(100, 200))], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).where("doc_id < 100").collect()}
    assert found == dict(enumerate(notices.values()))


def test_fingerprints_agree_for_equal_texts(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts) and rows[18]["fingerprint"] == rows[21]["fingerprint"]
    assert rows[18]["near_next"] == 1.0 and rows[0]["fingerprint"] == rows[3]["fingerprint"]
    for k, text in enumerate(texts):
        own, other = text or "", texts[(k + 1) % len(texts)] or ""
        changed = own[: len(own) - len(own) // 4] + other[: len(own) // 4]
        assert rows[3 * k]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()


def test_models_give_every_text_a_result(spark, docs, texts):
    named = language_id.identify(docs, language_id.train(docs)).collect()
    assert len(named) == len(texts) and {r["lang_pred"] for r in named if r["doc_id"] < 9} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in named)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    for teach in (labels, labels.limit(0)):
        scores = docs.select(quality.quality_score(quality.train(docs, teach)).alias("s")).collect()
        assert len(scores) == len(texts) and all(0 <= r["s"] <= 1 for r in scores)


def test_held_out_documents_are_named_and_scored_right(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    named = language_id.document_languages(spark, small_dir).where("held_out AND lang_pred != 'und'")
    assert named.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = quality.document_quality(spark, small_dir).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.8


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    lengths = [5, 1, 1, 40, 2, 7]
    ids = b"".join((9).to_bytes(2, "little") * (n - 1) + (3).to_bytes(2, "little") for n in lengths) + b"\x09\x00" * 4
    (tmp_path / "tokens.bin").write_bytes(ids)
    rows = count_tokens(read_token_files(spark, str(tmp_path), block_tokens=8), end_id=3).orderBy("document").collect()
    assert [(r["n_tokens"], r["ended"]) for r in rows] == [*((n, True) for n in lengths), (4, False)]


def test_token_files_beyond_two_gigabytes_are_read_by_ranges(spark, tmp_path):
    """A sparse file made up for the test: zeros, with one end id beyond what fits one value."""
    at = (2 << 30) + 4096
    with open(tmp_path / "long tokens.bin", "wb") as file:
        file.seek(at)
        file.write(b"\x03\x00\x09\x00")
    rows = count_tokens(read_token_files(spark, str(tmp_path), block_tokens=4 << 20), end_id=3).orderBy("document").collect()
    assert [(r["n_tokens"], r["ended"]) for r in rows] == [(at // 2 + 1, True), (1, False)]


def test_empty_tables_give_empty_results(docs):
    none, vocabulary = docs.limit(0), read_vocabulary()
    for result in (
        near_dedup.near_duplicate_groups(none),
        bpe.encode(none, vocabulary),
        substring_dedup.without_repeats(none),
        packing.pack_documents(none, vocabulary),
        license_scan.scan_licenses(none),
        fingerprints.fingerprint_documents(none),
        language_id.identify(none, language_id.train(none)),
    ):
        assert result.isEmpty()
