"""Fill-in-the-middle texts, the dataset manifest and BPE with word ends, against brute force and round trips."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditflow.llm import fill_in_middle as fim
from creditflow.llm import manifest, word_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, output string, digest string, key string"


def _texts():
    """Made-up texts: odd ones first, then words that share letters, one of them very long."""
    rng = random.Random(8)
    odd = [None, "", " \n\t", "x", "a\nb", "x", "<P>", "say <M> twice", "<<P", "ünï　漢字 é é", "İstanbul ΟΔΟΣ ſ", "don't stop'll 12ab"]
    odd += ["<|endoftext|>a<|startoftext|><|endoftext|> <|endoftext|", "\x00\x1c a\x85b ​c", "😀<😀>P", "ab" * 9000]
    words = ["".join(rng.choice("aehinst'") for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    return odd + [" \n"[rng.randrange(2)].join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80)] + [" ".join(words) * 40]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that share names with the operators' own; a source with most rows, a null one, one with a single row."""
    sources = [("a", None, "b")[k % 3] if k < 30 else "hot" for k in range(len(TEXTS))] + ["single"]
    rows = [(k * 7 - 20, text, "en", source, len(text or ""), "o", "d", "k") for k, (text, source) in enumerate(zip([*TEXTS, "z"], sources))]
    rows += [(3, "again", None, "a", None, "o", "d", "k")] * 2 + [(None, "no id\n", "en", "a", 6, "o", "d", "k")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_texts_are_cut_and_restored(docs):
    rows = fim.restored(fim.fill_in_middle(docs)).collect()
    given = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = given[row["doc_id"]]
        assert row["restored"] == text and row["n"] == len(text)
        digest = hashlib.sha256(f"1:{'null' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == ("plain", None, None, text)
            continue
        low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        first = h[3] % 100 < 20
        wanted = f"<S>{suffix}<P>{prefix}<M>{middle}" if first else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row["form"], row["output"]) == ("spm" if first else "psm", wanted)
        assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of a tree and, for each leaf, its steps, built level by level."""
    steps, under, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(at, min(at + 3, len(level))) for at in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for k in under[node]:
                    steps[k].append(("".join(level[i] for i in run if i < node), "".join(level[i] for i in run if i > node)))
        under = [[k for node in run for k in under[node]] for run in runs]
        level = [_hash(*(level[node] for node in run)) for run in runs]
    return level[0], steps


def _manifest(rows):
    leaves = []
    for row in rows:
        fields = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
        own = _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        leaves.append((row["source"] is not None, row["source"] or "", row["doc_id"] is not None, row["doc_id"] or 0, own))
    trees = [[leaf[2:] for leaf in group] for _, group in groupby(sorted(leaves), key=lambda leaf: leaf[:2])]
    subs = [_tree([leaf[-1] for leaf in tree]) for tree in trees]
    root, upper = _tree([subroot for subroot, _ in subs])
    for tree, (subroot, steps), rest in zip(trees, subs, upper):
        for (known, doc_id, own), path in zip(tree, steps):
            yield doc_id if known else None, own, subroot, root, [*path, *rest]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_one_built_level_by_level(docs, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    rows = manifest.manifest(docs, keep=("key",)).withColumn("folded", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["steps"]]) for r in rows]
    assert sorted(got, key=str) == sorted(_manifest(docs.collect()), key=str)
    assert all(r["folded"] == r["root"] for r in rows)


def test_deleted_line_breaks_are_noticed(spark, small_dir):
    rows = manifest.document_manifest(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))
    assert rows.where(F.col("verified") == changed).isEmpty()
    assert 0 < rows.where("verified").count() < rows.count()


def test_words_are_encoded_as_by_the_library(docs):
    file = word_bpe.read_tokenizer()
    library = Tokenizer.from_str(file.decode())
    given = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = word_bpe.decode(word_bpe.encode(docs, file), file).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(given[row["doc_id"]], add_special_tokens=False).ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_no_token_is_out_of_reach():
    tables = word_bpe.encoder(word_bpe.read_tokenizer())
    assert all(tables.merge(text) == [number] for text, number in tables.ids.items())


def test_no_rows_give_no_rows(docs):
    none, file = docs.limit(0), word_bpe.read_tokenizer()
    assert fim.restored(fim.fill_in_middle(none)).isEmpty()
    assert manifest.manifest(none).isEmpty()
    assert word_bpe.decode(word_bpe.encode(none, file), file).isEmpty()
