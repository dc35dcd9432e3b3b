"""The corpus pipeline's stages on small tables."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def _words(name, count):
    return [f"{name}{k}" for k in range(count)]


def test_documents_four_fifths_alike_are_near_duplicates(spark):
    first = _words("a", 100)
    texts = [first, first[:91] + _words("b", 9), first[:85] + _words("c", 15)]  # 83% and 73% alike
    docs = spark.createDataFrame([(k, " ".join(words), "s") for k, words in enumerate(texts)], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_stages_keep_one_row_of_each_text_whatever_its_doc_id(spark):
    """Null and repeated doc_ids neither lose a text nor let copies through."""
    a, b, c, d = (" ".join(_words(name, 40)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, d), (None, d), (1, "one " + d)]
    docs = spark.createDataFrame([(doc_id, text, "s") for doc_id, text in rows], SCHEMA)
    exact = corpus_pipeline.without_exact_duplicates(spark, docs, "")
    left = [(None, a), (None, b), (1, c), (2, d), (1, "one " + d)]
    assert sorted(((r["doc_id"], r["text"]) for r in exact.collect()), key=str) == sorted(left, key=str)
    near = corpus_pipeline.without_near_duplicates(spark, docs, "")
    left = [(None, a), (None, b), (1, c), (1, "one " + d)]
    assert sorted(((r["doc_id"], r["text"]) for r in near.collect()), key=str) == sorted(left, key=str)


def test_columns_of_any_name_pass_through_all_stages(spark):
    names = ["_row", "_at", "at", "given", "kept", "count", "component_id", "key"]
    texts = [" ".join(_words(name, 40)) for name in ("a", "b", "b")]
    for ids in ([1, 2, 3], [1, None, None]):
        rows = [(doc_id, text, "s", *names) for doc_id, text in zip(ids, texts)]
        docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"{name} string" for name in names)]))
        for stage in (corpus_pipeline.without_exact_duplicates, corpus_pipeline.without_near_duplicates, corpus_pipeline.without_repeated_passages):
            left = stage(spark, docs, "")
            assert left.columns == docs.columns
            assert sorted(r["text"] for r in left.collect()) == texts[:2]
            assert {tuple(r)[3:] for r in left.collect()} == {tuple(names)}


def test_passages_repeated_under_one_doc_id_are_cut(spark):
    passage, a, b = (" ".join(_words(name, 20)) for name in "pab")
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, f"{a} {passage}", "s"), (doc_id, f"{b} {passage}", "s")], SCHEMA)
        left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
        assert [r["doc_id"] for r in left] == [doc_id] * 2
        assert sum(passage in r["text"] for r in left) == 1
