"""Licence notices found by a positional index of rare words.

Known notices are indexed by word: which notice holds the word, and where. A text is looked up
by the rarest words of each notice, and only texts that hold one of them are read further. Every
word of such a text that stands in the index votes for the place where its notice would begin;
a notice is found where enough of its words, weighted by rarity, agree on one place and its key
phrase stands there in full. All of it is DataFrame work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.blocks import read_documents, saved

#: Phrases whose every occurrence counts as a place, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Longer notices: text, the phrase in it that must stand in full, and the label.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache license version 2", "apache-2"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted", "mit"),
    ("this work is licensed under the gnu general public license version 3", "gnu general public license", "gpl-3"),
    ("redistribution and use in source and binary forms with or without modification", "redistribution and use", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution 4 0 license", "creative commons attribution", "cc-by"),
    ("all rights reserved", "all rights reserved", "all-rights-reserved"),
]
#: Title lines, parts of file headers and identifiers, each of which must stand in full.
TITLES = {
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 3": "gpl-3",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3": "gpl-3",
    "gnu gpl version 3": "gpl-3",
    "gnu gpl v3": "gpl-3",
    "gplv3": "gpl-3",
    "license identifier gpl 3 0": "gpl-3",
    "license identifier apache 2 0": "apache-2",
    "license identifier mit": "mit",
    "the mit license mit": "mit",
    "mit license copyright c": "mit",
    "license identifier bsd": "bsd",
    "bsd 3 clause license": "bsd",
    "bsd 2 clause license": "bsd",
    "license identifier mpl 2 0": "mpl",
    "mozilla public license version 2 0": "mpl",
    "license identifier cc by 4 0": "cc-by",
    "creative commons attribution 4 0 international": "cc-by",
}
NOTICES += [(title, title, label) for title, label in TITLES.items()]
ENOUGH = 0.7


def words_of(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all other characters beyond ASCII."""
    apart = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.split(F.btrim(apart), " ", -1)


def _rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    values = F.array(*(F.struct(*(F.lit(value).alias(name) for value, name in zip(row, names, strict=True))) for row in rows))
    return spark.range(1).select(F.inline(values))


def _index(spark: SparkSession, rarity: dict[str, float]) -> tuple[DataFrame, list[str]]:
    """The postings (word, notice, label, base, at, key, weight, keys), and each notice's rarest key word."""
    rows, rare = [], set()
    notices = [(phrase, phrase, label) for phrase, label in PHRASES.items()] + NOTICES
    for number, (text, key, label) in enumerate(notices):
        words, keys = text.split(), key.split()
        first = next(k for k in range(len(words)) if words[k : k + len(keys)] == keys)
        total = sum(rarity[word] for word in words)
        rare.add(max(keys, key=lambda word: (rarity[word], word)))
        for at, word in enumerate(words):
            must = first <= at < first + len(keys)
            rows.append((word, number, label, number < len(PHRASES), at, int(must), rarity[word] / total, len(keys)))
    names = ["word", "notice", "label", "base", "at", "key", "weight", "keys"]
    return _rows(spark, rows, names), sorted(rare)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each text.

    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and last_word (the
    smallest and largest start of those places, null without any), base_labels, labels (with
    those of ``NOTICES``) and score, the largest share of a found notice that stands in the
    text. Null and empty texts have no words and no labels. Repeated rows get the same result.
    """
    spark = docs.sparkSession
    vocabulary = sorted({word for text in [*PHRASES, *(notice[0] for notice in NOTICES)] for word in text.split()})
    known = F.array(*map(F.lit, vocabulary))
    read = docs.select("doc_id", F.xxhash64("text").alias("mark"), words_of(F.col("text")).alias("words"))
    facts = saved(
        read.select(
            "doc_id",
            "mark",
            F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
            F.array_intersect("words", known).alias("held"),
        ),
        "licence-words",
    )
    total = facts.count()
    counts = {row["word"]: row["count"] for row in facts.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    rarity = {word: math.log((2 + total) / (1 + counts.get(word, 0))) for word in vocabulary}
    postings, rare = _index(spark, rarity)

    likely = read.where(F.arrays_overlap("words", F.array(*map(F.lit, rare)))).dropDuplicates(["doc_id", "mark"])
    votes = likely.select("doc_id", "mark", F.posexplode("words").alias("place", "word")).join(F.broadcast(postings), "word")
    found = (
        votes.groupBy("doc_id", "mark", "notice", "label", "base", "keys", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.sum("key").alias("met"), F.sum("weight").alias("share"))
        .where((F.col("met") == F.col("keys")) & (F.col("share") >= ENOUGH))
    )
    place = F.when(F.col("base"), F.col("start")).cast("long")
    notices = found.groupBy("doc_id", "mark").agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.least(F.max("share"), F.lit(1.0)).alias("score"),
    )
    same = facts["doc_id"].eqNullSafe(notices["doc_id"]) & (facts["mark"] == notices["mark"])
    return facts.join(notices, same, "left").select(
        facts["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_documents(spark, sf_dir))
