"""Windows hold their sources in the target proportions, whatever the documents' lengths."""

import random
from collections import Counter, defaultdict

import pytest

from creditflow.llm import packing
from creditflow.llm.tokens import read_vocabulary


def filled(lanes, held, window, seed=1):
    """Tokens per window and queue when queues are cut into documents of mixed lengths; checks that all fit."""
    rng = random.Random(seed)
    spans, mix = defaultdict(list), defaultdict(Counter)
    for queue, tokens in enumerate(held):
        place = 0
        while place < tokens:
            length = min(rng.choice((1, 2, 30, 700, 5000)), tokens - place)
            pieces = list(packing.cuts(lanes[queue], place, length, window))
            assert sum(piece[0] for piece in pieces) == length
            for size, sequence, offset in pieces:
                spans[sequence].append((offset, size))
                mix[sequence][queue] += size
            place += length
    last = max(spans)
    assert sorted(spans) == list(range(last + 1))
    for sequence, parts in spans.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == window if sequence < last else at <= window
    return mix


@pytest.mark.parametrize("held", [[0, 50_000, 50_001, 7], [0, 3], [900, 1, 1, 1], [11, 40_000, 9_999, 123_457, 700], [64 * 9, 64, 64]])
@pytest.mark.parametrize("window", [64, 100])
def test_every_window_holds_each_source_in_proportion(held, window):
    mix = filled(packing.lay_out(held, {}, window), held, window)
    total, largest = sum(held), held.index(max(held))
    for sequence in range(total // window):
        for queue, tokens in enumerate(held):
            if tokens * window >= total and queue != largest:
                assert abs(mix[sequence][queue] - window * tokens / total) < 2


def test_given_shares_hold_until_a_source_runs_out():
    held, window, shares = [500, 30_000, 20_000, 10_000], 100, {1: 0.25, 2: 0.25, 3: 0.5}
    mix = filled(packing.lay_out(held, shares, window), held, window)
    for sequence in range(10_000 // 50 - 1):
        assert all(abs(mix[sequence][queue] - window * share) < 2 for queue, share in shares.items())
    with pytest.raises(ValueError, match="two tokens"):
        packing.lay_out(held, {1: 0.999, 2: 0.001}, window)


def test_places_stay_exact_in_very_large_queues():
    held, window = [0, 7 * 10**13 + 1, 3 * 10**13 + 5], 1024
    lanes = packing.lay_out(held, {}, window)
    pieces = list(packing.cuts(lanes[1], held[1] - 5000, 5000, window))
    assert sum(piece[0] for piece in pieces) == 5000 and pieces[-1][1] == sum(held) // window


def test_documents_are_packed_by_given_shares(spark):
    # Made-up texts: one long document, many short ones, null and repeated ids, a source that only the table has.
    rows = [(1, "tree " * 3000, "a")] + [(k // 2, f"word {k}", "b") for k in range(900)]
    rows += [(None, "no id", "b"), (None, None, None), (7, "x", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, read_vocabulary(), {"a": 1.0, "b": 3.0, "absent": 1.0}, window=64).collect()
    assert sum(p["offset"] == 0 for p in pieces) == max(p["sequence_id"] for p in pieces) + 1
    assert sum(p["doc_tokens"] for p in pieces if p["start"] == 0) == sum(p["length"] for p in pieces)
    long = Counter()
    for p in pieces:
        long[p["sequence_id"]] += p["length"] * (p["doc_tokens"] > 1000)
    assert all(abs(long[sequence] - 16) < 2 for sequence in range(30))


def test_an_empty_table_has_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string, source string"), read_vocabulary()).isEmpty()
