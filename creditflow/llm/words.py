"""Words of many texts at once, as 64-bit hashes in flat numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiply-xorshift hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words between ASCII white space: the start of each text's words (with the end), and the words.

    Null texts have none. ``lower`` folds A-Z only.
    """
    texts = texts.fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    full = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return kept[starts].astype(np.int64), flat.filter(full).dictionary_encode()


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """As ``split_words``, with the words' hashes."""
    starts, words = split_words(texts, lower)
    table = np.fromiter(
        (xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()), dtype=np.uint64, count=len(words.dictionary)
    )
    codes = words.indices.to_numpy(zero_copy_only=False)
    return starts, table[codes] if len(codes) else np.empty(0, np.uint64)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries; empty when there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    value = np.zeros(count, np.uint64)
    for shift in range(size):
        value = value * GOLDEN + hashes[shift : shift + count]
    return mix(value)
