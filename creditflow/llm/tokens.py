"""Byte-level BPE shared by the operators that count, pack or encode tokens."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: The pattern that splits a text into pre-tokens before the vocabulary's merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
STEP = 1 << 17
TEXTS_IN_STEP = 500
WORDS_IN_STEP = 1 << 15
#: A space that begins no word: white space or nothing follows it.
_LOOSE_SPACE = r" ([\t-\r\x{85}\pZ]|$)"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file of a tokenizer, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks(vocabulary).items()}


@lru_cache(maxsize=2)
def token_sizes(vocabulary: bytes) -> np.ndarray:
    return np.array([len(token_bytes(vocabulary)[rank]) for rank in range(len(ranks(vocabulary)))])


@lru_cache(maxsize=2)
def token_text(vocabulary: bytes) -> np.ndarray:
    """The bytes of all tokens, end to end."""
    table = token_bytes(vocabulary)
    return np.frombuffer(b"".join(table[rank] for rank in range(len(table))), np.uint8)


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(vocabulary), special_tokens={})


def _cut(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, pa.Array]:
    """How many pieces each text has, the words that follow a space, and the piece that begins each text."""
    texts = texts.fill_null("")
    loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
    lists = pc.split_pattern(pc.if_else(loose, "", texts), " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    begins = np.cumsum(counts) - counts
    flat = lists.flatten()
    follows = np.ones(len(flat), bool)
    follows[begins] = False
    firsts = pc.if_else(loose, texts, flat.take(pa.array(begins)))
    return counts, flat.filter(pa.array(follows)).dictionary_encode(), firsts


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Texts cut before every space: where each text's pieces start, their codes, and the coded pieces.

    No pre-token reaches across a space that begins a word, so pieces can be encoded one by one.
    The first codes stand for words that follow a space, given without it; the others for the
    piece that begins each text. A text with other spaces is one piece.
    """
    # Texts are cut some at a time, so that their words do not all lie in memory beside the codes.
    parts = [_cut(texts.slice(at, TEXTS_IN_STEP)) for at in range(0, max(len(texts), 1), TEXTS_IN_STEP)]
    counts, words, firsts = zip(*parts, strict=True)
    starts = np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int64)
    words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    follows = np.ones(starts[-1], bool)
    follows[starts[:-1]] = False
    codes = np.empty(starts[-1], np.int32)
    codes[follows] = words.indices.to_numpy(zero_copy_only=False)
    codes[starts[:-1]] = len(words.dictionary) + np.arange(len(texts))
    return starts, codes, words.dictionary, pa.concat_arrays(firsts)


def encode_words(words: pa.Array, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words that follow a space, end to end, and how many each word has.

    Some thousands at a time are encoded as one text and told apart by the bytes that their tokens stand for.
    """
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), WORDS_IN_STEP):
        some = words.slice(at, WORDS_IN_STEP)
        ids.append(np.array(encoding(vocabulary).encode_ordinary(" " + " ".join(some.to_pylist())), np.int32))
        ends = np.cumsum(pc.binary_length(some).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        last = np.searchsorted(np.cumsum(token_sizes(vocabulary)[ids[-1]]), ends) + 1
        counts.append(np.diff(last, prepend=0))
    return np.concatenate(ids), np.concatenate(counts)


def encode_firsts(firsts: pa.Array, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces that begin a text, as ``encode_words`` returns them."""
    ids = [np.array(encoding(vocabulary).encode_ordinary(piece), np.int32) for piece in firsts.to_pylist()]
    return np.concatenate([np.empty(0, np.int32), *ids]), np.array([len(own) for own in ids], np.int64)


def assemble(starts: np.ndarray, codes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and where each text's begin and the last one's end."""
    before = np.r_[0, np.cumsum(lengths[codes])]
    shift = (np.cumsum(lengths) - lengths)[codes] - before[:-1]
    flat = np.empty(before[-1], ids.dtype)
    for at in range(0, len(codes), STEP):
        first, last = before[at], before[min(at + STEP, len(codes))]
        flat[first:last] = ids[np.repeat(shift[at : at + STEP], lengths[codes[at : at + STEP]]) + np.arange(first, last)]
    return before[starts], flat


def token_counts(texts: pa.Array, vocabulary: bytes) -> np.ndarray:
    """How many ids each text has."""
    starts, codes, words, firsts = pieces(texts)
    lengths = np.concatenate([encode_words(words, vocabulary)[1], encode_firsts(firsts, vocabulary)[1]])
    before = np.r_[0, np.cumsum(lengths[codes])]
    return np.diff(before[starts])


def token_ids(texts: pa.Array, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As ``assemble``, for texts whose distinct words are encoded once; null texts have no ids."""
    starts, codes, words, firsts = pieces(texts)
    parts = encode_words(words, vocabulary), encode_firsts(firsts, vocabulary)
    return assemble(starts, codes, *map(np.concatenate, zip(*parts, strict=True)))
