"""BPE with word ends, encoded in linear time by backtracking over longest matches.

The usual encoder applies merges one after another. This one walks through a word once: an
Aho-Corasick automaton names the longest token that begins at each place, and the walk takes it
if merging could leave it beside the token before it, else the next shorter one, else it steps
back. Whether two tokens can stand side by side follows from undoing their merges, and is kept
in a table. The walk ends with exactly the tokens that the merges give.

Texts are cut at white space, and each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from creditflow.llm.blocks import read_documents, slices
from creditflow.llm.tokens import assemble, read_vocabulary
from creditflow.llm.words import split_words

TOKENIZER = "word_bpe_49k.json"
#: Pairs of tokens that each worker remembers, text whose distinct words are encoded once, and ids decoded at a time.
KNOWN_PAIRS, SLICE_BYTES, IDS_IN_STEP = 1 << 17, 16 << 20, 1 << 18
#: Up to here letters are whole, so a text needs no normal form, and all versions of Unicode agree on them.
PLAIN_LETTERS = "ɏ"


@lru_cache(maxsize=1)
def _named_bytes() -> dict[str, str]:
    """The byte, as a character, behind each printable character of the vocabulary: itself, or one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): chr(byte) for byte in plain} | {chr(256 + k): chr(byte) for k, byte in enumerate(others)}


class WordEncoder:
    """The tables of one tokenizer file: a BPE model over bytes whose last symbol in a word is marked.

    Inside, a byte is one character, and a word's last byte is the character 256 places further on.
    """

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]

        def symbols(name: str) -> str:
            body, last = (name[: -len(end)], 256) if name.endswith(end) else (name, 0)
            text = "".join(_named_bytes()[letter] for letter in body)
            return text[:-1] + chr(ord(text[-1]) + last)

        self.ids = {symbols(name): number for name, number in vocabulary.items()}
        self.size = {number: len(text) for text, number in self.ids.items()}
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"]]
        #: When each pair is merged, and what each token was made of and when.
        self.merged = {(vocabulary[a], vocabulary[b]): turn for turn, (a, b) in enumerate(merges)}
        self.made = {vocabulary[a + b]: (turn, vocabulary[a], vocabulary[b]) for turn, (a, b) in enumerate(merges)}
        self.shorter = {
            number: next((self.ids[text[:cut]] for cut in range(len(text) - 1, 0, -1) if text[:cut] in self.ids), None)
            for text, number in self.ids.items()
        }
        self.endings = ahocorasick.Automaton()
        for text, number in self.ids.items():
            self.endings.add_word(text[::-1], number)
        self.endings.make_automaton()
        self.fit = lru_cache(KNOWN_PAIRS)(self._fit)

        self.library = Tokenizer.from_str(file.decode())
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split"))

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives these two again.

        Their merges are undone from the last to the first; none may come later than a merge
        across the border that was possible by then. Of equal merges the left one comes first.
        """
        latest = (len(self.made), 0)
        while True:
            across = self.merged.get((left, right))
            if across is not None and (across, 0) < latest:
                return False
            turn, other = self.made.get(left, (-1,))[0], self.made.get(right, (-1,))[0]
            if max(turn, other) < 0:
                return True
            if turn > other:
                latest, left = (turn, 0), self.made[left][2]
            else:
                latest, right = (other, 1), self.made[right][1]

    def merge(self, word: str) -> list[int]:
        """The tokens of one word, given in the characters of the tables."""
        last, size, shorter, fit = len(word) - 1, self.size, self.shorter, self.fit
        longest, seen = [0] * (last + 2), -1
        for end, token in self.endings.iter(word[::-1]):
            if end != seen:
                longest[last - end], seen = token, end
        tokens: list[int] = []
        closed, at, token = set(), 0, longest[0]
        while at <= last:
            while token is not None and (at + size[token] in closed or tokens and not fit(tokens[-1], token)):
                token = shorter[token]
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= size[token]
            else:
                tokens.append(token)
                at += size[token]
                token = longest[at]
        return tokens

    def _pieces(self, text: str) -> list[str]:
        """The words that the tokenizer's own rules find in a text without ASCII white space, as bytes."""
        if text.isascii():
            return self.pattern.findall(text.lower())
        if max(text) <= PLAIN_LETTERS and "İ" not in text:
            return [piece.encode().decode("latin-1") for piece in self.pattern.findall(text.lower())]
        names = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return ["".join(_named_bytes()[letter] for letter in name) for name, _ in names]

    def word(self, text: str) -> list[int]:
        """The ids of a stretch of text without ASCII white space."""
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials and "<" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in self._pieces(part):
                piece = piece[:-1] + chr(ord(piece[-1]) + 256)
                whole = self.ids.get(piece)
                ids += self.merge(piece) if whole is None else [whole]
        return ids


@lru_cache(maxsize=2)
def encoder(file: bytes) -> WordEncoder:
    return WordEncoder(file)


@lru_cache(maxsize=2)
def names(file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What each id stands for, first with a space after it and then without: their bytes end to end, and their sizes."""
    spec = json.loads(file)
    name_of = {number: name for name, number in spec["model"]["vocab"].items()}
    name_of |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    texts = [name_of.get(number, "").encode() for number in range(max(name_of) + 1)]
    texts = [text + b" " for text in texts] + texts
    return np.frombuffer(b"".join(texts), np.uint8), np.array([len(text) for text in texts])


def read_tokenizer(folder: str | None = None) -> bytes:
    """The tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    return read_vocabulary(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _cut(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The bytes of ``values`` cut at ``bounds``."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values)])


def encode(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``; ``ids`` are little-endian unsigned 32-bit integers.

    Null, empty and blank texts have no ids. A string that names a special token gets that
    token's id. Other columns are left aside, repeated rows stay, and a text of any length is one row.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = encoder(tokenizer)
        for batch in slices(batches, rows=1 << 20, size=SLICE_BYTES):
            starts, words = split_words(batch.column("text"))
            ids, lengths = array("i"), np.empty(len(words.dictionary), np.int64)
            for k, word in enumerate(words.dictionary):
                own = tables.word(word.as_py())
                ids.extend(own)
                lengths[k] = len(own)
            codes = words.indices.to_numpy(zero_copy_only=False)
            bounds, flat = assemble(starts, codes, np.array(ids, "<u4"), lengths)
            yield pa.record_batch([batch.column("doc_id"), _cut(4 * bounds, flat, pa.binary())], names=["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(look_up, schema)


def decode(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the names of its ``ids`` with spaces between them, null for null.

    Names and their offsets lie in one table, from which each text is gathered.
    """
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, sizes = names(tokenizer)
        for batch in slices(batches, "ids", size=4 * IDS_IN_STEP):
            ids = batch.column("ids")
            starts = np.r_[0, np.cumsum(pc.binary_length(ids).fill_null(0).to_numpy(zero_copy_only=False) // 4)].astype(np.int64)
            tokens = np.frombuffer(b"".join(ids.fill_null(b"").to_pylist()), "<u4").astype(np.int32)
            tokens[starts[1:][np.diff(starts) > 0] - 1] += len(sizes) // 2
            texts = _cut(*assemble(starts, tokens, text, sizes), pa.string())
            yield pa.record_batch([*batch.columns, pc.if_else(ids.is_valid(), texts, None)], names=schema.names)

    return encoded.mapInArrow(look_up, schema)


def round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of both results."""
    tokenizer = read_tokenizer()
    both = decode(encode(read_documents(spark, sf_dir), tokenizer), tokenizer)
    return both.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
