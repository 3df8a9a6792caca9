"""Byte-level byte-pair encoding and decoding of whole texts.

A word starts as a linked list of single-byte symbols. A priority queue holds the
merges that neighbouring symbols allow, lowest rank first and leftmost first. A merge
joins two symbols and queues the merges with the new neighbours; queue entries whose
symbols have changed since are skipped. Decoding joins the vocabulary's byte strings."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import slices

#: How the byte-level vocabularies split a text into words; the commonest kinds come first.
WORDS = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: So many encoded words, of at most so many characters, are remembered by a process.
REMEMBERED, SHORT = 200_000, 40
SLICE_BYTES = 2 << 20
_IDS = pa.list_(pa.int32())


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, content: str) -> None:
        held = json.loads(content)
        names = held["model"]["vocab"]
        letters = {chr(code): byte for byte, code in enumerate(_printable())}
        self.strings = {i: bytes(letters[c] for c in name) for name, i in names.items()}
        self.bytes = [names[chr(code)] for code in _printable()]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in held["model"]["merges"])
        self.merges = {(names[a], names[b]): (rank, names[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {token["content"]: token["id"] for token in held["added_tokens"]}
        self.strings |= {i: name.encode() for name, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.remembered = lru_cache(REMEMBERED)(self.merge)

    def merge(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        merges = self.merges
        symbols = [self.bytes[byte] for byte in word.encode()]
        last = len(symbols) - 1
        before, after = list(range(-1, last)), [*range(1, last + 1), -1]
        queue = [(found[0], i, found[1], 1, 1) for i in range(last) if (found := merges.get((symbols[i], symbols[i + 1])))]
        sizes = [1] * len(symbols)  # in bytes; 0 once a symbol has joined its left neighbour
        heapify(queue)
        while queue:
            _, left, merged, size, other = heappop(queue)
            right = after[left]
            if right < 0 or sizes[left] != size or sizes[right] != other:
                continue
            symbols[left] = merged
            sizes[left] = size = size + other
            sizes[right] = 0
            following = after[left] = after[right]
            if following >= 0:
                before[following] = left
                if found := merges.get((merged, symbols[following])):
                    heappush(queue, (found[0], left, found[1], size, sizes[following]))
            preceding = before[left]
            if preceding >= 0 and (found := merges.get((symbols[preceding], merged))):
                heappush(queue, (found[0], preceding, found[1], sizes[preceding], size))
        return tuple([symbol for symbol, size in zip(symbols, sizes) if size])

    def words(self, text: str) -> list[str]:
        """The words of a whole text; the string of a special token is a word."""
        if self.split is None:
            return WORDS.findall(text)
        parts = self.split.split(text)
        return WORDS.findall(text) if len(parts) == 1 else list(chain.from_iterable([p] if p in self.special else WORDS.findall(p) for p in parts))

    def ids(self, word: str) -> tuple[int, ...]:
        """Token ids of a word as words gives it."""
        if word in self.special:
            return (self.special[word],)
        return self.remembered(word) if len(word) <= SHORT else self.merge(word)

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Token ids of whole texts, a few megabytes of text at a time, of which each
        distinct word is looked up once."""
        for _, part in slices(texts, SLICE_BYTES):
            words = [self.words(text) for text in part.to_pylist()]
            held = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
            known = pa.array(map(self.ids, held.dictionary.to_pylist()), _IDS).take(held.indices)
            ends = np.cumsum([0, *map(len, words)])
            yield pa.ListArray.from_arrays(pa.array(known.offsets.to_numpy()[ends]), known.values)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included. An unknown id raises KeyError."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def _printable() -> list[int]:
    """The code point that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes follow from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [byte if byte in plain else next(others) for byte in range(256)]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The content of a vocabulary file, local or in any store that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_column(spark: SparkSession, content: str, column: Column | str) -> Column:
    """Token ids (array of int) of a text column; null gives an empty array."""
    shared = spark.sparkContext.broadcast(content)  # one vocabulary file

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            yield from vocabulary.encode(batch)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(column)


def decode_column(spark: SparkSession, content: str, column: Column | str) -> Column:
    """The text of a column of token ids; null gives an empty text."""
    shared = spark.sparkContext.broadcast(content)  # one vocabulary file

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            ids = batch.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(batch), 0).to_pylist()])
            yield pa.array([vocabulary.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return F.arrow_udf(decode, "string")(column)


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add token_ids (array of int) to every row, from its whole text.

    The ids are those that the tokenizers library gives for the same file without added
    special tokens. Null and empty texts get an empty array; a column named token_ids is
    replaced. Other columns and repeated rows stay as they are."""
    spark = documents.sparkSession
    kept = [name for name in documents.columns if name.lower() != "token_ids"]
    return documents.select(*kept, encode_column(spark, read_vocabulary(spark, vocabulary_path), "text").alias("token_ids"))


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add decoded (string), the text of token_ids, to every row."""
    spark = encoded.sparkSession
    kept = [name for name in encoded.columns if name.lower() != "decoded"]
    return encoded.select(*kept, decode_column(spark, read_vocabulary(spark, vocabulary_path), "token_ids").alias("decoded"))
