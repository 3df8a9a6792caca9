"""SentencePiece encoding and decoding of whole texts, many words at a time.

The symbols of all distinct words of a slice of text stand in one array. In each round
every word finds the best merge among its neighbouring symbols, joins all places that
allow it, leftmost first, and the array closes up. Words without a merge left leave it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import raw_bytes, slices

#: Stands for a space within pieces.
SPACE = "▁"
SLICE_BYTES = 2 << 20
_NEVER = np.iinfo(np.int32).max


class Pieces:
    """A BPE vocabulary with byte fallback in the model format of the sentencepiece library."""

    def __init__(self, model: bytes) -> None:
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = known.normalize
        ids = range(known.get_piece_size())
        names = [known.id_to_piece(i) for i in ids]
        self.byte = np.array([known.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(map(known.is_byte, self.byte.tolist())):
            raise ValueError("the vocabulary has no piece for every byte")
        plain = [i for i in ids if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i))]
        symbols = {names[i]: i for i in plain}
        # Characters that only occur within longer pieces follow after the pieces.
        self.count = len(names)
        for character in sorted({c for i in plain for c in names[i]} - symbols.keys()):
            symbols[character] = len(names) + len(symbols) - len(plain)
        self.width = self.count + len(symbols) - len(plain) + 1
        self.symbol = np.full(0x110000, self.width - 1, np.int32)
        for name, i in symbols.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i

        scores, place, ties = np.unique([-known.get_score(i) for i in plain], return_inverse=True, return_counts=True)
        self.order = np.full(self.width, _NEVER, np.int32)
        self.order[plain] = place
        pairs = [(symbols[names[i][:cut]], symbols[names[i][cut:]], i) for i in plain for cut in range(1, len(names[i]))
                 if names[i][:cut] in symbols and names[i][cut:] in symbols]
        left, right, whole = np.array(pairs, np.int64).reshape(-1, 3).T
        self.keys, self.joined = self._table(left * self.width + right, whole)
        # A merge is made in one place only if the new piece might at once go on to a better one.
        onwards = np.full(self.width, _NEVER, np.int32)
        np.minimum.at(onwards, left, self.order[whole])
        np.minimum.at(onwards, right, self.order[whole])
        self.alone = onwards <= self.order
        self.alone[plain] |= ties[place] > 1
        beside = {(a, b) for i in plain for a, b in zip(names[i], names[i][1:])}
        self.beside = np.unique(np.array([symbols[a] * self.width + symbols[b] for a, b in beside], np.int64))
        self.spaced = not any(b == SPACE != a for a, b in beside)

        shown = [b"" if known.is_control(i) else known.decode([i]).encode() if known.is_unknown(i) else name.replace(SPACE, " ").encode()
                 for i, name in zip(ids, names)]
        for value, i in enumerate(self.byte):
            shown[i] = bytes([value])
        self.shown, self.ends = np.frombuffer(b"".join(shown), np.uint8), np.cumsum([0, *map(len, shown)])
        self.control = np.array([known.is_control(i) for i in ids])
        self.leading = np.array([name.startswith(SPACE) for name in names])

    @staticmethod
    def _table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return keys[order], values[order].astype(np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring symbols join to, or -1."""
        keys = left.astype(np.int64) * self.width + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.joined[place], -1)

    def merge_words(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of words given as code points, and the place in codes where each
        symbol begins. first marks the beginnings of words."""
        symbol, place = self.symbol[codes], np.arange(len(codes))
        # No piece reaches across two characters that stand in no piece side by side.
        keys = symbol[:-1].astype(np.int64) * self.width + symbol[1:]
        found = np.minimum(np.searchsorted(self.beside, keys), len(self.beside) - 1)
        first = first.copy()
        first[1:] |= self.beside[found] != keys
        joined = np.full(len(codes), -1, np.int32)
        inner = np.flatnonzero(~first[1:])
        joined[inner] = self.merged(symbol[inner], symbol[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(symbol))
            rank = np.where(joined >= 0, self.order[joined], _NEVER)
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < _NEVER, sizes)
            done.append((symbol[~going], place[~going]))
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & going)
            # Of merges that overlap, as in a run of one letter, every other one is made.
            count = np.arange(len(at))
            begins = np.diff(at, prepend=-2) != 1
            at = at[(count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0]
            word = np.searchsorted(starts, at, "right")
            at = at[~self.alone[joined[at]] | (np.diff(word, prepend=0) != 0)]
            symbol[at] = joined[at]
            touched = np.zeros(len(symbol), bool)
            touched[at] = True
            touched[at[~first[at]] - 1] = True
            going[at + 1] = False
            symbol, place, first, joined, touched = (x[going] for x in (symbol, place, first, joined, touched))
            changed = np.flatnonzero(touched)
            joined[changed] = -1
            changed = changed[~np.append(first[1:], True)[changed]]
            joined[changed] = self.merged(symbol[changed], symbol[changed + 1])
        symbols, places = (np.concatenate([part[i] for part in done]) if done else np.zeros(0, np.int64) for i in range(2))
        order = np.argsort(places)
        return symbols[order], places[order]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of each of some non-empty words."""
        data, _ = raw_bytes(words)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)))
        first = np.zeros(len(codes), bool)
        first[starts[:-1]] = True
        symbols, places = self.merge_words(codes, first)
        # A character without a piece is spelt in bytes.
        spelt = symbols >= self.count
        letters = codes[places[spelt]]
        sizes = np.ones(len(symbols), np.int64)
        sizes[spelt] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        by_byte = np.repeat(spelt, sizes)
        ids = np.empty(len(by_byte), np.int32)
        ids[~by_byte] = symbols[~spelt]
        ids[by_byte] = self.byte[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(places, starts)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Ids of whole texts, a few megabytes of text at a time."""
        for _, part in slices(texts, SLICE_BYTES):
            data, offsets = raw_bytes(pa.array(map(self.normalize, part.to_pylist()), pa.large_string()))
            begins = np.zeros(len(data) + 1, bool)
            begins[offsets] = True
            if self.spaced:
                a, b, c = SPACE.encode()
                space = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
                begins[space[np.diff(space, prepend=-4) != 3]] = True
            starts = np.flatnonzero(begins)
            words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
            found = self.encode_words(words.dictionary).take(words.indices)
            ends = found.offsets.to_numpy()[np.searchsorted(starts, offsets)]
            yield pa.ListArray.from_arrays(pa.array(ends), found.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null gives an empty text."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        if len(flat) and not 0 <= flat.min() <= flat.max() < self.count:
            raise ValueError("an id is not in the vocabulary")
        begin, sizes = self.ends[flat], np.diff(self.ends)[flat]
        # The space that encoding puts before a text goes again.
        shown = np.flatnonzero(~self.control[flat])
        first = np.searchsorted(shown, bounds[:-1])
        head = shown[first[first < len(shown)]]
        head = head[(head < bounds[1:][first < len(shown)]) & self.leading[flat[head]]]
        begin[head] += 1
        sizes[head] -= 1
        ends = np.append(0, np.cumsum(sizes))
        data = self.shown[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds].astype(np.int64)), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8 each give a replacement character
            return pa.array([_replace_bytes(text) for text in texts.to_pylist()], pa.string())


def _replace_bytes(text: bytes) -> str:
    parts = []
    while text:
        try:
            return "".join([*parts, text.decode()])
        except UnicodeDecodeError as bad:
            parts += text[: bad.start].decode(), "�"
            text = text[bad.start + 1 :]
    return "".join(parts)


@lru_cache(1)
def vocabulary(model: bytes) -> Pieces:
    """The vocabulary of a model file, made once in each process."""
    return Pieces(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of a model file, local or in any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_column(spark: SparkSession, model: bytes, column: Column | str) -> Column:
    """Ids (array of int) of a text column; null gives an empty array."""
    shared = spark.sparkContext.broadcast(model)  # one model file

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from vocabulary(shared.value).encode(batch)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(column)


def decode_column(spark: SparkSession, model: bytes, column: Column | str) -> Column:
    """The text of a column of ids; null gives an empty text."""
    shared = spark.sparkContext.broadcast(model)  # one model file

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                yield vocabulary(shared.value).decode(batch[first : first + 256])

    return F.arrow_udf(decode, "string")(column)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add piece_ids (array of int) to every row, from its whole text.

    The ids are those that the sentencepiece library gives for the same file, without
    begin and end ids. Null and empty texts get an empty array; a column named piece_ids is
    replaced. Other columns and repeated rows stay as they are."""
    spark = documents.sparkSession
    kept = [name for name in documents.columns if name.lower() != "piece_ids"]
    return documents.select(*kept, encode_column(spark, read_model(spark, model_path), "text").alias("piece_ids"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add decoded (string), the text of piece_ids, to every row."""
    spark = encoded.sparkSession
    kept = [name for name in encoded.columns if name.lower() != "decoded"]
    return encoded.select(*kept, decode_column(spark, read_model(spark, model_path), "piece_ids").alias("decoded"))
