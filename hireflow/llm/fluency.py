"""Likeness of texts to a target corpus by the difference of two language models.

A target model and a background model, each of word pairs smoothed by single words, use
the same vocabulary, order and smoothing. The score of a text is how much better the
target model predicts its words than the background model, per word.

Words and pairs are told apart by 64-bit hashes. Their counts stay distributed: documents
are packed into blocks, and the hashes are divided into ranges, more for a larger corpus.
Each block sends every range a compressed list of the words and pairs it holds there, and
gets back the total counts of those that other blocks hold too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.config import stored
from hireflow.llm import text

#: Texts in a block: about so many bytes, and at most as many rows as a bitmap has bits.
BLOCK_BYTES, BLOCK_ROWS = 8 << 20, 1 << 15
#: Bytes of text for each range of hashes.
RANGE_BYTES = 4 << 20
SMOOTHING = 20.0
_PAIR = np.uint64(0x9FB21C651E98DF25)
_TOTALS = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("count", pa.int64()), ("list", pa.binary()), ("background", pa.int64()), ("target", pa.int64())])
_MADE = {"n_words": "long", "target_loss": "double", "background_loss": "double", "score": "double"}


def word_pairs(part: pa.Array) -> tuple[text.Words, np.ndarray, np.ndarray]:
    """The words of texts, their hashes, and the hash of each word with the word before
    it in its text, or with none. The hashes of words are odd, those of pairs even."""
    words = text.split_words(part)
    hashed = text.hash_words(words)
    before = np.zeros_like(hashed)
    before[1:] = np.where(words.row[1:] == words.row[:-1], hashed[:-1], np.uint64(0))
    return words, hashed | np.uint64(1), text.mix(before * _PAIR + hashed) & ~np.uint64(1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def block_counts(texts: pa.Array | pa.ChunkedArray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs of texts in order of their hashes, with their counts in
    all texts and in the wanted ones."""
    held, good = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for first, part in text.slices(texts):
        words, *both = word_pairs(part)
        for hashes in both:
            held.append(hashes)
            good.append(wanted[first + words.row])
    hashes = np.concatenate(held)
    found, background = distinct(hashes)
    named, times = distinct(hashes[np.concatenate(good)])
    target = np.zeros_like(background)
    target[np.searchsorted(found, named)] = times
    return found, background, target


def pack(documents: DataFrame) -> DataFrame:
    """Blocks (ids, data, size) of documents: their doc_id in order, their rows compressed, and
    the bytes of their texts."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows, sink = pa.Table.from_batches(held), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(rows)
        ids = rows["doc_id"].combine_chunks()
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([sink.getvalue().to_pybytes()]), pa.array([rows["text"].nbytes])], ["ids", "data", "size"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, 0
        for batch in batches:
            for first, part in text.slices(batch["text"], BLOCK_BYTES // 8, BLOCK_ROWS // 8):
                if size >= BLOCK_BYTES or rows + len(part) > BLOCK_ROWS:
                    yield packed(held)
                    held, size, rows = [], 0, 0
                held.append(batch.slice(first, len(part)))
                size, rows = size + part.nbytes, rows + len(part)
        if held:
            yield packed(held)

    return documents.mapInArrow(task, T.StructType().add("ids", T.ArrayType(documents.schema["doc_id"].dataType)).add("data", "binary").add("size", "long"))


def unpack(data: pa.Scalar, wanted: pa.Scalar) -> tuple[pa.Table, np.ndarray]:
    """The rows of a block, and whether each is in the target corpus."""
    rows = pa.ipc.open_stream(data.as_buffer()).read_all()
    bits = np.frombuffer(wanted.as_py() or bytes(BLOCK_ROWS // 8), np.uint8)
    return rows, np.unpackbits(bits, bitorder="little")[: len(rows)].astype(bool)


def squeeze(*columns: np.ndarray) -> bytes:
    """Whole numbers, compressed: as many in each column, and best if most of them are small."""
    planes = np.stack([column.astype(np.uint64) for column in columns]).view(np.uint8).reshape(len(columns), -1, 8)
    return pa.compress(planes.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def expand(data: bytes, columns: int, count: int) -> np.ndarray:
    """The columns that squeeze compressed, each of count numbers."""
    planes = np.frombuffer(pa.decompress(data, columns * count * 8, "zstd"), np.uint8).reshape(columns, 8, count)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def range_places(found: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes begins in an ordered list, and its end."""
    edges = np.arange(ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges if ranges > 1 else 0)
    return np.append(np.searchsorted(found, edges), len(found))


def block_lists(blocks: DataFrame, ranges: int) -> DataFrame:
    """What each block (block, data, wanted) holds in every range of hashes, as (range, block,
    count, list): the steps between hashes, and how often each occurs in the background, which
    is every row, and in the target, the wanted ones."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, wanted in zip(batch["block"], batch["data"], batch["wanted"]):
                rows, good = unpack(data, wanted)
                found, background, target = block_counts(rows["text"], good)
                bounds = range_places(found, ranges)
                held = np.flatnonzero(np.diff(bounds))
                parts = [slice(*bounds[i : i + 2]) for i in held]
                lists = [squeeze(np.diff(found[part], prepend=np.uint64(0)), background[part], target[part]) for part in parts]
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array([block.as_py()] * len(held), pa.int64()), pa.array(np.diff(bounds)[held]), pa.array(lists, pa.binary())],
                                                 ["range", "block", "count", "list"])

    return blocks.mapInArrow(task, "range long, block long, count long, list binary")


def total_counts(lists: DataFrame) -> DataFrame:
    """For each block and range of block_lists the total counts of the words and pairs that
    other blocks hold too, as (range, block, count, list): the steps between their places in
    the block's list, and their counts. For each range a row without a block has the number
    of distinct words (count) and how often they occur (background, target)."""

    def merge(held: pa.Table) -> pa.Table:
        blocks, sizes = held["block"].to_numpy(), held["count"].to_numpy()
        parts = [expand(data.as_buffer(), 3, size) for data, size in zip(held["list"], sizes)]
        grams = np.concatenate([np.cumsum(part[0], dtype=np.uint64) for part in parts])
        order = np.argsort(grams, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(grams[order]) != 0))
        copies = np.diff(first, append=len(order))
        sums = [np.add.reduceat(np.concatenate([part[i] for part in parts])[order], first) for i in (1, 2)]
        word = grams[order[first]] & np.uint64(1) == 1
        place = np.empty(len(order), np.int64)  # of the total of each entry; -1 if it is the block's own count
        place[order] = np.repeat(np.where(copies > 1, np.arange(len(first)), -1), copies)
        rows = [(None, int(word.sum()), None, *(int(one[word].sum()) for one in sums))]
        for block, end, size in zip(blocks.tolist(), np.cumsum(sizes), sizes):
            own = place[end - size : end]
            if len(shared := np.flatnonzero(own >= 0)):
                rows.append((block, len(shared), squeeze(np.diff(shared, prepend=0), *(one[own[shared]] for one in sums)), None, None))
        columns = dict(zip(("block", "count", "list", "background", "target"), zip(*rows)))
        text.release_memory()
        return pa.table({"range": [held["range"][0].as_py()] * len(rows), **columns}, _TOTALS)

    return lists.groupBy("range").applyInArrow(merge, "range long, block long, count long, list binary, background long, target long")


def own_counts(row: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How often the text of each entry holds the entry's word or pair."""
    _, where, times = np.unique(row << 40 | held, return_inverse=True, return_counts=True)
    return times[where]


def losses(counts: np.ndarray, total: float, scale: float, vocabulary: int, words: text.Words, single: np.ndarray, pair: np.ndarray, less: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Negative log-likelihood of each word under the model with these counts, less the
    given counts of words and pairs, all times scale."""
    word, joint = (np.maximum(counts[held] - own, 0) * scale for held, own in zip((single, pair), less))
    alone = (word + 1) / (total * scale + vocabulary)
    context = np.zeros(len(single))
    context[1:] = np.where(words.row[1:] == words.row[:-1], word[:-1], 0)
    return -np.log((np.minimum(joint, context) + SMOOTHING * alone) / (context + SMOOTHING))


def score_fluency(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Add n_words, target_loss, background_loss and score to every row of documents.

    target (doc_id) names the documents of the target corpus; the background is all of
    documents. Both models count every word of their whole texts; the background counts
    are scaled to the size of the target, and a text's own words don't count for itself.
    The losses are means over the words of a text and score is background_loss -
    target_loss: the higher, the more the text is like the target. A text without words,
    or null, has losses and score 0. Repeated rows count as often as they occur. Columns
    of these names are replaced."""
    kept = [name for name in documents.columns if name.lower() not in _MADE]
    packed = stored(pack(documents.select(*kept)).withColumn("block", F.monotonically_increasing_id()))
    ids = target.select(F.col("doc_id").alias("id")).where("id IS NOT NULL").distinct()
    places = packed.select("block", F.posexplode("ids").alias("place", "id")).join(ids, "id")
    # A few bytes for each document: while this table is small, Spark sends it to the blocks.
    wanted = stored(places.groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("wanted")))
    blocks = packed.select("block", "data").join(wanted, "block", "left")

    ranges = max(1, -(-(packed.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES))
    totals = stored(total_counts(block_lists(blocks, ranges)))
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("count", "background", "target")]
    vocabulary, *total = totals.where("block IS NULL").agg(*sums).first()
    scale = (total[1] + 1) / (total[0] + 1)

    def score(block: pa.Table, others: pa.Table) -> pa.Table:
        rows, good = unpack(block["data"][0], block["wanted"][0])
        found, *counts = block_counts(rows["text"], good)
        bounds = range_places(found, ranges)
        for number, count, data in zip(others["range"].to_pylist(), others["count"].to_pylist(), others["list"]):
            step, *sums = expand(data.as_buffer(), 3, count)
            place = bounds[number] + np.cumsum(step.astype(np.int64))
            for held, new in zip(counts, sums):
                held[place] = new
        columns: list[list[np.ndarray]] = [[], [], []]
        for first, part in text.slices(rows["text"]):
            words, *hashes = word_pairs(part)
            single, pair = (np.searchsorted(found, held) for held in hashes)
            size = np.bincount(words.row, minlength=len(part))
            own = own_counts(words.row, single), own_counts(words.row, pair)
            counted = good[first + words.row]
            near = losses(counts[1], total[1], 1, vocabulary, words, single, pair, (own[0] * counted, own[1] * counted))
            background = losses(counts[0], total[0], scale, vocabulary, words, single, pair, own)
            columns[0].append(size)
            for column, values in zip(columns[1:], (near, background)):
                column.append(np.bincount(words.row, values, len(part)) / np.maximum(size, 1))
        size, near, background = map(np.concatenate, columns)
        for name, values in zip(_MADE, (size.astype(np.int64), near, background, background - near)):
            rows = rows.append_column(name, pa.array(values))
        return rows

    schema = T.StructType([documents.schema[name] for name in kept])
    for name, kind in _MADE.items():
        schema = schema.add(name, kind)
    return blocks.groupBy("block").cogroup(totals.where("block IS NOT NULL").groupBy("block")).applyInArrow(score, schema)
