"""Remove passages that earlier documents hold already, sentence by sentence.

A sentence ends at a word that ends in a full stop, exclamation or question mark, or at
a line end. Longer stretches also end at words that their neighbourhood alone selects,
after eight words at most, so that a passage is found alike wherever it stands. From every
sentence on, the shortest run of several sentences with enough words is hashed, and so is
the shortest one up to every sentence: together they cover a repeated passage to its last
sentence. A text with fewer words is one run as a whole. Runs are counted over all
documents, and the sentences that all but the first run of a kind cover go. A sentence as
written goes or stays whole; only very long stretches without an end are cut inside."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.llm import text
from hireflow.llm.storage import temporary_tables

#: A longer sentence is cut where the smallest hash of so many neighbouring words stands.
LONGEST = 8
#: Words in a run, at least. A repeated passage of more than 50 words holds such a run of
#: whole sentences wherever it starts.
RUN_WORDS = 20
#: A sentence as written of more words is cut inside where a repeated passage covers a part.
#: Less than half of a shorter one can stay at each end of a passage, so never 50 words.
WHOLE_WORDS = 30
_END = np.isin(np.arange(256), list(b".!?"))
_BASE = np.uint64(0xA24BAED4963EE407)
_INVERSE = np.uint64(pow(0xA24BAED4963EE407, -1, 1 << 64))


def written_starts(words: text.Words) -> np.ndarray:
    """Whether each word starts a sentence as written."""
    starts = np.ones(len(words.start), bool)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    between = breaks[words.start[1:]] > breaks[words.end[:-1]]
    starts[1:] = (words.row[1:] != words.row[:-1]) | _END[words.data[words.end[:-1] - 1]] | between
    return starts


def sentence_starts(words: text.Words, hashed: np.ndarray) -> np.ndarray:
    """Whether each word starts a sentence, longer ones being cut further."""
    starts = written_starts(words)
    if len(hashed) >= LONGEST:
        sentence = np.cumsum(starts)
        inside = np.flatnonzero(sentence[LONGEST - 1 :] == sentence[: len(sentence) - LONGEST + 1])
        for first in range(0, len(inside), 1 << 17):
            part = inside[first : first + (1 << 17)]
            chosen = part + hashed[part[:, None] + np.arange(LONGEST)].argmin(1) + 1
            starts[chosen[chosen < len(starts)]] = True
    return starts


def run_bounds(words: text.Words, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the end of each run, once each; starts are the first words of sentences."""
    count = len(words.start)
    edges, place = np.append(starts, count), np.arange(len(starts))
    after = np.maximum(np.searchsorted(edges, starts + least), place + 2)
    before = np.minimum(np.searchsorted(starts, edges[1:] - least, "right") - 1, place - 1)
    onward, upto = after < len(edges), before >= 0
    begin = np.concatenate([starts[onward], starts[before[upto]]])
    end = np.concatenate([edges[after[onward]], edges[1:][upto]])
    same = words.row[begin] == words.row[end - 1]
    sizes = np.bincount(words.row)
    short = (sizes > 0) & (sizes < least)
    ends = np.cumsum(sizes)[short]
    begin, end = np.append(begin[same], ends - sizes[short]), np.append(end[same], ends)
    return np.divmod(np.unique(begin * (count + 1) + end), count + 1)


def runs(texts: pa.Array, least: int = RUN_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The shortest runs of at least two sentences and `least` words from each sentence on
    and up to each sentence, and whole texts of fewer words: the index of the first text of
    a slice, then for each run its text in the slice, hash, first byte and end in the text."""
    for first, part in text.slices(texts):
        words = text.split_words(part)
        if not len(words.start):
            continue
        hashed = text.hash_words(words)
        begin, end = run_bounds(words, np.flatnonzero(sentence_starts(words, hashed)), least)
        power = text.powers(len(hashed), _BASE)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * power, dtype=np.uint64)])
        found = text.mix((sums[end] - sums[begin]) * text.powers(len(hashed), _INVERSE)[begin])
        row = words.row[begin]
        stops = np.where(np.append(words.row, -1)[end] == row, np.append(words.start, 0)[end], words.offsets[row + 1])
        opens = np.where(np.append(-1, words.row)[begin] == row, words.start[begin], words.offsets[row])
        yield first, row, found.view(np.int64), opens - words.offsets[row], stops - words.offsets[row]


def sentence_runs(documents: DataFrame) -> DataFrame:
    """One row (hash, doc_id, text_key, begin, end) for each run of sentences; begin and
    end are places in the UTF-8 bytes of the text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, row, found, begin, end in runs(batch["text"]):
                place = pa.array(first + row)
                columns = [pa.array(found), batch["doc_id"].take(place), batch["text_key"].take(place), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "text_key", "begin", "end"])

    named = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(task, f"hash long, doc_id {kind}, text_key long, begin int, end int")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """The places (doc_id, text_key, ranges) of all runs that have an earlier equal run.
    Runs are in order of doc_id, null first, then of their place in the text."""
    found = sentence_runs(documents)
    place = F.struct("doc_id", "text_key", "begin")
    # Each side of a join is a table of its own, so that Spark can split frequent runs.
    with temporary_tables(documents.sparkSession) as keep:
        repeated = keep(found.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"))
        copies = keep(found.join(repeated, "hash"))
        first = keep(copies.groupBy("hash").agg(F.min(place).alias("first")))
        later = copies.join(first, "hash").where(place != F.col("first"))
        return stored(later.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))


def without(value: str, begin: np.ndarray, end: np.ndarray) -> str:
    """A text without the sentences that the given ranges of its bytes cover by half or more."""
    words = text.split_words(pa.array([value], pa.large_string()))
    size = len(words.data)
    covered = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0
    first = np.flatnonzero(written_starts(words))
    count = np.diff(first, append=len(words.start))
    share = np.add.reduceat(covered[words.start].astype(np.int64), first) / count
    # White space goes with the sentence before it, and with the first one at the start.
    opens = words.start[first]
    opens[0] = 0
    length = np.diff(opens, append=size)
    gone = np.where(np.repeat(count > WHOLE_WORDS, length), covered, np.repeat(share >= 0.5, length))
    return words.data[~gone].tobytes().decode()


def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the sentences in its ranges."""
    out = []
    for value, places in zip(texts, ranges):
        if places.is_valid and value.is_valid:
            begin, end = (places.values.field(side).to_numpy() for side in ("begin", "end"))
            out.append(without(value.as_py(), begin, end))
        else:
            out.append(value.as_py())
    text.release_memory()
    return pa.array(out, pa.string())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """documents with every repeated passage left only where it occurs first.

    Every row stays, with its columns; only text changes, and is empty if an earlier
    document has the same text. Passages of less than RUN_WORDS words stay, unless they are
    the whole text; so do null texts and texts without words. Where a passage begins or ends
    inside a sentence, the sentence goes if at least half of its words are repeated; one of
    more than WHOLE_WORDS words loses just the repeated part. Rows that are equal in doc_id
    and text count as one document and change alike."""
    ranges = repeated_ranges(documents).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("ranges").alias("_ranges"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    joined = rows.join(ranges, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    def shorten(texts: pa.Array, places: pa.Array) -> pa.Array:
        return cut(texts, places)

    shorter = F.arrow_udf(shorten, "string")("text", "_ranges")
    return joined.select(*[shorter.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])
