"""Quality of whole texts by a factorisation machine.

Features of a text are its hashed words, bins of its structure statistics and a bin
of its stored length. The machine adds to a linear model the interaction of every
two features, each as the inner product of two short vectors. The sum over all pairs
is half of (the squared sum of the vectors less the sum of their squares), so scoring
takes time linear in the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm import fitting, text

WORD_BITS = 17
BINS = 16
FACTORS = 6
#: At most so many labelled rows are used to fit the machine.
FIT_ROWS = 6_000

_CLASS = np.zeros((256, 5), np.float32)
_CLASS[65:91, 0] = 1  # capitals
_CLASS[48:58, 1] = 1  # digits
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"], 2] = 1  # symbols
_CLASS[10, 3] = 1  # line ends
_CLASS[[44, 46], 4] = 1  # commas and full stops
_STATISTICS = _CLASS.shape[1] + 4
FEATURES = (1 << WORD_BITS) + BINS * (_STATISTICS + 1)


def _bin(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Equal bins of a logarithmic scale from low to high; outer values join the end bins."""
    place = np.log(np.maximum(values, low) / low) / np.log(high / low) * (BINS - 1)
    return np.clip(np.ceil(place), 0, BINS - 1).astype(np.int64)


def features(texts: pa.Array, lengths: np.ndarray) -> text.Sparse:
    """Features of non-null texts; lengths are their stored lengths, NaN if unknown."""
    rows = len(texts)
    words = text.split_words(texts)
    hashed = text.hash_words(words)
    counted = text.count_features(words.row, hashed >> np.uint64(64 - WORD_BITS), rows, WORD_BITS)
    n_words = np.bincount(words.row, minlength=rows)
    size = np.maximum(np.diff(words.offsets), 1)
    classes = [text.row_sums(words.offsets, _CLASS[:, k][words.data]) / size for k in range(_CLASS.shape[1])]
    again = (hashed[1:] == hashed[:-1]) & (words.row[1:] == words.row[:-1])
    per_word = np.maximum(n_words, 1)
    bins = [_bin(share, 0.001, 1) for share in classes]
    bins.append(_bin(np.bincount(words.row[1:][again], minlength=rows) / per_word, 0.001, 1))
    bins.append(_bin(1 - np.diff(counted.bounds) / per_word, 0.01, 1))
    bins.append(_bin(text.row_sums(words.offsets, (~text.SPACE[words.data]).astype(np.float32)) / per_word, 1, 100))
    bins.append(_bin(n_words, 1, 100_000))
    bins.append(np.where(np.isnan(lengths), 0, 1 + _bin(np.nan_to_num(lengths), 16, 1e6) * (BINS - 2) // (BINS - 1)))
    structure = np.stack(bins, 1) + (1 << WORD_BITS) + BINS * np.arange(len(bins))
    weight = 1 / np.sqrt(np.maximum(np.diff(counted.bounds), 1))
    row = np.concatenate([np.repeat(np.arange(rows), np.diff(counted.bounds)), np.repeat(np.arange(rows), len(bins))])
    order = np.argsort(row, kind="stable")
    value = np.concatenate([np.repeat(weight, np.diff(counted.bounds)), np.full(structure.size, 0.5)])
    bounds = counted.bounds + len(bins) * np.arange(rows + 1)
    return text.Sparse(bounds, np.concatenate([counted.feature, structure.ravel()])[order], value[order].astype(np.float32))


def logits(held: text.Sparse, bias: float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's value for each row, and the rows' sums of factor vectors. The
    first column of weights is linear, the others are the factor vectors."""
    scaled = weights[held.feature] * held.value[:, None]
    sums = text.row_sums(held.bounds, scaled)
    squares = text.row_sums(held.bounds, (scaled[:, 1:] ** 2).sum(1))
    return bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, sums


def fit(held: text.Sparse, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.05, decay: float = 2e-5) -> tuple[float, np.ndarray]:
    """Minimise the logistic loss by adaptive gradient steps over small batches."""
    random = np.random.default_rng(7)
    weights = random.normal(0, 0.02, (FEATURES, 1 + FACTORS)).astype(np.float32)
    weights[:, 0] = 0
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    bias, seen = float(np.log(share / (1 - share))), np.full(weights.shape, 1e-6, np.float32)
    parts = max(1, len(labels) // batch)
    for _ in range(-(-steps // parts)):
        for rows in np.array_split(random.permutation(len(labels)), parts):
            part = text.take(held, rows)
            sizes = np.diff(part.bounds)
            value, sums = logits(part, bias, weights)
            error = (text.sigmoid(value) - labels[rows]).astype(np.float32) / max(len(rows), 1)
            x = part.value[:, None]
            slope = np.repeat(sums, sizes, axis=0) * x - weights[part.feature] * x**2
            slope[:, :1] = x
            slope *= np.repeat(error, sizes)[:, None]
            touched, where = np.unique(part.feature, return_inverse=True)
            total = decay * weights[touched]
            np.add.at(total, where, slope)
            seen[touched] += total**2
            weights[touched] -= rate * total / np.sqrt(seen[touched])
            bias -= rate * float(error.sum())
    return bias, weights


def score_quality(documents: DataFrame, labels: DataFrame, usable: Callable[[Column], Column] | None = None, threshold: float = 0.7, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add score (0 to 1, higher: better text) and predicted (1 from threshold up) to
    every row of documents, read in full.

    labels (doc_id, quality) marks documents as good (1) or bad (0). The machine is
    fitted on at most fit_rows of them, chosen by a hash of doc_id among those where
    usable, a condition on doc_id, holds. Without any label every text scores 0.5.
    A null text counts as empty, a null n_chars as unknown. Repeated rows score alike.
    Columns named score or predicted are replaced."""

    def learn(rows: pa.Table) -> dict[str, np.ndarray]:
        bias, weights = fit(text.stack(list(parts(rows["text"], rows["n_chars"]))), rows["label"].to_numpy().astype(np.float32))
        return {"bias": np.array([bias], np.float32), "weights": weights.astype(np.float16)}

    def score(model: dict[str, np.ndarray], texts: pa.Array, lengths: pa.Array) -> np.ndarray:
        bias, weights = float(model["bias"][0]), model["weights"].astype(np.float32)
        return np.concatenate([np.zeros(0), *(text.sigmoid(logits(part, bias, weights)[0]) for part in parts(texts, lengths))])

    named = {name.lower() for name in documents.columns}
    length = F.col("n_chars").cast("double") if "n_chars" in named else F.lit(None).cast("double")
    sample = fitting.labelled_rows(documents, labels, "quality", usable, fit_rows, text="text", n_chars=length)
    scored = fitting.apply_model(fitting.fitted(sample, learn), score, "double")(F.col("text"), length)
    kept = [name for name in documents.columns if name.lower() not in ("score", "predicted")]
    return documents.select(*kept, scored.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def parts(texts: pa.Array | pa.ChunkedArray, lengths: pa.Array | pa.ChunkedArray) -> Iterator[text.Sparse]:
    """Features of all texts, a bounded number of bytes at a time."""
    known = lengths.to_numpy() if isinstance(lengths, pa.ChunkedArray) else lengths.to_numpy(zero_copy_only=False)
    for first, part in text.slices(texts):
        yield features(part, known[first : first + len(part)].astype(np.float64))
