"""Language of whole texts by sparse multinomial logistic regression.

Features are character n-grams of one to three letters, weighted by frequency in the
text and rarity over all usable documents. The regression is fitted by following the
regularised leader with elastic-net penalties, which sets most weights to zero. A
temperature found on rows kept apart then makes the scores honest probabilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm import fitting, text

FEATURES = 1 << 13
ORDERS = (1, 2, 3)
#: At most so many labelled rows are used to fit the regression, and so many of a language.
FIT_ROWS, LANGUAGE_ROWS = 4_000, 1_000
_SLICE_BYTES, _SLICE_ROWS = 1 << 19, 256
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, one row per text, for a bounded number of texts at a
    time. Letters are lower-cased; every run of other characters counts as one blank.
    A text without letters has no n-grams."""
    for _, part in text.slices(texts, _SLICE_BYTES, _SLICE_ROWS):
        lowered = pc.utf8_lower(part)
        codes = np.frombuffer(" ".join(["", *lowered.to_pylist()]).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        starts = np.concatenate([[0], starts[:-1]])
        letter = _letters()[codes]
        kept = letter.copy()
        kept[1:] |= letter[:-1]  # one blank after each run of letters
        kept[starts] = True  # and one before each text
        place = np.flatnonzero(kept)
        row = np.searchsorted(starts, place, "right") - 1
        held = np.where(letter[place], codes[place], np.uint32(32))
        total = np.zeros(len(part) * FEATURES, np.int64)
        gram = np.zeros(len(held), np.uint32)
        for order in ORDERS:
            gram = gram[: len(held) - order + 1] * _STEP + held[order - 1 :] + np.uint32(1)
            inside = (row[: len(gram)] == row[order - 1 :]) & ((held[: len(gram)] != 32) | (order > 1))
            feature = (((gram ^ (gram >> np.uint32(15))) * _SPREAD) >> np.uint32(19)).astype(np.int64)
            total += np.bincount((row[: len(gram)] * FEATURES + feature)[inside], minlength=len(total))
        yield total.reshape(len(part), FEATURES)


def weighted(counted: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped frequency times rarity, each row scaled to length 1."""
    found = np.log1p(counted, dtype=np.float32) * rarity
    return found / np.maximum(np.sqrt((found**2).sum(1, keepdims=True)), 1e-9)


def fit(rows: list[np.ndarray], labels: np.ndarray, classes: int, steps: int = 600, batch: int = 32, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Weights (features + 1 constant, classes) after steps over small batches. Each
    weight stays zero until its gathered gradient exceeds the l1 penalty."""
    random = np.random.default_rng(5)
    gathered, seen = np.zeros((FEATURES + 1, classes), np.float32), np.zeros((FEATURES + 1, classes), np.float32)
    weights = np.zeros_like(gathered)
    penalty = np.append(np.full(FEATURES, l1, np.float32), 0)[:, None]
    for _ in range(steps if len(rows) else 0):
        chosen = random.integers(0, len(rows), batch)
        x = np.stack([unpack(rows[i]) for i in chosen])
        slope = x.T @ ((softmax(x @ weights) - np.eye(classes, dtype=np.float32)[labels[chosen]]) / batch)
        change = (np.sqrt(seen + slope**2) - np.sqrt(seen)) / alpha
        gathered += slope - change * weights
        seen += slope**2
        weights = -np.sign(gathered) * np.maximum(np.abs(gathered) - penalty, 0) / ((beta + np.sqrt(seen)) / alpha + l2)
    return weights


def unpack(row: np.ndarray) -> np.ndarray:
    """A dense feature row, with the constant last, from its (index, value) pairs."""
    out = np.zeros(FEATURES + 1, np.float32)
    out[row["index"]] = row["value"]
    out[-1] = 1
    return out


def pack(row: np.ndarray) -> np.ndarray:
    index = np.flatnonzero(row)
    out = np.empty(len(index), [("index", np.int32), ("value", np.float32)])
    out["index"], out["value"] = index, row[index]
    return out


def softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def temperature(values: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of values under which the labels are likeliest."""
    choices = np.geomspace(0.2, 5, 60)
    if not len(values):
        return 1.0
    loss = [-np.log(softmax(values / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def gram_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed n-gram over all rows of documents.
    What reaches the driver is one count per feature."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for part in counts(batch["text"]):
                total[:-1] += (part > 0).sum(0)
                rows += len(part)
        total[-1] = rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["feature", "documents"])

    found = documents.select("text").mapInArrow(task, "feature long, documents long").groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    total = np.zeros(FEATURES + 1)
    total[found["feature"].to_numpy()] = found["documents"].to_numpy()
    return (np.log((1 + total[-1]) / (1 + total[:-1])) + 1).astype(np.float32)


def identify_language(documents: DataFrame, usable: Callable[[Column], Column] | None = None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add lang_pred (a value of lang, or `und`) and score (its probability) to every row
    of documents, read in full.

    The model learns from text and non-null lang of documents where usable, a condition
    on doc_id, holds: n-gram rarity from all of them, weights from at most fit_rows,
    chosen by a hash of doc_id in equal shares for each lang, so that rare ones are learned. A text that is null or has no letter gets `und` with
    score 1, as does every text if nothing can be learned (score 0). Repeated rows score
    alike. Columns named lang_pred or score are replaced."""
    allowed = usable(F.col("doc_id")) if usable else F.lit(True)
    known = documents.where(F.col("lang").isNotNull() & allowed)
    rarity = gram_rarity(known)

    def learn(rows: pa.Table) -> fitting.Model:
        names = sorted(set(rows["label"].to_pylist()))
        labels = np.array([names.index(label) for label in rows["label"].to_pylist()], np.int64)
        held = [pack(row) for part in counts(rows["text"]) for row in weighted(part, rarity)]
        order = np.argsort(labels, kind="stable")
        apart = np.zeros(len(held), bool)
        apart[order] = (np.arange(len(held)) - np.searchsorted(labels[order], labels[order])) % 5 == 4  # of each language
        weights = fit([row for row, a in zip(held, apart) if not a], labels[~apart], len(names))
        checked = np.stack([unpack(row) @ weights for row, a in zip(held, apart) if a]) if apart.any() else np.zeros((0, len(names)))
        return {"weights": weights / temperature(checked, labels[apart]), "names": np.array(names, "U") if names else np.zeros(0, "U1"), "rarity": rarity}

    def predict(model: fitting.Model, texts: pa.Array, _: pa.Array) -> pa.Array:
        names, weights = [*model["names"].tolist(), "und"], model["weights"]
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in counts(texts):
            empty = ~part.any(1)
            if len(names) == 1:
                best.append(np.zeros(len(part), np.int64))
                score.append(np.zeros(len(part)))
                continue
            chances = softmax(weighted(part, model["rarity"]) @ weights[:-1] + weights[-1])
            best.append(np.where(empty, len(names) - 1, chances.argmax(1)))
            score.append(np.where(empty, 1.0, chances.max(1)).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["lang_pred", "score"])

    sample = fitting.labelled_rows(known, known.select("doc_id", "lang"), "lang", usable, fit_rows, LANGUAGE_ROWS, text="text")
    found = fitting.apply_model(fitting.fitted(sample, learn), predict, "lang_pred string, score double")(F.col("text"), F.lit(0))
    kept = [name for name in documents.columns if name.lower() not in ("lang_pred", "score")]
    return documents.select(F.struct(*kept).alias("row"), found.alias("found")).select("row.*", "found.*")
