"""Toxicity of whole texts by a classifier that ignores which group a text names.

The classifier is a logistic model over the hashed words and word stems of
a text. While it is
fitted, every labelled text that names a group is also read with the names swapped,
and a difference between both scores is penalised. A neutral mention of a group that
is often insulted thus doesn't raise the score by itself."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm import fitting, text

WORD_BITS = 20
FIT_ROWS = 12_000
#: Besides whole words, their first so many bytes are features: inflected insults share them.
STEMS = (4, 6)
#: Words of one line can stand for each other in a sentence; each is swapped for the next.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "locals", "refugees"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


def _hash(words: Sequence[str]) -> np.ndarray:
    return text.hash_words(text.split_words(pa.array(words, pa.large_string()), text.NOT_ALPHANUMERIC))


def features(texts: pa.Array | pa.ChunkedArray, groups: Sequence[Sequence[str]] = ()) -> Iterator[tuple[text.Sparse, text.Sparse | None]]:
    """The words that each text holds and, given groups, the same after the swap."""
    before = _hash([word for group in groups for word in group])
    after = _hash([word for group in groups for word in [*group[1:], group[0]]])
    order = np.argsort(before)
    for _, part in text.slices(texts):
        words = text.split_words(part, text.NOT_ALPHANUMERIC)
        hashed, swapped = text.hash_words(words), None
        stems = [text.hash_words(words._replace(end=np.minimum(words.end, words.start + size))) ^ np.uint64(size << 58) for size in STEMS]
        if len(before):
            place = order[np.minimum(np.searchsorted(before, hashed, sorter=order), len(before) - 1)]
            named = before[place] == hashed
            stems = [np.where(named, np.uint64(0), stem) for stem in stems]
            swapped = _present(words.row, [np.where(named, after[place], hashed), *stems], len(part))
        yield _present(words.row, [hashed, *stems], len(part)), swapped


def _present(row: np.ndarray, hashed: list[np.ndarray], rows: int) -> text.Sparse:
    feature = np.concatenate(hashed) >> np.uint64(64 - WORD_BITS)
    counted = text.count_features(np.tile(row, len(hashed)), feature, rows, WORD_BITS)
    return counted._replace(value=np.ones_like(counted.value))


def logits(held: text.Sparse, bias: float, weights: np.ndarray) -> np.ndarray:
    return bias + text.row_sums(held.bounds, weights[held.feature])


def fit(plain: text.Sparse, swapped: text.Sparse, labels: np.ndarray, penalty: float = 1.0, steps: int = 1500, batch: int = 64, rate: float = 0.3, sparsity: float = 3e-4) -> tuple[float, np.ndarray]:
    """Minimise logistic loss + penalty * (score of a text - score after the swap) ** 2,
    with a soft threshold that leaves words without a clear effect at zero."""
    random = np.random.default_rng(11)
    weights, seen = np.zeros(1 << WORD_BITS, np.float32), np.full(1 << WORD_BITS, 1e-4, np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    parts = max(1, len(labels) // batch)
    for _ in range(-(-steps // parts)):
        for rows in np.array_split(random.permutation(len(labels)), parts):
            a, b = text.take(plain, rows), text.take(swapped, rows)
            value = logits(a, bias, weights)
            apart = value - logits(b, bias, weights)
            error = (text.sigmoid(value) - labels[rows]) / max(len(rows), 1)
            pull = 2 * penalty * apart / max(len(rows), 1)
            feature = np.concatenate([a.feature, b.feature])
            slope = np.concatenate([np.repeat(error + pull, np.diff(a.bounds)), np.repeat(-pull, np.diff(b.bounds))])
            touched, where = np.unique(feature, return_inverse=True)
            total = np.bincount(where, slope, len(touched))
            seen[touched] += total**2
            pace = rate / np.sqrt(seen[touched])
            moved = weights[touched] - pace * total
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
            bias -= rate * float(error.sum())
    return bias, weights


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Callable[[Column], Column] | None = None, threshold: float = 0.5, fit_rows: int = FIT_ROWS, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> DataFrame:
    """Add score (0 to 1, higher: likelier toxic) and predicted (1 from threshold up) to
    every row of documents, read in full.

    labels (doc_id, toxic) marks documents as toxic (1) or not (0). The classifier is
    fitted on at most fit_rows of them, chosen by a hash of doc_id among those where
    usable, a condition on doc_id, holds; groups are the words to swap. Without any
    label every text scores 0.5. A null text counts as empty. Repeated rows score
    alike. Columns named score or predicted are replaced."""

    def learn(rows: pa.Table) -> fitting.Model:
        pairs = list(features(rows["text"], groups))
        plain, swapped = text.stack([a for a, _ in pairs]), text.stack([b or a for a, b in pairs])
        bias, weights = fit(plain, swapped, rows["label"].to_numpy().astype(np.float32))
        return {"bias": np.array([bias]), "weights": weights}

    def score(model: fitting.Model, texts: pa.Array) -> np.ndarray:
        found = [text.sigmoid(logits(part, float(model["bias"][0]), model["weights"])) for part, _ in features(texts, groups)]
        return np.concatenate([np.zeros(0), *found])

    sample = fitting.labelled_rows(documents, labels, "toxic", usable, fit_rows, text="text")
    # A one-field struct would reach the function as a plain array, so two inputs are passed.
    scored = fitting.apply_model(fitting.fitted(sample, learn), lambda model, texts, _: score(model, texts), "double")(F.col("text"), F.lit(0))
    kept = [name for name in documents.columns if name.lower() not in ("score", "predicted")]
    return documents.select(*kept, scored.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
