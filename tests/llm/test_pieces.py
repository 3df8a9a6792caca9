"""Encoding by pieces against the sentencepiece library. All texts are made up."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from hireflow.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
POOLS = [" abcdeinrst", " \n\t =_-*/#.0123456789", "▁ a", "aab", None]


@pytest.fixture(scope="module")
def known():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _texts(count, seed=1):
    rng = random.Random(seed)
    wide = [(32, 127), (32, 0x3000), (0x4E00, 0x9000), (0x1F600, 0x1F640), (32, 33), (97, 98)]
    odd = ["", " ", "  ", "a", "▁▁ x▁y", "<s></s><0x0A><unk>\r\n", "ab" * 20_000, "x" * 30_000, "the cat " * 9_000, "\0a\0"]
    return odd + ["".join(rng.choice(pool) if pool else chr(rng.randrange(*rng.choice(wide))) for _ in range(rng.randrange(60))) for pool in POOLS for _ in range(count)]


def test_ids_and_text_equal_the_library(spark, known):
    texts = _texts(200)
    documents = spark.createDataFrame([*enumerate(texts), (-1, None), (-1, None)], "doc_id long, text string").withColumn("piece_ids", F.lit("old"))
    found = pieces.decode_documents(pieces.encode_documents(documents, MODEL), MODEL).collect()
    got = {r.doc_id: (r.piece_ids, r.decoded) for r in found}
    assert len(found) == len(texts) + 2 and got.pop(-1) == ([], "")
    assert got == {i: (ids := known.encode(text), known.decode(ids)) for i, text in enumerate(texts)}
    assert pieces.encode_documents(documents.limit(0), MODEL).collect() == []


def test_any_ids_decode_as_in_the_library(known):
    rng = random.Random(2)
    ids = [[rng.randrange(32_000) if rng.random() < 0.6 else rng.randrange(259) for _ in range(rng.randrange(12))] for _ in range(3_000)]
    vocabulary = pieces.vocabulary(pieces.read_model(None, MODEL))
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == known.decode(ids)
    with pytest.raises(ValueError):
        vocabulary.decode(pa.array([[32_000]], pa.list_(pa.int32())))
