"""From raw documents to token ids for training, one stored stage after the other."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireflow.config import fresh_dir, read_table
from hireflow.llm import bpe, jobs, mixing, quality, sentences, simhash

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def renamed(docs: DataFrame, *read: str) -> DataFrame:
    """docs with plain names for all columns but those that an operator reads, so that its
    results don't replace columns of the same name."""
    return docs.toDF(*[name if name in read else f"_{place}" for place, name in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all if none of them is labelled, as
    there is nothing to learn from. Null and empty texts are scored too."""
    labels = read_table(spark, sf_dir, "labels")
    if labels.where("quality IS NOT NULL").join(docs.select("doc_id"), "doc_id", "left_semi").isEmpty():
        log.warning("no document has a quality label: all are kept")
        return docs
    plain = renamed(docs, "doc_id", "text", "n_chars")
    return quality.score_quality(plain, labels).where("predicted = 1").select(*plain.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Documents without words are one group."""
    return simhash.keep_one_of_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those left empty go."""
    return sentences.remove_repeats(docs).where("text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that the sources have their target weights. Null
    is a source of its own; documents without words and rows that are equal count like others."""
    plain = renamed(docs, "doc_id", "text", "source")
    return mixing.repeat_rows(mixing.mix_sources(plain)).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids; a null text has none."""
    return bpe.encode_documents(docs, jobs.tokenizer_file())


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored in a new
    folder in the shared checkpoint folder and read again for the next."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
