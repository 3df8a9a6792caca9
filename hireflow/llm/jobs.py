"""One job for each operator, over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import read_table, stored
from hireflow.llm import bpe, codes, fitting, fluency, language, mixing, neighbours, pieces, quality, search, sentences, simhash, topk, toxicity


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is kept out of fitting."""
    apart = fitting.held_out(4, 2)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    scored = quality.score_quality(documents, read_table(spark, tables_dir, "labels"), lambda doc_id: ~apart(doc_id))
    return scored.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text."""
    path = vocabulary_path or tokenizer_file()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_documents(bpe.encode_documents(documents, path), path)
    return _digests(decoded, "token_ids")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece count of every document, and digests of its ids and of the decoded text."""
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _digests(pieces.decode_documents(pieces.encode_documents(documents, path), path), "piece_ids")


def _digests(decoded: DataFrame, ids: str) -> DataFrame:
    return decoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is kept out of fitting."""
    apart = fitting.held_out(5, 0)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, read_table(spark, tables_dir, "labels"), lambda doc_id: ~apart(doc_id))
    return scored.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is kept out of learning."""
    apart = fitting.held_out(5, 0)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(documents, lambda doc_id: ~apart(doc_id))
    return found.select("doc_id", apart(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document is like the documents labelled good than like all."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return fluency.score_fluency(read_table(spark, tables_dir, "documents").select("doc_id", "text"), good)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return sentences.remove_repeats(read_table(spark, tables_dir, "documents"))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return topk.largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as one code for each of its eight parts, with its error, the error of all
    vectors of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = codes.compress_vectors(vectors)
    rows = found.rows.withColumn("code", codes.hex_code("codes"))
    by_label = stored(rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label"))
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = read_table(spark, tables_dir, "benchmark")
    found = search.search_documents(read_table(spark, tables_dir, "documents"), items.withColumnRenamed("item_id", "query_id"))
    return found.withColumnRenamed("query_id", "item_id")
