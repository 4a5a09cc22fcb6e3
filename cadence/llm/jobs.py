"""Runnable jobs: each reads its tables under a folder and returns what its operator finds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.decontamination import find_leaks
from cadence.llm.divergence import source_divergence
from cadence.llm.language import fit_languages, predict_languages
from cadence.llm.licences import scan_licences
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.near_vectors import near_vectors
from cadence.llm.passages import drop_repeated_passages
from cadence.llm.pieces import decode_pieces, encode_pieces
from cadence.llm.token_files import read_token_files, token_digests, write_token_files
from cadence.llm.toxicity import fit_toxicity, score_toxicity
from cadence.llm.vector_codes import compress_vectors
from cadence.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names; every executor reads it under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents by two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    predicted = predict_languages(documents, fit_languages(documents.where("NOT held_out")))
    return predicted.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and a digest of the others."""
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeated_passages(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("text_sha256"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and list each document as read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return token_digests(read_token_files(spark, path))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label."""
    return near_vectors(_table(spark, folder, "embeddings"))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which terms."""
    return source_divergence(_table(spark, folder, "documents"))


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors compressed to four bytes, with their errors."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the four fifths not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_clauses")
