"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.decontamination import find_leaks
from cadence.llm.jobs import tokenizer_file
from cadence.llm.language import fit_languages, keep_recognised
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.passages import drop_repeated_passages
from cadence.llm.pieces import encode_pieces
from cadence.llm.shared import saved
from cadence.session import run_folder, temporary_folders


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like none of the languages of the labelled ones."""
    return keep_recognised(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates.

    Documents without an id stay. Of rows that are equal in all columns, one stays.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    identified = docs.join(saved(kept, "kept-documents"), "doc_id", "left_semi").select(docs.columns)
    return distinct_rows(identified).unionByName(distinct_rows(docs.where("doc_id IS NULL")))


def distinct_rows(docs: DataFrame) -> DataFrame:
    """One of all rows that are equal in every column, maps included."""
    maps = {f"{name} as text": F.to_json(F.struct(name)) for name, kind in docs.dtypes if "map<" in kind}
    others = [name for name, kind in docs.dtypes if "map<" not in kind]
    return docs.withColumns(maps).dropDuplicates([*others, *maps]).select(docs.columns) if maps else docs.distinct()


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; the document itself stays."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    n_chars = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | n_chars
    return drop_repeated_passages(packed, carry=("document",)).select(*(own.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; one without an id is known by its text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("no id")))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    leaks = find_leaks(keyed.select(F.col("key").alias("doc_id"), "document.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(saved(leaks.select(F.col("doc_id").alias("key")).distinct(), "contaminated-documents"), "key", "left_anti").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", recognise_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next begins, and
    the copies that it made on the way are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        with temporary_folders(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
