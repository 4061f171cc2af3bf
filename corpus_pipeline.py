"""Cleans and encodes a corpus: each stage works on all documents that the one before it kept.

Stages take (spark, docs, data_dir) and return a DataFrame. ``run`` writes each result as Parquet and reads it back
for the next stage, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, line_dedup, near_duplicates, quality, queries
from touchline.session import run_dir
from touchline.sources.sinks import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and read like trusted text, with all their own columns as they were."""
    trusted = quality.trusted_sample(queries.read(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality.quality_rules(rows, quality.ratio_table(docs, trusted)).filter("kept").select("row.*")


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near duplicates."""
    first = near_duplicates.near_duplicate_classes(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, queries.read(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def word_piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents as word-piece ids, with their decoded text."""
    path = queries.tokenizer("word_bpe_49k.json")
    return queries.word_pieces.decode(queries.word_pieces.encode(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("word-piece encoding", word_piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the encoded documents."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
