"""The operators applied to whole tables: each query takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_dir
from ..sources.tables import table_path
from . import (decontamination, html_text, language_model, licenses, line_dedup, near_duplicates, quality, secret_scan,
               token_alignment, token_store, warc, whitening, word_pieces)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: base measurements, likelihood-ratio score and whether it is kept."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    trusted = quality.trusted_sample(read(spark, data_dir, "labels"))
    judged = quality.quality_rules(documents, quality.ratio_table(documents, trusted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its number of word-piece ids, and digests of the ids and of the decoded text."""
    path = tokenizer("word_bpe_49k.json")
    texts = word_pieces.decode(word_pieces.encode(read(spark, data_dir, "documents"), path), path)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


@F.arrow_udf(T.LongType())
def crc32_of_ids(ids: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian 32-bit integers."""
    values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the store back, and return each document's place, size and checksum."""
    path = run_dir(spark, "token_store")
    token_store.write_tokens(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), crc32_of_ids("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return what each page's capture holds."""
    path = run_dir(spark, "web_archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    found = warc.captures(warc.read_archives(spark, path, with_payload=False))
    return found.select(
        F.col("metadata")[0]["fields"]["page-id"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        F.nullif(F.regexp_extract("response.refers_to", r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (html_text.main_text(read(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document's sentences show, one row for each document and licence."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that repeats an earlier line of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's mean log score under a word-pair model of all other documents."""
    return language_model.score_documents(read(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, how they line up, and how common their links are in the corpus."""
    return token_alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                        tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's whitened coordinates, one row for each of the first principal components."""
    vectors = read(spark, data_dir, "embeddings")
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.moments.n).cast("long").alias("n"), "deviation",
                       "whitened", F.lit(fitted.explained)[F.col("i")].alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each base kind, a digest of those, and the places of all."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(written(of(*base)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
