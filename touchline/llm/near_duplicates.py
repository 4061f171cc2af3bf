"""Near-duplicate documents: MinHash signatures from darts, banded buckets, exact checks, classes.

A document is a set of five-word shingles, each of weight one however often it occurs. Darts fall on the plane of
(weight, rank) of each shingle at a fixed density, the same in every document, and each belongs to one of the
signature's coordinates. A document keeps, per coordinate, the dart of lowest rank within its weights. Two documents
agree in a coordinate with a probability equal to the Jaccard similarity of their sets, which the exact check tests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_table
from .line_dedup import slot_of, word_frequencies
from .shingles import by_row, mix, set_similarity, shingle_hashes, word_hashes
from .word_pieces import slices

SIMILARITY = 0.8
BANDS, ROWS = 20, 5
#: Darts per coordinate beyond the expected ln(k): leaves one empty in about one document of 3,000.
SPARE = 8
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
_POISSON = (np.minimum(_POISSON, 1 - 2 ** -53) * 2.0 ** 64).astype(np.uint64)


def _without_repeats(shingles: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, where equal ones are neighbours."""
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def dart_signatures(shingles: np.ndarray, text: np.ndarray, texts: int, k: int = BANDS * ROWS) -> np.ndarray:
    """A (texts, k) table of the lowest dart per coordinate, from each text's shingles; repeats do not count."""
    shingles, text = _without_repeats(*by_row(shingles, text))
    region = mix(shingles)
    # Ranks are searched strip by strip of height one. Light texts need more strips for the same number of darts.
    strips = np.maximum(1, np.ceil(k * (math.log(k) + SPARE) / np.maximum(np.bincount(text, minlength=texts), 1))).astype(np.int64)
    each = strips[text]
    strip = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    cell, owner = mix(np.repeat(region, each) + strip.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), np.repeat(text, each)
    darts = np.searchsorted(_POISSON, cell, side="right")
    number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(np.repeat(cell, darts) + (number + 1).astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB))
    coordinate = ((dart >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
    rank = (np.repeat(strip, darts).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
    lowest = np.full(texts * k, np.iinfo(np.uint64).max)
    np.minimum.at(lowest, np.repeat(owner, darts) * k + coordinate.astype(np.int64), rank)
    return lowest.reshape(texts, k)


def band_hashes(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One bucket number per band of each signature."""
    parts = signatures.reshape(len(signatures), bands, -1)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        out = mix(out * np.uint64(31) + parts[:, :, i])
    return out


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text and its bucket numbers; texts without words are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words, offsets = word_hashes(batch["text"])
            buckets = band_hashes(dart_signatures(*shingle_hashes(words, offsets), batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, buckets.size + 1, BANDS), pa.int32()), buckets.view(np.int64).ravel())
            yield pa.record_batch({"doc_id": batch["doc_id"], "digest": batch["digest"], "buckets": lists}).filter(
                pa.array(np.diff(offsets) > 0))

    return documents.select("doc_id", "text", F.md5("text").alias("digest")).mapInArrow(
        run, "doc_id long, digest string, buckets array<long>")


def _similar(pairs: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets of shingles have at least this Jaccard similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 1 << 20):
            sets = [shingle_hashes(*word_hashes(batch[c])) for c in ("text_a", "text_b")]
            yield batch.select(["a", "b"]).filter(pa.array(set_similarity(*sets, batch.num_rows) >= similarity))

    texts = documents.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id it is connected to) of everything in ``links`` (``a``, ``b``).

    Labels sink along the links and then along themselves until none changes; every step is written to ``folder``.
    """
    both = write_table(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = write_table(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), "a").alias("class_id")), f"{folder}/labels0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("class_id").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("class_id").alias("next"))
        moved = write_table(lower.join(jump, "to").select("id", "old", F.least("to", "next").alias("class_id")), f"{folder}/labels{step}")
        labels = moved.select("id", "class_id")
        if moved.filter("class_id != old").isEmpty():
            return labels


def _all_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(texts))


def _rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text (``id``, ``class_id``, ``text``), one of which any similar text has among its own.

    Sets of m and n shingles that are similar share at least ``similarity`` * max(m, n) of them, so in an order that
    all texts share, their first common shingle comes before the rest of that size. ``number`` is its place.
    """
    scale = (4 * np.log2(word_frequencies(texts, _all_shingles) + 1)).astype(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            shingles, text = _all_shingles(batch["text"])
            order = np.lexsort((shingles, scale[slot_of(shingles)], text))
            shingles, text = _without_repeats(shingles[order], text[order])
            size = np.bincount(text, minlength=batch.num_rows)
            number = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            rare = number <= (size - np.ceil(similarity * size - 1e-9).astype(np.int64))[text]
            row = pa.array(text[rare])
            yield pa.record_batch({"id": batch["id"].take(row), "class_id": batch["class_id"].take(row),
                                   "shingle": shingles[rare].view(np.int64), "number": number[rare], "size": size[text[rare]]})

    return texts.select("id", "class_id", "text").mapInArrow(run, "id long, class_id long, shingle long, number long, size long")


def _pairs_across(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts of different classes (``id``, ``other``, ``other_class``) that may be similar.

    Of each pair under a shingle, one text is outside the shingle's largest class. Only such texts look for partners,
    so the members of a large class are not compared with each other.
    """
    largest = (rare.groupBy("shingle", "class_id").count().groupBy("shingle")
               .agg(F.max_by("class_id", "count").alias("largest"), F.count("*").alias("classes")).filter("classes > 1"))
    few = rare.join(largest, "shingle").filter("class_id != largest").drop("classes")
    others = rare.toDF("other", "other_class", "shingle", "other_number", "other_size")
    sizes = F.col("size") + F.col("other_size")
    # All shingles before the first common one are missing in the other text.
    most_missing = sizes - 2 * F.ceil(sizes * (similarity / (1 + similarity)) - 1e-9)
    return (few.join(others, "shingle")
            .filter((F.col("class_id") != F.col("other_class")) & (F.col("number") + F.col("other_number") <= most_missing)
                    & ((F.col("other_class") == F.col("largest")) | (F.col("id") < F.col("other"))))
            .groupBy("id", "other").agg(F.first("other_class").alias("other_class"), F.min(F.col("number") + F.col("other_number")).alias("missing")))


def _united(classes: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """``classes`` after uniting those that a pair in ``found`` links."""
    ends = classes.select("id", "class_id")
    links = (found.join(ends.toDF("a", "class_a"), "a").join(ends.toDF("b", "class_b"), "b")
             .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).filter("a != b"))
    united = connected(links, folder).toDF("class_id", "united")
    return write_table(classes.join(united, "class_id", "left").select(
        "digest", "id", F.coalesce("united", "class_id").alias("class_id")), f"{folder}/classes")


def _settled(classes: DataFrame, placed: DataFrame, documents: DataFrame, similarity: float, folder: str) -> DataFrame:
    """``classes`` after comparing the texts that share a bucket (``placed``: ``id``, ``bucket``) across classes."""
    placed = placed.select("id", "bucket").join(classes.select("id", "class_id"), "id")
    mixed = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low != high")
    unsettled = placed.join(mixed, "bucket", "left_semi").select("id", "class_id").distinct()
    texts = write_table(documents.select(F.col("doc_id").alias("id"), "text").join(unsettled, "id"), f"{folder}/unsettled")
    if texts.isEmpty():
        return classes
    rare = write_table(_rare_shingles(texts, similarity), f"{folder}/rare")
    pairs = write_table(_pairs_across(rare, similarity), f"{folder}/across")
    # One pair for each text and class often unites them; then the other pairs need no look at the texts.
    first = pairs.groupBy("id", "other_class").agg(F.min_by("other", "missing").alias("b")).select(F.col("id").alias("a"), "b")
    classes = _united(classes, write_table(_similar(first, documents, similarity), f"{folder}/first"), f"{folder}/united1")
    now = classes.select("id", "class_id")
    rest = (pairs.select(F.col("id").alias("a"), F.col("other").alias("b")).join(now.toDF("a", "class_a"), "a")
            .join(now.toDF("b", "class_b"), "b").filter("class_a != class_b").select("a", "b"))
    return _united(classes, write_table(_similar(rest, documents, similarity), f"{folder}/rest"), f"{folder}/united2")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest id among the documents it is linked to.

    Documents are linked when their texts are equal or their shingle sets are at least ``similarity`` alike. A null
    text, or one without words, is alone in its class. Rows that repeat an id count as one document.

    Equal texts are merged first. In each bucket every text is compared with one leader, the text that shares most
    buckets with others: of many copies that each differ a little, that is their common original. Texts that do not
    match their leader meet again under a new one, until a round finds no link. So the number of pairs follows the
    number of texts, however large a group of copies is. Texts of different classes that still share a bucket are
    then joined on their rarest shingles, which misses no similar pair.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    signed = write_table(_signed(documents), f"{folder}/signed")
    texts = write_table(signed.groupBy("digest").agg(F.min_by("buckets", "doc_id").alias("buckets"), F.min("doc_id").alias("id")), f"{folder}/texts")
    placed = texts.select("id", F.explode("buckets").alias("bucket"))
    shared = write_table(placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), f"{folder}/shared")
    open_rows = crowded = write_table(placed.join(shared, "bucket"), f"{folder}/open0")
    once = documents.dropDuplicates(["doc_id"])
    links, step = None, 0
    while True:
        step += 1
        weight = write_table(open_rows.groupBy("id").agg(F.sum("n").alias("weight")), f"{folder}/weight{step}")
        leaders = write_table(open_rows.join(weight, "id").groupBy("bucket").agg(
            F.max(F.struct("weight", F.negate("id").alias("id"))).alias("leader")).select(
            "bucket", F.negate("leader.id").alias("leader")), f"{folder}/leaders{step}")
        rows = open_rows.join(leaders, "bucket").filter("id != leader")
        pairs = rows.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
        found = write_table(_similar(pairs, once, similarity), f"{folder}/found{step}")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        linked = found.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        open_rows = write_table(rows.drop("leader").join(linked, "id", "left_anti"), f"{folder}/open{step}")
    classes = texts.select("digest", "id", F.col("id").alias("class_id"))
    if links is not None:
        labels = connected(links, folder)
        classes = texts.select("digest", "id").join(labels, "id", "left").select("digest", "id", F.coalesce("class_id", "id").alias("class_id"))
    classes = _settled(write_table(classes, f"{folder}/classes"), crowded, once, similarity, folder)
    known = signed.join(classes, "digest").select("doc_id", "class_id")
    return documents.select("doc_id").join(known.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
