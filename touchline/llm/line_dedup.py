"""Removal of lines whose word set repeats an earlier line's, exactly or nearly, anywhere in the corpus.

An exact set-similarity join finds near repeats. Each line's distinct words are ordered from rare to common. Two sets
of sizes m and n with Jaccard similarity t differ in at most m + n - 2 t (m + n) / (1 + t) words, so their first common
word stands near the front of both lists. Lines therefore meet only on the words of such a prefix, and sizes,
places and a parity bitmap rule out most of those pairs before the sets themselves are compared.

Lines with equal words are merged before the join, so a line that millions of documents share is one row in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_table
from .shingles import mix, set_similarity, sorted_distinct, word_hashes
from .word_pieces import slices

SIMILARITY = 0.8
#: A line's place is its document's id and its number in one integer. Larger ids are replaced by their rank.
LINE_BITS = 24
ID_LIMIT = 1 << 63 - LINE_BITS
#: Word frequencies are kept in 2 ** SLOT_BITS slots, whatever the vocabulary. Sharing a slot only shifts a word's
#: place in the order, and any order that all lines share gives the same pairs.
SLOT_BITS, BLOCK_BITS = 20, 12
#: A line with more possible partners than this under one word is first held against the likeliest of them alone.
PARTNERS = 4
#: Bitmaps fill up on lines of this many words. Such lines have a prefix so much longer that similar ones share at
#: least ``SHARED`` of its words, which few others do.
LONG, SHARED = 64, 4


def slot_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def word_frequencies(documents: DataFrame, hashes: Callable = word_hashes) -> np.ndarray:
    """How often the words of each slot occur in the whole corpus; or other parts of the texts that ``hashes`` gives."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(slot_of(hashes(batch["text"])[0]), minlength=len(total))
        blocks = total.reshape(-1, 1 << BLOCK_BITS)
        yield pa.record_batch({"block": np.arange(len(blocks), dtype=np.int32), "counts": [b.tobytes() for b in blocks]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": [total.tobytes()]})

    schema = "block int, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    total = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.int64)
    for r in rows:
        total[r["block"]] = np.frombuffer(r["counts"], np.int64)
    return total.ravel()


def _ranks(documents: DataFrame, path: str) -> DataFrame | None:
    """``doc_id`` and its ``rank`` among all ids, from 0; None if the ids leave room for a line's number as they are."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None or -ID_LIMIT <= low <= high < ID_LIMIT:
        return None
    part, place = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ids = write_table(documents.select("doc_id").distinct().repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                      .select("doc_id", part.alias("part"), place.alias("place")), path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written partition
    starts = ids.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return ids.join(starts, "part").select("doc_id", (F.col("start") + F.col("place")).alias("rank"))


def _lines(documents: DataFrame, frequencies: np.ndarray | None = None) -> DataFrame:
    """Each line with a word: its place and a hash of its words, with ``frequencies`` also the set in order of rarity."""
    scale = None if frequencies is None else (4 * np.log2(frequencies + 1)).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            lists = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
            sizes = pc.list_value_length(lists).to_numpy()
            number = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = (np.repeat(batch["doc_id"].to_numpy(), sizes) << LINE_BITS) | number
            words, offsets = word_hashes(lists.flatten())
            line = np.repeat(np.arange(len(place)), np.diff(offsets))
            first = offsets[:-1][np.diff(offsets) > 0]
            number = np.arange(len(words)) - offsets[line]
            key = np.add.reduceat(mix(words + number.astype(np.uint64)), first) if len(first) else words
            out = {"place": place[line[first]], "key": key.view(np.int64)}
            if frequencies is not None:
                # One sort puts lines, word frequencies and words in order: 24, 8 and 32 bits.
                joined = sorted_distinct((line.astype(np.uint64) << np.uint64(40)) | (scale[slot_of(words)] << np.uint64(32))
                                         | (words & np.uint64(0xFFFFFFFF)))
                ends = np.searchsorted(joined >> np.uint64(40), np.append(line[first], len(place))) * 4
                out["words"] = pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined.astype(np.uint32))])
            yield pa.record_batch(out)

    return documents.select("doc_id", "text").mapInArrow(
        run, "place long, key long" + (", words binary" if frequencies is not None else ""))


def _most_different(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """The largest number of words that two sets of together ``sizes`` words may not share."""
    return sizes - 2 * np.ceil(sizes * similarity / (1 + similarity) - 1e-9).astype(np.int64)


def _prefixes(distinct: DataFrame, similarity: float) -> DataFrame:
    """A row per line and prefix word: the word, the line's place, the line's size and the word's number, a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", 2 << 20):
            sizes = pc.binary_length(batch["words"]).to_numpy() // 4
            words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint32)
            ends = np.cumsum(sizes)
            bits = np.bitwise_xor.reduceat(np.uint64(1) << (mix(words.astype(np.uint64)) >> np.uint64(58)), ends - sizes)
            length = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
            length = np.minimum(sizes, length + np.where(sizes >= LONG, SHARED - 1, 0))
            length[sizes < similarity * (sizes + 1) - 1e-9] = 1  # only equal sets are similar, and those share the first word
            line = np.repeat(np.arange(len(sizes)), length)
            number = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)
            yield pa.record_batch({"word": words[(ends - sizes)[line] + number].view(np.int32), "place": batch["place"].take(pa.array(line)),
                                   "shape": sizes[line].astype(np.int64) << 32 | number, "bits": bits.view(np.int64)[line]})

    return distinct.select("place", "words").mapInArrow(run, "word int, place long, shape long, bits long")


def _candidates(prefixes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines that share a prefix word and may be similar, and whether other pairs were left out for one.

    A bitmap gives a lower bound on how many words two sets do not share. A line gets a pair with each earlier line
    within the limit, or where those are more than ``PARTNERS`` only one with the nearest, marked ``alone``. So pairs
    grow with the lines, not with the square of a family of near copies. Where ``prefixes`` has a column ``open``, only
    the lines it marks are compared, and get all their pairs.
    """
    chosen = "open" in prefixes.columns

    def compare(word, place, shape, bits, *marks) -> Iterator[pa.RecordBatch]:
        if not len(word):
            return
        size, number = shape >> 32, shape & 0xFFFFFFFF
        least = np.ceil(similarity * size - 1e-9)

        def steps(at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            step = 0
            while len(at):  # each line with the one ``step`` rows before it, down to the first that has too few words
                step += 1
                at = at[at >= step]
                at = at[(word[at] == word[at - step]) & (size[at - step] >= least[at])]
                before = at - step
                limit = _most_different(size[at] + size[before], similarity)
                apart = np.bitwise_count((bits[at] ^ bits[before]).view(np.uint64)).astype(np.int64)
                both_long = np.minimum(size[at], size[before]) >= LONG
                near = ((number[at] + number[before] <= limit + np.where(both_long, 2 * (SHARED - 1), 0)) & (apart <= limit)
                        & (place[at] != place[before]))
                a, b = at[near], before[near]
                swap = place[a] < place[b]
                yield np.where(swap, b, a), np.where(swap, a, b), apart[near]

        if chosen:
            rest = marks[0].astype(bool)
        else:
            partners, nearest = np.zeros(len(word), np.int64), np.full(len(word), np.iinfo(np.int64).max)
            for later, earlier, apart in steps(np.arange(len(word))):
                np.add.at(partners, later, 1)
                np.minimum.at(nearest, later, apart << 40 | earlier)
            many = np.flatnonzero(partners > PARTNERS)
            yield pa.record_batch({"later": place[many], "earlier": place[nearest[many] & (1 << 40) - 1],
                                   "words": np.full(len(many), SHARED), "alone": np.ones(len(many), bool)})
            rest = (partners > 0) & (partners <= PARTNERS)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        concerned = np.repeat(np.logical_or.reduceat(rest, first), np.diff(np.append(first, len(word))))
        for later, earlier, _ in steps(np.flatnonzero(concerned)):
            later, earlier = later[rest[later]], earlier[rest[later]]
            short = np.minimum(size[later], size[earlier]) < LONG  # one shared word is enough
            yield pa.record_batch({"later": place[later], "earlier": place[earlier], "words": np.where(short, SHARED, 1),
                                   "alone": np.zeros(len(later), bool)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = columns if held is None else [np.concatenate(x) for x in zip(held, columns)]
            cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0  # the last word may go on in the next batch
            yield from compare(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
        if held is not None:
            yield from compare(*held)

    # Spark leaves out a plain repartition by word after a join by word, and may then read that join's rows in any split.
    return (prefixes.repartition(F.hash("word")).sortWithinPartitions("word", "shape", "place")
            .mapInArrow(run, "later long, earlier long, words long, alone boolean")
            .groupBy("later", "earlier").agg(F.sum("words").alias("words"), F.max("alone").alias("alone"))
            .filter(F.col("words") >= SHARED).drop("words"))


def _open_prefixes(distinct: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The prefix rows of all words that ``lines`` (``later``) have in their prefixes, with those lines marked ``open``."""
    own = _prefixes(distinct.join(lines, distinct["place"] == lines["later"], "left_semi"), similarity)
    return (_prefixes(distinct, similarity).join(own.select("word").distinct(), "word", "left_semi")
            .join(lines.withColumn("open", F.lit(True)), F.col("place") == F.col("later"), "left")
            .select("word", "place", "shape", "bits", F.coalesce("open", F.lit(False)).alias("open")))


def _similar(pairs: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """The ``later`` lines whose word sets are similar to the ``earlier`` one's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).astype(np.uint64) << np.uint64(32),
                     np.repeat(np.arange(batch.num_rows), pc.binary_length(batch[c]).to_numpy() // 4)) for c in ("a", "b")]
            yield batch.select(["later"]).filter(pa.array(set_similarity(*sets, batch.num_rows) >= similarity - 1e-9))

    sets = distinct.select("place", "words")
    return (pairs.join(sets.toDF("later", "a"), "later").join(sets.toDF("earlier", "b"), "earlier")
            .select("later", "a", "b").mapInArrow(run, "later long").distinct())


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that repeats an earlier one, in order of ``doc_id`` and line.

    Lines without words are never repeats. Rows that repeat an id count as one document.
    """
    folder = run_dir(documents.sparkSession, "line_dedup")
    documents = documents.select("doc_id", "text")
    if (ranks := _ranks(documents, f"{folder}/ids")) is not None:
        documents = write_table(documents.join(ranks, "doc_id").select(F.col("rank").alias("doc_id"), "text"), f"{folder}/ranked")
    lines = _lines(documents, word_frequencies(documents))
    distinct = write_table(lines.groupBy("key").agg(F.min("place").alias("place"), F.min_by("words", "place").alias("words")), f"{folder}/distinct")
    pairs = write_table(_candidates(_prefixes(distinct, similarity), similarity), f"{folder}/pairs")
    similar = write_table(_similar(pairs, distinct, similarity), f"{folder}/similar")
    # A line whose only pair under some word was not similar after all may still repeat another line there.
    unsettled = write_table(pairs.filter("alone").select("later").distinct().join(similar, "later", "left_anti"), f"{folder}/unsettled")
    if not unsettled.isEmpty():
        pairs = write_table(_candidates(_open_prefixes(distinct, unsettled, similarity), similarity), f"{folder}/other_pairs")
        similar = similar.union(write_table(_similar(pairs, distinct, similarity), f"{folder}/other_similar"))
    first = write_table(distinct.select("key", "place").join(similar, distinct["place"] == similar["later"], "left")
                        .select("key", F.when(F.col("later").isNull(), F.col("place")).alias("kept")), f"{folder}/first")
    gone = _lines(documents).join(first, "key").filter("kept is null or kept != place")
    gone = gone.select(F.shiftright("place", LINE_BITS).alias("doc_id"),
                       F.col("place").bitwiseAND(F.lit((1 << LINE_BITS) - 1)).alias("line")).distinct()
    return gone if ranks is None else gone.join(ranks, gone["doc_id"] == ranks["rank"]).select(ranks["doc_id"], "line")


def remove_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without their repeated lines; a document whose words were all in such lines goes."""
    gone = repeated_lines(documents, similarity).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    text, lines = documents["text"], gone["lines"]  # documents may have a column of any name
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(lines, i.cast("long"))), "\n")
    left = F.when(lines.isNull(), text).otherwise(left)
    return (documents.join(gone, documents["doc_id"] == gone["doc_id"], "left").filter(lines.isNull() | left.rlike(r"[^ \t-\r]"))
            .select(*[left.alias("text") if name == "text" else documents[name] for name in documents.columns]))
