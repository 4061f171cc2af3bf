"""Benchmark passages in documents, by edit distance over words.

The search works in item-sized windows. A random-walk embedding (Chakraborty, Goldenberg and Koucky, 2016) maps a
window and an item to word strings whose Hamming distance follows their edit distance; windows that agree with an
item in a few sampled places become candidates, over several independent walks. The exact edit distance decides.

Case does not count: both sides are case-folded before their words are hashed.

Windows are laid only where a document shares three words in a row with an item. A match within the allowed
distance always has such a run (see ``MIN_WORDS``), so this skips nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix, shingle_hashes, word_hashes
from .word_pieces import slices

#: Edits allowed per word of an item.
MAX_EDITS = 0.2
RUN = 3
#: With n words and n / 5 edits, an unedited run of three words is certain from 15 words on; shorter items must
#: match exactly but for one edit in every seven words, which keeps that certainty.
MIN_WORDS = 15
#: Walks, samples of places per walk, and places per sample.
WALKS, SAMPLES, PLACES = 6, 6, 3
#: Items are sent to the tasks in blocks of this many.
BLOCK = 20_000


def folded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of the texts without their case."""
    return word_hashes(pa.array([t and t.casefold() for t in texts.to_pylist()], pa.large_string()))


def allowed_edits(words: np.ndarray) -> np.ndarray:
    return np.where(words >= MIN_WORDS, words * MAX_EDITS, words // 7).astype(np.int64)


def embed(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bucket numbers (one row per window) from sampled places of each window's random-walk embeddings.

    In every step a walk writes its current word and then, by a coin that the word and the step decide, stays or moves
    on. Walks run for twice the window's size; past its end they write an end mark. Sampled places depend on the size.
    """
    padded = np.append(words, np.uint64(0))
    size, keys = sizes.astype(np.uint64), []
    for walk in range(WALKS):
        places = np.stack([(mix(size * np.uint64(1009) + np.uint64(walk * 64 + i)) % (2 * size)).astype(np.int64)
                           for i in range(SAMPLES * PLACES)], axis=1) if len(starts) else np.zeros((0, SAMPLES * PLACES), np.int64)
        written, at = np.zeros(places.shape, np.uint64), np.zeros(len(starts), np.int64)
        for step in range(2 * int(sizes.max(initial=0))):
            word = np.where(at < sizes, padded[np.minimum(starts + at, len(words))], np.uint64(1))
            hit = places == step
            if hit.any():
                written = np.where(hit, word[:, None], written)
            at += (mix(word + np.uint64(step * 131 + walk + 7)) & np.uint64(1)).astype(np.int64)
        for i in range(SAMPLES):
            key = mix(size + np.uint64(walk * SAMPLES + i + 1))
            for j in range(PLACES):
                key = mix(key + written[:, i * PLACES + j])
            keys.append(key)
    return np.stack(keys, axis=1)


def best_edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``text``."""
    row, places = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for word in item:
        step = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(step - places) + places
    return int(row.min())


@dataclass
class Items:
    """A block of items, prepared for the search."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        sizes = np.diff(self.offsets)
        runs, item = shingle_hashes(self.words, self.offsets, RUN)
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order = np.argsort(runs, kind="stable")
        self.runs, self.run_item, self.run_place = runs[order], item[order], place[order]
        self.filter = np.zeros(1 << 22, bool)  # rules out most words of a text at the cost of one look-up
        self.filter[(runs >> np.uint64(42)).astype(np.int64)] = True
        self.keys = embed(self.words, self.offsets[:-1], sizes)

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text number, item number, first word of the window, edits) for each item found in each text."""
        runs, text = shingle_hashes(words, offsets, RUN)
        at = offsets[:-1][text] + np.arange(len(text)) - np.searchsorted(text, text)
        maybe = np.flatnonzero(self.filter[(runs >> np.uint64(42)).astype(np.int64)])
        low, high = np.searchsorted(self.runs, runs[maybe]), np.searchsorted(self.runs, runs[maybe], side="right")
        count = high - low
        which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, source = self.run_item[which], np.repeat(maybe, count)
        start = np.maximum(at[source] - self.run_place[which], offsets[:-1][text[source]])
        windows = np.unique(np.stack([text[source], item, start], axis=1), axis=0)
        found, best = [], {}
        for part in np.array_split(windows, len(windows) // 50_000 + 1):
            number, item, start = part.T
            size = np.minimum(np.diff(self.offsets)[item], offsets[number + 1] - start)
            # A window at a text's end may be short; it is embedded like the item, with end marks for what is missing.
            keys = embed(np.append(words, np.uint64(0)), start, np.diff(self.offsets)[item]) if len(part) else self.keys[:0]
            agree = (keys == self.keys[item]).any(axis=1)
            found += zip(number[agree].tolist(), item[agree].tolist(), start[agree].tolist(), size[agree].tolist())
        for number, item, start, size in found:
            target = self.words[self.offsets[item]:self.offsets[item + 1]]
            edits = int(allowed_edits(np.array([len(target)]))[0])
            if best.get((number, item), (edits + 1, 0))[0] == 0:
                continue
            first = max(int(offsets[number]), start - edits)
            distance = best_edit_distance(target, words[first:min(int(offsets[number + 1]), start + len(target) + edits)])
            if distance < best.get((number, item), (edits + 1, 0))[0]:
                best[number, item] = (distance, start - int(offsets[number]))
        return [(number, item, start, distance) for (number, item), (distance, start) in best.items()]


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (the window's first word) and ``edits`` for each item that a document holds.

    Items without words match nothing. Null and empty texts hold nothing; repeated rows and items are reported each.
    The benchmark is the query set of this search: it is sent to the tasks in blocks of bounded size.
    """
    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 2 << 20):
                rows = items.matches(*folded_words(batch["text"]))
                number, item, start, edits = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 4
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(number)), "item_id": items.ids[item],
                                       "start": start, "edits": edits})
        return run

    schema, out = "doc_id long, item_id long, start long, edits long", None
    for ids, texts in _blocks(benchmark):
        words, offsets = folded_words(pa.array(texts, pa.string()))
        filled = np.diff(offsets) > 0
        items = Items(np.array(ids, np.int64)[filled], words, np.unique(offsets))
        part = documents.select("doc_id", "text").mapInArrow(search(items), schema)
        out = part if out is None else out.union(part)
    return documents.sparkSession.createDataFrame([], schema) if out is None else out


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts = [], []
    for row in benchmark.select("item_id", "text").filter("text is not null and item_id is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == BLOCK:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts
