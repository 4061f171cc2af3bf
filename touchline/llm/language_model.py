"""Language-model scores of documents, by stupid backoff over word pairs (Brants et al., 2007).

The score of a word is its share among the words that follow its predecessor in the rest of the corpus; where no other
document has that pair, it is ``BACKOFF`` times the word's own share. A document's score is the mean logarithm.

Documents are dealt into chunks. A chunk sends each of its distinct words and pairs once, with its own count, to the
bucket that adds up all chunks' counts. The sums come back in the order in which the chunk sent its keys, so they need no
keys, and the chunk scores its documents with them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_table
from .shingles import mix, word_hashes

BACKOFF = 0.4
#: Text per chunk, and text whose keys fill a bucket. They set the numbers of both, so that neither grows with the corpus.
BYTES_PER_CHUNK, BYTES_PER_BUCKET = 4 << 20, 8 << 20
#: Stands for every word, so that its count is that of all words.
ANY_WORD = np.zeros(1, np.uint64)


def by_bytes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: small numbers become runs of zeros, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_bytes(packed: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def pair_keys(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key per pair of neighbouring words, and the place of its first word."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    first = np.flatnonzero(text[1:] == text[:-1])
    return mix(words[first] * np.uint64(3) + words[first + 1]), first


def key_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all words and pairs in ``texts``, in order, and how often each occurs."""
    words, offsets = word_hashes(texts)
    keys, counts = np.unique(np.concatenate([ANY_WORD, words, pair_keys(words, offsets)[0]]), return_counts=True)
    counts[0] = len(words)
    return keys, counts


def pair_scores(texts: pa.Array, docs: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithmic score of each pair in ``texts``, and its document's number in ``docs``.

    ``totals`` are the corpus-wide counts of the keys that ``key_counts`` gives.
    """
    words, offsets = word_hashes(texts)
    pairs, first = pair_keys(words, offsets)
    at = np.unique(np.concatenate([ANY_WORD, words, pairs]), return_inverse=True)[1]
    word, pair = totals[at[1:len(words) + 1]], at[len(words) + 1:]
    doc = np.repeat(docs, np.diff(offsets))[first]
    _, same, own = np.unique(pair * (docs.max(initial=0) + 1) + doc, return_inverse=True, return_counts=True)
    others = totals[pair] - own[same]
    return np.log(np.where(others > 0, others / word[first], BACKOFF * word[first + 1] / max(totals[0], 1))), doc


def score_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pairs`` and ``score`` of every row; the score is null where a text has fewer than two words.

    Rows that repeat an id count as one document, scored over all their texts.
    """
    folder = run_dir(documents.sparkSession, "language_model")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = (math.ceil(size / each) or 1 for each in (BYTES_PER_CHUNK, BYTES_PER_BUCKET))
    chunked = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def count(table: pa.Table) -> pa.Table:
        keys, counts = key_counts(table["text"].combine_chunks())
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)  # rises with the key
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "chunk": np.full(len(filled), table["chunk"][0].as_py()), "bucket": filled,
            "steps": pa.array([by_bytes(np.diff(keys[cuts[b]:cuts[b + 1]], prepend=np.uint64(0))) for b in filled], pa.binary()),
            "counts": pa.array([by_bytes(counts[cuts[b]:cuts[b + 1]]) for b in filled], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(from_bytes(x, np.uint64)) for x in table["steps"]]
        keys, counts = np.concatenate(lists), np.concatenate([from_bytes(x, np.int64) for x in table["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(keys))))
        ends = np.cumsum([len(x) for x in lists])
        return table.select(["chunk", "bucket"]).append_column(
            "totals", pa.array([by_bytes(x) for x in np.split(totals, ends[:-1])], pa.binary()))

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        ids = texts["doc_id"].combine_chunks().dictionary_encode("encode")
        counts = np.concatenate([from_bytes(x, np.int64) for x in totals.sort_by("bucket")["totals"]])
        scores, doc = pair_scores(texts["text"].combine_chunks(), ids.indices.to_numpy().astype(np.int64), counts)
        n = np.bincount(doc, minlength=len(ids.dictionary))
        mean = np.bincount(doc, weights=scores, minlength=len(n)) / np.maximum(n, 1)
        return pa.table({"doc_id": ids.dictionary, "n_pairs": n, "score": mean}).filter(pa.array(n > 0))

    totals = write_table(chunked.groupBy("chunk").applyInArrow(count, "chunk long, bucket long, steps binary, counts binary")
                         .groupBy("bucket").applyInArrow(add, "chunk long, bucket long, totals binary"), f"{folder}/totals")
    scores = (chunked.groupBy("chunk").cogroup(totals.groupBy("chunk"))
              .applyInArrow(score, "doc_id long, n_pairs long, score double"))
    return documents.select("doc_id").join(scores, "doc_id", "left").select("doc_id", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "score")
