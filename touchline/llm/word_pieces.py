"""Byte-pair encoding through a table of distinct words, and decoding through the id-to-piece table.

A tokenizer file names a split pattern, and byte-pair merges never cross the words it yields. So each task
splits its texts, encodes every distinct word once, and joins the ids back to the words' positions with array
lookups. Ids equal those of the tokenizers library on the whole text. The word table of a task is bounded.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split used by byte-level tokenizers whose file asks for it without spelling it out.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words a task remembers before it starts its table afresh.
MAX_WORDS = 250_000


class _Numbers(dict):
    """Numbers unseen words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class WordTable:
    """Encodes texts by looking up each word's ids; words are encoded when first seen."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        splits = [p for p in _parts(spec["pre_tokenizer"], "pretokenizers") if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_SPLIT).findall
        kinds = {p["type"] for p in _parts(spec["normalizer"], "normalizers")}
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _normal(self, text: str) -> str:
        if self.nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letter by letter, as the library does it: no special form for a final sigma.
        return text.replace("Σ", "σ").lower() if self.lower else text

    def _learn(self) -> None:
        known = len(self.starts) - 1
        if new := list(self.numbers)[known:]:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            ends = self.starts[-1] + np.cumsum([len(x) for x in found])
            self.starts = np.concatenate([self.starts, ends])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start (one more entry: the end)."""
        if len(self.numbers) > MAX_WORDS:
            self._clear()
        placed, whole = [], {}
        for i, text in enumerate(texts):
            text = text or ""
            if any(s in text for s in self.special):  # their strings count as special ids, before any split
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
                text = ""
            placed.append(np.fromiter(map(self.numbers.__getitem__, self.words(self._normal(text))), np.int64))
        self._learn()
        at = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        sizes = self.starts[at + 1] - self.starts[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - before[:-1], sizes) + np.arange(before[-1])]
        offsets = before[np.cumsum([0, *map(len, placed)])]
        if whole:
            texts_ids = [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))]
            ids, offsets = np.concatenate(texts_ids), np.cumsum([0, *map(len, texts_ids)])
        return ids, offsets


def _parts(spec: dict | None, name: str) -> list[dict]:
    return [] if spec is None else spec.get(name, [spec])


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The process's table for a tokenizer file; Spark reuses worker processes between tasks."""
    return WordTable(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of about ``max_bytes`` of ``column`` each (a longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


def encode(documents: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row; a null or empty text has no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_path)
        for batch in slices(batches, "text"):
            ids, offsets = table.encode(batch["text"].to_pylist())
            yield pa.record_batch({key: batch[key], "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)})

    schema = T.StructType([documents.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select(key, "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the ids' pieces joined by spaces, as a tokenizer without decoder does it."""
    @F.arrow_udf("string")
    def pieces_of(ids: pa.Array) -> pa.Array:
        pieces = _pieces(tokenizer_path)
        lists = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
        return pc.binary_join(lists, " ")

    return encoded.withColumn("decoded", pieces_of("ids"))


@lru_cache(maxsize=2)
def _pieces(path: str) -> pa.Array:
    """The id-to-piece table, bounded by the vocabulary."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
