"""A compact store of token ids: canonical, length-limited Huffman codes in independent blocks.

Layout under the store's folder:

* ``codes``: one row per id in use, with the length of its code. Canonical codes follow from the lengths.
* ``blocks``: whole documents in ascending key order, about ``BLOCK_TOKENS`` ids to a row. A row has the documents'
  keys and sizes, the coded bits, and the bit offset of every ``STEP``-th id. These checkpoints let a reader decode
  all stretches of a block side by side with one table look-up per id.

Both are Parquet, so writes commit as a whole and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from .word_pieces import BYTE_LEVEL_SPLIT, slices

MAX_BITS = 18
STEP = 256
BLOCK_TOKENS = 1 << 18
END_ID = 0


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level tokenizer file whose ids follow its merge order; ids equal the tokenizers library's.

    The file writes each byte as one printable character: itself where it is printable, else one from 256 on.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


def token_ids(texts: pa.Array, tokenizer_path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, ``end_id`` after each, and where each text starts (one more entry: the end)."""
    encoder, end = byte_level_encoder(tokenizer_path), np.array([end_id], np.uint32)

    def encode(text: str) -> np.ndarray:
        try:
            return encoder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a white-space run of about a million characters exceeds the splitter's stack
            tokenizer = Tokenizer.from_file(tokenizer_path)
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    found = [ids for text in texts.to_pylist() for ids in (encode(text or ""), end)]
    return np.concatenate(found), np.cumsum([0, *(len(x) + 1 for x in found[::2])])


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Huffman code length of each symbol (0 where the count is 0), none above ``max_bits``."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves, n = counts[order].tolist(), len(order)
    weights, parent = [], [0] * (2 * n - 1)
    leaf = inner = 0
    for node in range(n, 2 * n - 1):  # join the two lightest; joined nodes come in rising weight too
        weight = 0
        for _ in range(2):
            if leaf < n and (inner == len(weights) or leaves[leaf] <= weights[inner]):
                weight, parent[leaf], leaf = weight + leaves[leaf], node, leaf + 1
            else:
                weight, parent[n + inner], inner = weight + weights[inner], node, inner + 1
        weights.append(weight)
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    bits = np.minimum(depth[:n], max_bits)
    over = int((1 << (max_bits - bits)).sum()) - (1 << max_bits)
    for i in range(n):  # rarest first: longer codes make room for those that were cut short
        while over > 0 and bits[i] < max_bits:
            bits[i] += 1
            over -= 1 << int(max_bits - bits[i])
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The code of each symbol, and for each ``max_bits``-bit prefix the symbol it starts with."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (max_bits - lengths[order].astype(np.int64))
    first = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first >> (max_bits - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << max_bits, np.int32)
    symbols[:spans.sum()] = np.repeat(order, spans)
    return codes, symbols


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray, step: int = STEP) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bits, first bit highest, and the bit offset of every ``step``-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    words = np.zeros(int(ends[-1]) // 64 + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        code, word, room = codes[ids], starts >> 6, 64 - (starts & 63) - size
        fits = room >= 0
        here = np.where(fits, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        runs = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[runs]] = np.bitwise_or.reduceat(here, runs)
        split = np.flatnonzero(~fits)
        words[word[split] + 1] |= code[split] << (64 + room[split]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts[::step]


def unpack(bits: bytes, checkpoints: np.ndarray, n: int, symbols: np.ndarray, lengths: np.ndarray,
           step: int = STEP, max_bits: int = MAX_BITS) -> np.ndarray:
    """The ``n`` ids of a block; every stretch between checkpoints advances at once."""
    words = np.concatenate([np.frombuffer(bits, ">u8").astype(np.uint64), np.zeros(step * max_bits // 64 + 2, np.uint64)])
    at, out = checkpoints.astype(np.int64), np.empty((step, len(checkpoints)), np.int32)
    for i in range(min(step, n)):
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        window = (words[word] << shift) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift))
        out[i] = symbols[window >> np.uint64(64 - max_bits)]
        at += lengths[out[i]]
    return out.T.ravel()[:n]


def _write_ids(documents: DataFrame, tokenizer_path: str, path: str, key: str, end_id: int) -> DataFrame:
    """The documents' ids as plain integers, in the blocks of the store; written to ``path`` and read back."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, keys, sizes, held = TaskContext.get().partitionId(), 0, [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            return pa.record_batch({"part": [part], "first_token": [first], "n_tokens": [len(ids)], "keys": [keys],
                                    "sizes": [sizes], "ids": [ids.tobytes()]}, schema=arrow)

        for batch in slices(batches, "text", max_bytes=1 << 20):
            ids, offsets = token_ids(batch["text"], tokenizer_path, end_id)
            held, keys, sizes = [*held, ids], keys + batch[key].to_pylist(), sizes + np.diff(offsets).tolist()
            if sum(sizes) >= BLOCK_TOKENS:
                yield block()
                first, held, keys, sizes = first + sum(sizes), [], [], []
        if keys:
            yield block()

    arrow = pa.schema({"part": pa.int32(), "first_token": pa.int64(), "n_tokens": pa.int64(), "keys": pa.list_(pa.int64()),
                       "sizes": pa.list_(pa.int64()), "ids": pa.binary()})
    (documents.select(F.col(key).cast("long"), "text").repartitionByRange(key).sortWithinPartitions(key, "text")
     .mapInArrow(blocks, "part int, first_token long, n_tokens long, keys array<long>, sizes array<long>, ids binary")
     .write.option("compression", "zstd").parquet(path))
    return documents.sparkSession.read.parquet(path)


def _plain(ids: pa.BinaryScalar, n: int) -> np.ndarray:
    return np.frombuffer(ids.as_buffer(), f"<u{len(ids.as_buffer()) // n}")


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, key: str = "doc_id", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each, and write the store to ``path`` in ascending key order.

    A null text counts as empty and has only the end id. Each text is encoded once: its ids are kept as plain integers
    in the shared folder until the counts of the whole table have given the codes.
    """
    spark = documents.sparkSession
    plain = _write_ids(documents, tokenizer_path, run_dir(spark, "plain_token_ids"), key, end_id)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids, n in zip(batch["ids"], batch["n_tokens"].to_pylist()):
                found = np.bincount(_plain(ids, n))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used.astype(np.int32), "n": total[used]})

    counted = plain.select("ids", "n_tokens").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([end_id, *(r["id"] for r in counted)]) + 1, np.int64)  # as long as the vocabulary at most
    for r in counted:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (ids, n) in enumerate(zip(batch["ids"], batch["n_tokens"].to_pylist())):
                bits, marks = pack(_plain(ids, n), codes, lengths)
                row = batch.slice(i, 1).drop_columns(["ids"])
                yield row.append_column("checkpoints", pa.array([marks])).append_column("bits", pa.array([bits]))

    plain.mapInArrow(code, "part int, first_token long, n_tokens long, keys array<long>, sizes array<long>, "
                           "checkpoints array<long>, bits binary").write.parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a store: its key, ``start`` (ids of all documents before it) and ``ids`` with the end id."""
    rows = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint8)
    for r in rows:
        lengths[r["id"]] = r["bits"]
    _, symbols = canonical_codes(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = sorted(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())  # a number per written file
    before = dict(zip((p["part"] for p in parts), np.cumsum([0, *(p["n"] for p in parts)]).tolist()))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1)
                sizes = b["sizes"].flatten().to_numpy()
                ids = unpack(b["bits"][0].as_py(), b["checkpoints"].flatten().to_numpy(), int(sizes.sum()), symbols, lengths)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                starts = before[b["part"][0].as_py()] + b["first_token"][0].as_py() + offsets[:-1]
                yield pa.record_batch({key: b["keys"].flatten(), "start": starts,
                                       "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)})

    return blocks.mapInArrow(texts, f"{key} long, start long, ids array<int>")
