"""Links between the tokens of two tokenizers, counted over a corpus.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends, and every token of the first kind (A) is
linked with every token of the second kind (B) in its group. The count of an id pair says how many documents hold it
linked. It tells which B id stands for an A id, say to carry an embedding table over to another vocabulary.

Counting works on runs outside memory:

1. Tasks encode blocks of documents. A block is one row of a written table: its distinct pairs in order, the number of
   its documents that hold each, and the documents themselves (``write_runs``).
2. The pairs of all blocks are dealt out by A id. A heap merges each part's runs, sums every pair, and knows the highest
   count of an A id as soon as it has passed that id (``count_pairs``). Counts return to the blocks they came from.
3. Each block adds up the counts of its documents' links (``add_counts``).

A pair that every document holds is one entry for each block, so frequent tokens make no task larger than others.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .token_store import byte_level_encoder
from .word_pieces import slices

#: A block ends with the document that takes it past so many links, or so many documents.
BLOCK_LINKS, BLOCK_DOCUMENTS = 1 << 22, 1 << 20
#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARACTERS = 1 << 19
#: Distinct pairs of blocks that one task merges, on average.
PAIRS_PER_PART = 4_000_000

SIZES = ("n_a", "n_b", "n_groups", "n_links")
#: No token of either kind crosses a place between another character and a space.
CUT = re.compile(r"\S(?= .)", re.DOTALL)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed, in as many bytes each as the largest needs."""
    size = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([size]) + zstandard.compress(values.astype(f"<u{size}").tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), f"<u{data[0]}").astype(np.int64)


def pieces_of(text: str) -> Iterator[str]:
    """The text in pieces that can be encoded one by one."""
    at = 0
    while cut := CUT.search(text, at + PIECE_CHARACTERS):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentence-piece model (B), and groups their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        self.a_path, self.a = byte_level_path, byte_level_encoder(byte_level_path)
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.n_b = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.n_b)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{piece_path} has pieces that go on after a space, so long texts can't be cut there")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # Each id as it stands inside a group and at the end of its side.
        self.written = [b"%d%s" % (i, mark) for n, end in ((self.a.n_vocab, b"|"), (self.n_b, b";"))
                        for i in range(n) for mark in (b",", end)]

    def encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a white-space run of about a million characters exceeds the splitter's stack
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_file(self.a_path)
            tokenizer.encode_special_tokens = True
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, piece: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both kinds of a piece that starts with a space, or None if they spell other bytes."""
        a, b = self.encode_a(piece).astype(np.int64), self.b.encode(piece[1:])
        # Byte-level tokens always spell the text they were cut from; pieces may not.
        return (a, np.array(b, np.int64)) if b"".join(map(self.b_bytes.__getitem__, b)) == piece.encode() else None

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
        """For ids that spell the same bytes: the linked pairs, the number of groups, and all ids group by group as places in
        ``written``."""
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        after_a, before_b = np.cumsum(n_a), np.cumsum(n_b) - n_b
        partners = n_b[group_a]
        place = np.repeat(before_b[group_a] + partners - np.cumsum(partners), partners) + np.arange(partners.sum())
        pairs = np.repeat(a, partners) * self.n_b + b[place]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = 2 * a + (np.diff(group_a, append=-1) != 0)
        order[np.arange(len(b)) + after_a[group_b]] = 2 * (self.a.n_vocab + b) + (np.diff(group_b, append=-1) != 0)
        return pairs, len(ends), order


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """The process's encoders; Spark reuses worker processes between tasks."""
    return Aligner(byte_level_path, piece_path)


class Block:
    """Documents whose links are gathered for one row of the runs table."""

    def __init__(self, encoders: Aligner):
        self.encoders, self.documents, self.links, self.n_links = encoders, [], [], 0

    def add(self, key: int | None, text: str | None) -> None:
        sizes, digest, links = np.zeros(4, np.int64), hashlib.sha256(), []
        for piece in pieces_of(f" {text}") if text else ():
            found = self.encoders.encode(piece)
            if found is None:
                sizes, links = np.zeros(4, np.int64), []
                break
            pairs, n_groups, order = self.encoders.align(*found)
            written = b"".join(map(self.encoders.written.__getitem__, order.tolist()))
            digest.update((b";" if links else b"") + written[:-1])
            sizes += *map(len, found), n_groups, len(pairs)
            links.append(pairs * BLOCK_DOCUMENTS + len(self.documents))
        self.links += links
        self.n_links += int(sizes[3])
        self.documents.append((key, *sizes.tolist(), digest.hexdigest() if links else ""))

    def row(self) -> dict:
        links = np.sort(np.concatenate([*self.links, np.zeros(0, np.int64)]))
        first = np.flatnonzero(np.diff(links, prepend=-1))
        weights = np.diff(np.append(first, len(links)))
        pairs, documents = np.divmod(links[first], BLOCK_DOCUMENTS)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return {"n_pairs": len(first), "pairs": pack(np.diff(pairs[first], prepend=0)),
                "n_documents": pack(np.diff(np.append(first, len(pairs)))), "documents": pack(documents), "weights": pack(weights),
                "rows": [dict(zip(("key", *SIZES, "groups_sha256"), d)) for d in self.documents]}


RUN = ("block long, n_pairs long, pairs binary, n_documents binary, documents binary, weights binary, "
       "rows array<struct<key: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>")


def write_runs(documents: DataFrame, byte_level_path: str, piece_path: str, path: str, key: str = "doc_id") -> DataFrame:
    """Encode every text and write the blocks with their sorted pairs; the written table read back."""
    number, digest = pa.int64(), pa.binary()
    row = pa.struct([*((c, number) for c in ("key", *SIZES)), ("groups_sha256", pa.string())])
    arrow = pa.schema([("block", number), ("n_pairs", number), ("pairs", digest), ("n_documents", digest),
                       ("documents", digest), ("weights", digest), ("rows", pa.list_(row))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, name = aligner(byte_level_path, piece_path), TaskContext.get().partitionId() << 32
        block = Block(encoders)
        for batch in slices(batches, "text"):
            for k, text in zip(batch[key].to_pylist(), batch["text"]):
                block.add(k, text.as_py())
                if block.n_links > BLOCK_LINKS or len(block.documents) == BLOCK_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist([{"block": name, **block.row()}], arrow)
                    name, block = name + 1, Block(encoders)
        if block.documents:
            yield pa.RecordBatch.from_pylist([{"block": name, **block.row()}], arrow)

    documents.select(F.col(key).cast("long"), "text").mapInArrow(encode, RUN).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def count_pairs(runs: DataFrame, n_b: int, parts: int) -> DataFrame:
    """For each block and part, in the order of the block's pairs: how many documents of the corpus hold the pair linked,
    and whether no other pair with its A id has more. A pair's part follows from its A id."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                pairs, n = np.cumsum(unpack(r["pairs"])), unpack(r["n_documents"])
                part = pairs // n_b % parts
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                some = [order[i:j] for i, j in zip(cuts, [*cuts[1:], len(order)])]
                yield pa.record_batch({"part": pa.array([part[x[0]] for x in some], pa.int32()),
                                       "block": pa.array([r["block"]] * len(some), pa.int64()),
                                       "pairs": pa.array([pack(np.diff(pairs[x], prepend=0)) for x in some], pa.binary()),
                                       "n_documents": pa.array([pack(n[x]) for x in some], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        runs = [(np.cumsum(unpack(p)), unpack(n)) for p, n in zip(table["pairs"].to_pylist(), table["n_documents"].to_pylist())]
        counts, best = [np.zeros_like(n) for _, n in runs], [np.zeros_like(n) for _, n in runs]

        def stretches(run: int) -> Iterator[tuple[int, int, int, int]]:
            a = runs[run][0] // n_b
            first = np.flatnonzero(np.diff(a, prepend=-1))
            yield from zip(a[first].tolist(), [run] * len(first), first.tolist(), [*first[1:].tolist(), len(a)])

        for _, found in groupby(heapq.merge(*map(stretches, range(len(runs)))), key=itemgetter(0)):
            found = list(found)  # the pairs of one A id, from every run that has it
            pairs = np.concatenate([runs[run][0][i:j] for _, run, i, j in found])
            _, place = np.unique(pairs, return_inverse=True)
            total = np.zeros(place.max() + 1, np.int64)
            np.add.at(total, place, np.concatenate([runs[run][1][i:j] for _, run, i, j in found]))
            total, at = total[place], 0
            highest = total == total.max()
            for _, run, i, j in found:
                counts[run][i:j], best[run][i:j] = total[at:at + j - i], highest[at:at + j - i]
                at += j - i
        return pa.table({"block": table["block"], "part": table["part"], "counts": pa.array(map(pack, counts), pa.binary()),
                         "best": pa.array(map(pack, best), pa.binary())})

    dealt = runs.filter("n_pairs > 0").select("block", "pairs", "n_documents").mapInArrow(
        deal, "part int, block long, pairs binary, n_documents binary")
    return dealt.groupBy("part").applyInArrow(merge, "block long, part int, counts binary, best binary")


def add_counts(runs: DataFrame, counted: DataFrame, n_b: int, parts: int, key: str = "doc_id") -> DataFrame:
    """One row for each document of the runs: its sizes, and its links' counts added up."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1)
                part = np.cumsum(unpack(r["pairs"][0].as_py())) // n_b % parts
                order, sums = np.argsort(part, kind="stable"), {}
                of_pair = np.repeat(np.arange(len(part)), unpack(r["n_documents"][0].as_py()))
                documents, weights = unpack(r["documents"][0].as_py()), unpack(r["weights"][0].as_py())
                rows = r["rows"].flatten()
                for name, column in (("n_best", "best"), ("count_sum", "counts")):
                    values, sums[name] = np.zeros(len(part), np.int64), np.zeros(len(rows), np.int64)
                    if len(part):
                        values[order] = np.concatenate([unpack(c[column]) for c in r["counted"][0].as_py()])
                    np.add.at(sums[name], documents, values[of_pair] * weights)
                yield pa.record_batch({key: rows.field("key"), **{c: rows.field(c) for c in SIZES},
                                       **sums, "groups_sha256": rows.field("groups_sha256")})

    by_block = counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "counts", "best"))).alias("counted"))
    return runs.join(by_block, "block", "left").select(
        "pairs", "n_documents", "documents", "weights", "rows", "counted").mapInArrow(
        add, f"{key} long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str, key: str = "doc_id") -> DataFrame:
    """Per row of ``documents``: tokens of both kinds, groups, links, links whose pair is the most common one of its A id
    (``n_best``), the sum of all links' counts, and a digest of the groups.

    Both tokenizers read a space before the text. A text that is null or empty, or whose tokens spell other bytes, has no
    tokens: zeros and an empty digest. Every row counts as a document, also one that repeats another. Pairs with equal
    counts are all the most common. Other columns are ignored.
    """
    spark = documents.sparkSession
    runs = write_runs(documents, byte_level_path, piece_path, run_dir(spark, "token_links"), key)
    n_b = aligner(byte_level_path, piece_path).n_b
    n_pairs = runs.agg(F.coalesce(F.sum("n_pairs"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_pairs // PAIRS_PER_PART)
    return add_counts(runs, count_pairs(runs, n_b, parts), n_b, parts, key)
