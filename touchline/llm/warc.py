"""Web archives: write pages as WARC records, read archives back, and assemble captures.

A capture is a request, a response (or a revisit, when another capture holds the same payload) and a metadata
record. The latter two kinds name the response they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bounds a file, and so the memory of the task that reads it.
RECORDS_PER_FILE = 3_000
#: Pages with one popular payload are spread over this many join keys.
SALTS = 16
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string, string>")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@F.arrow_udf(T.StringType())
def payload_digest(html: pa.Array) -> pa.Array:
    return pa.array([sha1_base32(x.as_buffer()) for x in html.cast(pa.binary())], pa.string())


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``digest``, ``n_bytes`` and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest ``page_id`` is the response;
    the others refer to it. ``refers_to`` is null for responses. A null html counts as empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": payload_digest("html"), "n_bytes": F.octet_length("html").cast("long")})
    shared = (pages.filter(F.col("n_bytes") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
              .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
            .join(shared, ["digest", "salt"], "left")
            .withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original")))
            .drop("salt", "original"))


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in
             [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", record_id),
              ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *headers,
              ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write each page's capture (request, response or revisit, metadata) to gzipped WARC files under ``path``."""
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    capture = F.concat(F.lit("<urn:page:"), name, F.lit(">"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    answer = _record(F.when(revisit, "revisit").otherwise("response"), capture, [
        ("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(revisit, http).otherwise(F.concat(http, "html")))
    request = _record("request", F.concat(F.lit("<urn:page:"), name, F.lit(":request>")), [
        ("WARC-Target-URI", uri), ("WARC-Concurrent-To", capture),
        ("Content-Type", F.lit("application/http; msgtype=request"))], F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record("metadata", F.concat(F.lit("<urn:page:"), name, F.lit(":metadata>")), [
        ("WARC-Target-URI", uri), ("WARC-Concurrent-To", capture), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    (mark_revisits(pages, min_bytes).select(F.explode(F.array(request, answer, metadata)).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: io.BufferedIOBase, with_payload: bool = True) -> Iterator[dict]:
    """The records of one open, unzipped archive, one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        head = _fields(iter(archive.readline, b"\r\n"))
        block = archive.read(int(head["content-length"]))
        archive.read(4)
        kind, size, digest, payload, fields = head["warc-type"], None, None, None, {}
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http.split(b"\r\n")[1:])
            if kind == "response":
                size, digest = len(payload), sha1_base32(payload)
            else:  # the payload is in the record it refers to; its size and digest are stated here
                size, digest, payload = int(fields["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), None
        elif kind == "metadata":
            fields = _fields(block.splitlines())
        yield {"record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"), "payload_digest": digest,
               "payload_bytes": size, "payload": payload if with_payload else None, "fields": list(fields.items())}


def _fields(lines) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the gzipped archives under ``path``. Sizes and digests of responses are measured anew."""
    text = pa.string()
    arrow = pa.schema({"record_id": text, "type": text, "concurrent_to": text, "refers_to": text, "uri": text,
                       "payload_digest": text, "payload_bytes": pa.int64(), "payload": pa.binary(),
                       "fields": pa.map_(text, text)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    for record in parse_records(io.BufferedReader(archive), with_payload):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``response`` (or revisit), and lists of its ``requests`` and ``metadata``."""
    def attached(kind: str, name: str) -> DataFrame:
        return (records.filter(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("capture_id"))
                .agg(F.collect_list(F.struct("record_id", "uri", "fields")).alias(name)))

    answers = records.filter(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"),
        F.struct("type", "uri", "refers_to", "payload_digest", "payload_bytes", "payload", "fields").alias("response"))
    return (answers.join(attached("request", "requests"), "capture_id", "left")
            .join(attached("metadata", "metadata"), "capture_id", "left"))
