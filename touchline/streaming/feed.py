"""Reading a table as a stream, closing a finite feed, and running a query to the end of what arrived.

A live feed never ends, so event-time state (a frame waiting for late rows,
a match's pending events) is only released when the watermark moves on.
Replaying a stored table is a finite feed: ``close_feed`` appends one
end-of-feed row, far in the future and with null keys, to a marker folder
read alongside the table. The watermark then passes every real row, all
waiting state times out, and the final output is complete. Jobs drop the
marker row with ``real_rows`` right after the watermark is applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

END_OF_FEED = "2200-01-01 00:00:00"
_GLOB = re.compile(r"[*?\[\]{}]")
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{ROCKSDB}.boundedMemoryUsage": "true",  # one limit for all stores of an executor
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",  # counting costs a lookup for every write
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB files, so its size is not bound by an executor's memory.

    A stored table is read as one batch, and all its rows wait in the state until the watermark moves on.
    A stream that resumes from a checkpoint keeps the kind of store it was started with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def real_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Drop the end-of-feed row after the watermark has seen it.

    The condition is on the event-time column on purpose: Catalyst may push
    other filters below the watermark, which would hide the marker from it.
    """
    return df.filter(F.col(time_col) < F.lit(END_OF_FEED).cast("timestamp"))


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if _GLOB.search(path) or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def open_feed(spark: SparkSession, path: str, schema: StructType, marker_dir: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The table (or folder of arriving files) at ``path`` as a stream, plus the end-of-feed marker folder."""
    ensure_marker_dir(spark, schema, marker_dir)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    main = reader.parquet(stream_path(path))
    marker = spark.readStream.schema(schema).parquet(marker_dir)
    return main.unionByName(marker)


def ensure_marker_dir(spark: SparkSession, schema: StructType, marker_dir: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").parquet(marker_dir)


def close_feed(spark: SparkSession, schema: StructType, marker_dir: str, time_cols: list[str]) -> None:
    """Append the end-of-feed row: every column null except the event-time columns, set far ahead."""
    row = spark.range(1).select(*[
        (F.lit(END_OF_FEED).cast(f.dataType) if f.name in time_cols else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])
    row.write.mode("append").parquet(marker_dir)


def run_available(spark: SparkSession, start, on_disk: bool = True) -> None:
    """Start a query with the available-now trigger and wait until it has processed everything."""
    with state_on_disk(spark) if on_disk else nullcontext():
        q: StreamingQuery = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_to_end(spark: SparkSession, start, schema: StructType, marker_dir: str, time_cols: list[str],
               close: bool = False, on_disk: bool = False) -> None:
    """Process what has arrived; with ``close``, end the feed and process again so all waiting state is released.

    Closing is for a feed that is complete: the checkpoint then takes any row that arrives later as late and drops it.
    """
    run_available(spark, start, on_disk)
    if not close:
        return
    # The first marker moves the watermark; state is evicted in the batch after that, which the
    # second marker provides (an available-now run need not schedule a batch without new data).
    for _ in range(2):
        close_feed(spark, schema, marker_dir, time_cols)
        run_available(spark, start, on_disk)
