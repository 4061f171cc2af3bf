"""Idempotent loading of raw files into stored tables, with quarantine of rows that fail the rules.

Every load merges the incoming rows with what the table (and its quarantine)
already holds for the same partitions, resolves each key again with the
table's own rule, and replaces only those partitions. Loading the same files
twice, in another order, or split into batches gives the same table.

Only partitions touched by the incoming rows are read back (a semi join that
Spark turns into dynamic partition pruning) and rewritten (dynamic partition
overwrite), so a load costs in proportion to the partitions it touches, not to
the table. Rows are brought together by partition first, so the number of files
follows the data and not the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import shared_dir

Resolve = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was stored there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df.select(*[f.name for f in schema.fields])
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(key, old)


def _partition_folder(key: str, value) -> str:
    return f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _clear_left_partitions(df: DataFrame, stored: DataFrame | None, path: str, partition_by: list[str]) -> None:
    """Overwrite with no rows each stored partition that ``df`` has no rows for; a dynamic overwrite keeps those.

    Partition keys are integers. Only keys that lose all their rows reach the driver, one at a time.
    """
    if stored is None:
        return
    left = stored.select(*partition_by).distinct().exceptAll(df.select(*partition_by).distinct())
    for row in left.toLocalIterator():
        folder = "/".join(_partition_folder(k, row[k]) for k in partition_by)
        df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def merge_load(incoming: DataFrame, table_path: str, quarantine_path: str | None, resolve: Resolve,
               partition_by: list[str] | None, rebalance: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Merge ``incoming`` raw rows into the table and quarantine at the given paths.

    ``resolve`` maps all candidate rows (incoming plus stored rows of the same
    partitions) to (kept rows, quarantined rows). The merged partitions are
    checkpointed to the shared checkpoint folder before they overwrite the
    stored ones, so a lost executor never sees half-replaced inputs.
    With ``partition_by`` None the whole table is resolved again and
    replaced, for small tables where a key may leave the table entirely.
    ``rebalance`` is for a ``resolve`` that scatters the rows of a partition; without it they are written where they are.
    Returns the stored table and quarantine, read back.
    """
    spark = incoming.sparkSession
    shared_dir(spark)  # checkpoints below go to the cluster's shared folder
    schema = incoming.schema
    touched = incoming.select(*partition_by).distinct() if partition_by else None
    old = {}
    candidates = incoming
    for path in filter(None, (table_path, quarantine_path)):
        stored = read_stored(spark, path, schema)
        if stored is not None and partition_by:
            stored = stored.join(touched, partition_by, "left_semi")
        old[path] = stored
        if stored is not None:
            candidates = candidates.unionByName(stored)
    kept, bad = resolve(candidates)
    if partition_by and rebalance:
        kept, bad = (rows.hint("rebalance", *partition_by) for rows in (kept, bad))
    # Both sides are materialised before either stored table is touched: they are computed from
    # the stored partitions that the writes below replace.
    kept = kept.checkpoint(eager=True)
    if quarantine_path is not None:
        bad = bad.checkpoint(eager=True)
    if partition_by:
        _clear_left_partitions(kept, old[table_path], table_path, partition_by)
        if quarantine_path is not None:
            _clear_left_partitions(bad, old[quarantine_path], quarantine_path, partition_by)
    _overwrite_partitions(kept, table_path, partition_by)
    out_bad = None
    if quarantine_path is not None:
        _overwrite_partitions(bad, quarantine_path, partition_by)
        out_bad = spark.read.schema(bad.schema).parquet(quarantine_path).select(*bad.columns)
    return spark.read.schema(kept.schema).parquet(table_path).select(*kept.columns), out_bad
