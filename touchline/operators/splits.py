"""Exact, seeded, partition-independent splits.

A row's place in a split is decided by u(salt, id), a hash of its key, then
the key itself. Picking "the first k rows of a class in that order" exactly
would normally need one sorted window over the whole class. Instead rows are
counted per (class, hash bucket), where the bucket is the top 16 bits of the
hash, so bucket order agrees with hash order. Cumulative bucket counts show,
per class, the one bucket where the cut falls; rows before it are in, rows
after it are out, and only that single bucket is ranked. The work is two
aggregates and one small window, whatever the class sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash

BUCKET_SHIFT = 16  # hashes are 32 bits; 2^16 buckets per class


def largest_remainder_quotas(class_counts: dict, total_quota: int) -> dict:
    """Share ``total_quota`` among classes in proportion to their counts.

    Each class gets floor(T * n_c / n); the rest go one each to the classes
    with the largest fractional parts, ties to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: (total_quota * k) // n for c, k in class_counts.items()}
    frac = {c: (total_quota * k) % n for c, k in class_counts.items()}
    left = total_quota - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-frac[c], c))[:left]:
        base[c] += 1
    return base


def first_k_flags(df: DataFrame, key: str, salt: str, quotas: dict, class_col: str | None = None,
                  seed: int = 7, flag: str = "_first") -> DataFrame:
    """Add boolean ``flag``: the row is among the first quotas[class] rows of its class in (u(salt, key), key) order."""
    spark = df.sparkSession
    cls = F.col(class_col) if class_col else F.lit(0)
    h = seeded_hash(salt, F.col(key), seed)
    rows = df.withColumn("_cls", cls).withColumn("_h", h).withColumn("_b", F.shiftright("_h", BUCKET_SHIFT))
    counts = rows.groupBy("_cls", "_b").agg(F.count(F.lit(1)).alias("_n"))
    cum = counts.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("_cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n"))
    quota_rows = [(int(c) if c is not None else None, int(q)) for c, q in quotas.items()]
    quota_df = spark.createDataFrame(quota_rows, "_cls int, _quota long")
    edges = (cum.join(F.broadcast(quota_df), "_cls")
             .filter((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") >= F.col("_quota")))
             .select("_cls", F.col("_b").alias("_edge"), (F.col("_quota") - F.col("_before")).alias("_need")))
    # One edge row per class at most: a size bound that holds whatever the data volume.
    flagged = rows.join(F.broadcast(edges), "_cls", "left")
    at_edge = flagged.filter(F.col("_b") == F.col("_edge"))
    ranked = at_edge.withColumn("_r", F.row_number().over(
        Window.partitionBy("_cls").orderBy("_h", key)))
    ranked = ranked.withColumn(flag, F.col("_r") <= F.col("_need")).drop("_r")
    others = (flagged.filter(~F.coalesce(F.col("_b") == F.col("_edge"), F.lit(False)))
              .withColumn(flag, F.coalesce(F.col("_b") < F.col("_edge"), F.lit(False))))
    return others.unionByName(ranked).drop("_cls", "_h", "_b", "_edge", "_need")


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 7) -> DataFrame:
    """Add ``split`` = 'test' or 'train': an exact ceil(test_size * n) test set keeping class shares."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    total = math.ceil(round(test_size * n, 9))
    quotas = largest_remainder_quotas(counts, total)
    flagged = first_k_flags(df, key, "split", quotas, label, seed, "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def validation_split(df: DataFrame, key: str, validation_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Add ``split`` = 'fit' or 'validation': the last n - floor((1 - f) n) rows in u('validation', key) order validate."""
    n = df.count()
    fit = math.floor(round((1.0 - validation_fraction) * n, 9))
    flagged = first_k_flags(df, key, "validation", {0: fit}, None, seed, "_fit")
    return flagged.withColumn("split", F.when(F.col("_fit"), "fit").otherwise("validation")).drop("_fit")
