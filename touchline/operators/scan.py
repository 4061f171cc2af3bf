"""Ordered scans that stay parallel when one key holds a large share of the rows.

A window partitioned by a hot key (a season-long training feed, say) puts
all of that key's rows into one task. These helpers instead cut each key's
rows into chunks of consecutive order values (``order div chunk_size``):
the per-row work runs inside (key, chunk) groups of bounded size, and only
one summary row per chunk is carried across chunk borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 65536


def chunk_of(order: Column, chunk_size: int) -> Column:
    return F.floor(order / F.lit(int(chunk_size))).cast("long")


def with_previous(df: DataFrame, keys: list[str], order: str, values: list[str], prev: str = "prev",
                  chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add struct column ``prev`` holding ``values`` of the previous row by ``order`` within ``keys``.

    ``prev`` is null on a key's first row. Rows of a key are cut into chunks
    of ``chunk_size`` order values; inside a chunk a bounded window supplies
    the previous row, and a chunk's first row takes the last row of the
    nearest earlier non-empty chunk from a one-row-per-chunk summary. The
    summary is taken from the same windowed pass (rows flagged last in their
    chunk), so the input is shuffled and computed once for both.
    """
    rec = F.struct(*[F.col(v) for v in values])
    d = df.withColumn("_chunk", chunk_of(F.col(order), chunk_size))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = (d.withColumn("_lag", F.lag(rec).over(inner))
         .withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull()))
    last = d.filter(F.col("_is_last")).select(*keys, "_chunk", rec.alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")))
    d = d.join(carried.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"], "left")
    return (d.withColumn(prev, F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_carry")))
            .drop("_chunk", "_lag", "_carry", "_is_last"))


def running_sums(df: DataFrame, keys: list[str], order: str, sums: dict[str, Column],
                 chunk_size: int = DEFAULT_CHUNK, inclusive: bool = True) -> DataFrame:
    """Add running sums over ``order`` within ``keys`` (at or before the row; before it when not inclusive).

    Each chunk sums its rows with a bounded window; chunk totals (taken from
    the same windowed pass) are summed in chunk order, one row per chunk, and
    added as an offset.
    """
    d = df.withColumn("_chunk", chunk_of(F.col(order), chunk_size))
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr.cast("long"))
    frame_end = Window.currentRow if inclusive else -1
    ordered = Window.partitionBy(*keys, "_chunk").orderBy(order)
    inner = ordered.rowsBetween(Window.unboundedPreceding, frame_end)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for name in sums:
        d = d.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(inner), F.lit(0)))
        d = d.withColumn(f"_t_{name}", F.sum(f"_v_{name}").over(whole))
    d = d.withColumn("_is_last", F.lead(F.lit(1)).over(ordered).isNull())
    totals = d.filter(F.col("_is_last")).select(*keys, "_chunk", *[f"_t_{n}" for n in sums])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    d = d.join(offsets, [*keys, "_chunk"], "left")
    for name in sums:
        d = d.withColumn(name, F.col(f"_in_{name}") + F.col(f"_o_{name}"))
    drop = ["_chunk", "_is_last"] + [f"_{p}_{n}" for n in sums for p in ("v", "in", "o", "t")]
    return d.drop(*drop)


def carry_forward(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row by ``order`` within ``keys``."""
    d = df.withColumn("_chunk", chunk_of(F.col(order), chunk_size))
    ordered = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = (d.withColumn("_in", F.last(value, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_is_last", F.lead(F.lit(1)).over(ordered).isNull()))
    # One row per chunk (rows without a value included): the chunk's last non-null value, carried onwards.
    last = d.filter(F.col("_is_last")).select(*keys, "_chunk", F.col("_in").alias("_last"))
    carried = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    d = d.join(carried.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"], "left")
    return d.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_chunk", "_in", "_carry", "_is_last")
