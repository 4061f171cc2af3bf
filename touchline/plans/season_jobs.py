"""Loads a season's raw tables in one run and accounts for every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import pitch
from ..functions.formulas import placed
from ..operators import dataset
from ..session import run_dir
from ..sources import clean
from ..sources.schemas import TABLES
from ..sources.sinks import write_table
from ..sources.tables import Tables
from . import event_jobs

CLEAN, QUARANTINED = "clean", "quarantined"


def _state(ok: Column) -> Column:
    return F.when(ok, F.lit(CLEAN)).otherwise(F.lit(QUARANTINED))


def season_tables(t: Tables) -> dict[str, DataFrame]:
    """The rows that each raw table leaves, with their ``state``. Copies and older versions are gone.

    A row with an unknown action has no key to count once by, so every copy of it stays. Situations carry the ``reason``
    they are quarantined for.
    """
    valid = clean.valid_setup()
    setup = clean.latest_setup_versions(t.match_setup).withColumn("state", _state(valid)).withColumn(
        "match_seconds", F.when(valid, F.coalesce("match_seconds", F.lit(pitch.DEFAULT_MATCH_SECONDS))).otherwise(F.col("match_seconds")))
    events, unknown = clean.accepted_events(t.match_events), t.match_events.filter(~clean.known_action())
    return {
        "match_setup": setup,
        "lineups": clean.unique_lineups(t.lineups).withColumn("state", F.lit(CLEAN)),
        "tracking": clean.unique_tracking(t.tracking, by_frame=False).withColumn("state", _state(placed(F.col("x"), F.col("y")))),
        "match_events": events.withColumn("state", F.lit(CLEAN)).unionByName(unknown.withColumn("state", F.lit(QUARANTINED))),
        "situations": dataset.validity(t.situations).withColumn("state", _state(F.col("valid"))).drop("valid"),
    }


def read_season(spark: SparkSession, season_dir: str, name: str, state: str = CLEAN) -> DataFrame:
    """One table of a loaded season, or its quarantine."""
    extra = ", reason string" if name == "situations" and state == QUARANTINED else ""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields) + extra
    rows = spark.read.schema(f"{columns}, state string").parquet(f"{season_dir}/{name}")
    return rows.filter(F.col("state") == state).drop("state")


def load_season(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the season's tables, publish the match report, and say for each table where its rows went.

    Each table is written once, its clean rows and its quarantine in two partitions of one folder under ``out_dir``
    (``read_season`` reads them). One commit so replaces both. The account is taken from what was stored, of which it reads
    only the match ids; it adds up whatever tasks had to run twice. A run over the same input writes the same tables again.
    """
    t, out = Tables(spark, data_dir), out_dir or run_dir(spark, "season")
    read = {name: getattr(t, name).count() for name in season_tables(t)}
    stored = {name: write_table(rows, f"{out}/{name}", ["state"]) for name, rows in season_tables(t).items()}
    events = stored["match_events"].filter(F.col("state") == CLEAN).drop("state")
    write_table(event_jobs.report(events, t.match_setup), f"{out}/match_report")

    is_clean = F.col("state") == CLEAN
    matches = stored["match_setup"].filter(is_clean).select("match_id", F.lit(True).alias("has_setup")).distinct()
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(name).alias("table_name"), "state", "match_id").agg(F.count("*").alias("n")) for name, rows in stored.items()])
    without_setup = is_clean & F.col("match_id").isNotNull() & F.col("has_setup").isNull()
    totals = counts.join(matches, "match_id", "left").groupBy("table_name").agg(
        *[F.sum(F.when(rows, F.col("n")).otherwise(0)).alias(name)
          for name, rows in (("stored", is_clean), ("quarantined", ~is_clean), ("without_setup", without_setup))])
    account = (spark.createDataFrame(list(read.items()), "table_name string, rows_read long")
               .join(totals, "table_name", "left").fillna(0))
    return account.select("table_name", "rows_read", "stored", "quarantined",
                          (F.col("rows_read") - F.col("stored") - F.col("quarantined")).alias("repeats"), "without_setup")
