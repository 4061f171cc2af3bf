"""Tracking on a stream: de-duplicated ingest with quarantine, pressure alerts and fatigue alerts.

All three keep small per-key state until the feed has passed a row's ``ts``
(lateness allowance one hour; rows arrive at most 30 minutes late):
  * ingest: per tracking key, a 'seen' flag until the key can no longer recur;
  * pressure: per frame, its rows until the frame is complete;
  * fatigue: per player, the last row and its ledger value, in a table beside the rows not yet final.
Outputs go to append-only tables written per micro-batch under the batch id,
so a batch replayed after a restart rewrites the same files: nothing is lost
or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import pitch
from ..functions.formulas import placed
from ..operators.tracking import stamina_ledger
from ..session import run_dir
from ..sources import clean
from ..sources.clean import PLAYER_KEY
from ..sources.schemas import TRACKING
from ..sources.sinks import write_table
from ..sources.tables import table_path
from .feed import close_feed, open_feed, real_rows, run_available, run_to_end

LATENESS = "1 hour"
TRACKING_COLS = [f.name for f in TRACKING.fields]
KEY = ["match_id", "frame_id", "team", "number"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, suffix: str = "") -> DataFrame:
    """An append-only table written per batch, without its batch column (empty before the first output)."""
    try:
        return (spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*{suffix}")
                .select(*schema.fieldNames()))
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---- ingest ------------------------------------------------------------------------------------------

def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each tracking key once: its earliest-received delivery, emitted when the watermark passes its time.

    A streaming aggregation grouped by the key and its event time keeps
    JVM-side state; the watermark on ``ts`` evicts it once no copy can still
    arrive, and append mode emits each key exactly once.
    """
    s = real_rows(stream.withWatermark("ts", LATENESS), "ts")
    rest = [c for c in TRACKING_COLS if c not in KEY and c not in ("ts", "received_ts")]
    ranked = [F.col("received_ts")] + [F.col(c).isNull().alias(f"_n_{c}") for c in rest] + [F.col(c) for c in rest]
    agg = s.groupBy(*KEY, "ts").agg(F.min(F.struct(*ranked)).alias("_b"))
    return agg.select(*[F.col(c) if c in KEY or c == "ts" else F.col(f"_b.{c}").alias(c) for c in TRACKING_COLS])


def run_stream_ingest(spark: SparkSession, source: str, out_dir: str, close: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` into ``out_dir``/feed, one folder per batch holding kind=clean and kind=quarantine."""
    stream = open_feed(spark, source, TRACKING, f"{out_dir}/end_of_feed", max_files_per_trigger)
    rows = first_deliveries(stream)
    kind = F.when(placed(F.col("x"), F.col("y")), F.lit("clean")).otherwise(F.lit("quarantine"))
    feed_path = f"{out_dir}/feed"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # One write per batch, replaced as a whole if the batch is replayed after a restart.
        (batch.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind")
         .parquet(f"{feed_path}/batch={batch_id}"))

    def start():
        return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/checkpoint")
                .trigger(availableNow=True).start())

    run_to_end(spark, start, TRACKING, f"{out_dir}/end_of_feed", ["ts", "received_ts"], close, on_disk=True)
    return ingested(spark, out_dir, "clean")


def ingested(spark: SparkSession, out_dir: str, kind: str = "clean") -> DataFrame:
    """The clean tracking rows (or the quarantine) appended by the ingest stream."""
    return read_batches(spark, f"{out_dir}/feed", TRACKING, f"/kind={kind}")


def stream_ingest_tracking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the tracking feed as a stream: first delivery of each key kept, unplaced rows quarantined."""
    out = out_dir or run_dir(spark, "stream_ingest_tracking")
    return run_stream_ingest(spark, table_path(data_dir, "tracking"), out, close=out_dir is None)


# ---- pressure alerts --------------------------------------------------------------------------------

ALERT = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("frame_id", T.LongType()), ("team", T.StringType()), ("number", T.IntegerType()),
    ("elapsed", T.DoubleType()), ("nearby_defenders", T.IntegerType()))])
def pressure_alerts(stream: DataFrame, radius: float = pitch.PRESSURE_RADIUS, threshold: int = 4) -> DataFrame:
    """Carrier rows with ``threshold`` or more opponents within ``radius``, judged once a frame is complete.

    Rows are gathered per frame in a session window on ``ts`` (a frame's rows
    share one time), which the watermark closes after the lateness allowance;
    re-deliveries inside the frame are reduced to the earliest, unplaced rows
    are ignored, and the pressure count is an array expression over the frame.
    """
    s = real_rows(stream.withWatermark("ts", LATENESS), "ts")
    player = F.struct("team", "number", "received_ts", "x", "y", "has_ball", "elapsed")
    frames = (s.groupBy("match_id", "frame_id", F.session_window("ts", "10 minutes"))
              .agg(F.collect_list(player).alias("all")))
    first = F.filter(F.array_distinct("all"), lambda p: ~F.exists(
        F.col("all"), lambda o: (o["team"] == p["team"]) & (o["number"] == p["number"])
        & (o["received_ts"] < p["received_ts"])))
    on_pitch = F.filter(first, lambda p: placed(p["x"], p["y"]))
    fr = frames.select("match_id", "frame_id", on_pitch.alias("players"))
    pp = fr.select("match_id", "frame_id", "players", F.explode("players").alias("p"))
    pp = pp.filter(F.coalesce(F.col("p.has_ball"), F.lit(False)))
    r2 = float(radius) ** 2
    n = F.size(F.filter("players", lambda o: (o["team"] != F.col("p.team"))
                        & ((o["x"] - F.col("p.x")) ** 2 + (o["y"] - F.col("p.y")) ** 2 <= F.lit(r2))))
    out = pp.select("match_id", "frame_id", F.col("p.team").alias("team"), F.col("p.number").alias("number"),
                    F.col("p.elapsed").alias("elapsed"), n.cast("int").alias("nearby_defenders"))
    return out.filter(F.col("nearby_defenders") >= threshold)


def run_pressure_alerts(spark: SparkSession, source: str, out_dir: str, close: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    stream = open_feed(spark, source, TRACKING, f"{out_dir}/end_of_feed", max_files_per_trigger)
    alerts = pressure_alerts(stream)

    def start():
        return (alerts.writeStream.foreachBatch(lambda b, i: _write_batch(b, f"{out_dir}/alerts", i))
                .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())

    run_to_end(spark, start, TRACKING, f"{out_dir}/end_of_feed", ["ts", "received_ts"], close)
    return read_batches(spark, f"{out_dir}/alerts", ALERT)


def stream_pressure_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for ball carriers with four or more opponents within the pressure radius, from the live feed."""
    out = out_dir or run_dir(spark, "stream_pressure_alerts")
    return run_pressure_alerts(spark, table_path(data_dir, "tracking"), out, close=out_dir is None)


# ---- fatigue alerts -----------------------------------------------------------------------------------

FATIGUE = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("team", T.StringType()), ("number", T.IntegerType()), ("frame_id", T.LongType()),
    ("elapsed", T.DoubleType()), ("stamina_ledger", T.DoubleType()))])
_PASSED = T.StructType([T.StructField("micros", T.LongType())])
_FIRST_TIRED = T.StructType(FATIGUE.fields[len(PLAYER_KEY):])
#: Each player's last placed row with its ledger value as ``stamina``, the first alert, and whether the last batch found it.
_PLAYERS = T.StructType([*[f for f in TRACKING.fields if f.name in (*PLAYER_KEY, "frame_id", "elapsed", "x", "y", "stamina")],
                         T.StructField("alert", _FIRST_TIRED), T.StructField("new", T.BooleanType())])


def follow_players(players: DataFrame, rows: DataFrame) -> DataFrame:
    """``players`` after ``rows``: raw tracking that no later delivery can change.

    A player's last row goes ahead of the new ones. A ledger starts from the recorded stamina of its first row, so it
    goes on from the value stored there. Rows up to that frame are late copies and have no effect.
    """
    seen = players.select(*PLAYER_KEY, F.col("frame_id").alias("_seen"))
    new = rows.join(seen, PLAYER_KEY, "left").filter(F.col("_seen").isNull() | (F.col("frame_id") > F.col("_seen"))).drop("_seen")
    recorded = new.unionByName(players.drop("alert", "new"), allowMissingColumns=True)
    on_pitch = clean.unique_tracks(recorded).filter(placed(F.col("x"), F.col("y")))
    ledger = stamina_ledger(on_pitch, keep=("elapsed", "x", "y"), recorded=recorded)
    tired = F.when(F.col("stamina_ledger") < pitch.TIRED_BELOW, F.struct(*_FIRST_TIRED.fieldNames()))
    after = ledger.groupBy(*PLAYER_KEY).agg(
        F.max(F.struct("frame_id", "elapsed", "x", "y", F.col("stamina_ledger").alias("stamina"))).alias("last"), F.min(tired).alias("tired"))
    alerted = players.filter("alert is not null").select(*PLAYER_KEY, "alert")
    return after.join(alerted, PLAYER_KEY, "left").select(
        *PLAYER_KEY, "last.*", F.coalesce("alert", "tired").alias("alert"), (F.col("alert").isNull() & F.col("tired").isNotNull()).alias("new"))


def _advance(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Take one batch of the feed: final rows move the players on, the others wait for the next batch.

    A row is final once the feed is an hour past its time. What a batch leaves behind is stored under its number, odd or
    even, and read by the next one. So a batch that is replayed starts from the same state and writes the same alerts.
    """
    spark = batch.sparkSession
    before, after = (f"{out_dir}/state/{'odd' if i % 2 else 'even'}" for i in (batch_id - 1, batch_id))

    def stored(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{before}/{name}") if batch_id else spark.createDataFrame([], schema)

    passed = stored("passed", _PASSED).agg(F.max("micros")).first()[0] or 0
    newest = batch.agg(F.unix_micros(F.max("ts") - F.expr(f"interval {LATENESS}"))).first()[0] or 0
    time, final = F.unix_micros("ts"), max(passed, newest)
    rows = stored("waiting", TRACKING).unionByName(real_rows(batch, "ts").filter(time >= passed))
    players = write_table(follow_players(stored("players", _PLAYERS), rows.filter(time < final)), f"{after}/players")
    write_table(rows.filter(time >= final), f"{after}/waiting")
    write_table(spark.range(1).select(F.lit(final).cast("long").alias("micros")), f"{after}/passed")
    _write_batch(players.filter("new").select(*PLAYER_KEY, "alert.*"), f"{out_dir}/alerts", batch_id)


def run_fatigue_alerts(spark: SparkSession, source: str, out_dir: str, close: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` and append each player's first alert to ``out_dir``/alerts; players and waiting rows are kept beside it."""
    stream = open_feed(spark, source, TRACKING, f"{out_dir}/end_of_feed", max_files_per_trigger)

    def start():
        return (stream.writeStream.foreachBatch(lambda b, i: _advance(b, i, out_dir))
                .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())

    run_available(spark, start)
    if close:  # the batch that brings the end of the feed also judges the rows that waited for it
        close_feed(spark, TRACKING, f"{out_dir}/end_of_feed", ["ts", "received_ts"])
        run_available(spark, start)
    return read_batches(spark, f"{out_dir}/alerts", FATIGUE)


def stream_fatigue_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First moment each player's running stamina drops below the tired threshold, from the live feed."""
    out = out_dir or run_dir(spark, "stream_fatigue_alerts")
    return run_fatigue_alerts(spark, table_path(data_dir, "tracking"), out, close=out_dir is None)
