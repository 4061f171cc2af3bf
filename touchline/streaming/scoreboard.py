"""Live scoreboard per match and side from the event stream.

Counting follows ``seq``, not arrival, so a late row can change later counts.
Each match keeps, in streaming state,
  * the committed counts: every event whose time the watermark has passed,
    applied in ``seq`` order (a handful of numbers per match), and
  * the pending events still inside the lateness allowance (12 hours).
On every update the board shows the committed counts with the pending events
replayed on top in ``seq`` order, so it always equals the batch report over
the rows seen so far. Once the watermark passes a pending event it is folded
into the committed counts and its row is dropped from state; an idle match
keeps only its committed counts.
"""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import pitch
from ..plans import event_jobs
from ..session import run_dir
from ..sources import clean
from ..sources.schemas import MATCH_EVENTS
from ..sources.tables import Tables, table_path
from .feed import open_feed, real_rows, run_to_end

LATENESS = "12 hours"
BOARD = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("team", T.StringType()), ("target_score", T.IntegerType()),
    ("passes_per_goal", T.IntegerType()), ("goals", T.LongType()), ("passes", T.LongType()),
    ("shots", T.LongType()), ("wide", T.LongType()), ("turnovers", T.LongType()), ("finished", T.BooleanType()),
    ("finish_seq", T.LongType()))])
_WITH_BATCH = T.StructType(BOARD.fields + [T.StructField("batch", T.IntegerType())])
_STATE = T.StructType([T.StructField("blob", T.BinaryType())])
_COUNTS = ("goals", "passes", "shots", "wide", "turnovers", "counter")


def match_rules(setup: DataFrame) -> DataFrame:
    """Per match: both sides' target and quota (defaults when missing or invalid) and which sides have setup rows."""
    teams = setup.select("match_id", "team").distinct()
    both = setup.select("match_id").distinct().select("match_id", F.explode(F.array(F.lit("A"), F.lit("B"))).alias("team"))
    r = clean.rules_with_defaults(setup, both).join(teams.withColumn("has_setup", F.lit(True)), ["match_id", "team"], "left")

    def pick(t, c):
        return F.max(F.when(F.col("team") == t, F.col(c)))

    return r.groupBy("match_id").agg(
        pick("A", "target_score").alias("target_a"), pick("B", "target_score").alias("target_b"),
        pick("A", "passes_per_goal").alias("quota_a"), pick("B", "passes_per_goal").alias("quota_b"),
        F.coalesce(pick("A", "has_setup"), F.lit(False)).alias("setup_a"),
        F.coalesce(pick("B", "has_setup"), F.lit(False)).alias("setup_b"))


def _rules_of(row) -> dict:
    def val(v, default):
        return default if v is None or pd.isna(v) else int(v)
    return {"target": {"A": val(row["target_a"], pitch.DEFAULT_TARGET["A"]), "B": val(row["target_b"], pitch.DEFAULT_TARGET["B"])},
            "quota": {"A": val(row["quota_a"], pitch.DEFAULT_PASSES_PER_GOAL), "B": val(row["quota_b"], pitch.DEFAULT_PASSES_PER_GOAL)},
            "setup": {"A": bool(row["setup_a"]) if not pd.isna(row["setup_a"]) else False,
                      "B": bool(row["setup_b"]) if not pd.isna(row["setup_b"]) else False}}


def _fresh(rules) -> dict:
    zero = rules["target"]["A"] <= 0 and rules["target"]["B"] <= 0
    return {"counts": {}, "score": {"A": 0, "B": 0}, "finish_seq": 0 if zero else None, "last_seq": None}


def apply_events(c: dict, events, rules) -> dict:
    """Fold events (seq, team, event_type), in seq order, into counts ``c`` (modified in place)."""
    target = rules["target"]
    for seq, team, kind in events:
        s = c["counts"].setdefault(team, dict.fromkeys(_COUNTS, 0))
        if kind == "pass_completed":
            if s["goals"] < target.get(team, 0):
                s["passes"] += 1
                s["counter"] += 1
        elif kind == "shot_goal":
            s["shots"] += 1
            s["goals"] += 1
            s["counter"] = 0
            if team in c["score"]:
                c["score"][team] += 1
        elif kind == "shot_wide":
            s["shots"] += 1
            s["wide"] += 1
        elif kind == "shot_blocked":
            s["shots"] += 1
            s["turnovers"] += 1
        elif kind == "pass_intercepted":
            s["turnovers"] += 1
        if c["finish_seq"] is None and c["score"]["A"] >= target["A"] and c["score"]["B"] >= target["B"]:
            c["finish_seq"] = int(seq)
        c["last_seq"] = int(seq)
    return c


def _board_rows(match_id, c, rules, teams_seen):
    rows = []
    teams = set(teams_seen) | {t for t in ("A", "B") if rules["setup"][t]}
    for team in sorted(teams):
        s = c["counts"].get(team, dict.fromkeys(_COUNTS, 0))
        rows.append((match_id, team, rules["target"].get(team, pitch.DEFAULT_TARGET.get(team, 1)),
                     rules["quota"].get(team, pitch.DEFAULT_PASSES_PER_GOAL), s["goals"], s["passes"], s["shots"],
                     s["wide"], s["turnovers"], c["finish_seq"] is not None,
                     None if c["finish_seq"] is None else int(c["finish_seq"])))
    return rows


def _update(key, pdfs, state):
    st = pickle.loads(state.get[0]) if state.exists else None
    rows = None if state.hasTimedOut else pd.concat(list(pdfs), ignore_index=True)
    if st is None:
        st = {"rules": _rules_of(rows.iloc[0]), "pending": {}, "teams": set()}
        st["committed"] = _fresh(st["rules"])
    if rows is not None:
        last = st["committed"]["last_seq"]
        for r in rows.itertuples(index=False):
            seq = int(r.seq)
            if last is not None and seq <= last:
                continue  # already counted: a re-send of a committed event
            cur = st["pending"].get(seq)
            rec = (int(r.arrival_ms), int(r.event_ms), r.team, r.event_type)
            if cur is None or rec[0] < cur[0]:
                st["pending"][seq] = rec
            st["teams"].add(r.team)
    watermark = state.getCurrentWatermarkMs()
    ordered = sorted(st["pending"].items())
    done = []
    for seq, rec in ordered:
        if rec[1] >= watermark:
            break
        done.append((seq, rec[2], rec[3]))
    apply_events(st["committed"], done, st["rules"])
    for seq, _, _ in done:
        del st["pending"][seq]
    view = pickle.loads(pickle.dumps(st["committed"]))
    apply_events(view, [(seq, rec[2], rec[3]) for seq, rec in sorted(st["pending"].items())], st["rules"])
    if st["pending"]:
        state.setTimeoutTimestamp(max(watermark, max(r[1] for r in st["pending"].values())) + 1)
    state.update((pickle.dumps(st),))
    if rows is not None:
        yield pd.DataFrame(_board_rows(key[0], view, st["rules"], st["teams"]), columns=BOARD.fieldNames())


def scoreboard_updates(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Board rows of every match that received events in a micro-batch (update mode)."""
    ev = real_rows(events.withWatermark("ts", LATENESS), "ts")
    ev = ev.withColumn("event_type", clean.normalised_event_type()).filter(F.col("event_type").isin(*pitch.EVENT_TYPES))
    ev = ev.join(rules, "match_id", "left")
    # Epoch milliseconds computed on the JVM, so the session time zone plays no part in the state logic.
    ev = (ev.withColumn("event_ms", F.floor(F.unix_micros("ts") / F.lit(1000)).cast("long"))
          .withColumn("arrival_ms", F.floor(F.unix_micros("received_ts") / F.lit(1000)).cast("long")))
    return ev.groupBy("match_id").applyInPandasWithState(_update, BOARD, _STATE, "update",
                                                         GroupStateTimeout.EventTimeTimeout)


def current_board(spark: SparkSession, out_dir: str, setup: DataFrame) -> DataFrame:
    """The live table: each side's latest board row; sides known only from setup rows show zeros."""
    try:
        updates = (spark.read.schema(_WITH_BATCH).option("basePath", f"{out_dir}/updates")
                   .parquet(f"{out_dir}/updates/batch=*"))
    except AnalysisException:
        updates = spark.createDataFrame([], _WITH_BATCH)
    latest = (updates.withColumn("_r", F.row_number().over(
        Window.partitionBy("match_id", "team").orderBy(F.col("batch").desc())))
        .filter(F.col("_r") == 1).select(*BOARD.fieldNames()))
    idle = event_jobs.report(spark.createDataFrame([], MATCH_EVENTS), setup)
    idle = idle.join(latest.select("match_id").distinct(), "match_id", "left_anti")
    return latest.unionByName(idle.select(*BOARD.fieldNames()))


def run_scoreboard(spark: SparkSession, source: str, setup: DataFrame, out_dir: str, close: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    events = open_feed(spark, source, MATCH_EVENTS, f"{out_dir}/end_of_feed", max_files_per_trigger)
    rules = match_rules(setup)
    updates = scoreboard_updates(events, rules)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    def start():
        return (updates.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())

    run_to_end(spark, start, MATCH_EVENTS, f"{out_dir}/end_of_feed", ["ts", "received_ts"], close)
    return current_board(spark, out_dir, setup)


def stream_scoreboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live scoreboard from the match event stream with setups read once as a static table."""
    out = out_dir or run_dir(spark, "stream_scoreboard")
    return run_scoreboard(spark, table_path(data_dir, "match_events"), Tables(spark, data_dir).match_setup, out,
                          close=out_dir is None)
