"""Streams equal their batch counterparts under out-of-order arrival, several files and a restart."""

import os

from pyspark.sql import functions as F
from touchline.operators.network import load_network
from touchline.sources.tables import Tables
from touchline.streaming.predictions import run_stream_predictions
from touchline.operators import tracking as tk
from touchline.plans import event_jobs, tracking_jobs
from touchline.sources import clean
from touchline.sources.schemas import MATCH_EVENTS, TRACKING
from touchline.streaming import scoreboard, tracking_streams

from .helpers import event_row, home_frame, setup_row, track_row, write_tables

LOG = [("A", "pass_completed"), ("A", "shot_wide"), ("B", "pass_intercepted"), ("A", "pass_completed"),
       ("A", "shot_goal"), ("B", "shot_blocked"), ("A", "pass_completed"), ("A", "pass_intercepted"),
       ("B", "carry"), ("B", "pass_completed"), ("B", "shot_goal")]


def _write_parts(spark, folder, schema, parts):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _files(folder):
    return f"{folder}/part*"


def test_scoreboard_with_late_rows_and_restart(spark, tmp_path):
    rows = [event_row(1, i + 1, t, 10, k, elapsed=10.0 * i) for i, (t, k) in enumerate(LOG)]
    rows += [event_row(2, 1, "A", 4, "shot_goal", elapsed=5.0), event_row(2, 2, "B", 2, "pass_completed", elapsed=6.0)]
    resend = event_row(1, 5, "A", 10, "shot_goal", elapsed=40.0, received_delay=3600.0)
    # arrival order: late rows with small seq come in the last file, plus a re-send of a goal
    parts = [rows[5:9] + rows[11:], rows[9:11] + [resend], rows[0:5]]
    src = str(tmp_path / "events")
    _write_parts(spark, src, MATCH_EVENTS, parts)
    setup = [setup_row(1, "A", 1, 2), setup_row(1, "B", 1, 1), setup_row(3, "A", 0, 1), setup_row(3, "B", 2, 1)]
    folder = write_tables(spark, str(tmp_path / "batch"), {"match_events": rows + [resend], "match_setup": setup})
    setup_df = spark.read.parquet(f"{folder}/match_setup.parquet")
    out = str(tmp_path / "board")
    # first run stops after two files; the restart resumes from the checkpoint
    _write_parts(spark, src + "_first", MATCH_EVENTS, parts[:2])
    first_src = _files(src + "_first")
    scoreboard.run_scoreboard(spark, first_src, setup_df, out, close=False, max_files_per_trigger=1)
    # the third file arrives in the same folder the stream watches
    spark.createDataFrame(parts[2], MATCH_EVENTS).coalesce(1).write.mode("overwrite").parquet(src + "_first/part2")
    board = scoreboard.run_scoreboard(spark, first_src, setup_df, out, close=True, max_files_per_trigger=1)
    expected = event_jobs.match_report(spark, folder, out_dir=str(tmp_path / "rep"))
    assert sorted(map(tuple, board.collect())) == sorted(map(tuple, expected.collect()))


def test_waiting_rows_are_kept_on_disk(spark, tmp_path):
    src, out = str(tmp_path / "feed"), tmp_path / "out"
    _write_parts(spark, src, TRACKING, [home_frame(frame_id=0, elapsed=0.0)])
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    tracking_streams.run_stream_ingest(spark, _files(src), str(out))
    assert list(out.glob("checkpoint/state/0/*/*.zip"))  # RocksDB's files; the store in memory writes .delta files
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_alert_streams_equal_batch(spark, tmp_path):
    rows = []
    for f in range(12):
        moves = {("B", 11): (260.0, 300.0), ("B", 8): (300.0, 360.0), ("B", 6): (230.0, 400.0),
                 ("B", 3): (255.0, 250.0)} if f % 3 == 0 else None
        rows += home_frame(frame_id=f, carrier=("A", 9), moves=moves, elapsed=f * 60.0)
    for r in range(len(rows)):
        if rows[r][4] == "A" and rows[r][5] == 9:
            # the carrier sprints every frame, wearing its stamina down
            rows[r] = rows[r][:6] + (255.0 + (rows[r][1] % 2) * 5.0,) + rows[r][7:]
    src = str(tmp_path / "feed")
    _write_parts(spark, src, TRACKING, [rows[60:], rows[:60]])  # later frames first
    folder = write_tables(spark, str(tmp_path / "batch"), {"tracking": rows})
    alerts = tracking_streams.run_pressure_alerts(spark, _files(src), str(tmp_path / "p"), close=True, max_files_per_trigger=1)
    feats = tracking_jobs.build_situations(spark, folder).filter("nearby_defenders >= 4")
    assert sorted((r["frame_id"], r["nearby_defenders"]) for r in alerts.collect()) == \
        sorted((r["frame_id"], r["nearby_defenders"]) for r in feats.collect())
    assert alerts.count() == 4
    fat = tracking_streams.run_fatigue_alerts(spark, _files(src), str(tmp_path / "f"), close=True, max_files_per_trigger=1)
    placed = clean.placed_tracking(spark.read.parquet(f"{folder}/tracking.parquet"), by_frame=False)
    batch = tracking_jobs.first_tired(tk.stamina_ledger(placed))
    assert sorted(map(tuple, fat.collect())) == sorted(map(tuple, batch.collect()))
    assert fat.count() >= 1


def test_tired_players_are_followed_across_a_restart(spark, tmp_path):
    def track(number, *moves, ball=False):
        return [track_row(1, int(t), "A", number, x, 300.0, elapsed=float(t), stamina=100.0, has_ball=ball) for t, x in moves]

    # Player 9 tires only after the restart. Player 7 is tired before it, then rests and tires again.
    first = track(9, (0, 200.0), (140, 210.0), (160, 220.0)) + track(7, (0, 200.0), (140, 210.0), ball=True) + track(3, (3750, 500.0))
    later = track(9, (190, 230.0)) + track(7, (190, 210.0), (290, 220.0), ball=True)
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_parts(spark, src, TRACKING, [first])
    tired = tracking_streams.run_fatigue_alerts(spark, _files(src), out)
    assert [(r["number"], r["frame_id"]) for r in tired.collect()] == [(7, 140)]
    # Only rows of the feed's last hour still wait; the others are one row for each player.
    assert sorted(r["frame_id"] for r in spark.read.parquet(f"{out}/state/even/waiting").collect()) == [160, 3750]
    assert {r["number"]: r["frame_id"] for r in spark.read.parquet(f"{out}/state/even/players").collect()} == {7: 140, 9: 140}
    spark.createDataFrame(later, TRACKING).coalesce(1).write.parquet(f"{src}/part1")
    got = tracking_streams.run_fatigue_alerts(spark, _files(src), out, close=True)
    folder = write_tables(spark, str(tmp_path / "batch"), {"tracking": first + later})
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, tracking_jobs.fatigue_alerts(spark, folder).collect()))
    assert got.count() == 2


def test_late_situations_are_scored_on_a_later_run(spark, sf0001, tmp_path):
    source, out = str(tmp_path / "situations"), str(tmp_path / "out")
    rows = Tables(spark, sf0001).situations.filter("situation_id is not null").dropDuplicates(["situation_id"]).orderBy(F.desc("ts")).limit(40)
    newest = rows.limit(10)
    net = load_network(Tables(spark, sf0001).model_params, "press-net-2027-02")
    newest.coalesce(1).write.parquet(source)
    assert run_stream_predictions(spark, source, net, "m", out).count() == 10
    rows.coalesce(1).write.mode("append").parquet(source)
    scored = run_stream_predictions(spark, source, net, "m", out)
    assert scored.count() == scored.select("situation_id").distinct().count() == 40


def test_a_feed_stays_open_between_runs(spark, sf0001, tmp_path):
    source, out = str(tmp_path / "tracking"), str(tmp_path / "out")
    first = Tables(spark, sf0001).tracking.filter("match_id = 2 and x between 55 and 1045").dropDuplicates(["match_id", "frame_id", "team", "number"])
    later = first.withColumns({c: F.col(c) + F.expr("interval 30 days") for c in ("ts", "received_ts")}).withColumn("frame_id", F.col("frame_id") + 1_000_000)
    for part in (first, later):
        part.coalesce(1).write.mode("append").parquet(source)
        tracking_streams.run_stream_ingest(spark, source, out)
    assert tracking_streams.run_stream_ingest(spark, source, out, close=True).count() == 2 * first.count()
