"""Jobs without reference SQL, checked against brute-force recomputations from jobs that have it."""

import math

import numpy as np
from pyspark.sql import functions as F

from touchline.operators.network import load_network
from touchline.plans import match_situation_jobs, situation_jobs, tracking_jobs
from touchline.sources import clean
from touchline.sources.tables import Tables

from .helpers import home_frame, home_lineups, track_row, write_tables


def test_expected_goals_is_the_sum_of_scored_shot_situations(spark, sf001):
    t = Tables(spark, sf001)
    net = load_network(t.model_params, "press-net-2027-02")
    sit = match_situation_jobs.situation_at_event(spark, sf001)
    shots = clean.accepted_events(t.match_events).filter(F.col("event_type").startswith("shot_"))
    rows = shots.join(sit, ["match_id", "seq"]).collect()
    expected = {}
    for r in rows:
        x = [r["stamina"], r["distance_goal"], r["nearby_defenders"], r["passing_accuracy"], r["match_minute"]]
        g = None if any(v is None for v in x) else float(net.forward(np.array([x], dtype=float))[0, 1])
        e = expected.setdefault((r["match_id"], r["team"]), [0, 0, 0.0, 0])
        e[0] += 1
        e[1] += r["event_type"] == "shot_goal"
        e[2] += g or 0.0
        e[3] += g is None
    got = {(r["match_id"], r["team"]): [r["shots"], r["goals"], r["xg"], r["unscored_shots"]]
           for r in match_situation_jobs.expected_goals(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][0] == v[0] and got[k][1] == v[1] and got[k][3] == v[3]
        assert math.isclose(got[k][2], v[2], rel_tol=1e-9, abs_tol=1e-12)


def test_decisions_follow_spells_and_interval(spark, tmp_path):
    rows = []
    # A9 holds the ball in frames 0..6 (0.4 s apart), loses it in 7, holds it again in 8..9; B8 has it in 7.
    for f in range(10):
        carrier = ("B", 8) if f == 7 else ("A", 9)
        rows += home_frame(frame_id=f, carrier=carrier, elapsed=0.4 * f)
    rows.append(track_row(1, 3, "A", 5, 300.0, 300.0, elapsed=1.2, has_ball=True, delay=0.05))  # a second carrier in frame 3
    folder = write_tables(spark, str(tmp_path / "spells"), {"tracking": rows, "lineups": home_lineups()})
    placed = clean.placed_tracking(spark.read.parquet(f"{folder}/tracking.parquet"))
    got = sorted((r["team"], r["number"], r["frame_id"]) for r in match_situation_jobs.decision_rows(placed).collect())
    # spell start at 0.0 s, then first rows at or after 0.85 s (frame 3: 1.2 s) and 1.7 s (frame 5: 2.0 s)
    assert got == [("A", 5, 3), ("A", 9, 0), ("A", 9, 3), ("A", 9, 5), ("A", 9, 8), ("B", 8, 7)]
    for chunk_check in match_situation_jobs.decision_rows(placed).collect():
        assert chunk_check["frame_id"] is not None


def test_decision_recommendations_score_build_situations(spark, sf001, tmp_path):
    rec = match_situation_jobs.decision_recommendations(spark, sf001, out_dir=str(tmp_path / "rec"))
    spells = match_situation_jobs.possession_spells(spark, sf001)
    assert spells.agg(F.sum("decisions")).collect()[0][0] == rec.count()
    sits = tracking_jobs.build_situations(spark, sf001)
    keys = ["match_id", "frame_id", "team", "number"]
    joined = rec.join(sits, keys).collect()
    assert len(joined) == rec.count() > 0
    net = load_network(Tables(spark, sf001).model_params, "press-net-2027-02")
    feats = ["stamina", "distance_goal", "nearby_defenders", "passing_accuracy", "match_minute"]
    for r in joined[:200]:
        x = [r[f] for f in feats]
        if any(v is None for v in x):
            assert r["pred_pass_success"] is None
            continue
        assert np.allclose(net.forward(np.array([x], dtype=float))[0],
                           [r["pred_pass_success"], r["pred_goal_probability"], r["pred_fatigue_risk"]])


def test_approx_quantiles_respect_the_rank_bound(spark, odd):
    q = {(r["source"], r["feature"]): r for r in situation_jobs.approx_feature_quantiles(spark, odd).collect()}
    sit = clean.clean_features(clean.unique_situations(Tables(spark, odd).situations)).toPandas()
    for (source, feature), r in q.items():
        vals = np.sort(sit.loc[sit["source"] == source, feature].dropna().astype(float).to_numpy())
        assert r["rows"] == len(vals)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = np.nonzero(vals == r[name])[0]
            assert len(ranks) and min(abs(k + 1 - p * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_stamina_quantiles_respect_the_rank_bound(spark, sf001):
    got = {r["match_minute"]: r for r in tracking_jobs.stamina_quantiles_by_minute(spark, sf001).collect()}
    t = Tables(spark, sf001)
    placed = clean.placed_tracking(t.tracking, by_frame=False).filter(~F.isnan("stamina"))
    from touchline.operators import tracking as tk
    rows = tk.with_match_minute(placed.select("match_id", "team", "elapsed", "stamina"), t.match_setup).toPandas()
    for minute, r in got.items():
        vals = np.sort(rows.loc[rows["match_minute"] == minute, "stamina"].dropna().to_numpy(float))
        assert r["rows"] == len(vals)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            ranks = np.nonzero(vals == r[name])[0]
            assert len(ranks) and min(abs(k + 1 - p * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1
