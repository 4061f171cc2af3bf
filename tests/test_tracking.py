"""Pitch geometry at home positions, tie breaks, running stamina and the chunked scans behind them."""

import pytest
from touchline.operators import tracking as tk
from touchline.plans import match_situation_jobs, tracking_jobs
from touchline.sources import clean

from .helpers import event_row, home_frame, home_lineups, lineup_row, track_row, write_tables


def _folder(spark, tmp_path, name, tracking, lineups=None, events=None):
    return write_tables(spark, str(tmp_path / name), {"tracking": tracking, "lineups": lineups or home_lineups(),
                                                     "match_events": events or []})


def test_home_positions_have_no_pressure(spark, tmp_path):
    folder = _folder(spark, tmp_path, "home", home_frame(carrier=("A", 9)))
    rows = tracking_jobs.nearby_defenders(spark, folder).collect()
    assert len(rows) == 10 and all(r["nearby_defenders"] == 0 for r in rows)


def test_pressure_radius_is_inclusive(spark, tmp_path):
    rows = [track_row(1, 0, "A", 9, 300.0, 300.0, has_ball=True),
            track_row(1, 0, "B", 8, 393.0, 424.0), track_row(1, 0, "B", 3, 456.0, 300.0)]
    folder = _folder(spark, tmp_path, "radius", rows)
    got = {(r["team"], r["number"]): r["nearby_defenders"] for r in tracking_jobs.nearby_defenders(spark, folder).collect()}
    assert got[("A", 9)] == 1


def test_nearest_opponent_ties_go_to_roster_order(spark, tmp_path):
    # B8 (roster order 7) and B2 (order 8) stand equally far from the carrier.
    rows = [track_row(1, 0, "A", 9, 500.0, 300.0, has_ball=True), track_row(1, 0, "B", 2, 600.0, 300.0),
            track_row(1, 0, "B", 8, 400.0, 300.0)]
    folder = _folder(spark, tmp_path, "tie", rows)
    r = tracking_jobs.nearest_opponent(spark, folder).collect()[0]
    assert (r["opponent_number"], r["distance"]) == (8, 100.0)


def test_pass_options_forward_and_fallback(spark, tmp_path):
    rows = home_frame(frame_id=0, carrier=("A", 14)) + home_frame(frame_id=1, carrier=("A", 9))
    folder = _folder(spark, tmp_path, "options", rows)
    opts = tracking_jobs.pass_options(spark, folder).collect()
    f0 = sorted((r["option_number"], r["fallback"]) for r in opts if r["frame_id"] == 0)
    f1 = sorted(r["option_number"] for r in opts if r["frame_id"] == 1)
    assert f0 == [(9, False), (16, False), (20, False)]  # A5 stands 150 behind
    assert f1 == [5, 14, 16, 20] and all(r["fallback"] for r in opts if r["frame_id"] == 1)


def test_twenty_behind_is_not_forward(spark, tmp_path):
    rows = [track_row(1, 0, "A", 9, 500.0, 300.0, has_ball=True), track_row(1, 0, "A", 5, 480.0, 300.0),
            track_row(1, 0, "A", 7, 481.0, 300.0)]
    folder = _folder(spark, tmp_path, "behind", rows)
    got = {r["option_number"]: r["is_forward"] for r in tracking_jobs.pass_options(spark, folder).collect()}
    assert got == {7: True}


def test_interceptor_point_and_player(spark, tmp_path):
    folder = _folder(spark, tmp_path, "intercept", home_frame(carrier=("A", 20)))
    r = tracking_jobs.pass_interceptor(spark, folder).collect()[0]
    # 55 % of the way from A20 (420, 120) to A9 (450, 350), the only forward option
    assert (r["option_number"], r["interceptor_number"]) == (9, 11)
    assert (r["point_x"], r["point_y"]) == pytest.approx((436.5, 246.5))


def test_restart_keepers_at_home(spark, tmp_path):
    folder = _folder(spark, tmp_path, "keeper", home_frame())
    got = {r["shooting_team"]: r["keeper_number"] for r in tracking_jobs.restart_keeper(spark, folder).collect()}
    assert got == {"A": 3, "B": 5}


def test_stamina_ledger_examples(spark, tmp_path):
    # moves: rest 1 s, move with the ball 1 s, move without it 2 s
    a = [track_row(1, 0, "A", 9, 100.0, 100.0, elapsed=0.0, stamina=99.5),
         track_row(1, 1, "A", 9, 100.0, 100.0, elapsed=1.0),
         track_row(1, 2, "A", 9, 110.0, 100.0, elapsed=2.0, has_ball=True),
         track_row(1, 3, "A", 9, 120.0, 100.0, elapsed=4.0)]
    b = [track_row(1, 0, "B", 3, 500.0, 100.0, elapsed=0.0, stamina=0.5),
         track_row(1, 1, "B", 3, 510.0, 100.0, elapsed=1.0, has_ball=True),
         track_row(1, 2, "B", 3, 510.0, 100.0, elapsed=2.0)]
    folder = _folder(spark, tmp_path, "ledger", a + b)
    got = {(r["team"], r["frame_id"]): r["stamina_ledger"] for r in tracking_jobs.stamina_ledger(spark, folder).collect()}
    assert [round(got[("A", f)], 6) for f in range(4)] == [99.5, 100.0, 99.1, 98.26]
    assert [round(got[("B", f)], 6) for f in range(3)] == [0.5, 0.0, 1.4]


def _long_track(n=40):
    rows = []
    for f in range(n):
        x = 100.0 + (f // 3) * 7.0  # moves every third frame, rests in between
        rows.append(track_row(1, f, "A", 9, x, 200.0, elapsed=f * 1.5, stamina=30.0 if f == 0 else 80.0,
                              has_ball=(f % 4 == 0)))
        rows.append(track_row(1, f, "B", 3, 900.0 - f * 3.0, 300.0, elapsed=f * 1.5, stamina=None))
    return rows


@pytest.mark.parametrize("chunk", [1, 3, 7])
def test_chunked_scans_equal_one_chunk(spark, tmp_path, chunk):
    """Cutting a player's track into many chunks (the path a hot key takes) changes no value."""
    folder = _folder(spark, tmp_path, f"long{chunk}", _long_track())
    placed = clean.placed_tracking(spark.read.parquet(f"{folder}/tracking.parquet"), by_frame=False)
    one = sorted(map(tuple, tk.stamina_ledger(placed).collect()))
    many = sorted(map(tuple, tk.stamina_ledger(placed, chunk_size=chunk).collect()))
    assert [r[:5] for r in one] == [r[:5] for r in many]
    assert all(abs(a[5] - b[5]) < 1e-9 for a, b in zip(one, many))
    d1 = sorted(map(tuple, tk.distance_covered(placed).collect()))
    d2 = sorted(map(tuple, tk.distance_covered(placed, chunk_size=chunk).collect()))
    assert [r[:4] for r in d1] == [r[:4] for r in d2] and all(abs(a[4] - b[4]) < 1e-9 for a, b in zip(d1, d2))
    lu = spark.read.parquet(f"{folder}/lineups.parquet")
    uniq = clean.unique_tracking(spark.read.parquet(f"{folder}/tracking.parquet"))
    o1 = sorted(map(tuple, tk.ball_owners(uniq, lu).collect()))
    o2 = sorted(map(tuple, tk.ball_owners(uniq, lu, chunk_size=chunk).collect()))
    assert o1 == o2


def test_as_of_matching_across_time_chunks(spark, tmp_path):
    rows = _long_track(30)
    events = [event_row(1, 1, "A", 9, "pass_completed", elapsed=0.0), event_row(1, 2, "A", 9, "carry", elapsed=10.4),
              event_row(1, 3, "A", 9, "shot_wide", elapsed=43.6), event_row(1, 4, "B", 3, "carry", elapsed=-1.0),
              event_row(1, 5, "A", None, "carry", elapsed=20.0)]
    folder = _folder(spark, tmp_path, "asof", rows, events=events)
    ev = clean.accepted_events(spark.read.parquet(f"{folder}/match_events.parquet"))
    placed = clean.placed_tracking(spark.read.parquet(f"{folder}/tracking.parquet"))
    for width in (3600.0, 2.0, 0.5):
        got = {r["seq"]: r["frame_id"] for r in tk.latest_row_at_or_before(
            ev, placed.select(*clean.TRACKING_KEY, "elapsed"), chunk_seconds=width).collect()}
        assert got == {1: 0, 2: 6, 3: 29, 4: None, 5: None}, width
    sit = {r["seq"]: r for r in match_situation_jobs.situation_at_event(spark, folder).collect()}
    assert sit[2]["frame_id"] == 6 and sit[4]["stamina"] is None


def test_duplicate_carriers_and_unknown_players(spark, tmp_path):
    rows = home_frame(carrier=("A", 9)) + [track_row(1, 0, "B", 99, 600.0, 300.0, has_ball=True)]
    lineups = home_lineups() + [lineup_row(2, "A", 1, 0)]
    folder = _folder(spark, tmp_path, "two", rows, lineups=lineups)
    owner = tracking_jobs.ball_owner(spark, folder).collect()[0]
    assert (owner["owner_team"], owner["owner_number"], owner["loose"], owner["changed"]) == ("A", 9, False, None)
    sits = tracking_jobs.build_situations(spark, folder).collect()
    assert sorted((r["team"], r["number"]) for r in sits) == [("A", 9), ("B", 99)]
    assert [r["passing_accuracy"] for r in sits if r["number"] == 99] == [None]


def test_next_event_across_time_chunks(spark):
    rows = spark.createDataFrame([(1, "A", 0.0, "r0"), (1, "A", 10.0, "r1"), (1, "A", 10.5, "r2"),
                                  (1, "A", 50.0, "r3"), (1, "B", 1.0, "r4")],
                                 "match_id long, team string, elapsed double, tag string")
    events = spark.createDataFrame([(1, "A", 10.0, 7, "carry"), (1, "A", 10.0, 6, "pass_completed"),
                                    (1, "A", 44.0, 9, "shot_wide"), (1, "B", 0.5, 1, "carry")],
                                   "match_id long, team string, elapsed double, seq long, event_type string")
    for width in (3600.0, 3.0, 0.25):
        got = {r["tag"]: (r["next"]["seq"] if r["next"] else None)
               for r in tk.next_event_at_or_after(rows, events, ["match_id", "team"], width).collect()}
        assert got == {"r0": 6, "r1": 6, "r2": 9, "r3": None, "r4": None}, width
