"""Pass networks, interceptors, heatmaps, player reports and the pass model on made-up matches worked out by hand."""

import pytest
from pyspark.ml import PipelineModel

from touchline.plans import pass_jobs, player_jobs, tracking_jobs

from .helpers import event_row, home_frame, home_lineups, track_row, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def details(seq, receiver=None, interceptor=None, match_id=1):
    return (match_id, seq, receiver, interceptor, 500.0, 300.0)


def test_pass_network_counts_directions_apart(spark, tmp_path):
    events = [event_row(1, i, "A", n, kind) for i, (n, kind) in enumerate([
        (9, "pass_completed"), (9, "pass_intercepted"), (5, "pass_completed"), (9, "pass_completed"),  # the last has no details
        (None, "pass_completed"), (9, "pass_completed"), (9, "carry"), (9, "PASS_completed ")])]
    folder = write_tables(spark, str(tmp_path / "network"), {"match_events": events + events[:2], "pass_details": [
        details(0, 5), details(0, 5), details(1, 5, 8), details(2, 9), details(4, 9), details(5, 9), details(6, 5), details(7, 100)]})
    assert rows(pass_jobs.pass_network(spark, folder)) == [
        (1, "A", 5, 9, 1, 1, 1.0, 0.25), (1, "A", 9, 100, 1, 1, 1.0, 0.25), (1, "A", 9, 5, 2, 1, 0.5, 0.5)]


def test_interceptor_ranks(spark, tmp_path):
    # A20 (420, 120) passes to A9 (450, 350); 55% along is (436.5, 246.5). Near it stand B11 (650, 350), then B8 (800, 200).
    tracking = home_frame(frame_id=0) + home_frame(frame_id=1, moves={("B", 3): (300.0, 300.0)})
    cuts = [(20, 9, 11), (20, 9, 8), (20, 9, None), (20, 9, 77), (20, 20, 11), (20, 77, 11), (77, 9, 11)]
    events = [event_row(1, i, "A", number, "pass_intercepted", elapsed=0.5) for i, (number, _, _) in enumerate(cuts)]
    events += [event_row(1, 7, "A", 20, "pass_intercepted", elapsed=1.0), event_row(2, 1, "B", 8, "pass_intercepted")]
    given = [details(i, receiver, cutter) for i, (_, receiver, cutter) in enumerate(cuts)] + [details(7, 9, 11)]
    folder = write_tables(spark, str(tmp_path / "cuts"), {
        "tracking": tracking, "lineups": home_lineups(), "match_events": events, "pass_details": given + given[:1]})
    # In frame 1, B3 has come nearer than B11: the ranks are 1, 2 and 2.
    assert rows(pass_jobs.interceptor_check(spark, folder)) == [
        (1, "A", 8, 3, 1, pytest.approx(1 / 3), pytest.approx(5 / 3)), (2, "B", 1, 0, 0, None, None)]


def test_heatmap_edges(spark, tmp_path):
    places = [(145.0, 630.0), (1045.0, 630.0), (55.0, 70.0), (144.9, 149.9), (145.0, 150.0), (None, None), (-999.0, 300.0)]
    tracking = [track_row(1, i, "B", 8, x, y, has_ball=None if i == 2 else i == 3) for i, (x, y) in enumerate(places)]
    folder = write_tables(spark, str(tmp_path / "heat"), {"tracking": tracking + tracking[:1]})
    assert rows(player_jobs.player_heatmap(spark, folder)) == [
        (1, "B", 8, 0, 0, 2, 1, 0.4), (1, "B", 8, 1, 1, 1, 0, 0.2), (1, "B", 8, 1, 6, 1, 0, 0.2), (1, "B", 8, 10, 6, 1, 0, 0.2)]


def test_player_report_lists_everyone_once(spark, tmp_path, odd):
    tracking = [track_row(1, f, "A", 9, 300.0 + 30 * f, 300.0, has_ball=True, stamina=24.5) for f in range(3)]
    tracking += [track_row(1, 0, "B", 50, None, None)]
    events = [event_row(1, 1, "A", 9, "pass_completed"), event_row(1, 2, "A", 9, "pass_intercepted"), event_row(1, 3, "B", 60, "shot_goal"),
              event_row(1, 4, "B", None, "shot_goal")]
    folder = write_tables(spark, str(tmp_path / "report"), {
        "tracking": tracking, "match_events": events, "lineups": home_lineups()[-1:],
        "pass_details": [details(1, 5), details(2, 5, 11), details(2, 5, 11)],
        "model_params": spark.read.parquet(f"{odd}/model_params.parquet").collect()})
    got = player_jobs.player_report(spark, folder, out_dir=str(tmp_path / "out"))
    nothing = (0, 0, 0, 0, 0, 0, 0.0, 0.0, 0, None)
    # A9 runs 30 pixels a second with the ball, which costs 0.9 a second: 24.5, 23.6.
    assert rows(got) == [
        (1, "A", 9, None, 2, 1, 0, 0, 1, 0, 0.0, 60.0, 3, 1.0), (1, "B", 11, "Striker", 0, 0, 0, 0, 0, 1, 0.0, 0.0, 0, None),
        (1, "B", 50, None, *nothing), (1, "B", 60, None, 0, 0, 1, 1, 0, 0, 0.0, 0.0, 0, None)]
    assert rows(tracking_jobs.distance_covered(spark, folder)) == [(1, "A", 9, 3, 60.0)]


def test_pass_model_never_sees_its_test_matches(spark, sf001, tmp_path):
    r = pass_jobs.train_on_recorded_passes(spark, sf001, out_dir=str(tmp_path / "model")).first()
    passes = spark.read.parquet(str(tmp_path / "model" / "passes"))
    by_match = {}
    for p in passes.collect():
        by_match.setdefault(p["match_id"], set()).add(p["held_out"])
    assert all(len(held_out) == 1 for held_out in by_match.values())
    test, training = ([p["label"] for p in passes.collect() if p["held_out"] is side] for side in (True, False))
    share = sum(training) / len(training)
    assert (r["training_passes"], r["test_passes"]) == (len(training), len(test))
    assert r["base_error"] == pytest.approx(sum((share - y) ** 2 for y in test) / len(test))
    model = PipelineModel.load(str(tmp_path / "model" / "model"))
    scored = model.transform(passes.filter("held_out")).collect()
    assert r["model_error"] == pytest.approx(sum((p["probability"][1] - p["label"]) ** 2 for p in scored) / len(test))
    assert r["model_error"] <= r["base_error"] + 0.02


def test_pass_model_without_passes(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "none"), {})
    assert tuple(pass_jobs.train_on_recorded_passes(spark, folder).first()) == (0, 0, None, None, None)
