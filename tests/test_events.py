"""The worked event log: counters, readiness, statistics, finish and quota conversions."""

import pytest


from touchline.operators import events as evx
from touchline.plans import event_jobs
from touchline.sources import clean

from .helpers import event_row, setup_row, write_tables

LOG = [("A", "pass_completed"), ("A", "shot_wide"), ("B", "pass_intercepted"), ("A", "pass_completed"),
       ("A", "shot_goal"), ("B", "shot_blocked"), ("A", "pass_completed"), ("A", "pass_intercepted"),
       ("B", "carry"), ("B", "pass_completed"), ("B", "shot_goal")]


def _folder(spark, tmp_path, quota_a=2, extra=()):
    events = [event_row(1, i + 1, t, 10, k) for i, (t, k) in enumerate(LOG)] + list(extra)
    setup = [setup_row(1, "A", 1, quota_a), setup_row(1, "B", 1, 1)]
    return write_tables(spark, str(tmp_path / f"data{quota_a}"), {"match_events": events, "match_setup": setup})


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("worked"))


def test_counters_and_readiness(spark, worked):
    rows = event_jobs.passes_since_goal(spark, worked).orderBy("seq").collect()
    a_after = [r["counter_after"] for r in rows if r["team"] == "A"]
    assert a_after == [1, 1, 2, 0, 0, 0]
    assert rows[3]["ready_after"] and not rows[4]["ready_after"]


def test_team_stats_and_result(spark, worked):
    stats = {r["team"]: (r["passes"], r["shots"], r["wide"], r["turnovers"])
             for r in event_jobs.team_stats(spark, worked).collect()}
    assert stats == {"A": (2, 2, 1, 1), "B": (1, 2, 0, 2)}
    res = event_jobs.match_result(spark, worked).collect()[0]
    assert (res["finished"], res["finish_seq"], res["score_a"], res["score_b"]) == (True, 11, 1, 1)


def test_running_score(spark, worked):
    rows = event_jobs.running_score(spark, worked).orderBy("seq").collect()
    assert [r["scoreline"] for r in rows][4:] == ["1-0"] * 6 + ["1-1"]


def test_quota_conversions(spark, worked, tmp_path):
    conv = [r["seq"] for r in event_jobs.quota_conversions(spark, worked).collect() if r["converted"]]
    assert sorted(conv) == [5, 11]
    one = _folder(spark, tmp_path, quota_a=1)
    conv1 = [r["seq"] for r in event_jobs.quota_conversions(spark, one).collect() if r["converted"]]
    assert sorted(conv1) == [2, 11]


def test_zero_targets_finish_before_any_event(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "zero"), {"match_setup": [setup_row(5, "A", 0, 1),
                                                                          setup_row(5, "B", 0, 1)]})
    res = event_jobs.match_result(spark, folder).collect()[0]
    assert (res["finished"], res["finish_seq"], res["score_a"], res["score_b"]) == (True, 0, 0, 0)
    report = event_jobs.match_report(spark, folder, out_dir=str(tmp_path / "rep")).collect()
    assert len(report) == 2 and all(r["goals"] == 0 and r["passes"] == 0 for r in report)


def test_counters_survive_chunk_borders(spark, tmp_path):
    """The chunked scans give the same state with chunks of two events as with one chunk."""
    folder = _folder(spark, tmp_path, quota_a=2)
    from touchline.sources.tables import Tables
    t = Tables(spark, folder)
    ev = clean.accepted_events(t.match_events)
    rules = clean.rules_with_defaults(t.match_setup, ev.select("match_id", "team").distinct())
    cols = ["seq", "goals_before", "counter_before", "counter_after", "ready_before", "ready_after"]
    big = evx.team_state(ev, rules).select(*cols).orderBy("seq").collect()
    small = evx.team_state(ev, rules, chunk_size=2).select(*cols).orderBy("seq").collect()
    assert big == small
    q_big = evx.quota_conversions(ev, rules).orderBy("seq").collect()
    q_small = evx.quota_conversions(ev, rules, chunk_size=2).orderBy("seq").collect()
    assert q_big == q_small
    s_small = evx.running_score(ev.select("match_id", "seq", "team", "event_type"), chunk_size=3)
    assert [r["score_a"] for r in s_small.orderBy("seq").collect()] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1]
