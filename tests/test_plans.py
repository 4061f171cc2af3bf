"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python in the jobs."""

import io
import contextlib

import pytest

from touchline.plans import event_jobs, match_situation_jobs, model_log_jobs, situation_jobs, tracking_jobs

JOBS = [tracking_jobs.nearby_defenders, tracking_jobs.nearest_opponent, tracking_jobs.pass_interceptor,
        tracking_jobs.restart_keeper, tracking_jobs.build_situations, tracking_jobs.ball_owner,
        tracking_jobs.stamina_ledger, event_jobs.passes_since_goal, event_jobs.team_stats,
        match_situation_jobs.situation_at_event, match_situation_jobs.possession_spells,
        model_log_jobs.evaluate_prediction_log, situation_jobs.strategy_by_pressure, situation_jobs.feature_drift]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pair_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(situation_jobs.strategy_by_pressure(spark, sf0001))
    assert "ReadSchema: struct<situation_id:bigint,stamina:double,distance_goal:double,nearby_defenders:int," \
           "passing_accuracy:double,match_minute:int>" in plan


def test_tracking_is_shuffled_once_for_frame_work(spark, sf0001):
    plan = _plan(tracking_jobs.nearby_defenders(spark, sf0001))
    # tree lines read "Exchange (n)"; the detail section lists the same node again as "(n) Exchange"
    assert plan.count("Exchange (") == 1


@pytest.mark.parametrize("job", [tracking_jobs.stamina_ledger, tracking_jobs.fatigue_alerts], ids=lambda j: j.__name__)
def test_ledger_runs_down_sorted_rows_without_a_call_per_player(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_distances_and_owners_do_not_carry_every_row_along(spark, sf0001):
    assert "Join" not in _plan(tracking_jobs.distance_covered(spark, sf0001))
    assert "collect_list" not in _plan(tracking_jobs.ball_owner(spark, sf0001))
