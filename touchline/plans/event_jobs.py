"""Jobs over the match event log: scores, pass counters, statistics, results and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..operators import events as evx
from ..session import run_dir
from ..sources import clean
from ..sources.sinks import write_table
from ..sources.tables import Tables

REPORT_COLS = ["match_id", "team", "target_score", "passes_per_goal", "goals", "passes", "shots", "wide",
               "turnovers", "finished", "finish_seq"]


def _events(spark, data_dir):
    t = Tables(spark, data_dir)
    return clean.accepted_events(t.match_events), t.match_setup


def _state(events: DataFrame, setup: DataFrame) -> DataFrame:
    rules = clean.rules_with_defaults(setup, events.select(*evx.TEAM_KEY).distinct())
    return evx.team_state(events, rules)


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' score and the scoreline after each accepted event."""
    ev, _ = _events(spark, data_dir)
    sc = evx.running_score(ev.select("match_id", "seq", "team", "event_type"))
    return sc.select("match_id", "seq", "team", "event_type", F.col("score_a").cast("bigint"),
                     F.col("score_b").cast("bigint"),
                     F.concat_ws("-", F.col("score_a").cast("string"), F.col("score_b").cast("string")).alias("scoreline"))


def passes_since_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acting side's pass counter and readiness to score, before and after each event."""
    ev, setup = _events(spark, data_dir)
    st = _state(ev, setup)
    return st.select("match_id", "seq", "team", "counter_before", "counter_after", "ready_before", "ready_after")


def quota_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which recorded shots the 'N counted passes, then a shot, at most target times' rule converts."""
    ev, setup = _events(spark, data_dir)
    rules = clean.rules_with_defaults(setup, ev.select(*evx.TEAM_KEY).distinct())
    return evx.quota_conversions(ev, rules)


def report(events: DataFrame, setup: DataFrame) -> DataFrame:
    """Per (match_id, team) with a setup row or an accepted event: rules, counts and the match's finish."""
    teams = evx.teams_in_play(events, setup)
    rules = clean.rules_with_defaults(setup, teams)
    stats = evx.team_stats(evx.team_state(events, rules), teams, rules)
    result = evx.match_result(events, evx.match_targets(teams, setup))
    out = stats.join(result.select("match_id", "finished", "finish_seq"), "match_id", "left")
    return out.select(*[F.col(c).cast("bigint") if c in ("goals", "passes", "shots", "wide", "turnovers") else F.col(c)
                        for c in REPORT_COLS])


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted passes, shots, wide shots and turnovers per match and side, zeros kept."""
    ev, setup = _events(spark, data_dir)
    return report(ev, setup).select("match_id", "team", "passes", "shots", "wide", "turnovers")


def match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when both targets were met in each match, and the score then."""
    ev, setup = _events(spark, data_dir)
    teams = evx.teams_in_play(ev, setup)
    return evx.match_result(ev, evx.match_targets(teams, setup))


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event tagged with its side's phase and expected pass, shoot and carry shares."""
    ev, setup = _events(spark, data_dir)
    return evx.action_mix(_state(ev, setup))


def match_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-side match report, written as a table partitioned by match and read back."""
    ev, setup = _events(spark, data_dir)
    path = out_dir or f"{run_dir(spark, 'match_report')}/match_report"
    return write_table(report(ev, setup), path, partition_by=["match_id"])


def match_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event's match minute from the acting side's clock length."""
    ev, setup = _events(spark, data_dir)
    lengths = clean.clock_lengths(setup)
    rows = ev.join(lengths, clean.SETUP_KEY, "left")
    return rows.select("match_id", "seq", "elapsed",
                       fx.match_minute(F.col("elapsed"), F.col("match_seconds")).alias("match_minute"))
