"""Event-log accounting: running scores, pass counters, readiness, quota conversions, statistics, results.

Rows count for the acting team in ``seq`` order per match. Recorded goals
are trusted. A side's pass counter rises at its completed passes while its
goals before the row are below its target, resets at its own goals, and
survives turnovers and the opponent's goals.

Every running quantity is a chunked running sum (``scan.running_sums``), so
a match with an unusually long log never lands in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import pitch
from ..sources import clean
from .scan import DEFAULT_CHUNK, chunk_of, running_sums

TEAM_KEY = ["match_id", "team"]


def _is(t: str):
    return F.col("event_type") == t


def is_goal():
    return _is("shot_goal")


def is_shot():
    return F.col("event_type").isin(*pitch.SHOT_TYPES)


def is_turnover():
    return F.col("event_type").isin("pass_intercepted", "shot_blocked")


def teams_in_play(events: DataFrame, setup: DataFrame) -> DataFrame:
    """(match_id, team) pairs that have a setup row or an accepted event."""
    return events.select(*TEAM_KEY).union(setup.select(*TEAM_KEY)).distinct()


def team_state(events: DataFrame, rules: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Events with the acting team's state before and after each row.

    Adds goals_before, goals_after, counted (a pass that counts), counter_before,
    counter_after, ready_before, ready_after, target_score, passes_per_goal.
    """
    ev = events.join(rules, TEAM_KEY, "left")
    ev = ev.withColumn("_goal", is_goal().cast("int"))
    ev = running_sums(ev, TEAM_KEY, "seq", {"goals_before": F.col("_goal")}, chunk_size, inclusive=False)
    ev = ev.withColumn("counted", _is("pass_completed") & (F.col("goals_before") < F.col("target_score")))
    ev = running_sums(ev, TEAM_KEY, "seq", {"_passes_before": F.col("counted").cast("int")}, chunk_size,
                      inclusive=False)
    # Counted passes at each goal, keyed by the segment that goal opens.
    at_goal = (ev.filter(is_goal())
               .select(*TEAM_KEY, (F.col("goals_before") + 1).alias("goals_before"),
                       F.col("_passes_before").alias("_segment_start")))
    ev = ev.join(at_goal, [*TEAM_KEY, "goals_before"], "left")
    counter_before = (F.col("_passes_before") - F.coalesce("_segment_start", F.lit(0))).cast("int")
    ev = ev.withColumn("counter_before", counter_before)
    ev = ev.withColumn("counter_after", F.when(is_goal(), F.lit(0))
                       .otherwise(F.col("counter_before") + F.col("counted").cast("int")).cast("int"))
    ev = ev.withColumn("goals_after", F.col("goals_before") + F.col("_goal"))
    tgt, q = F.col("target_score"), F.col("passes_per_goal")
    ev = ev.withColumn("ready_before", (F.col("goals_before") < tgt) & (F.col("counter_before") >= q))
    ev = ev.withColumn("ready_after", (F.col("goals_after") < tgt) & (F.col("counter_after") >= q))
    return ev.drop("_goal", "_passes_before", "_segment_start")


def running_score(events: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Both sides' goals at or before each event of a match."""
    sums = {"score_a": (is_goal() & (F.col("team") == "A")).cast("int"),
            "score_b": (is_goal() & (F.col("team") == "B")).cast("int")}
    return running_sums(events, ["match_id"], "seq", sums, chunk_size, inclusive=True)


def team_stats(state: DataFrame, teams: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (match_id, team) in ``teams``: goals, counted passes, shots, wide shots, turnovers; zeros kept."""
    agg = state.groupBy(*TEAM_KEY).agg(
        F.count_if(is_goal()).alias("goals"), F.count_if(F.col("counted")).alias("passes"),
        F.count_if(is_shot()).alias("shots"), F.count_if(_is("shot_wide")).alias("wide"),
        F.count_if(is_turnover()).alias("turnovers"))
    out = teams.join(rules, TEAM_KEY, "left").join(agg, TEAM_KEY, "left")
    return out.fillna(0, ["goals", "passes", "shots", "wide", "turnovers"])


def match_targets(teams: DataFrame, setup: DataFrame) -> DataFrame:
    """Per match in ``teams``: target_a and target_b (defaults for missing or invalid setups)."""
    matches = teams.select("match_id").distinct()
    both = matches.select("match_id", F.explode(F.array(F.lit("A"), F.lit("B"))).alias("team"))
    r = clean.rules_with_defaults(setup, both)
    return r.groupBy("match_id").agg(
        F.max(F.when(F.col("team") == "A", F.col("target_score"))).alias("target_a"),
        F.max(F.when(F.col("team") == "B", F.col("target_score"))).alias("target_b"))


def match_result(events: DataFrame, targets: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per match: whether and when both targets were met (first such seq; 0 for a 0-0 target) and the score then."""
    scored = running_score(events.select("match_id", "seq", "team", "event_type"), chunk_size)
    scored = scored.join(targets, "match_id")
    reached = (F.col("score_a") >= F.col("target_a")) & (F.col("score_b") >= F.col("target_b"))
    per_match = scored.groupBy("match_id").agg(
        F.min(F.when(reached, F.struct("seq", "score_a", "score_b"))).alias("first"),
        F.max_by(F.struct("score_a", "score_b"), "seq").alias("last"))
    out = targets.join(per_match, "match_id", "left")
    at_start = (F.col("target_a") <= 0) & (F.col("target_b") <= 0)
    finish_seq = F.when(at_start, F.lit(0).cast("long")).otherwise(F.col("first.seq"))
    score_a = F.when(at_start, F.lit(0)).when(F.col("first").isNotNull(), F.col("first.score_a")).otherwise(
        F.coalesce(F.col("last.score_a"), F.lit(0)))
    score_b = F.when(at_start, F.lit(0)).when(F.col("first").isNotNull(), F.col("first.score_b")).otherwise(
        F.coalesce(F.col("last.score_b"), F.lit(0)))
    return out.select("match_id", "target_a", "target_b", finish_seq.isNotNull().alias("finished"),
                      finish_seq.alias("finish_seq"), score_a.cast("bigint").alias("score_a"),
                      score_b.cast("bigint").alias("score_b"))


def action_mix(state: DataFrame) -> DataFrame:
    """Phase of the acting team before each row and the expected pass/shoot/carry shares of that phase."""
    at_target = F.col("goals_before") >= F.col("target_score")
    building = F.col("counter_before") < F.col("passes_per_goal")
    phase = F.when(at_target, "at_target").when(building, "building").otherwise("ready")
    # Expected shares per phase: pass, shoot, carry.
    shares = {"at_target": (0.58, 0.12, 0.30), "building": (0.70, 0.12, 0.18), "ready": (0.12, 0.76, 0.12)}

    def pick(i):
        return (F.when(F.col("phase") == "at_target", F.lit(shares["at_target"][i]))
                .when(F.col("phase") == "building", F.lit(shares["building"][i]))
                .otherwise(F.lit(shares["ready"][i])))

    s = state.withColumn("phase", phase)
    return s.select("match_id", "seq", "team", "event_type", "phase", pick(0).alias("pass_share"),
                    pick(1).alias("shoot_share"), pick(2).alias("carry_share"),
                    (F.col("phase") == "ready").alias("forced_shot"))


# ---- quota conversions: "N counted passes, then a shot, at most target times" ----------------------
# Per side, the state is (c, k): the pass counter (only c >= quota matters, so it is capped at the
# quota) and the conversions so far. A chunk of rows maps each entry counter to (conversions made,
# exit counter) as if the target were unlimited; the target only caps how many of those happen, and
# after the last allowed conversion nothing changes. Chunks are chained in seq order from these
# small summaries, then each chunk is replayed from its entry state.

_Q_SUMMARY = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("team", T.StringType()), ("_chunk", T.LongType()),
    ("n_conv", T.ArrayType(T.IntegerType())), ("c_exit", T.ArrayType(T.IntegerType())))])
_Q_ENTRY = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("team", T.StringType()), ("_chunk", T.LongType()),
    ("_c0", T.IntegerType()), ("_k0", T.IntegerType()))])
_Q_OUT = T.StructType([T.StructField(n, t) for n, t in (
    ("match_id", T.LongType()), ("seq", T.LongType()), ("team", T.StringType()), ("number", T.IntegerType()),
    ("converted", T.BooleanType()), ("conversion", T.IntegerType()))])


def _walk(kinds, c, k, quota, target):
    """Replay rows; yields (converted, k after) per row and returns the final (c, k)."""
    out = []
    for kind in kinds:
        conv = False
        if kind == 1 and k < target:
            c = min(quota, c + 1)
        elif kind == 2 and c >= quota and k < target:
            k += 1
            c = 0
            conv = True
        out.append((conv, k))
    return out, c, k


def _kinds(pdf):
    et = pdf["event_type"]
    return [1 if e == "pass_completed" else (2 if e in pitch.SHOT_TYPES else 0) for e in et]


def _q_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq", kind="stable")
    quota = int(pdf["passes_per_goal"].iloc[0])
    kinds = _kinds(pdf)
    n_conv, c_exit = [], []
    big = 1 << 30
    for c0 in range(quota + 1):
        _, c, k = _walk(kinds, c0, 0, quota, big)
        n_conv.append(k)
        c_exit.append(c)
    r = pdf.iloc[0]
    return pd.DataFrame([(r["match_id"], r["team"], r["_chunk"], n_conv, c_exit)],
                        columns=[f.name for f in _Q_SUMMARY.fields])


def _q_entries(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("_chunk")
    target = int(pdf["target_score"].iloc[0])
    c, k = 0, 0
    c0s, k0s = [], []
    for n_conv, c_exit in zip(pdf["n_conv"], pdf["c_exit"]):
        c0s.append(c)
        k0s.append(k)
        left = max(0, target - k)
        n = int(n_conv[c])
        if left == 0:
            pass
        elif n < left:
            k, c = k + n, int(c_exit[c])
        elif n == left and n > 0:
            # The last allowed conversion happens inside the chunk; counting stops there.
            k, c = k + n, 0
        elif n > left:
            k, c = k + left, 0
        else:
            c = int(c_exit[c])
    out = pdf[["match_id", "team", "_chunk"]].copy()
    out["_c0"] = c0s
    out["_k0"] = k0s
    return out


def _q_replay(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("seq", kind="stable")
    quota = int(pdf["passes_per_goal"].iloc[0])
    target = int(pdf["target_score"].iloc[0])
    res, _, _ = _walk(_kinds(pdf), int(pdf["_c0"].iloc[0]), int(pdf["_k0"].iloc[0]), quota, target)
    out = pdf[["match_id", "seq", "team", "number"]].copy()
    out["converted"] = [r[0] for r in res]
    out["conversion"] = pd.array([r[1] if r[0] else None for r in res], dtype="Int32")
    keep = pdf["event_type"].isin(pitch.SHOT_TYPES).to_numpy()
    return out[keep]


def quota_conversions(events: DataFrame, rules: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """For each recorded shot, whether the quota rule converts it and the conversion number."""
    ev = (events.select("match_id", "seq", "team", "number", "event_type")
          .join(rules, TEAM_KEY, "left")
          .withColumn("_chunk", chunk_of(F.col("seq"), chunk_size)))
    keys = [*TEAM_KEY, "_chunk"]
    summaries = ev.groupBy(*keys).applyInPandas(_q_summary, _Q_SUMMARY)
    per_team = summaries.join(rules, TEAM_KEY, "left")
    entries = per_team.groupBy(*TEAM_KEY).applyInPandas(_q_entries, _Q_ENTRY)
    return ev.join(entries, keys, "left").groupBy(*keys).applyInPandas(_q_replay, _Q_OUT)
