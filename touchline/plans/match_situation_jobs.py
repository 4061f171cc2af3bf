"""Jobs that give recorded events and possession spells the situation of the player on the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions import pitch
from ..operators import frames as fr
from ..operators import tracking as tk
from ..operators.network import OUTPUTS, add_predictions, load_network
from ..operators.scan import carry_forward, with_previous
from ..session import run_dir
from ..sources import clean
from ..sources.sinks import write_table
from ..sources.tables import Tables
from .model_jobs import DEFAULT_MODEL

FEATURES = tk.SITUATION_COLS


def only_frames(placed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Placed rows of the frames listed in ``wanted`` (match_id, frame_id), a left semi join."""
    return placed.join(wanted.select(*clean.FRAME_KEY).distinct(), clean.FRAME_KEY, "left_semi")


def events_with_situations(events: DataFrame, tracking: DataFrame, lineups: DataFrame,
                           setup: DataFrame) -> DataFrame:
    """Each event with its actor's latest placed row at or before it (frame_id) and that row's five features."""
    return events_with_placed_rows(events, clean.placed_tracking(tracking), lineups, setup)


def events_with_placed_rows(events: DataFrame, placed: DataFrame, lineups: DataFrame, setup: DataFrame) -> DataFrame:
    """``events_with_situations`` over tracking that is clean already."""
    matched = tk.latest_row_at_or_before(events, placed.select(*clean.TRACKING_KEY, "elapsed"))
    frames_needed = matched.filter(F.col("frame_id").isNotNull())
    feats = tk.player_features(only_frames(placed, frames_needed), lineups, setup)
    feats = feats.select(*clean.TRACKING_KEY, *FEATURES)
    return matched.join(feats, clean.TRACKING_KEY, "left")


def situation_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event with its actor's latest measured situation at or before the event time."""
    t = Tables(spark, data_dir)
    ev = clean.accepted_events(t.match_events)
    out = events_with_situations(ev, t.tracking, t.lineups, t.match_setup)
    return out.select("match_id", "seq", "frame_id", *FEATURES)


def shot_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blocked shot, the opponent nearest the shooter in the shooter's matched frame."""
    t = Tables(spark, data_dir)
    ev = clean.accepted_events(t.match_events).filter(F.col("event_type") == "shot_blocked")
    placed = clean.placed_tracking(t.tracking)
    matched = tk.latest_row_at_or_before(ev, placed.select(*clean.TRACKING_KEY, "elapsed"))
    rows = fr.with_roster_order(only_frames(placed, matched.filter(F.col("frame_id").isNotNull())), t.lineups)
    pp = fr.per_player(fr.frames(rows)).select(*clean.FRAME_KEY, F.col("p.team").alias("team"),
                                                F.col("p.number").alias("number"), "players", "p")
    hit = matched.join(pp, clean.TRACKING_KEY, "left")
    near = fr.nearest_to(F.col("players"), F.col("p.x"), F.col("p.y"), F.col("p.team"))
    return hit.select("match_id", "seq", "frame_id", near["number"].alias("blocker_number"),
                      near["d"].alias("distance"))


def expected_goals(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per match and side: shots, goals, summed model goal probability (xg) and shots that could not be scored."""
    t = Tables(spark, data_dir)
    net = load_network(t.model_params, model_id)
    shots = clean.accepted_events(t.match_events).filter(F.col("event_type").isin(*pitch.SHOT_TYPES))
    sit = events_with_situations(shots, t.tracking, t.lineups, t.match_setup)
    scored = add_predictions(sit, net)
    g = F.col("pred_goal_probability")
    return scored.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("event_type") == "shot_goal").alias("goals"),
        F.coalesce(F.sum(g), F.lit(0.0)).alias("xg"),
        F.count_if(g.isNull()).alias("unscored_shots"))


def pass_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based pass completion chance at recorded passes against how often they were completed."""
    t = Tables(spark, data_dir)
    passes = clean.accepted_events(t.match_events).filter(
        F.col("event_type").isin("pass_completed", "pass_intercepted"))
    sit = events_with_situations(passes, t.tracking, t.lineups, t.match_setup)
    s, d, a = F.col("stamina"), F.col("nearby_defenders").cast("double"), F.col("passing_accuracy")
    sit = sit.filter(s.isNotNull() & d.isNotNull() & a.isNotNull())
    sit = sit.withColumn("chance", fx.pass_success_chance(s, d, a))
    sit = sit.withColumn("bucket", F.floor(F.col("chance") * F.lit(10.0)) / F.lit(10.0))
    return sit.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("event_type") == "pass_completed").alias("completed"),
        (F.count_if(F.col("event_type") == "pass_completed") / F.count(F.lit(1))).alias("completion_rate"),
        F.avg("chance").alias("mean_chance"))


def carrier_spells(placed: DataFrame) -> DataFrame:
    """Carrier rows with the start of their possession spell (``spell_frame``, ``spell_start``).

    A spell is a run of a match's consecutive frames (among the frames
    present) in which the same player has the ball. ``prev_elapsed`` is the
    player's time in the previous frame when the spell continues, else null.
    """
    frame_list = placed.select(*clean.FRAME_KEY).distinct()
    prev_frame = with_previous(frame_list, ["match_id"], "frame_id", ["frame_id"]).select(
        *clean.FRAME_KEY, F.col("prev.frame_id").alias("prev_frame_id"))
    carriers = (placed.filter(F.coalesce(F.col("has_ball"), F.lit(False)))
                .select(*clean.TRACKING_KEY, "elapsed"))
    c = carriers.join(prev_frame, clean.FRAME_KEY, "left")
    before = carriers.select("match_id", F.col("frame_id").alias("prev_frame_id"), "team", "number",
                             F.col("elapsed").alias("prev_elapsed"))
    c = c.join(before, ["match_id", "prev_frame_id", "team", "number"], "left")
    start = F.when(F.col("prev_elapsed").isNull(), F.struct(F.col("frame_id").alias("frame"),
                                                             F.col("elapsed").alias("elapsed")))
    c = carry_forward(c.withColumn("_start", start), clean.PLAYER_KEY, "frame_id", "_start", "_spell")
    return (c.withColumn("spell_frame", F.col("_spell.frame")).withColumn("spell_start", F.col("_spell.elapsed"))
            .drop("_start", "_spell"))


def possession_spells(spark: SparkSession, data_dir: str, interval: float = pitch.DECISION_INTERVAL) -> DataFrame:
    """One row per possession spell: who held the ball, from which frame to which, for how long, and how
    many decision moments (every ``interval`` seconds from the spell's start) it contained."""
    placed = clean.placed_tracking(Tables(spark, data_dir).tracking)
    c = _with_decisions(carrier_spells(placed), interval)
    return (c.groupBy("match_id", "team", "number", F.col("spell_frame").alias("start_frame"))
            .agg(F.max("frame_id").alias("end_frame"), F.min("elapsed").alias("start_elapsed"),
                 F.max("elapsed").alias("end_elapsed"), F.count(F.lit(1)).alias("frames"),
                 F.count_if("decision").alias("decisions"))
            .withColumn("seconds", F.col("end_elapsed") - F.col("start_elapsed")))


def _with_decisions(c: DataFrame, interval: float) -> DataFrame:
    step = F.lit(float(interval))
    ticks = F.floor((F.col("elapsed") - F.col("spell_start")) / step)
    prev_ticks = F.floor((F.col("prev_elapsed") - F.col("spell_start")) / step)
    return c.withColumn("decision", F.col("prev_elapsed").isNull() | (ticks > prev_ticks))


def decision_rows(placed: DataFrame, interval: float = pitch.DECISION_INTERVAL) -> DataFrame:
    """Carrier rows at which a decision is taken: each possession spell's first row, then the first row
    at or after every further ``interval`` seconds of the spell.

    A spell is a run of a match's consecutive frames in which the same player
    has the ball. Consecutive frames come from a chunked previous-frame scan,
    spell starts are carried forward per player by a chunked scan, so a long
    match never lands in a single task.
    """
    c = _with_decisions(carrier_spells(placed), interval)
    return c.filter(F.col("decision")).select(*clean.TRACKING_KEY)


def recommendations(tracking: DataFrame, lineups: DataFrame, setup: DataFrame, net,
                    keep_elapsed: bool = False) -> DataFrame:
    placed = clean.placed_tracking(tracking)
    decisions = decision_rows(placed)
    feats = tk.player_features(only_frames(placed, decisions), lineups, setup)
    rows = decisions.join(feats.select(*clean.TRACKING_KEY, "elapsed", *FEATURES), clean.TRACKING_KEY, "inner")
    scored = add_predictions(rows, net)
    extra = ["elapsed"] if keep_elapsed else []
    return scored.select(*clean.TRACKING_KEY, *extra, *FEATURES, *OUTPUTS, "recommended_strategy")


def decision_recommendations(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                             out_dir: str | None = None) -> DataFrame:
    """Scored situation and recommended strategy at every decision moment of recorded possession."""
    t = Tables(spark, data_dir)
    net = load_network(t.model_params, model_id)
    rec = recommendations(t.tracking, t.lineups, t.match_setup, net)
    path = out_dir or f"{run_dir(spark, 'recommendations')}/recommendations"
    return write_table(rec, path)


def advised_action(strategy):
    """The kind of action a recommendation asks for: a shot, a carry, or (for the four passing styles) a pass."""
    return (F.when(strategy == "Shoot", F.lit("shot"))
            .when(strategy == "Carry ball into space", F.lit("carry"))
            .when(strategy.isNotNull(), F.lit("pass")))


def action_of(event_type):
    return (F.when(event_type.isin(*pitch.SHOT_TYPES), F.lit("shot"))
            .when(event_type == "carry", F.lit("carry"))
            .when(event_type.isin("pass_completed", "pass_intercepted"), F.lit("pass")))


def recommendation_outcomes(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Each decision moment's advice next to what the side did next: the first accepted event of the same
    match and side at or after the decision time, its action kind, and whether it was the advised kind."""
    t = Tables(spark, data_dir)
    net = load_network(t.model_params, model_id)
    rec = recommendations(t.tracking, t.lineups, t.match_setup, net, keep_elapsed=True)
    ev = clean.accepted_events(t.match_events).select("match_id", "team", "elapsed", "seq", "number", "event_type")
    out = tk.next_event_at_or_after(rec.select(*clean.TRACKING_KEY, "elapsed", "recommended_strategy"), ev,
                                    ["match_id", "team"])
    nxt = F.col("next")
    return out.select(*clean.TRACKING_KEY, "recommended_strategy",
                      advised_action(F.col("recommended_strategy")).alias("advised_action"),
                      nxt["seq"].alias("next_seq"), nxt["number"].alias("next_number"),
                      nxt["event_type"].alias("next_event_type"),
                      action_of(nxt["event_type"]).alias("next_action"),
                      (advised_action(F.col("recommended_strategy")) == action_of(nxt["event_type"])).alias("followed"))
