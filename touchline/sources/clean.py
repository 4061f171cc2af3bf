"""Cleaning rules shared by every job: de-duplication, normalisation, validity.

Each function is a pure DataFrame transformation. The dirty inputs carry
re-delivered copies, late corrections and malformed values; these rules
decide which row stands for each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import pitch
from ..functions.formulas import FEATURES, placed
from ..operators.scan import DEFAULT_CHUNK, chunk_of

TRACKING_KEY = ["match_id", "frame_id", "team", "number"]
FRAME_KEY = ["match_id", "frame_id"]
PLAYER_KEY = ["match_id", "team", "number"]
EVENT_KEY = ["match_id", "seq"]
SETUP_KEY = ["match_id", "team"]
TRACK_CHUNK = "track_chunk"


def strip_ws(c):
    """Trim white space of any kind (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _earliest_by(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """One whole row per key: the smallest ``order_col``.

    Ties go to the most complete row (fewest nulls, column by column), then
    the smallest values, so the choice never depends on file order and
    columns of different rows are never mixed.
    """
    rest = [c for c in df.columns if c not in key and c != order_col]
    ranked = [F.col(order_col)] + [F.col(c).isNull().alias(f"_n_{c}") for c in rest] + [F.col(c) for c in rest]
    best = F.min(F.struct(*ranked)).alias("_b")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_b.{c}").alias(c) for c in rest + [order_col]]
                                             ).select(*df.columns)


def unique_tracking(tracking: DataFrame, by_frame: bool = True) -> DataFrame:
    """Tracking with one row per (match_id, frame_id, team, number): the earliest received.

    With ``by_frame`` the rows are first hash-partitioned on the frame key, so
    de-duplication and any later join or grouping on (match_id, frame_id)
    reuse that single shuffle. A frame holds one row per player on the pitch,
    so the frame key never concentrates data, even for a season-long feed.
    Without it they are partitioned as in ``unique_tracks``.
    """
    if not by_frame:
        return unique_tracks(tracking).select(*tracking.columns)
    return _earliest_by(tracking.repartition(*FRAME_KEY), TRACKING_KEY, "received_ts")


def unique_tracks(tracking: DataFrame, owner: list[str] = PLAYER_KEY) -> DataFrame:
    """``unique_tracking`` for work along each player's track, with the column ``track_chunk``.

    Rows are shuffled once, by player and chunk of frames. De-duplication leaves them
    sorted by frame there, so windows over a player's chunk need no further shuffle or sort.
    With ``match_id`` as ``owner``, a match's chunk is kept together, as a table stored by match needs it.
    """
    key = [*owner, TRACK_CHUNK]
    rows = tracking.withColumn(TRACK_CHUNK, chunk_of(F.col("frame_id"), DEFAULT_CHUNK)).repartition(*key)
    return _earliest_by(rows, [*key, *[c for c in PLAYER_KEY if c not in owner], "frame_id"], "received_ts")


def placed_tracking(tracking: DataFrame, by_frame: bool = True) -> DataFrame:
    """De-duplicated tracking rows whose position lies on the pitch."""
    t = unique_tracking(tracking, by_frame)
    return t.filter(placed(F.col("x"), F.col("y")))



def normalised_event_type(c="event_type"):
    return F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))


def known_action() -> Column:
    """True for rows whose action name, trimmed and lower-cased, is an accepted one; false for null names."""
    return F.coalesce(normalised_event_type().isin(*pitch.EVENT_TYPES), F.lit(False))


def accepted_events(events: DataFrame) -> DataFrame:
    """Events with a known action (after trimming and lower-casing), one row per (match_id, seq).

    Repeats of a (match_id, seq) keep the earliest received_ts.
    """
    ev = events.withColumn("event_type", normalised_event_type())
    ev = ev.filter(F.col("event_type").isin(*pitch.EVENT_TYPES))
    return _earliest_by(ev, EVENT_KEY, "received_ts")


def passes_with_details(accepted: DataFrame, details: DataFrame, kind: str = "left") -> DataFrame:
    """The passes of ``accepted_events``, completed or intercepted, with their details row; copies of that count once."""
    passes = accepted.filter(F.col("event_type").isin(*pitch.PASS_TYPES))
    return passes.join(details.dropDuplicates(EVENT_KEY), EVENT_KEY, kind)


def normalised_role(c="role"):
    """Canonical role spelling, or 'Unknown' for empty, null or unrecognised text."""
    r = F.lower(strip_ws(F.col(c)))
    expr = F.lit("Unknown")
    for role in reversed(pitch.ROLES):
        expr = F.when(r == role.lower(), F.lit(role)).otherwise(expr)
    return F.coalesce(expr, F.lit("Unknown"))


def unique_lineups(lineups: DataFrame) -> DataFrame:
    """One row per (match_id, team, number); the smaller roster_order wins; roles normalised."""
    lu = lineups.withColumn("role", normalised_role())
    best = F.min(F.struct("roster_order", "role", "home_x", "home_y", "passing_accuracy")).alias("b")
    return (lu.groupBy(*PLAYER_KEY).agg(best)
            .select(*PLAYER_KEY, "b.roster_order", "b.role", "b.home_x", "b.home_y", "b.passing_accuracy"))


def latest_setup_versions(setup: DataFrame) -> DataFrame:
    """Alias of the winning-version rule, for merging batches of setup rows."""
    return _latest_setup(setup)


def valid_setup():
    return _valid_setup()


def _latest_setup(setup: DataFrame) -> DataFrame:
    """The winning version per (match_id, team): latest updated_ts, then larger target, then larger quota.

    Nulls order lowest inside the struct, so a null target or quota loses ties.
    """
    best = F.max(F.struct("updated_ts", "target_score", "passes_per_goal", "match_seconds", "kickoff_ts")).alias("b")
    return (setup.groupBy(*SETUP_KEY).agg(best)
            .select(*SETUP_KEY, "b.target_score", "b.passes_per_goal", "b.match_seconds",
                    "b.kickoff_ts", "b.updated_ts"))


def _valid_setup(c_target="target_score", c_quota="passes_per_goal"):
    return F.col(c_target).isNotNull() & (F.col(c_target) >= 0) & F.coalesce(F.col(c_quota) >= 1, F.lit(False))


def current_setup(setup: DataFrame) -> DataFrame:
    """Valid current rules per (match_id, team); a null match length becomes 120 s."""
    latest = _latest_setup(setup)
    return (latest.filter(_valid_setup())
            .withColumn("match_seconds", F.coalesce("match_seconds", F.lit(pitch.DEFAULT_MATCH_SECONDS)))
            .select(*SETUP_KEY, "target_score", "passes_per_goal", "match_seconds", "kickoff_ts", "updated_ts"))



def clock_lengths(setup: DataFrame) -> DataFrame:
    """Per (match_id, team), match_seconds of the latest setup row, valid or not (may be null)."""
    return _latest_setup(setup).select(*SETUP_KEY, "match_seconds")


def rules_with_defaults(setup: DataFrame, teams: DataFrame) -> DataFrame:
    """Rules for every (match_id, team) in ``teams``: the valid setup, else the defaults.

    Defaults: target 2 for A, 1 for B, 4 passes per goal.
    """
    cur = current_setup(setup).select(*SETUP_KEY, "target_score", "passes_per_goal")
    default_target = F.when(F.col("team") == "A", F.lit(pitch.DEFAULT_TARGET["A"])).otherwise(
        F.lit(pitch.DEFAULT_TARGET["B"]))
    return (teams.select(*SETUP_KEY).join(cur, SETUP_KEY, "left")
            .select(*SETUP_KEY,
                    F.coalesce("target_score", default_target).alias("target_score"),
                    F.coalesce("passes_per_goal", F.lit(pitch.DEFAULT_PASSES_PER_GOAL)).alias("passes_per_goal")))


def unique_situations(situations: DataFrame) -> DataFrame:
    """One row per situation_id (rows sharing an id are copies)."""
    return situations.dropDuplicates(["situation_id"])


def clean_features(df: DataFrame) -> DataFrame:
    """Features with NaN turned to null (nearby_defenders and match_minute stay integers)."""
    out = df
    for f in FEATURES:
        c = F.col(f)
        if f in ("nearby_defenders", "match_minute"):
            out = out.withColumn(f, c)
        else:
            out = out.withColumn(f, F.when(~F.isnan(c), c))
    return out


def features_complete():
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def latest_predictions(log: DataFrame) -> DataFrame:
    """One logged prediction per (situation_id, model_id).

    The latest scored_ts wins; ties go to the smaller pred_pass_success, a
    number before NaN before null.
    """
    p = F.col("pred_pass_success")
    kind = F.when(p.isNull(), F.lit(0)).when(F.isnan(p), F.lit(1)).otherwise(F.lit(2))
    neg = F.when(kind == 2, -p).otherwise(F.lit(0.0))
    best = F.max(F.struct(F.col("scored_ts"), kind.alias("k"), neg.alias("n"),
                          "pred_pass_success", "pred_goal_probability", "pred_fatigue_risk")).alias("b")
    return (log.groupBy("situation_id", "model_id").agg(best)
            .select("situation_id", "model_id", F.col("b.scored_ts").alias("scored_ts"),
                    "b.pred_pass_success", "b.pred_goal_probability", "b.pred_fatigue_risk"))
