"""Jobs over player tracking: pitch geometry, possession, pressure, passing options, distance and stamina."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions import pitch
from ..operators import frames as fr
from ..operators import tracking as tk
from ..operators.quantiles import approx_quantiles
from ..sources import clean
from ..sources.tables import Tables

KEY = clean.TRACKING_KEY


def _placed(spark, data_dir):
    return clean.placed_tracking(Tables(spark, data_dir).tracking)


def _frames(spark, data_dir, extra=()):
    t = Tables(spark, data_dir)
    rows = fr.with_roster_order(clean.placed_tracking(t.tracking), t.lineups)
    return fr.frames(rows, extra)


def distance_from_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance along the pitch to the attacked goal line, scaled to 1..55, per placed row."""
    p = _placed(spark, data_dir)
    return p.select(*KEY, fx.distance_from_goal(F.col("x"), F.col("team")).alias("distance_goal"))


def enrich_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every de-duplicated tracking row with line-up details, side name, attack direction and side rules."""
    t = Tables(spark, data_dir)
    rows = clean.unique_tracking(t.tracking).select(*KEY, "x", "y")
    rows = tk.with_lineup(rows, t.lineups)
    rules = clean.current_setup(t.match_setup).select(*clean.SETUP_KEY, "target_score", "passes_per_goal")
    rows = rows.join(rules, clean.SETUP_KEY, "left")
    return rows.select(*KEY, "x", "y", "roster_order", "role", "passing_accuracy",
                       fx.team_name(F.col("team")).alias("team_name"),
                       fx.attack_direction(F.col("team")).alias("attack_direction"),
                       "target_score", "passes_per_goal")


def nearby_defenders(spark: SparkSession, data_dir: str, radius: float = pitch.PRESSURE_RADIUS) -> DataFrame:
    """Opponents within the pressure radius of every placed row, zeros kept."""
    frame_rows = fr.frames(_placed(spark, data_dir))
    return fr.nearby_defenders(frame_rows, radius)


def nearest_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest opponent of every ball carrier row."""
    return fr.nearest_opponent(_frames(spark, data_dir))


def pass_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing options of every carrier row: forward teammates, else all teammates."""
    po = fr.pass_options(fr.frames(_placed(spark, data_dir)))
    return po.select(*clean.FRAME_KEY, F.col("p.team").alias("team"), F.col("p.number").alias("number"),
                     F.col("opt.number").alias("option_number"), F.col("opt.is_forward").alias("is_forward"),
                     "fallback")


def pass_interceptor(spark: SparkSession, data_dir: str, t: float = pitch.INTERCEPT_T) -> DataFrame:
    """The opponent nearest the point 55% along each (carrier, option) pass."""
    return fr.pass_interceptors(_frames(spark, data_dir), t)


def restart_keeper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame and shooting side, the opponent nearest the pitch's long axis."""
    return fr.restart_keepers(_frames(spark, data_dir))


def situations_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tk.player_features(clean.placed_tracking(t.tracking), t.lineups, t.match_setup)


def build_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model features of every ball carrier's placed tracking row."""
    feats = situations_of_rows(spark, data_dir)
    return (feats.filter(F.coalesce(F.col("has_ball"), F.lit(False)))
            .select(*KEY, *tk.SITUATION_COLS))


def ball_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner or loose ball per frame, and whether ownership changed since the match's previous frame."""
    t = Tables(spark, data_dir)
    return tk.ball_owners(clean.unique_tracking(t.tracking), t.lineups)


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each match's frames owned by each side present in its tracking."""
    t = Tables(spark, data_dir)
    uniq = clean.unique_tracking(t.tracking)
    owners = tk.ball_owners(uniq, t.lineups)
    per_match = owners.groupBy("match_id").agg(F.count(F.lit(1)).alias("frames"))
    owned = (owners.filter(~F.col("loose")).groupBy("match_id", F.col("owner_team").alias("team"))
             .agg(F.count(F.lit(1)).alias("owned_frames")))
    teams = uniq.select("match_id", "team").distinct()
    out = (teams.join(per_match, "match_id").join(owned, ["match_id", "team"], "left")
           .fillna(0, ["owned_frames"]))
    return out.select("match_id", "team", F.col("owned_frames").cast("bigint"), "frames",
                      (F.col("owned_frames") / F.col("frames")).alias("share"))


def pressure_on_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and side: carrier rows and the defensive pressure they faced."""
    sit = build_situations(spark, data_dir)
    return sit.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("carrier_rows"),
        F.avg("nearby_defenders").alias("avg_defenders"),
        F.count_if(F.col("nearby_defenders") >= 3).alias("high_pressure_rows"),
        F.max("nearby_defenders").alias("max_defenders"))


def pass_option_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and side: carriers, mean passing options, and how often none was forward."""
    oc = fr.option_counts(fr.frames(_placed(spark, data_dir)))
    agg = oc.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("carrier_rows"), F.avg("options").alias("avg_options"),
        F.count_if(F.col("fallback")).alias("fallback_rows"))
    return agg.withColumn("forward_share", F.lit(1.0) - F.col("fallback_rows") / F.col("carrier_rows"))


def distance_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance run per player and match from consecutive placed positions."""
    placed = clean.placed_tracking(Tables(spark, data_dir).tracking, by_frame=False)
    return tk.distance_covered(placed)


def _ledger(spark, data_dir, keep):
    tracking = Tables(spark, data_dir).tracking
    placed = clean.unique_tracks(tracking).filter(fx.placed(F.col("x"), F.col("y")))
    return tk.stamina_ledger(placed, keep=keep, recorded=tracking)


def stamina_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running stamina of each placed row from observed movement, with a tired flag."""
    led = _ledger(spark, data_dir, keep=())
    return led.select(*KEY, "stamina_ledger", (F.col("stamina_ledger") < F.lit(pitch.TIRED_BELOW)).alias("tired"))


def fatigue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row at which each player's running stamina is below the tired threshold."""
    return first_tired(_ledger(spark, data_dir, keep=("elapsed",)))


def first_tired(ledger: DataFrame) -> DataFrame:
    tired = ledger.filter(F.col("stamina_ledger") < F.lit(pitch.TIRED_BELOW))
    first = tired.groupBy(*clean.PLAYER_KEY).agg(
        F.min(F.struct("frame_id", "elapsed", "stamina_ledger")).alias("f"))
    return first.select(*clean.PLAYER_KEY, "f.frame_id", "f.elapsed", "f.stamina_ledger")


def stamina_quantiles_by_minute(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of recorded stamina per match minute."""
    t = Tables(spark, data_dir)
    placed = clean.placed_tracking(t.tracking, by_frame=False).select("match_id", "team", "elapsed", "stamina")
    placed = placed.filter(F.col("stamina").isNotNull() & ~F.isnan("stamina"))
    rows = tk.with_match_minute(placed, t.match_setup)
    return approx_quantiles(rows, ["match_minute"], "stamina", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, accuracy)


def pressure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, side and match minute: carrier rows, mean and peak defenders around the carrier, and rows
    under high pressure (three or more defenders), to chart pressure over a match."""
    sit = build_situations(spark, data_dir)
    return sit.groupBy("match_id", "team", "match_minute").agg(
        F.count(F.lit(1)).alias("carrier_rows"),
        F.avg("nearby_defenders").alias("avg_defenders"),
        F.max("nearby_defenders").alias("max_defenders"),
        F.count_if(F.col("nearby_defenders") >= 3).alias("high_pressure_rows"))
