"""Geometry inside one frame: pressure, nearest opponents, passing options, interceptors, restart keeper.

Tracking rows are shuffled once on the frame key (match_id, frame_id) and
gathered into one row per frame holding its players as an array. Every
measurement is then an array expression evaluated inside that frame row,
so no pair rows are emitted and no join fans out. A frame holds the players
on the pitch, so its array stays small, and a long-running match spreads
over as many frame rows as it has frames.

Ties between equally near players go to the smaller line-up roster_order,
players without one last, then the smaller shirt number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import pitch
from ..sources import clean

PLAYER_FIELDS = ("team", "number", "x", "y", "has_ball", "roster_order")
_BIG = 2147483647


def with_roster_order(tracking: DataFrame, lineups: DataFrame) -> DataFrame:
    """Attach each row's line-up roster_order (null when the player has no line-up row).

    The line-up table has ten rows per match; Spark broadcasts it when its
    measured size is under the broadcast threshold and joins by sort-merge otherwise.
    """
    lu = clean.unique_lineups(lineups).select(*clean.PLAYER_KEY, "roster_order")
    return tracking.join(lu, clean.PLAYER_KEY, "left")


def frames(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (match_id, frame_id) with ``players``: array of the frame's player structs."""
    fields = [F.col(c) if c in rows.columns else F.lit(None).cast("int").alias(c)
              for c in PLAYER_FIELDS + tuple(extra)]
    return rows.groupBy(*clean.FRAME_KEY).agg(F.collect_list(F.struct(*fields)).alias("players"))


def _dist2(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    dx = bx - ax
    dy = by - ay
    return dx * dx + dy * dy


def _tie_key(o: Column) -> Column:
    return F.coalesce(o["roster_order"], F.lit(_BIG))


def opponents_from(players: Column, px: Column, py: Column, team: Column) -> Column:
    """Struct(d, null_order, order, number, y) of every player not of ``team``; the smallest is nearest to (px, py)."""
    opponents = F.filter(players, lambda o: o["team"] != team)
    return F.transform(opponents, lambda o: F.struct(
        F.sqrt(_dist2(px, py, o["x"], o["y"])).alias("d"),
        o["roster_order"].isNull().alias("no_order"),
        _tie_key(o).alias("order"),
        o["number"].alias("number"),
        o["y"].alias("y")))


def nearest_to(players: Column, px: Column, py: Column, team: Column) -> Column:
    """The nearest of ``opponents_from``, or null."""
    return F.array_min(opponents_from(players, px, py, team))


def count_within(players: Column, px: Column, py: Column, team: Column, radius: float) -> Column:
    r2 = float(radius) * float(radius)
    return F.size(F.filter(players, lambda o: (o["team"] != team)
                           & (_dist2(px, py, o["x"], o["y"]) <= F.lit(r2))))


def per_player(frame_rows: DataFrame) -> DataFrame:
    """Explode frame rows back to one row per player, keeping the frame's array alongside."""
    return frame_rows.select(*clean.FRAME_KEY, "players", F.explode("players").alias("p"))


def nearby_defenders(frame_rows: DataFrame, radius: float = pitch.PRESSURE_RADIUS) -> DataFrame:
    """Opponents within ``radius`` (inclusive) of every player in every frame; zeros kept.

    Counts are computed inside the frame row and only the small per-player
    results are exploded, so the frame array is never copied per player.
    """
    players = F.col("players")
    counted = F.transform(players, lambda p: F.struct(
        p["team"].alias("team"), p["number"].alias("number"),
        count_within(players, p["x"], p["y"], p["team"], radius).alias("nearby_defenders")))
    out = frame_rows.select(*clean.FRAME_KEY, F.explode(counted).alias("r"))
    return out.select(*clean.FRAME_KEY, "r.team", "r.number", "r.nearby_defenders")


def carriers(frame_rows: DataFrame) -> DataFrame:
    """Carrier rows (has_ball true) with their frame's players array.

    Ball holders are picked inside the array before exploding, so only they
    (usually one per frame) carry a copy of the frame's players.
    """
    holders = F.filter(F.col("players"), lambda p: F.coalesce(p["has_ball"], F.lit(False)))
    return frame_rows.select(*clean.FRAME_KEY, "players", F.explode(holders).alias("p"))


def nearest_opponent(frame_rows: DataFrame) -> DataFrame:
    """For each carrier row: the nearest opponent's number and distance (null without opponents)."""
    c = carriers(frame_rows)
    p = F.col("p")
    near = nearest_to(F.col("players"), p["x"], p["y"], p["team"])
    return c.select(*clean.FRAME_KEY, p["team"].alias("team"), p["number"].alias("number"),
                    near["number"].alias("opponent_number"), near["d"].alias("distance"))


def _options(players: Column, p: Column, tolerance: float) -> Column:
    direction = F.when(p["team"] == "A", F.lit(1.0)).when(p["team"] == "B", F.lit(-1.0))
    mates = F.filter(players, lambda o: (o["team"] == p["team"]) & (o["number"] != p["number"]))
    tagged = F.transform(mates, lambda o: F.struct(
        o["number"].alias("number"), o["x"].alias("x"), o["y"].alias("y"),
        F.coalesce((o["x"] - p["x"]) * direction > F.lit(-float(tolerance)), F.lit(False)).alias("is_forward")))
    forward = F.filter(tagged, lambda o: o["is_forward"])
    return F.struct(F.when(F.size(forward) > 0, forward).otherwise(tagged).alias("options"),
                    (F.size(forward) == 0).alias("fallback"))


def pass_options(frame_rows: DataFrame, tolerance: float = pitch.FORWARD_TOLERANCE) -> DataFrame:
    """One row per (carrier, option): forward teammates, or all teammates when none is forward."""
    c = carriers(frame_rows)
    opts = c.select(*clean.FRAME_KEY, "players", "p", _options(F.col("players"), F.col("p"), tolerance).alias("o"))
    return opts.select(*clean.FRAME_KEY, "players", "p", F.col("o.fallback").alias("fallback"),
                       F.explode("o.options").alias("opt"))


def option_counts(frame_rows: DataFrame, tolerance: float = pitch.FORWARD_TOLERANCE) -> DataFrame:
    """Per carrier row: number of options and whether none was forward (no teammates counts as none)."""
    c = carriers(frame_rows)
    o = _options(F.col("players"), F.col("p"), tolerance)
    return c.select(*clean.FRAME_KEY, F.col("p.team").alias("team"), F.col("p.number").alias("number"),
                    F.size(o["options"]).alias("options"), o["fallback"].alias("fallback"))


def pass_interceptors(frame_rows: DataFrame, t: float = pitch.INTERCEPT_T,
                      tolerance: float = pitch.FORWARD_TOLERANCE) -> DataFrame:
    """For each (carrier, option), the opponent nearest the point ``t`` along the pass."""
    po = pass_options(frame_rows, tolerance)
    p, o = F.col("p"), F.col("opt")
    px = p["x"] + F.lit(float(t)) * (o["x"] - p["x"])
    py = p["y"] + F.lit(float(t)) * (o["y"] - p["y"])
    with_point = po.select(*clean.FRAME_KEY, "players", "p", "opt", px.alias("point_x"), py.alias("point_y"))
    near = nearest_to(F.col("players"), F.col("point_x"), F.col("point_y"), p["team"])
    return with_point.select(*clean.FRAME_KEY, p["team"].alias("team"), p["number"].alias("number"),
                             o["number"].alias("option_number"), "point_x", "point_y",
                             near["number"].alias("interceptor_number"), near["d"].alias("interceptor_distance"))


def restart_keepers(frame_rows: DataFrame, centre_y: float = pitch.CENTRE_Y) -> DataFrame:
    """Per frame and shooting side, the opponent nearest the long axis y = centre_y."""
    sides = F.array(F.lit("A"), F.lit("B"))
    fr = frame_rows.select(*clean.FRAME_KEY, "players", F.explode(sides).alias("shooting_team"))
    opponents = F.filter(F.col("players"), lambda o: o["team"] != F.col("shooting_team"))
    keyed = F.transform(opponents, lambda o: F.struct(
        F.abs(o["y"] - F.lit(float(centre_y))).alias("d"), o["roster_order"].isNull().alias("no_order"),
        _tie_key(o).alias("order"), o["number"].alias("number"), o["y"].alias("y")))
    best = F.array_min(keyed)
    return (fr.select(*clean.FRAME_KEY, "shooting_team", best.alias("k"))
            .filter(F.col("k").isNotNull())
            .select(*clean.FRAME_KEY, "shooting_team", F.col("k.number").alias("keeper_number"),
                    F.col("k.y").alias("keeper_y")))
