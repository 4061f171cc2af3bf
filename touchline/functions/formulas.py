"""Formulas of the situation model: labels, rule-based chances and clock/pitch measures.

Features: s stamina, g distance_goal, d nearby_defenders, a passing_accuracy,
m match_minute. Every formula takes the features already cleaned by
``numeric.finite`` (NaN turned to null) and yields null when an input it
uses is null. Out-of-range values are used as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import pitch
from .hashing import seeded_normal
from .numeric import all_not_null, clip, sigmoid

FEATURES = ("stamina", "distance_goal", "nearby_defenders", "passing_accuracy", "match_minute")

# Inclusive ranges the generated training features are drawn from.
TRAINING_RANGES = {
    "stamina": (35.0, 100.0),
    "distance_goal": (1.0, 55.0),
    "nearby_defenders": (0.0, 5.0),
    "passing_accuracy": (45.0, 99.0),
    "match_minute": (1.0, 90.0),
}

# Inclusive ranges a live snapshot must lie in to be valid.
VALID_RANGES = {
    "stamina": (0.0, 100.0),
    "distance_goal": (1.0, 55.0),
    "nearby_defenders": (0.0, 5.0),
    "passing_accuracy": (0.0, 100.0),
    "match_minute": (1.0, 90.0),
}

PASS_THRESHOLD = 35.0
NOISE_SD = 1.5


def pass_score(s: Column, g: Column, d: Column, a: Column, m: Column) -> Column:
    """0.36s + 0.56a - 8.7d - 0.23g - 0.055m, evaluated left to right in doubles."""
    return F.lit(0.36) * s + F.lit(0.56) * a - F.lit(8.7) * d - F.lit(0.23) * g - F.lit(0.055) * m


def pass_success(s, g, d, a, m, key: Column, seed: int = 7, noise_sd: float = NOISE_SD) -> Column:
    """1 when the noisy pass score reaches 35, else 0; null when a feature is null."""
    score = pass_score(s, g, d, a, m) + seeded_normal(key, seed, noise_sd)
    return F.when(all_not_null([s, g, d, a, m]), (score >= F.lit(PASS_THRESHOLD)).cast("int"))


def goal_probability(s, g, d, a, m) -> Column:
    v = (F.lit(2.5) + F.lit(0.015) * s + F.lit(0.011) * a - F.lit(0.11) * g
         - F.lit(0.48) * d - F.lit(0.004) * m)
    return F.when(all_not_null([s, g, d, a, m]), clip(sigmoid(v), 0.02, 0.96))


def fatigue_risk(s, g, d, m) -> Column:
    v = F.lit(1.0) - s / F.lit(100.0) + m / F.lit(132.0) + F.lit(0.04) * d + g / F.lit(500.0)
    return F.when(all_not_null([s, g, d, m]), clip(v, 0.02, 0.98))


def pass_success_chance(s, d, a) -> Column:
    """Rule-based completion chance, independent of the network."""
    v = a / F.lit(100.0) + s / F.lit(360.0) - F.lit(0.08) * d
    return F.when(all_not_null([s, d, a]), clip(v, 0.35, 0.94))


def match_minute(elapsed: Column, match_seconds: Column) -> Column:
    """Minute 1..90 of the match clock; the clock is at least 15 s, 120 s by default."""
    length = F.greatest(F.lit(pitch.MIN_MATCH_SECONDS),
                        F.coalesce(match_seconds.cast("double"), F.lit(pitch.DEFAULT_MATCH_SECONDS)))
    minute = F.floor(elapsed / length * F.lit(90.0)) + F.lit(1)
    return F.least(F.lit(90), F.greatest(F.lit(1), minute)).cast("int")


def goal_x(team: Column) -> Column:
    return (F.when(team == "A", F.lit(pitch.GOAL_X["A"]))
            .when(team == "B", F.lit(pitch.GOAL_X["B"])))


def attack_direction(team: Column) -> Column:
    return (F.when(team == "A", F.lit(pitch.ATTACK_DIRECTION["A"]))
            .when(team == "B", F.lit(pitch.ATTACK_DIRECTION["B"])))


def team_name(team: Column) -> Column:
    return F.when(team == "A", F.lit(pitch.TEAM_NAME["A"])).when(team == "B", F.lit(pitch.TEAM_NAME["B"]))


def distance_from_goal(x: Column, team: Column) -> Column:
    """Distance along x to the attacked goal line, scaled from 990 px to 55 and clipped to 1..55."""
    return clip(F.abs(goal_x(team) - x) / F.lit(pitch.PITCH_LENGTH) * F.lit(55.0), 1.0, 55.0)


def pitch_cell(x: Column, y: Column) -> tuple[Column, Column]:
    """(cell_x, cell_y) of a position on the pitch. A shared edge belongs to the larger cell, a far edge to the last one."""
    cell_x = F.floor((x - F.lit(pitch.PITCH_X_MIN)) / F.lit(pitch.CELL_WIDTH))
    cell_y = F.floor((y - F.lit(pitch.PITCH_Y_MIN)) / F.lit(pitch.CELL_HEIGHT))
    return (F.least(F.lit(pitch.CELLS_X - 1), cell_x).cast("int"), F.least(F.lit(pitch.CELLS_Y - 1), cell_y).cast("int"))


def placed(x: Column, y: Column) -> Column:
    """A position inside the pitch rectangle (both coordinates present)."""
    return (x.isNotNull() & y.isNotNull()
            & x.between(pitch.PITCH_X_MIN, pitch.PITCH_X_MAX)
            & y.between(pitch.PITCH_Y_MIN, pitch.PITCH_Y_MAX))
