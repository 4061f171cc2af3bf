"""The tactical recommendation: an ordered list of six rules, first match wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import all_not_null

# The six recommendations, in rule order.
SLOW_TEMPO = "Slow tempo and recycle possession"
SHOOT = "Shoot"
ONE_TOUCH = "Quick one-touch pass"
SWITCH_PLAY = "Switch play"
FORWARD_PASS = "Forward pass"
CARRY = "Carry ball into space"
STRATEGIES = (SLOW_TEMPO, SHOOT, ONE_TOUCH, SWITCH_PLAY, FORWARD_PASS, CARRY)


def recommend_strategy(pass_p: Column, goal_p: Column, fatigue: Column, defenders: Column) -> Column:
    """Null when any input is null; inputs must already have NaN turned to null."""
    rule = (F.when(fatigue >= F.lit(0.74), F.lit(SLOW_TEMPO))
            .when(goal_p >= F.lit(0.58), F.lit(SHOOT))
            .when((pass_p >= F.lit(0.68)) & (defenders >= F.lit(3)), F.lit(ONE_TOUCH))
            .when(defenders >= F.lit(4), F.lit(SWITCH_PLAY))
            .when(pass_p >= F.lit(0.62), F.lit(FORWARD_PASS))
            .otherwise(F.lit(CARRY)))
    return F.when(all_not_null([pass_p, goal_p, fatigue, defenders]), rule)
