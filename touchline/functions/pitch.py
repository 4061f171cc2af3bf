"""Pitch geometry and match rule defaults.

The pitch is measured in pixels: x from 55 to 1045, y from 70 to 630.
Side 'A' attacks towards +x (goal line x = 1045), side 'B' towards -x
(goal line x = 55).
"""

PITCH_X_MIN = 55.0
PITCH_X_MAX = 1045.0
PITCH_Y_MIN = 70.0
PITCH_Y_MAX = 630.0
PITCH_LENGTH = PITCH_X_MAX - PITCH_X_MIN  # 990
CENTRE_Y = 340.0  # the pitch's long axis, used by the restart keeper

# Goal line each side attacks, and the sign of its attacking direction.
GOAL_X = {"A": 1045.0, "B": 55.0}
ATTACK_DIRECTION = {"A": 1, "B": -1}
TEAM_NAME = {"A": "Red", "B": "Blue"}

# Cells that positions are counted in: 11 along the pitch and 7 across.
CELL_WIDTH = 90.0
CELL_HEIGHT = 80.0
CELLS_X = 11
CELLS_Y = 7

# Defensive pressure: an opponent within this distance (inclusive) counts.
PRESSURE_RADIUS = 155.0
# A teammate counts as forward unless more than this far behind the carrier.
FORWARD_TOLERANCE = 20.0
# Fraction along a pass where an interceptor is looked for.
INTERCEPT_T = 0.55
# Seconds between decisions while a player keeps the ball.
DECISION_INTERVAL = 0.85

# Match clock: seconds standing for 90 minutes, and the shortest allowed clock.
DEFAULT_MATCH_SECONDS = 120.0
MIN_MATCH_SECONDS = 15.0

# Rules used when a side has no valid setup row.
DEFAULT_TARGET = {"A": 2, "B": 1}
DEFAULT_PASSES_PER_GOAL = 4

# Stamina ledger rates per second and the tired threshold.
STAMINA_COST_WITH_BALL = 0.9
STAMINA_COST_WITHOUT_BALL = 0.42
STAMINA_RECOVERY = 1.4
TIRED_BELOW = 24.0

# Names of accepted on-ball actions.
EVENT_TYPES = ("pass_completed", "pass_intercepted", "shot_goal", "shot_wide", "shot_blocked", "carry")
PASS_TYPES = ("pass_completed", "pass_intercepted")
SHOT_TYPES = ("shot_goal", "shot_wide", "shot_blocked")

# Canonical player roles.
ROLES = ("Winger", "Striker", "Playmaker", "Midfielder", "Defender")
