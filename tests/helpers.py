"""Small-table builders for tests: write hand-made rows as the input tables of a data folder."""

from __future__ import annotations

import datetime as dt
import os

from touchline.sources.schemas import TABLES

T0 = dt.datetime(2026, 9, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each given table (rows in schema order) as ``<folder>/<name>.parquet``; others empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def setup_row(match_id, team, target, quota, seconds=120.0, updated=0.0):
    return (match_id, team, target, quota, seconds, at(0), at(updated))


def event_row(match_id, seq, team, number, kind, elapsed=None, received_delay=0.5):
    e = float(seq) if elapsed is None else elapsed
    return (match_id, seq, at(e), e, team, number, kind, at(e + received_delay))


def track_row(match_id, frame_id, team, number, x, y, elapsed=None, stamina=80.0, has_ball=False, delay=0.1):
    e = float(frame_id) if elapsed is None else elapsed
    return (match_id, frame_id, at(e), e, team, number, x, y, stamina, has_ball, at(e + delay))


def lineup_row(match_id, team, number, order, role="Striker", acc=80.0):
    return (match_id, team, number, order, role, 0.0, 0.0, acc)


# A line-up made up for the tests: roster order, side, number, role, home position and passing accuracy.
HOME = [
    (0, "A", 5, "Defender", 150, 350, 82), (1, "A", 14, "Midfielder", 300, 200, 77),
    (2, "A", 16, "Midfielder", 300, 500, 86), (3, "A", 20, "Winger", 420, 120, 69), (4, "A", 9, "Striker", 450, 350, 91),
    (5, "B", 3, "Defender", 950, 350, 84), (6, "B", 6, "Midfielder", 800, 500, 79),
    (7, "B", 8, "Midfielder", 800, 200, 90), (8, "B", 2, "Winger", 680, 580, 72), (9, "B", 11, "Striker", 650, 350, 75),
]


def home_lineups(match_id=1):
    return [(match_id, t, n, o, r, float(x), float(y), float(a)) for o, t, n, r, x, y, a in HOME]


def home_frame(match_id=1, frame_id=0, carrier=None, moves=None, elapsed=None):
    """Tracking rows with every player at the home position; ``moves`` maps (team, number) to (x, y)."""
    rows = []
    for o, t, n, r, x, y, a in HOME:
        px, py = (moves or {}).get((t, n), (float(x), float(y)))
        rows.append(track_row(match_id, frame_id, t, n, float(px), float(py), elapsed=elapsed,
                              has_ball=(carrier == (t, n))))
    return rows
