"""Player-level measurements from tracking: features, ownership, distance, running stamina, as-of matching."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions import pitch
from ..sources import clean
from . import frames as fr
from .scan import DEFAULT_CHUNK, chunk_of, with_previous

LINEUP_COLS = ("roster_order", "role", "passing_accuracy")


def with_lineup(rows: DataFrame, lineups: DataFrame, cols=LINEUP_COLS) -> DataFrame:
    """Attach line-up columns per (match_id, team, number); nulls when the player has no line-up row.

    The line-up table is ten rows per match; Spark broadcasts it while its
    measured size is below the broadcast threshold and sort-merge joins otherwise.
    """
    lu = clean.unique_lineups(lineups).select(*clean.PLAYER_KEY, *cols)
    return rows.join(lu, clean.PLAYER_KEY, "left")


def with_match_minute(rows: DataFrame, setup: DataFrame, elapsed: str = "elapsed") -> DataFrame:
    """Add match_minute from the clock length of the team's latest setup row (120 s when none or null)."""
    lengths = clean.clock_lengths(setup)
    return (rows.join(lengths, clean.SETUP_KEY, "left")
            .withColumn("match_minute", fx.match_minute(F.col(elapsed), F.col("match_seconds")))
            .drop("match_seconds"))


def player_features(placed: DataFrame, lineups: DataFrame, setup: DataFrame,
                    radius: float = pitch.PRESSURE_RADIUS) -> DataFrame:
    """The five model features of every placed row (carrier or not), plus has_ball, x, y and elapsed."""
    rows = with_lineup(placed, lineups, ("roster_order", "passing_accuracy"))
    frame_rows = fr.frames(rows, extra=("stamina", "elapsed", "passing_accuracy"))
    players = F.col("players")
    # Per-player features are computed inside the frame row; only the small results are exploded.
    measured = F.transform(players, lambda p: F.struct(
        p["team"].alias("team"), p["number"].alias("number"), p["x"].alias("x"), p["y"].alias("y"),
        p["has_ball"].alias("has_ball"), p["elapsed"].alias("elapsed"), p["stamina"].alias("stamina"),
        fx.distance_from_goal(p["x"], p["team"]).alias("distance_goal"),
        fr.count_within(players, p["x"], p["y"], p["team"], radius).alias("nearby_defenders"),
        p["passing_accuracy"].alias("passing_accuracy")))
    feats = frame_rows.select(*clean.FRAME_KEY, F.explode(measured).alias("r")).select(*clean.FRAME_KEY, "r.*")
    return with_match_minute(feats, setup)


SITUATION_COLS = ("stamina", "distance_goal", "nearby_defenders", "passing_accuracy", "match_minute")


def ball_owners(unique_rows: DataFrame, lineups: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per frame: owner (smallest roster_order, then team, then number among has_ball rows) or loose; changed flag."""
    rows = fr.with_roster_order(unique_rows, lineups)
    holder = F.when(F.col("has_ball"), F.struct(F.col("roster_order").isNull().alias("no_order"), "roster_order", "team", "number"))
    # Only one holder of each frame is kept, already before the shuffle; the other players are not gathered.
    owner = F.col("owner")
    owned = rows.groupBy(*clean.FRAME_KEY).agg(F.min(holder).alias("owner")).select(
        *clean.FRAME_KEY, owner["team"].alias("owner_team"), owner["number"].alias("owner_number"), owner.isNull().alias("loose"))
    with_prev = with_previous(owned, ["match_id"], "frame_id", ["owner_team", "owner_number", "loose"],
                              chunk_size=chunk_size)
    prev = F.col("prev")
    same = (F.col("owner_team").eqNullSafe(prev["owner_team"]) & F.col("owner_number").eqNullSafe(prev["owner_number"])
            & (F.col("loose") == prev["loose"]))
    return with_prev.select(*clean.FRAME_KEY, "owner_team", "owner_number", "loose",
                            F.when(prev.isNotNull(), ~same).alias("changed"))


def distance_covered(placed: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per player: placed rows and the summed distance between consecutive placed rows by frame_id.

    Each chunk of a track is summed by itself. Only its first and last place are kept, for the steps between chunks.
    """
    if clean.TRACK_CHUNK not in placed.columns or chunk_size != DEFAULT_CHUNK:
        placed = placed.withColumn(clean.TRACK_CHUNK, chunk_of(F.col("frame_id"), chunk_size))
    track, key = clean.PLAYER_KEY, [*clean.PLAYER_KEY, clean.TRACK_CHUNK]
    x, y = F.col("x"), F.col("y")

    def step(from_x: Column, from_y: Column, to_x: Column, to_y: Column) -> Column:
        return F.coalesce(F.sqrt((to_x - from_x) ** 2 + (to_y - from_y) ** 2), F.lit(0.0))

    inner, along = Window.partitionBy(*key).orderBy("frame_id"), Window.partitionBy(*track).orderBy(clean.TRACK_CHUNK)
    rows = placed.select(*key, "frame_id", "x", "y").withColumns({
        "_x": F.lag("x").over(inner), "_y": F.lag("y").over(inner), "_last": F.lead("frame_id").over(inner).isNull()})
    first, last = F.col("_x").isNull(), F.col("_last")
    chunks = rows.groupBy(*key).agg(
        F.count("*").alias("rows"), F.sum(step(F.col("_x"), F.col("_y"), x, y)).alias("distance"),
        *[F.max(F.when(end, c)).alias(name) for end, c, name in ((first, x, "x0"), (first, y, "y0"), (last, x, "x1"), (last, y, "y1"))])
    between = step(F.lag("x1").over(along), F.lag("y1").over(along), F.col("x0"), F.col("y0"))
    return chunks.withColumn("between", between).groupBy(*track).agg(
        F.sum("rows").alias("rows"), F.sum(F.col("distance") + F.col("between")).alias("distance"))


# ---- running stamina -------------------------------------------------------------------------------
# Each row's update is a clamp x -> min(hi, max(lo, x + d)): moving subtracts the cost with a floor
# of 0, resting adds recovery with a ceiling of 100, and a player's first row sets the value outright
# (d = 0, lo = hi = start). Clamps compose into clamps, so a chunk of rows folds into one clamp,
# and chunks are chained in order without ever gathering a player's whole track. Python only runs down
# sorted rows, batch by batch, so it holds one batch at a time and many short tracks cost no more than a long one.

_INF = float("inf")
_CLAMP = ("d", "lo", "hi")


def _fold_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each chunk as it is, and its last row with the clamp of all rows after the first."""
    d, lo, hi = 0.0, -_INF, _INF
    for b in batches:
        first, last = (b[c].to_numpy(zero_copy_only=False) for c in ("_first", "_last"))
        folded = []
        for opens, closes, d2, lo2, hi2 in zip(first.tolist(), last.tolist(), *(b[c].to_numpy(zero_copy_only=False).tolist() for c in _CLAMP)):
            if opens:
                d, lo, hi = 0.0, -_INF, _INF
                folded.append((d2, lo2, hi2))
                continue
            d, lo, hi = d + d2, min(max(lo + d2, lo2), hi2), max(min(hi + d2, hi2), lo2)
            if closes:
                folded.append((d, lo, hi))
        ends = b.filter(pa.array(first | last))
        columns = {c: ends[c] for c in ends.schema.names if c not in _CLAMP}
        yield pa.record_batch(columns | {c: pa.array([f[i] for f in folded], pa.float64()) for i, c in enumerate(_CLAMP)})


def _run_ledger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``stamina_ledger``: the clamps applied one after the other. A track's first row sets the value."""
    x = 0.0
    for b in batches:
        values = []
        for d, lo, hi in zip(*(b[c].to_numpy(zero_copy_only=False).tolist() for c in _CLAMP)):
            x += d
            if x < lo:
                x = lo
            if x > hi:
                x = hi
            values.append(x)
        columns = {c: b[c] for c in b.schema.names if c not in _CLAMP}
        yield pa.record_batch(columns | {"stamina_ledger": pa.array(values, pa.float64())})


def _with_clamp(rows: DataFrame, prev: Column) -> DataFrame:
    """Adds the clamp of each row's update since the row ``prev``; without one, the row sets its own start value."""
    start = F.when(F.col("stamina").isNull() | F.isnan("stamina"), 100.0).otherwise(F.least(F.lit(100.0), F.greatest(F.lit(0.0), "stamina")))
    moved = (F.col("x") != prev["x"]) | (F.col("y") != prev["y"])
    rate = F.when(F.col("has_ball"), pitch.STAMINA_COST_WITH_BALL).otherwise(pitch.STAMINA_COST_WITHOUT_BALL)
    dt = F.col("elapsed") - prev["elapsed"]

    def by_case(first, moving, resting):
        return F.when(prev.isNull(), first).when(moved, moving).otherwise(resting)

    return rows.withColumns({"d": by_case(F.lit(0.0), -rate * dt, F.lit(pitch.STAMINA_RECOVERY) * dt),
                             "lo": by_case(start, F.lit(0.0), F.lit(-_INF)), "hi": by_case(start, F.lit(_INF), F.lit(100.0))})


def _ddl(df: DataFrame, names: list[str], *more: str) -> str:
    return ", ".join([f"{n} {df.schema[n].dataType.simpleString()}" for n in names] + [f"{n} double" for n in more])


def stamina_ledger(placed: DataFrame, chunk_size: int = DEFAULT_CHUNK, keep: tuple[str, ...] = ("elapsed",),
                   recorded: DataFrame | None = None) -> DataFrame:
    """Running stamina per placed row: start from the recorded value (100 if null), then cost or recover.

    Moving (position differs from the previous row) costs 0.9/s with the ball
    and 0.42/s without, floored at 0; resting recovers 1.4/s, capped at 100.
    Returns the row's key, the columns ``keep`` and ``stamina_ledger``. ``recorded`` is the table that ``placed``
    was cleaned from: players with several chunks are found there without cleaning it once more.
    """
    if clean.TRACK_CHUNK not in placed.columns or chunk_size != DEFAULT_CHUNK:
        placed = placed.withColumn(clean.TRACK_CHUNK, chunk_of(F.col("frame_id"), chunk_size))
    track, key = clean.PLAYER_KEY, [*clean.PLAYER_KEY, clean.TRACK_CHUNK]
    place = F.struct("elapsed", "x", "y")
    inner = Window.partitionBy(*key).orderBy("frame_id")

    def steps(rows: DataFrame) -> DataFrame:
        rows = rows.select(*key, "frame_id", "elapsed", "x", "y", "stamina", "has_ball").withColumns(
            {"_prev": F.lag(place).over(inner), "_last": F.lead(F.lit(1)).over(inner).isNull()})
        return _with_clamp(rows.withColumn("_first", F.col("_prev").isNull()), F.col("_prev")).drop("_prev")

    # Only tracks of several chunks need a value carried into a chunk. Each has at least as many frames as a chunk, or
    # crosses a border, so they are few. At most two rows per chunk are chained along each of them.
    first, last = (chunk_of(f("frame_id"), chunk_size) for f in (F.min, F.max))
    long = (placed if recorded is None else recorded).groupBy(*track).agg((first < last).alias("_long")).filter("_long").select(*track)
    ends = steps(placed.join(F.broadcast(long), track, "left_semi"))
    kept = [c for c in ends.columns if c not in _CLAMP]
    ends = ends.mapInArrow(_fold_chunks, _ddl(ends, kept, *_CLAMP))
    before = F.lag(place).over(Window.partitionBy(*track).orderBy("frame_id"))
    chained = _with_clamp(ends.withColumn("_prev", before).withColumnsRenamed({c: f"_{c}" for c in _CLAMP}), F.col("_prev"))
    chained = chained.select(*key, "frame_id", "_first", *[F.when(F.col("_first"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in _CLAMP])
    chained = chained.sortWithinPartitions(*track, "frame_id")
    entries = (chained.mapInArrow(_run_ledger, _ddl(chained, [*key, "frame_id", "_first"], "stamina_ledger"))
               .filter("_first").select(*key, F.col("stamina_ledger").alias("_entry")))

    rows = steps(placed).join(entries, key, "left")
    names = [*track, "frame_id", *keep]
    rows = rows.sortWithinPartitions(*key, "frame_id").select(
        *names, F.when(F.col("_first"), 0.0).otherwise(F.col("d")).alias("d"),
        *[F.when(F.col("_first"), F.coalesce("_entry", c)).otherwise(F.col(c)).alias(c) for c in ("lo", "hi")])
    return rows.mapInArrow(_run_ledger, _ddl(rows, names, "stamina_ledger"))


# ---- as-of matching of events to tracking ----------------------------------------------------------

def latest_row_at_or_before(events: DataFrame, rows: DataFrame, chunk_seconds: float = 60.0) -> DataFrame:
    """For each event (match_id, seq, team, number, elapsed), the actor's row with the largest elapsed <= the event's.

    Rows at the event's time count as before it; among rows with equal elapsed
    the larger frame_id wins. Each player's rows are cut into time chunks:
    only chunks that hold events are merged with them and scanned by a
    bounded window, while every chunk contributes one "latest row" summary
    (a map-side combined aggregate) that a chunk without an earlier row of
    its own takes from the nearest earlier chunk. Tracking outnumbers events
    by far, so most rows are only aggregated, never sorted. Returns events
    with ``frame_id`` (null when none).
    """
    width = F.lit(float(chunk_seconds))
    ev = events.filter(F.col("number").isNotNull()).select(
        *clean.PLAYER_KEY, "elapsed", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("frame_id"),
        F.col("seq")).withColumn("_chunk", F.floor(F.col("elapsed") / width).cast("long"))
    tr = (rows.select(*clean.PLAYER_KEY, "elapsed", F.lit(0).alias("_kind"), "frame_id",
                      F.lit(None).cast("long").alias("seq"))
          .withColumn("_chunk", F.floor(F.col("elapsed") / width).cast("long")))
    ev_chunks = ev.select(*clean.PLAYER_KEY, "_chunk").distinct()
    near = tr.join(ev_chunks, [*clean.PLAYER_KEY, "_chunk"], "left_semi")
    both = ev.unionByName(near)
    rec = F.when(F.col("_kind") == 0, F.struct("elapsed", "frame_id"))
    inner = (Window.partitionBy(*clean.PLAYER_KEY, "_chunk").orderBy("elapsed", "_kind", "frame_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = both.withColumn("_hit", F.last(rec, ignorenulls=True).over(inner)).filter(F.col("_kind") == 1)
    last = tr.groupBy(*clean.PLAYER_KEY, "_chunk").agg(F.max(F.struct("elapsed", "frame_id")).alias("_last"))
    # One row per (player, chunk) holding rows or events; carry the latest earlier chunk's last row forward.
    chunks = last.join(ev_chunks, [*clean.PLAYER_KEY, "_chunk"], "full")
    carried = chunks.withColumn("_carry", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*clean.PLAYER_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    hits = hits.join(carried.select(*clean.PLAYER_KEY, "_chunk", "_carry"), [*clean.PLAYER_KEY, "_chunk"], "left")
    matched = hits.select("match_id", "seq",
                          F.coalesce(F.col("_hit.frame_id"), F.col("_carry.frame_id")).alias("frame_id"))
    return events.join(matched, clean.EVENT_KEY, "left")


def next_event_at_or_after(rows: DataFrame, events: DataFrame, keys: list[str],
                           chunk_seconds: float = 3600.0) -> DataFrame:
    """For each row of ``rows`` (keys, elapsed, plus any columns), the first event of ``events``
    (keys, elapsed, seq, ...) with the same keys at or after the row's elapsed; events at the row's time
    count as after it, and ties go to the smaller seq. Adds struct column ``next`` (null when none).

    Rows and events of one key are merged into time chunks and scanned backwards
    with a bounded window; a chunk with no later event of its own takes the
    first event of the nearest later chunk from a one-row-per-chunk summary.
    """
    ev_fields = [c for c in events.columns if c not in keys]
    ev = events.select(*keys, F.col("elapsed").alias("_t"), F.lit(0).alias("_kind"),
                       F.col("seq").alias("_seq"), F.struct(*ev_fields).alias("_ev"))
    rw = rows.select(*keys, F.col("elapsed").alias("_t"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    both = (ev.unionByName(rw, allowMissingColumns=True)
            .withColumn("_chunk", F.floor(F.col("_t") / F.lit(float(chunk_seconds))).cast("long")))
    # Backwards in time; at equal times events come first (so they count as "at or after"), smaller seq last.
    back = (Window.partitionBy(*keys, "_chunk")
            .orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("_seq").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = Window.partitionBy(*keys, "_chunk").orderBy(F.col("_t").desc(), F.col("_kind").asc(),
                                                           F.col("_seq").desc())
    both = (both.withColumn("_hit", F.last("_ev", ignorenulls=True).over(back))
            .withColumn("_is_end", F.lead(F.lit(1)).over(ordered).isNull()))
    ends = both.filter(F.col("_is_end")).select(*keys, "_chunk", F.col("_hit").alias("_first"))
    carried = ends.withColumn("_carry", F.last("_first", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)))
    hits = both.filter(F.col("_kind") == 1).join(carried.select(*keys, "_chunk", "_carry"), [*keys, "_chunk"], "left")
    return hits.select("_row.*", F.coalesce(F.col("_hit"), F.col("_carry")).alias("next"))
