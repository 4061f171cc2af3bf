"""Jobs on single players: where they were, and everything a match says about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions import pitch
from ..operators import events as evx
from ..operators import tracking as tk
from ..operators.network import Network, add_predictions, load_network
from ..session import run_dir
from ..sources import clean
from ..sources.sinks import write_table
from ..sources.tables import Tables
from .match_situation_jobs import events_with_placed_rows
from .model_jobs import DEFAULT_MODEL
from .tracking_jobs import first_tired

KEY = clean.PLAYER_KEY


def player_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed rows of each player in each pitch cell, in all and on the ball, and the cell's share of the player's rows."""
    placed = clean.placed_tracking(Tables(spark, data_dir).tracking, by_frame=False)
    cell_x, cell_y = fx.pitch_cell(F.col("x"), F.col("y"))
    cells = placed.groupBy(*KEY, cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        F.count("*").alias("rows"), F.count_if("has_ball").alias("ball_rows"))
    player = Window.partitionBy(*KEY)  # one row for each cell
    return cells.withColumn("share", F.col("rows") / F.sum("rows").over(player))


def player_measures(tracking: DataFrame, events: DataFrame, details: DataFrame, lineups: DataFrame, setup: DataFrame,
                    net: Network) -> DataFrame:
    """One row per player and match found in the line-ups, the tracking or the events. ``tracking`` and ``events`` are clean.

    Every measure is a few columns of its own rows. One grouping by player puts them side by side, so players that a measure
    doesn't know need no join to get their zeros.
    """
    placed = tracking.filter(fx.placed(F.col("x"), F.col("y")))
    event, listed = F.col("event_type"), F.lit(True).alias("listed")
    cut_out = clean.passes_with_details(events, details, "inner").filter(event == "pass_intercepted")
    shots = events_with_placed_rows(events.filter(evx.is_shot()), placed, lineups, setup)
    owners = tk.ball_owners(tracking, lineups).filter(~F.col("loose"))
    parts = [
        clean.unique_lineups(lineups).select(*KEY, "role", listed),
        tk.distance_covered(placed).select(*KEY, "distance"),
        tracking.select(*KEY).distinct().select(*KEY, listed),
        events.groupBy(*KEY).agg(
            F.count_if(event.isin(*pitch.PASS_TYPES)).alias("passes"), F.count_if(event == "pass_completed").alias("completed"),
            F.count_if(evx.is_shot()).alias("shots"), F.count_if(evx.is_goal()).alias("goals"),
            F.count_if(evx.is_turnover()).alias("turnovers"), F.lit(True).alias("listed")),
        cut_out.groupBy("match_id", F.when(F.col("team") == "A", "B").when(F.col("team") == "B", "A").alias("team"),
                        F.col("interceptor_number").alias("number")).agg(F.count("*").alias("interceptions")),
        add_predictions(shots, net).groupBy(*KEY).agg(F.sum("pred_goal_probability").alias("xg")),
        owners.groupBy("match_id", F.col("owner_team").alias("team"), F.col("owner_number").alias("number")).agg(
            F.count("*").alias("owned_frames")),
        first_tired(tk.stamina_ledger(placed)).select(*KEY, F.col("elapsed").alias("tired_at")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("number").isNotNull())
    counts = ["passes", "completed", "shots", "goals", "turnovers", "interceptions", "xg", "distance", "owned_frames"]
    return (rows.groupBy(*KEY).agg(F.max("listed").alias("listed"), F.max("role").alias("role"), *[F.sum(c).alias(c) for c in counts],
                                   F.min("tired_at").alias("tired_at"))
            .filter("listed").fillna(0, counts).select(*KEY, "role", *counts, "tired_at"))


def player_report(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """One row per player and match: role, passes, shots, expected goals, interceptions, distance, frames on the ball and when
    the player tired. Written to ``out_dir``/player_report and read back.

    The raw tracking is read and de-duplicated once. Its clean copy, also under ``out_dir``, serves all measures.
    """
    t, out = Tables(spark, data_dir), out_dir or run_dir(spark, "player_report")
    tracking = write_table(clean.unique_tracking(t.tracking), f"{out}/tracking")
    events = write_table(clean.accepted_events(t.match_events), f"{out}/match_events")
    report = player_measures(tracking, events, t.pass_details, t.lineups, t.match_setup, load_network(t.model_params, model_id))
    return write_table(report, f"{out}/player_report")
