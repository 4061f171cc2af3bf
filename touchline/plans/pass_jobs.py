"""Jobs on recorded passes: who they went to, who cut them out, and how likely they were to arrive."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions import pitch
from ..functions.hashing import seeded_uniform
from ..functions.numeric import all_not_null, finite
from ..operators import frames as fr
from ..operators import tracking as tk
from ..session import run_dir
from ..sources import clean
from ..sources.sinks import write_table
from ..sources.tables import Tables
from .match_situation_jobs import events_with_situations, only_frames

FEATURES = list(tk.SITUATION_COLS)


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes tried and completed from each player to each teammate, and their share of the side's passes in the match."""
    t = Tables(spark, data_dir)
    passes = clean.passes_with_details(clean.accepted_events(t.match_events), t.pass_details, "inner").filter(F.col("number") != F.col("receiver_number"))
    pairs = passes.groupBy(*clean.SETUP_KEY, F.col("number").alias("passer_number"), "receiver_number").agg(
        F.count("*").alias("passes"), F.count_if(F.col("event_type") == "pass_completed").alias("completed"))
    side = Window.partitionBy(*clean.SETUP_KEY)  # one row for each pair of teammates
    return pairs.select("*", (F.col("completed") / F.col("passes")).alias("completion_rate"),
                        (F.col("passes") / F.sum("passes").over(side)).alias("share"))


def interceptor_ranks(passes: DataFrame, placed: DataFrame, lineups: DataFrame, t: float = pitch.INTERCEPT_T) -> DataFrame:
    """``passes`` with ``rank``: the place of ``interceptor_number`` among the opponents of the passer's latest frame, by
    distance to the point ``t`` along the pass. Null when the passer, the receiver or the interceptor isn't placed there."""
    matched = tk.latest_row_at_or_before(passes, placed.select(*clean.TRACKING_KEY, "elapsed"))
    found = only_frames(placed, matched.filter(F.col("frame_id").isNotNull()))
    rows = matched.join(fr.frames(fr.with_roster_order(found, lineups)), clean.FRAME_KEY, "left")

    def mate(number):
        return F.get(F.filter("players", lambda p: (p["team"] == F.col("team")) & (p["number"] == number)), 0)

    rows = rows.withColumns({"_from": mate(F.col("number")), "_to": mate(F.col("receiver_number"))})
    x, y = (F.col("_from")[c] + F.lit(t) * (F.col("_to")[c] - F.col("_from")[c]) for c in ("x", "y"))
    nearest = F.array_sort(fr.opponents_from(F.col("players"), x, y, F.col("team")))
    place = F.array_position(F.transform(nearest, lambda o: o["number"]), F.col("interceptor_number"))
    placed_mate = F.col("_to").isNotNull() & (F.col("number") != F.col("receiver_number"))
    return rows.withColumn("rank", F.when(placed_mate & (place > 0), place)).drop("players", "_from", "_to")


def interceptor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the opponent nearest the point 55% along a pass is the one who really cut it out, per match and side."""
    t = Tables(spark, data_dir)
    passes = clean.passes_with_details(clean.accepted_events(t.match_events), t.pass_details).filter(F.col("event_type") == "pass_intercepted")
    ranked = interceptor_ranks(passes, clean.placed_tracking(t.tracking), t.lineups)
    first = F.col("rank") == 1  # null for passes that can't be checked, which the means leave out
    return ranked.groupBy(*clean.SETUP_KEY).agg(
        F.count("*").alias("interceptions"), F.count("rank").alias("checked"), F.count_if(first).alias("agreed"),
        F.avg(first.cast("int")).alias("agreement"), F.avg("rank").alias("mean_rank"))


def recorded_passes(t: Tables, seed: int = 7, test_share: float = 0.2) -> DataFrame:
    """Passes with the passer's features, ``label`` (1 when completed) and ``held_out``, which is the same for a whole match."""
    passes = clean.accepted_events(t.match_events).filter(F.col("event_type").isin(*pitch.PASS_TYPES))
    rows = events_with_situations(passes, t.tracking, t.lineups, t.match_setup)
    return rows.select("match_id", "seq", *[finite(f).alias(f) for f in FEATURES],
                       (F.col("event_type") == "pass_completed").cast("double").alias("label"),
                       (seeded_uniform("match", "match_id", seed) < test_share).alias("held_out")).filter(all_not_null(FEATURES))


def train_on_recorded_passes(spark: SparkSession, data_dir: str, seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """Fit a pass model to the recorded outcomes and compare it, on matches held out whole, with the rule-based chance.

    The scaler and the logistic regression are stored as one pipeline under ``out_dir``/model. Rows of one match resemble each
    other, so a split by pass would let the model see its test matches. Without training passes there is no model, and without
    test passes there are no errors.
    """
    out = out_dir or run_dir(spark, "recorded_passes")
    passes = write_table(recorded_passes(Tables(spark, data_dir), seed), f"{out}/passes")
    training = passes.filter(~F.col("held_out"))
    base = training.agg(F.avg("label")).first()[0]
    scored = passes.withColumn("rule", fx.pass_success_chance(*map(F.col, ("stamina", "nearby_defenders", "passing_accuracy"))))
    scored = scored.withColumns({c: F.lit(base).cast("double") for c in ("base", "model")})
    if base is not None:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.01)]).fit(training)
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(scored).withColumn("model", vector_to_array("probability")[1])
    error = {c: F.avg(F.when(F.col("held_out"), F.pow(F.col(c) - F.col("label"), 2))) for c in ("model", "rule", "base")}
    return scored.agg(F.count_if(~F.col("held_out")).alias("training_passes"), F.count_if("held_out").alias("test_passes"),
                      *[e.alias(f"{c}_error") for c, e in error.items()])
