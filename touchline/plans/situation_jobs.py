"""Jobs over decision snapshots (the ``situations`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions.strategy import recommend_strategy
from ..operators import dataset
from ..operators.quantiles import approx_quantiles
from ..sources import clean
from ..session import run_dir
from ..sources.sinks import write_table
from ..sources.tables import Tables


def label_pass_success(spark: SparkSession, data_dir: str, seed: int = 7, noise_sd: float = 1.5) -> DataFrame:
    """Noisy linear pass score cut at 35, one row per situation."""
    sit = clean.clean_features(clean.unique_situations(Tables(spark, data_dir).situations))
    return dataset.with_labels(sit, seed, noise_sd).select("situation_id", "pass_success")


def label_goal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped logistic goal probability, one row per situation."""
    sit = dataset.labelled_situations(Tables(spark, data_dir).situations)
    return sit.select("situation_id", "goal_probability")


def label_fatigue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped linear fatigue risk, one row per situation."""
    sit = dataset.labelled_situations(Tables(spark, data_dir).situations)
    return sit.select("situation_id", "fatigue_risk")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model features as one fixed-order array per situation."""
    return dataset.feature_array(clean.unique_situations(Tables(spark, data_dir).situations))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` labelled training situations by id (a top-n report)."""
    rows = dataset.training_situations(Tables(spark, data_dir).situations)
    return rows.orderBy("situation_id").limit(n)


def pass_success_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based completion chance per situation, separate from the network."""
    sit = clean.clean_features(clean.unique_situations(Tables(spark, data_dir).situations))
    s, d, a = (F.col(c).cast("double") for c in ("stamina", "nearby_defenders", "passing_accuracy"))
    return sit.select("situation_id", fx.pass_success_chance(s, d, a).alias("pass_success_chance"))


def strategy_by_pressure(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """How often each strategy is advised per defender count, with formula labels standing in for predictions."""
    sit = dataset.labelled_situations(Tables(spark, data_dir).situations, seed)
    sit = sit.filter(clean.features_complete())
    strat = recommend_strategy(F.col("pass_success").cast("double"), F.col("goal_probability"),
                               F.col("fatigue_risk"), F.col("nearby_defenders"))
    return (sit.select("nearby_defenders", strat.alias("recommended_strategy"))
            .groupBy("nearby_defenders", "recommended_strategy")
            .agg(F.count(F.lit(1)).alias("situations")))


def validate_situations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct situations into a clean situations table and a quarantine with the first failing
    reason, both written under ``out_dir``; returns (situation_id, source, valid, reason) of every row."""
    sit = Tables(spark, data_dir).situations
    v = dataset.validity(sit)
    out = out_dir or run_dir(spark, "validated")
    clean_rows = write_table(v.filter(F.col("valid")).drop("reason", "valid"), f"{out}/situations")
    bad_rows = write_table(v.filter(~F.col("valid")).drop("valid"), f"{out}/situations_quarantine")
    good = clean_rows.select("situation_id", "source", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return good.unionByName(bad_rows.select("situation_id", "source", F.lit(False).alias("valid"), "reason"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each feature, live snapshots against generated training rows."""
    return dataset.population_stability(Tables(spark, data_dir).situations)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each feature per source, with exact row counts."""
    bins = dataset.feature_bins(Tables(spark, data_dir).situations)
    return approx_quantiles(bins, ["source", "feature"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                            accuracy)
