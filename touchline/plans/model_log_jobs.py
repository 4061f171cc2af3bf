"""Jobs over logged model outputs (``prediction_log``) against the formula labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import finite
from ..functions.strategy import recommend_strategy as strategy_rule
from ..operators import metrics
from ..sources import clean
from ..sources.sinks import write_table
from ..sources.tables import Tables
from ..session import run_dir


def classify_pass(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted pass class per (situation_id, model_id): 1 at or above the threshold."""
    preds = clean.latest_predictions(Tables(spark, data_dir).prediction_log)
    return preds.select("situation_id", "model_id",
                        metrics.pred_class(finite("pred_pass_success"), threshold).alias("pred_class"))


def recommend_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tactical recommendation from each logged prediction and the situation's defender count."""
    t = Tables(spark, data_dir)
    preds = clean.latest_predictions(t.prediction_log)
    sit = clean.unique_situations(t.situations).select("situation_id", "nearby_defenders")
    rows = preds.join(sit, "situation_id", "left")
    rec = strategy_rule(finite("pred_pass_success"), finite("pred_goal_probability"),
                        finite("pred_fatigue_risk"), F.col("nearby_defenders"))
    return rows.select("situation_id", "model_id", rec.alias("recommended_strategy"))


def _scored(spark, data_dir):
    t = Tables(spark, data_dir)
    return metrics.predictions_with_labels(t.prediction_log, t.situations)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, mean squared and mean absolute error over the three outputs."""
    return metrics.evaluation(_scored(spark, data_dir)).select("model_id", "rows", "mse", "mae")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: true and false positives and negatives of the pass output."""
    return metrics.evaluation(_scored(spark, data_dir)).select("model_id", "tp", "tn", "fp", "fn")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy, precision and recall of the pass output, 0 on empty denominators."""
    return metrics.evaluation(_scored(spark, data_dir)).select("model_id", "accuracy", "precision", "recall")


def evaluate_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full evaluation per model, written as the evaluation table and read back."""
    ev = metrics.evaluation(_scored(spark, data_dir)).select(
        "model_id", "rows", "mse", "mae", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall")
    path = out_dir or f"{run_dir(spark, 'evaluation')}/model_evaluation"
    return write_table(ev, path)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and tenth of predicted pass probability: rows, mean prediction, labelled success rate."""
    scored = _scored(spark, data_dir)
    bucket = F.least(F.lit(9), F.floor(F.col("pred_pass_success") * F.lit(10.0))).cast("int")
    return (scored.withColumn("bucket", bucket).groupBy("model_id", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("pred_pass_success").alias("mean_pred"),
                 F.avg(F.col("pass_success").cast("double")).alias("success_rate")))
