"""Model quality: errors, confusion counts and guarded classification ratios.

All of them are one pass of partial aggregates: every task pre-aggregates
per model, so even a model that scored most rows sends only a handful of
numbers through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import finite
from ..sources import clean
from .dataset import labelled_situations

PRED = ("pred_pass_success", "pred_goal_probability", "pred_fatigue_risk")
TRUE = ("pass_success", "goal_probability", "fatigue_risk")


def predictions_with_labels(log: DataFrame, situations: DataFrame, seed: int = 7) -> DataFrame:
    """Latest logged predictions matched to their situation's formula labels, complete rows only."""
    preds = clean.latest_predictions(log)
    preds = preds.select("situation_id", "model_id", *[finite(c).alias(c) for c in PRED])
    labels = labelled_situations(situations, seed).select("situation_id", *TRUE)
    rows = preds.join(labels, "situation_id", "inner")
    cond = F.lit(True)
    for c in PRED + TRUE:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def pred_class(p: Column, threshold: float = 0.5) -> Column:
    """1 when the predicted pass probability is at least ``threshold`` (NaN already null)."""
    return F.when(p.isNotNull(), (p >= F.lit(threshold)).cast("int"))


def _row_errors(power: int) -> Column:
    terms = []
    for p, t in zip(PRED, TRUE):
        diff = F.col(p) - F.col(t).cast("double")
        terms.append(diff * diff if power == 2 else F.abs(diff))
    return (terms[0] + terms[1] + terms[2]) / F.lit(3.0)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def evaluation(scored: DataFrame, keys=("model_id",), threshold: float = 0.5) -> DataFrame:
    """Per key: rows, mse, mae, tp, tn, fp, fn, accuracy, precision, recall."""
    cls = pred_class(F.col("pred_pass_success"), threshold)
    lab = F.col("pass_success")
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(_row_errors(2)).alias("mse"),
        F.avg(_row_errors(1)).alias("mae"),
        F.count_if((cls == 1) & (lab == 1)).alias("tp"),
        F.count_if((cls == 0) & (lab == 0)).alias("tn"),
        F.count_if((cls == 1) & (lab == 0)).alias("fp"),
        F.count_if((cls == 0) & (lab == 1)).alias("fn"))
    return with_ratios(agg)


def with_ratios(counts: DataFrame) -> DataFrame:
    """Accuracy, precision and recall from tp/tn/fp/fn, 0 on an empty denominator."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return (counts
            .withColumn("accuracy", _ratio(tp + tn, tp + tn + fp + fn))
            .withColumn("precision", _ratio(tp, tp + fp))
            .withColumn("recall", _ratio(tp, tp + fn)))
