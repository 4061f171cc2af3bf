"""Feature standardisation: mean and population deviation fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formulas import FEATURES


def fit_scaler(train: DataFrame) -> list[tuple[str, int, float, float]]:
    """(feature, position, mean, scale) per feature; a zero deviation becomes 1.

    One aggregate pass; only ten numbers reach the driver.
    """
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    r = train.agg(*aggs).collect()[0]
    out = []
    for i, f in enumerate(FEATURES):
        sd = r[f"s_{f}"]
        out.append((f, i, r[f"m_{f}"], 1.0 if (sd is None or sd == 0.0) else sd))
    return out


def scaler_frame(spark: SparkSession, stats) -> DataFrame:
    return spark.createDataFrame(stats, "feature string, position int, mean double, scale double")


def apply_scaler(df: DataFrame, stats, keep=("situation_id",)) -> DataFrame:
    """Replace each feature by (value - mean) / scale; null or NaN stays null in that column only."""
    cols = [F.col(k) for k in keep]
    for f, _, mean, scale in stats:
        v = F.col(f).cast("double")
        v = F.when(~F.isnan(v), v)
        cols.append(((v - F.lit(mean)) / F.lit(scale)).alias(f))
    return df.select(*cols)
