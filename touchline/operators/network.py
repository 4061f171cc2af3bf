"""The 5-64-32-16-3 situation network: stored parameters, scoring and storage.

A model is a set of parameter rows (model_params layout):
  weight: layer l, in_index i, out_index j   (layers 0..3)
  bias:   layer l, out_index j
  mean / scale: out_index = feature position 0..4 (the input scaler)
Hidden layers use ReLU, the three outputs a logistic function, in the order
pass success, goal probability, fatigue risk.

Parameters are a few thousand numbers whose count is fixed by the layer
sizes, so a model is checked for completeness, collected once per job and
shipped to executors as a broadcast; the rows to score never leave the
executors and are processed in Arrow batches with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.formulas import FEATURES
from ..functions.numeric import finite
from ..functions.strategy import recommend_strategy
from ..sources.schemas import MODEL_PARAMS

LAYERS = (5, 64, 32, 16, 3)
NETWORK_ROWS = sum(a * b + b for a, b in zip(LAYERS[:-1], LAYERS[1:]))  # 3,043
SCALER_ROWS = 2 * LAYERS[0]  # a mean and a scale per feature
MODEL_ROWS = NETWORK_ROWS + SCALER_ROWS  # 3,053
OUTPUTS = ("pred_pass_success", "pred_goal_probability", "pred_fatigue_risk")


class IncompleteModel(ValueError):
    """A stored model is missing some of its network or scaler rows."""


@dataclass
class Network:
    weights: list  # per layer, an (in, out) array
    biases: list   # per layer, an (out,) array
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Scale raw features (n, 5) and run the network; returns (n, 3)."""
        scale = np.where(self.scale == 0, 1.0, self.scale)
        h = (x - self.mean) / scale
        last = len(self.weights) - 1
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            v = h @ w + b
            h = np.maximum(v, 0.0) if i < last else 1.0 / (1.0 + np.exp(-v))
        return h

    def to_rows(self, spark: SparkSession, model_id: str) -> DataFrame:
        rows = []
        for layer, (w, b) in enumerate(zip(self.weights, self.biases)):
            n_in, n_out = w.shape
            for i in range(n_in):
                for j in range(n_out):
                    rows.append((model_id, "weight", layer, i, j, float(w[i, j])))
            for j in range(n_out):
                rows.append((model_id, "bias", layer, None, j, float(b[j])))
        for k in range(len(self.mean)):
            rows.append((model_id, "mean", None, None, k, float(self.mean[k])))
            rows.append((model_id, "scale", None, None, k, float(self.scale[k])))
        return spark.createDataFrame(rows, MODEL_PARAMS)

    @staticmethod
    def from_rows(rows) -> "Network":
        """Build from collected parameter rows; raises IncompleteModel unless every row is present once."""
        weights = [np.full((a, b), np.nan) for a, b in zip(LAYERS[:-1], LAYERS[1:])]
        biases = [np.full(b, np.nan) for b in LAYERS[1:]]
        mean = np.full(LAYERS[0], np.nan)
        scale = np.full(LAYERS[0], np.nan)
        seen = set()
        for r in rows:
            key = (r["param"], r["layer"], r["in_index"], r["out_index"])
            if key in seen:
                raise IncompleteModel(f"parameter {key} stored twice")
            seen.add(key)
            try:
                if r["param"] == "weight":
                    weights[r["layer"]][r["in_index"], r["out_index"]] = r["value"]
                elif r["param"] == "bias":
                    biases[r["layer"]][r["out_index"]] = r["value"]
                elif r["param"] == "mean":
                    mean[r["out_index"]] = r["value"]
                elif r["param"] == "scale":
                    scale[r["out_index"]] = r["value"]
                else:
                    raise IncompleteModel(f"unknown parameter kind {r['param']!r}")
            except (IndexError, TypeError) as exc:
                raise IncompleteModel(f"parameter {key} outside the network shape") from exc
        parts = weights + biases + [mean, scale]
        if len(seen) != MODEL_ROWS or any(np.isnan(p).any() for p in parts):
            raise IncompleteModel(f"model has {len(seen)} of {MODEL_ROWS} parameter rows")
        return Network(weights, biases, mean, scale)


def model_rows(model_params: DataFrame, model_id: str) -> DataFrame:
    return model_params.filter(F.col("model_id") == model_id)


def load_network(model_params: DataFrame, model_id: str) -> Network:
    """Collect one model's parameter rows (a fixed, checked count) and build the network."""
    rows = model_rows(model_params, model_id).limit(MODEL_ROWS + 1).collect()
    if len(rows) > MODEL_ROWS:
        raise IncompleteModel(f"model {model_id!r} has more than {MODEL_ROWS} parameter rows")
    return Network.from_rows([r.asDict() for r in rows])


def is_complete(model_params: DataFrame, model_id: str) -> bool:
    try:
        load_network(model_params, model_id)
        return True
    except IncompleteModel:
        return False


_OUT_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in OUTPUTS])


def score_column(spark: SparkSession, net: Network):
    """A vectorised UDF of the five feature columns returning the three outputs (null on a missing feature)."""
    bc = spark.sparkContext.broadcast(net)

    @pandas_udf(_OUT_SCHEMA)
    def score(s: pd.Series, g: pd.Series, d: pd.Series, a: pd.Series, m: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.astype("float64").to_numpy(na_value=np.nan) for c in (s, g, d, a, m)])
        ok = ~np.isnan(x).any(axis=1)
        out = np.full((len(x), 3), np.nan)
        if ok.any():
            out[ok] = bc.value.forward(x[ok])
        frame = pd.DataFrame(out, columns=list(OUTPUTS))
        return frame.where(np.repeat(ok[:, None], 3, axis=1), None)

    return score


def add_predictions(df: DataFrame, net: Network) -> DataFrame:
    """Add the three predictions and the recommended strategy to rows holding the five features."""
    score = score_column(df.sparkSession, net)
    cols = [finite(c) for c in FEATURES]
    scored = df.withColumn("_pred", score(*cols))
    for c in OUTPUTS:
        scored = scored.withColumn(c, F.col(f"_pred.{c}"))
    scored = scored.drop("_pred")
    rec = recommend_strategy(F.col(OUTPUTS[0]), F.col(OUTPUTS[1]), F.col(OUTPUTS[2]),
                             finite("nearby_defenders"))
    return scored.withColumn("recommended_strategy", rec)
