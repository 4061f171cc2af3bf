"""Save a network and its input scaler together in one folder, and load them back as one unit.

Layout of a model folder:
  params/    Parquet, the model_params rows (network weights, biases, scaler mean and scale)
  metadata/  JSON, one row: model_id, layer sizes and the expected row count

Loading checks the metadata and that every network and scaler row is
present; a folder with a missing part raises instead of loading partly.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.network import LAYERS, MODEL_ROWS, IncompleteModel, Network
from .schemas import MODEL_PARAMS


def save_model(spark: SparkSession, net: Network, model_id: str, path: str) -> None:
    params = net.to_rows(spark, model_id)
    params.coalesce(1).write.mode("overwrite").parquet(f"{path}/params")
    meta = {"model_id": model_id, "layers": json.dumps(list(LAYERS)), "rows": MODEL_ROWS}
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_model_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored parameter rows, after checking the folder holds one complete model."""
    try:
        meta = spark.read.json(f"{path}/metadata").collect()
        params = spark.read.schema(MODEL_PARAMS).parquet(f"{path}/params")
    except Exception as exc:
        raise IncompleteModel(f"no complete model at {path}: {exc}") from exc
    if len(meta) != 1 or json.loads(meta[0]["layers"]) != list(LAYERS):
        raise IncompleteModel(f"model metadata at {path} is missing or of another shape")
    model_id = meta[0]["model_id"]
    rows = params.filter(F.col("model_id") == model_id).limit(MODEL_ROWS + 1).collect()
    Network.from_rows([r.asDict() for r in rows])  # raises unless complete
    return params.filter(F.col("model_id") == model_id)


def load_model(spark: SparkSession, path: str) -> tuple[str, Network]:
    rows = load_model_rows(spark, path).collect()
    return rows[0]["model_id"], Network.from_rows([r.asDict() for r in rows])
