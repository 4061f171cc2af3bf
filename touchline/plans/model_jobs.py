"""Jobs that score situations with a stored network, and store or reload networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.formulas import FEATURES
from ..operators.network import OUTPUTS, Network, add_predictions, load_network, model_rows
from ..session import run_dir
from ..sources import clean
from ..sources.model_store import load_model, load_model_rows, save_model
from ..sources.sinks import write_table
from ..sources.tables import Tables

DEFAULT_MODEL = "press-net-2027-02"


def _model(spark: SparkSession, t: Tables, model_id: str, model_path: str | None) -> tuple[str, Network]:
    """The model stored in ``model_path`` with its id, or ``model_id`` of the model_params table."""
    return load_model(spark, model_path) if model_path else (model_id, load_network(t.model_params, model_id))


def predict(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
            model_path: str | None = None) -> DataFrame:
    """Each distinct situation with its features, the model's three predictions and the strategy."""
    t = Tables(spark, data_dir)
    _, net = _model(spark, t, model_id, model_path)
    sit = clean.unique_situations(t.situations).select("situation_id", *FEATURES)
    return add_predictions(sit, net).select("situation_id", *FEATURES, *OUTPUTS, "recommended_strategy")


def score_situations(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                     out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every distinct situation and write the predictions table (read back as the result)."""
    t = Tables(spark, data_dir)
    model_id, net = _model(spark, t, model_id, model_path)
    sit = clean.unique_situations(t.situations).select("situation_id", *FEATURES)
    scored = add_predictions(sit, net).selectExpr("situation_id", f"'{model_id}' AS model_id",
                                                  *OUTPUTS, "recommended_strategy")
    path = out_dir or f"{run_dir(spark, 'predictions')}/predictions"
    return write_table(scored, path)


def model_store(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                out_dir: str | None = None) -> DataFrame:
    """Save a stored network with its scaler to one folder and load it back as one unit."""
    t = Tables(spark, data_dir)
    net = load_network(t.model_params, model_id)
    path = out_dir or f"{run_dir(spark, 'models')}/{model_id}"
    save_model(spark, net, model_id, path)
    return load_model_rows(spark, path)


def stored_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    return model_rows(Tables(spark, data_dir).model_params, model_id)
