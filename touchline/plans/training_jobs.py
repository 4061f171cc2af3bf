"""Jobs that train, evaluate, store and reuse the situation network."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.formulas import FEATURES
from ..operators import metrics, scaler, splits
from ..operators.network import OUTPUTS, IncompleteModel, add_predictions, is_complete, model_rows
from ..operators.training import TrainParams, prepare, train
from ..session import run_dir, shared_dir
from ..sources import clean
from ..sources.model_store import load_model, load_model_rows, save_model
from ..sources.sinks import write_table
from ..sources.tables import Tables, table_path
from . import training_data_jobs
from .model_jobs import DEFAULT_MODEL

RUN_COLS = ["run_id", "rows", "training_rows", "test_rows", "pass_success_rows", "pass_failure_rows",
            "epochs_requested", "epochs_trained", "true_positives", "true_negatives", "false_positives",
            "false_negatives", "test_loss", "test_mae", "pass_accuracy", "pass_precision", "pass_recall"]


class TrainedRun:
    """Everything one training run produces: labelled rows with splits, scaler, network, history."""

    def __init__(self, spark: SparkSession, situations: DataFrame, params: TrainParams, out_dir: str):
        self.params = params
        self.out_dir = out_dir
        rows = training_data_jobs.dataset.training_situations(situations, params.seed)
        # The labelled data set is written once (CSV with a header, replacing the folder); every later
        # step reads that written copy, so the plan above it is never recomputed.
        self.rows = training_data_jobs.write_dataset_csv(rows, f"{out_dir}/dataset_csv")
        split = splits.stratified_split(self.rows, "situation_id", "pass_success", 0.2, params.seed)
        split = write_table(split, f"{out_dir}/split")
        train_rows = split.filter(F.col("split") == "train").drop("split")
        self.stats = scaler.fit_scaler(train_rows)
        val = splits.validation_split(train_rows, "situation_id", 0.2, params.seed)
        fit_rows = write_table(val, f"{out_dir}/fit_validation")
        prepared = write_table(prepare(fit_rows, self.stats, params), f"{out_dir}/prepared")
        self.result = train(prepared, self.stats, params)
        self.split = split

    @property
    def network(self):
        return self.result.network

    def history(self, spark: SparkSession) -> DataFrame:
        best = self.result.best_epoch
        rows = [(e, float(loss), float(val), e == best) for e, loss, val in self.result.history]
        return spark.createDataFrame(rows, "epoch int, loss double, val_loss double, restored boolean")

    def metrics(self, spark: SparkSession, run_id: str) -> DataFrame:
        test = self.split.filter(F.col("split") == "test")
        scored = add_predictions(test, self.network)
        ev = metrics.evaluation(scored.withColumn("_k", F.lit(1)), keys=("_k",)).collect()[0]
        counts = self.split.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("split") == "train").alias("training_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.count_if(F.col("pass_success") == 1).alias("pass_success_rows"),
            F.count_if(F.col("pass_success") == 0).alias("pass_failure_rows")).collect()[0]
        row = {"run_id": run_id, **{k: int(counts[k]) for k in counts.asDict()},
               "epochs_requested": self.params.epochs, "epochs_trained": self.result.epochs_trained,
               "true_positives": int(ev["tp"]), "true_negatives": int(ev["tn"]),
               "false_positives": int(ev["fp"]), "false_negatives": int(ev["fn"]),
               "test_loss": float(ev["mse"]), "test_mae": float(ev["mae"]),
               "pass_accuracy": float(ev["accuracy"]), "pass_precision": float(ev["precision"]),
               "pass_recall": float(ev["recall"])}
        schema = T.StructType([T.StructField(c, T.StringType() if c == "run_id" else (
            T.DoubleType() if c in ("test_loss", "test_mae", "pass_accuracy", "pass_precision", "pass_recall")
            else T.LongType())) for c in RUN_COLS])
        return spark.createDataFrame([tuple(row[c] for c in RUN_COLS)], schema)


def _run(spark, data_dir, out_dir, params):
    out = out_dir or run_dir(spark, "training")
    return TrainedRun(spark, Tables(spark, data_dir).situations, params or TrainParams(), out), out


def train_network(spark: SparkSession, data_dir: str, model_id: str | None = None,
                  params: TrainParams | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit the network and return it as parameter rows (network and scaler) under a new model_id."""
    run, out = _run(spark, data_dir, out_dir, params)
    mid = model_id or f"press-net-seed{run.params.seed}"
    save_model(spark, run.network, mid, f"{out}/model")
    return run.network.to_rows(spark, mid)


def early_stopping(spark: SparkSession, data_dir: str, params: TrainParams | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Per trained epoch: fit loss, validation loss and whether its weights were kept."""
    run, _ = _run(spark, data_dir, out_dir, params)
    return run.history(spark)


def train_match_model(spark: SparkSession, data_dir: str, params: TrainParams | None = None,
                      out_dir: str | None = None, model_id: str | None = None) -> DataFrame:
    """Train on the labelled generated situations; store data set, run metrics and model; return the run row.

    The model comes last, so one that can be loaded has its metrics. These are also stored as a ``training_runs`` table,
    so ``run_metrics`` and ``run_summary`` read ``out_dir`` like any data folder.
    """
    run, out = _run(spark, data_dir, out_dir, params)
    mid = model_id or f"press-net-seed{run.params.seed}"
    run_id = f"run-{mid}-{run.params.epochs}e"
    m = run.metrics(spark, run_id)
    m.coalesce(1).write.mode("overwrite").json(f"{out}/metrics_json")
    write_table(m.select("run_id", F.lit(mid).alias("model_id"), F.current_timestamp().alias("written_ts"),
                         F.to_json(F.struct(*RUN_COLS[1:])).alias("metrics_json")), table_path(out, "training_runs"))
    save_model(spark, run.network, mid, f"{out}/model")
    return spark.read.schema(m.schema).json(f"{out}/metrics_json")


def load_or_train_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                        params: TrainParams | None = None, out_dir: str | None = None) -> DataFrame:
    """Reuse the stored model when complete; otherwise train one and store it under ``model_id``.

    Trained models are kept in ``out_dir``/``model_id`` (``models`` in the shared folder by default), where later
    calls and the scoring jobs (``model_path``) find them.
    """
    t = Tables(spark, data_dir)
    path = f"{out_dir or shared_dir(spark) + '/models'}/{model_id}"
    source = "loaded"
    if is_complete(t.model_params, model_id):
        rows = model_rows(t.model_params, model_id)
    else:
        try:
            rows = load_model_rows(spark, path)
        except IncompleteModel:
            source = "trained"
            run = TrainedRun(spark, t.situations, params or TrainParams(), run_dir(spark, "training"))
            save_model(spark, run.network, model_id, path)
            rows = load_model_rows(spark, path)
    return spark.createDataFrame([(model_id, source, rows.count())], "model_id string, source string, param_rows bigint")


def retrain_and_score(spark: SparkSession, data_dir: str, model_id: str = "match-net", params: TrainParams | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Score all live situations with the model stored under ``model_id``; train and store one first if there is none.

    ``out_dir``/``model_id`` holds the model, its run metrics and the predictions table. By default ``out_dir`` lies in the
    shared folder, one for each data folder. A model's metadata is written last. Until then readers find no model, so a run
    that stops halfway leaves nothing that later runs would reuse. A stored model is used as it is, whatever ``params`` say.
    """
    home = f"{out_dir or shared_dir(spark) + '/match_models/' + hashlib.sha256(data_dir.encode()).hexdigest()[:16]}/{model_id}"
    try:
        _, net = load_model(spark, f"{home}/model")
    except IncompleteModel:
        train_match_model(spark, data_dir, params, home, model_id)
        _, net = load_model(spark, f"{home}/model")
    live = clean.unique_situations(Tables(spark, data_dir).situations.filter(F.col("source") == "live"))
    scored = add_predictions(live.select("situation_id", F.lit(model_id).alias("model_id"), *FEATURES), net)
    return write_table(scored.select("situation_id", "model_id", *OUTPUTS, "recommended_strategy"), f"{home}/predictions")
