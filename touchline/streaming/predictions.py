"""Live scoring: situations arriving on a stream get predictions and a strategy, each id once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formulas import FEATURES
from ..operators.network import OUTPUTS, Network, add_predictions, load_network
from ..session import run_dir
from ..sources.schemas import SITUATIONS
from ..sources.tables import Tables, table_path
from .feed import open_feed, run_available

PRED_COLS = ["situation_id", "model_id", *OUTPUTS, "recommended_strategy"]


def scored_stream(stream: DataFrame, net: Network, model_id: str) -> DataFrame:
    """Score each situation_id at its first arrival, however late; copies are dropped by streaming state.

    The state holds every id seen, so it is kept on disk (see ``feed.state_on_disk``).
    """
    s = stream.filter(F.col("situation_id").isNotNull()).dropDuplicates(["situation_id"])
    scored = add_predictions(s.select("situation_id", *FEATURES), net)
    return scored.select("situation_id", F.lit(model_id).alias("model_id"), *OUTPUTS, "recommended_strategy")


def run_stream_predictions(spark: SparkSession, source: str, net: Network, model_id: str, out_dir: str) -> DataFrame:
    """Run the scoring stream over ``source`` until all arrived rows are scored; returns the predictions table."""
    stream = open_feed(spark, source, SITUATIONS, f"{out_dir}/end_of_feed")
    out = scored_stream(stream, net, model_id)

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{out_dir}/checkpoint")
                .option("path", f"{out_dir}/predictions").trigger(availableNow=True).start())

    run_available(spark, start)
    return spark.read.parquet(f"{out_dir}/predictions").select(*PRED_COLS)


def stream_predictions(spark: SparkSession, data_dir: str, model_id: str = "press-net-2027-02",
                       out_dir: str | None = None) -> DataFrame:
    """Score the situations table as a stream with a model read once as a static table."""
    net = load_network(Tables(spark, data_dir).model_params, model_id)
    out = out_dir or run_dir(spark, "stream_predictions")
    return run_stream_predictions(spark, table_path(data_dir, "situations"), net, model_id, out)
