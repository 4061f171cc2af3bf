"""Jobs that prepare the labelled training data: splits, class balance, scaler, CSV data set."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dataset, scaler, splits
from ..session import run_dir
from ..sources import clean
from ..sources.schemas import LABELLED
from ..sources.tables import Tables


def training_rows(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return dataset.training_situations(Tables(spark, data_dir).situations, seed)


def split_rows(spark: SparkSession, data_dir: str, seed: int = 7, test_size: float = 0.2) -> DataFrame:
    rows = training_rows(spark, data_dir, seed)
    return splits.stratified_split(rows, "situation_id", "pass_success", test_size, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 7, test_size: float = 0.2) -> DataFrame:
    """Exact, seeded 80/20 train/test split of the training rows keeping class shares."""
    return split_rows(spark, data_dir, seed, test_size).select("situation_id", "pass_success", "split")


def validation_split(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Last fifth of the shuffled 'train' rows held out for validation, unstratified."""
    train = split_rows(spark, data_dir, seed).filter(F.col("split") == "train").drop("split")
    return splits.validation_split(train, "situation_id", 0.2, seed).select("situation_id", "split")


def class_balance(spark: SparkSession, data_dir: str, seed: int = 7, test_size: float = 0.2) -> DataFrame:
    """Total, train, test, success and failure row counts of the training data."""
    rows = training_rows(spark, data_dir, seed)
    agg = rows.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("pass_success") == 1).alias("pass_success_rows"),
                   F.count_if(F.col("pass_success") == 0).alias("pass_failure_rows"))
    test = F.ceil(F.round(F.lit(test_size) * F.col("rows"), 9)).cast("bigint")
    return agg.select(F.col("rows").cast("bigint"), (F.col("rows") - test).alias("training_rows"),
                      test.alias("test_rows"), F.col("pass_success_rows").cast("bigint"),
                      F.col("pass_failure_rows").cast("bigint"))


def fitted_scaler(spark: SparkSession, data_dir: str, seed: int = 7):
    train = split_rows(spark, data_dir, seed).filter(F.col("split") == "train")
    return scaler.fit_scaler(train)


def fit_scaler(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Mean and population deviation of each feature over the 'train' rows (zero deviation -> 1)."""
    return scaler.scaler_frame(spark, fitted_scaler(spark, data_dir, seed))


def apply_scaler(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Every distinct situation standardised with the training statistics."""
    stats = fitted_scaler(spark, data_dir, seed)
    sit = clean.unique_situations(Tables(spark, data_dir).situations)
    return scaler.apply_scaler(sit, stats)


def write_dataset_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write labelled rows as CSV with a header (replacing the folder) and read them back with the fixed schema."""
    cols = [f.name for f in LABELLED.fields]
    # Doubles are written in Spark's shortest round-trip form, so reading back restores them exactly.
    rows.select(*cols).write.mode("overwrite").option("header", True).csv(path)
    return rows.sparkSession.read.schema(LABELLED).option("header", True).csv(path)


def dataset_csv(spark: SparkSession, data_dir: str, seed: int = 7, out_dir: str | None = None) -> DataFrame:
    """The labelled training situations written as CSV and read back with an explicit schema."""
    path = out_dir or f"{run_dir(spark, 'dataset')}/labelled_csv"
    return write_dataset_csv(training_rows(spark, data_dir, seed), path)
