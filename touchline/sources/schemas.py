"""Explicit schemas of the input tables; nothing is inferred."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MATCH_SETUP = _schema(
    ("match_id", LongType()), ("team", StringType()), ("target_score", IntegerType()),
    ("passes_per_goal", IntegerType()), ("match_seconds", DoubleType()),
    ("kickoff_ts", TimestampType()), ("updated_ts", TimestampType()))

LINEUPS = _schema(
    ("match_id", LongType()), ("team", StringType()), ("number", IntegerType()),
    ("roster_order", IntegerType()), ("role", StringType()), ("home_x", DoubleType()),
    ("home_y", DoubleType()), ("passing_accuracy", DoubleType()))

TRACKING = _schema(
    ("match_id", LongType()), ("frame_id", LongType()), ("ts", TimestampType()), ("elapsed", DoubleType()),
    ("team", StringType()), ("number", IntegerType()), ("x", DoubleType()), ("y", DoubleType()),
    ("stamina", DoubleType()), ("has_ball", BooleanType()), ("received_ts", TimestampType()))

MATCH_EVENTS = _schema(
    ("match_id", LongType()), ("seq", LongType()), ("ts", TimestampType()), ("elapsed", DoubleType()),
    ("team", StringType()), ("number", IntegerType()), ("event_type", StringType()),
    ("received_ts", TimestampType()))

PASS_DETAILS = _schema(
    ("match_id", LongType()), ("seq", LongType()), ("receiver_number", IntegerType()),
    ("interceptor_number", IntegerType()), ("end_x", DoubleType()), ("end_y", DoubleType()))

SITUATIONS = _schema(
    ("situation_id", LongType()), ("source", StringType()), ("match_id", LongType()), ("team", StringType()),
    ("number", IntegerType()), ("ts", TimestampType()), ("stamina", DoubleType()),
    ("distance_goal", DoubleType()), ("nearby_defenders", IntegerType()),
    ("passing_accuracy", DoubleType()), ("match_minute", IntegerType()))

PREDICTION_LOG = _schema(
    ("situation_id", LongType()), ("model_id", StringType()), ("scored_ts", TimestampType()),
    ("pred_pass_success", DoubleType()), ("pred_goal_probability", DoubleType()),
    ("pred_fatigue_risk", DoubleType()))

MODEL_PARAMS = _schema(
    ("model_id", StringType()), ("param", StringType()), ("layer", IntegerType()),
    ("in_index", IntegerType()), ("out_index", IntegerType()), ("value", DoubleType()))

TRAINING_RUNS = _schema(
    ("run_id", StringType()), ("model_id", StringType()), ("written_ts", TimestampType()),
    ("metrics_json", StringType()))

TABLES = {
    "match_setup": MATCH_SETUP,
    "lineups": LINEUPS,
    "tracking": TRACKING,
    "match_events": MATCH_EVENTS,
    "pass_details": PASS_DETAILS,
    "situations": SITUATIONS,
    "prediction_log": PREDICTION_LOG,
    "model_params": MODEL_PARAMS,
    "training_runs": TRAINING_RUNS,
}

# The labelled training table, as written to CSV.
LABELLED = _schema(
    ("situation_id", LongType()), ("stamina", DoubleType()), ("distance_goal", DoubleType()),
    ("nearby_defenders", IntegerType()), ("passing_accuracy", DoubleType()),
    ("match_minute", IntegerType()), ("pass_success", IntegerType()),
    ("goal_probability", DoubleType()), ("fatigue_risk", DoubleType()))

FEATURES_ARRAY = ArrayType(DoubleType())
