"""Boundary cases of the situation formulas, the strategy rules, clocks and distances."""

import pytest
from pyspark.sql import functions as F

from touchline.functions import formulas as fx
from touchline.functions.strategy import recommend_strategy
from touchline.operators import dataset
from touchline.operators.metrics import with_ratios
from touchline.operators.splits import largest_remainder_quotas

FEATURE_COLS = "situation_id long, stamina double, distance_goal double, nearby_defenders int, " \
               "passing_accuracy double, match_minute int"


def _labels(spark, rows):
    df = spark.createDataFrame(rows, FEATURE_COLS)
    out = dataset.with_labels(df)
    s, d, a = F.col("stamina"), F.col("nearby_defenders").cast("double"), F.col("passing_accuracy")
    out = out.withColumn("chance", fx.pass_success_chance(s, d, a))
    out = out.withColumn("score", fx.pass_score(F.col("stamina"), F.col("distance_goal"),
                                                 F.col("nearby_defenders").cast("double"),
                                                 F.col("passing_accuracy"), F.col("match_minute").cast("double")))
    return {r["situation_id"]: r for r in out.collect()}


def test_formula_boundaries(spark):
    rows = [(1, 100.0, 1.0, 0, 99.0, 1), (2, 35.0, 55.0, 5, 45.0, 90), (3, 70.0, 20.0, 2, 75.0, 45),
            (4, 60.0, 30.0, 3, 70.0, 30)]
    got = _labels(spark, rows)
    assert got[1]["score"] == pytest.approx(91.155)
    assert got[1]["goal_probability"] == 0.96 and got[1]["fatigue_risk"] == 0.02 and got[1]["chance"] == 0.94
    assert got[2]["score"] == pytest.approx(-23.3)
    assert got[2]["goal_probability"] == 0.02 and got[2]["fatigue_risk"] == 0.98 and got[2]["chance"] == 0.35
    assert got[3]["score"] == pytest.approx(42.725)
    assert got[3]["goal_probability"] == pytest.approx(0.737884, abs=1e-6)
    assert got[3]["fatigue_risk"] == pytest.approx(0.760909, abs=1e-6)
    assert got[3]["chance"] == pytest.approx(0.784444, abs=1e-6)
    assert got[4]["score"] == pytest.approx(26.15)
    assert got[4]["goal_probability"] == pytest.approx(0.334033, abs=1e-6)
    assert got[4]["fatigue_risk"] == pytest.approx(0.807273, abs=1e-6)
    assert got[4]["chance"] == pytest.approx(0.626667, abs=1e-6)


def test_labels_are_null_for_missing_features(spark):
    got = _labels(spark, [(9, None, 20.0, 2, 75.0, 45), (10, 70.0, 20.0, 2, None, 45)])
    assert got[9]["pass_success"] is None and got[9]["goal_probability"] is None and got[9]["fatigue_risk"] is None
    # passing accuracy plays no part in the fatigue risk
    assert got[10]["fatigue_risk"] == pytest.approx(0.760909, abs=1e-6)
    assert got[10]["goal_probability"] is None and got[10]["chance"] is None


def test_seeded_hash_matches_the_published_value(spark):
    from touchline.functions.hashing import seeded_hash
    r = spark.range(1).select(seeded_hash("stamina", F.lit(0)).alias("h")).collect()[0]
    assert r["h"] == 744996776


@pytest.mark.parametrize("p,g,f,d,expected", [
    (0.90, 0.90, 0.74, 5, "Slow tempo and recycle possession"),
    (0.90, 0.58, 0.73, 5, "Shoot"),
    (0.68, 0.57, 0.73, 3, "Quick one-touch pass"),
    (0.68, 0.10, 0.10, 4, "Quick one-touch pass"),
    (0.67, 0.10, 0.10, 4, "Switch play"),
    (0.62, 0.10, 0.10, 3, "Forward pass"),
    (0.61, 0.10, 0.10, 3, "Carry ball into space"),
    (None, 0.10, 0.10, 3, None),
])
def test_strategy_rules(spark, p, g, f, d, expected):
    df = spark.createDataFrame([(p, g, f, d)], "p double, g double, f double, d int")
    got = df.select(recommend_strategy(F.col("p"), F.col("g"), F.col("f"), F.col("d")).alias("s")).collect()[0]["s"]
    assert got == expected


def test_match_minute_examples(spark):
    df = spark.createDataFrame([(0.0, 120.0), (60.0, 120.0), (120.0, 120.0), (500.0, 120.0), (7.5, 10.0),
                                (60.0, None)], "e double, l double")
    got = [r["m"] for r in df.select(fx.match_minute(F.col("e"), F.col("l")).alias("m")).collect()]
    assert got == [1, 46, 90, 90, 46, 46]


def test_distance_from_goal_examples(spark):
    df = spark.createDataFrame([(255.0, "A"), (380.0, "B"), (1045.0, "A"), (500.0, "C")], "x double, t string")
    got = [r["d"] for r in df.select(fx.distance_from_goal(F.col("x"), F.col("t")).alias("d")).collect()]
    assert got[0] == pytest.approx(43.888889, abs=1e-6)
    assert got[1] == pytest.approx(18.055556, abs=1e-6)
    assert got[2] == 1.0 and got[3] is None


def test_classification_ratios_golden(spark):
    df = spark.createDataFrame([(151, 160, 4, 5), (0, 10, 0, 3)], "tp long, tn long, fp long, fn long")
    r = with_ratios(df).collect()
    assert (round(r[0]["accuracy"], 6), round(r[0]["precision"], 6), round(r[0]["recall"], 6)) == \
        (0.971875, 0.974194, 0.967949)
    assert r[1]["precision"] == 0.0 and r[1]["recall"] == 0.0


def test_largest_remainder_quotas():
    assert largest_remainder_quotas({1: 782, 0: 818}, 320) == {1: 156, 0: 164}
    # equal fractional parts: the smaller label gets the extra row
    assert largest_remainder_quotas({0: 5, 1: 5}, 5) == {0: 3, 1: 2}


def test_generated_situations_are_seeded_and_in_range(spark):
    a = dataset.generate_situations(spark, 2000).toPandas()
    b = dataset.generate_situations(spark.createDataFrame([], "x int").sparkSession, 2000).toPandas()
    assert a.equals(b)
    for f, (lo, hi) in fx.TRAINING_RANGES.items():
        assert a[f].min() == lo and a[f].max() == hi
    assert 0.3 < a["pass_success"].mean() < 0.7
    first = a.set_index("situation_id").loc[0]
    assert first["stamina"] == 35 + int(__import__("hashlib").md5(b"7:stamina:0").hexdigest()[:8], 16) % 66
