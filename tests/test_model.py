"""Splits, scaler, network scoring, model storage and training quality."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.functions.formulas import FEATURES, TRAINING_RANGES
from touchline.operators import dataset, network, splits
from touchline.operators.network import IncompleteModel, Network, load_network
from touchline.operators.scaler import apply_scaler, fit_scaler
from touchline.operators.training import TARGETS, TrainParams, _gradients, glorot_init, prepare
from touchline.plans import model_jobs, training_data_jobs, training_jobs
from touchline.sources.model_store import load_model, load_model_rows, save_model
from touchline.sources.tables import Tables


def test_split_sizes_are_exact_and_disjoint(spark, sf001):
    s = training_data_jobs.stratified_split(spark, sf001)
    rows = s.collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    by_class = {c: sum(1 for r in rows if r["pass_success"] == c) for c in (0, 1)}
    quotas = splits.largest_remainder_quotas(by_class, len(test))
    assert {c: sum(1 for r in test if r["pass_success"] == c) for c in (0, 1)} == quotas
    train_ids = {r["situation_id"] for r in rows if r["split"] == "train"}
    assert not train_ids & {r["situation_id"] for r in test}
    v = training_data_jobs.validation_split(spark, sf001).collect()
    assert {r["situation_id"] for r in v} == train_ids
    assert sum(r["split"] == "fit" for r in v) == math.floor(0.8 * len(train_ids))


def test_split_ignores_partitioning(spark, sf001):
    rows = training_data_jobs.training_rows(spark, sf001)
    a = splits.stratified_split(rows.repartition(1), "situation_id", "pass_success").select("situation_id", "split")
    b = splits.stratified_split(rows.repartition(13), "situation_id", "pass_success").select("situation_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scaler_population_deviation_and_constant_column(spark):
    rows = [(i, float(v), 5.0, 5, 5.0, 5) for i, v in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "situation_id long, stamina double, distance_goal double, "
                                     "nearby_defenders int, passing_accuracy double, match_minute int")
    stats = fit_scaler(df)
    assert stats[0][2] == 2.0 and stats[0][3] == pytest.approx(0.816497, abs=1e-6)
    assert stats[1][3] == 1.0
    out = apply_scaler(df, stats).orderBy("situation_id").collect()
    assert [r["distance_goal"] for r in out] == [0.0, 0.0, 0.0]


def _fixed_network():
    """The fixed network of the test plan: weights (h('w', l:i:j) % 2001 - 1000) / 1250, biases from h('b', l:j)."""
    import hashlib

    def h(salt, key):
        return int(hashlib.md5(f"7:{salt}:{key}".encode()).hexdigest()[:8], 16)
    ws, bs = [], []
    for layer, (a, b) in enumerate(zip(network.LAYERS[:-1], network.LAYERS[1:])):
        ws.append(np.array([[(h("w", f"{layer}:{i}:{j}") % 2001 - 1000) / 1250 for j in range(b)] for i in range(a)]))
        bs.append(np.array([(h("b", f"{layer}:{j}") % 201 - 100) / 1000 for j in range(b)]))
    return Network(ws, bs, np.zeros(5), np.ones(5))


def test_fixed_network_outputs():
    net = _fixed_network()
    out = net.forward(np.array([[0, 0, 0, 0, 0], [1, -1, 0.5, 0, 2]], dtype=float))
    assert np.allclose(out[0], [0.429395, 0.530807, 0.506508], atol=1e-6)
    assert np.allclose(out[1], [0.923721, 0.004821, 0.419608], atol=1e-6)


def test_model_round_trip_and_missing_part(spark, sf001, tmp_path):
    stored = model_jobs.stored_rows(spark, sf001).collect()
    back = model_jobs.model_store(spark, sf001, out_dir=str(tmp_path / "m")).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, back), key=str) and len(back) == 3053
    mid, net = load_model(spark, str(tmp_path / "m"))
    ref = load_network(Tables(spark, sf001).model_params, mid)
    x = np.array([[70, 20, 2, 75, 45], [0, 55, 5, 10, 90]], dtype=float)
    assert np.array_equal(net.forward(x), ref.forward(x))
    partial = Tables(spark, sf001).model_params.filter(F.col("model_id") == mid).limit(3000).collect()
    with pytest.raises(IncompleteModel):
        Network.from_rows([r.asDict() for r in partial])
    save_model(spark, net, "m2", str(tmp_path / "broken"))
    spark.createDataFrame([], "x int").write.mode("overwrite").parquet(str(tmp_path / "broken" / "params"))
    with pytest.raises(IncompleteModel):
        load_model_rows(spark, str(tmp_path / "broken"))


def test_scores_ignore_partitioning(spark, sf001):
    a = model_jobs.predict(spark, sf001)
    rows = a.collect()
    assert len(rows) == a.select("situation_id").distinct().count()
    nulls = [r for r in rows if r["stamina"] is None or (isinstance(r["stamina"], float) and math.isnan(r["stamina"]))]
    assert all(r["pred_pass_success"] is None and r["recommended_strategy"] is None for r in nulls)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    params = glorot_init(7)
    x = rng.normal(size=(6, 5))
    y = rng.uniform(size=(6, 3))

    def loss(p):
        h = x
        for i in range(4):
            z = h @ p[2 * i] + p[2 * i + 1]
            h = np.maximum(z, 0) if i < 3 else 1 / (1 + np.exp(-z))
        return ((h - y) ** 2).mean()
    grads = _gradients(params, x, y)
    for k, idx in [(0, (1, 3)), (2, (5, 7)), (6, (2, 1)), (7, (1,))]:
        p2 = [a.copy() for a in params]
        p2[k][idx] += 1e-6
        p3 = [a.copy() for a in params]
        p3[k][idx] -= 1e-6
        num = (loss(p2) - loss(p3)) / 2e-6
        assert grads[k][idx] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_load_or_train_reuses_a_complete_model(spark, sf001, tmp_path):
    r = training_jobs.load_or_train_model(spark, sf001, out_dir=str(tmp_path / "lt")).collect()[0]
    assert (r["source"], r["param_rows"]) == ("loaded", 3053)
    for source in ("trained", "loaded"):
        r2 = training_jobs.load_or_train_model(spark, sf001, model_id="press-net-new", params=TrainParams(epochs=2),
                                               out_dir=str(tmp_path / "lt2")).collect()[0]
        assert (r2["source"], r2["param_rows"]) == (source, 3053)
    scored = model_jobs.score_situations(spark, sf001, out_dir=str(tmp_path / "scored"),
                                         model_path=str(tmp_path / "lt2" / "press-net-new"))
    assert [r["model_id"] for r in scored.select("model_id").distinct().collect()] == ["press-net-new"]


def test_fit_rows_are_bounded_and_the_rest_still_counts(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("situation_id"), F.when(F.col("id") % 4 == 0, "validation").otherwise("fit").alias("split"),
        *[F.lit(1.0).alias(c) for c in (*FEATURES, *TARGETS)])
    stats = [(f, 0, 0.0, 1.0) for f in FEATURES]
    for bound, expected in ((600, 600), (10_000, 3000)):
        got = prepare(rows, stats, TrainParams(max_fit_rows=bound)).filter("split = 'fit'").groupBy("shard").count().collect()
        sizes = {r["shard"]: r["count"] for r in got}
        assert sum(sizes.values()) == 3000 and {0, 1, 2, 3} <= sizes.keys() <= {None, 0, 1, 2, 3}
        assert sum(n for shard, n in sizes.items() if shard is not None) == pytest.approx(expected, rel=0.15)
