"""Distributed training of the situation network: data-parallel mini-batch Adam with parameter averaging.

The prepared training rows (scaled features, three targets, a 'fit' or
'validation' tag and a shard number from a hash of the key) are written to
the shared folder once and cached, partitioned by shard. Weights are fitted on
about ``TrainParams.max_fit_rows`` rows at most, drawn by hash, in a fixed
number of shards, so the method is the same at every size and a shard fits in
one task. Scaling, losses and evaluation use all rows.

Each epoch is one pass: every shard task shuffles its rows with a seeded
generator and runs mini-batch Adam from the broadcast weights and optimiser
moments, with its share of each mini-batch; the driver averages the shards'
weights and moments by row count (iterative parameter mixing). A second pass
aggregates the squared error on the fit and validation rows, which drives
early stopping. Only weights and two sums per shard ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.formulas import FEATURES
from ..functions.hashing import seeded_uniform
from .network import LAYERS, Network

TARGETS = ("pass_success", "goal_probability", "fatigue_risk")
X_COLS = tuple(f"x{i}" for i in range(len(FEATURES)))
Y_COLS = tuple(f"y{i}" for i in range(len(TARGETS)))


@dataclass
class TrainParams:
    epochs: int = 20
    batch_size: int = 32
    patience: int = 4
    seed: int = 7
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7
    shards: int = 4
    max_fit_rows: int = 400_000  # about this many rows fit the weights at most; the network has 3,043 of them


@dataclass
class TrainResult:
    network: Network
    history: list = field(default_factory=list)  # (epoch, loss, val_loss)
    best_epoch: int = 0
    epochs_trained: int = 0


def _shapes():
    return [(a, b) for a, b in zip(LAYERS[:-1], LAYERS[1:])]


def glorot_init(seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, as a flat list [W0, b0, W1, b1, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for a, b in _shapes():
        limit = math.sqrt(6.0 / (a + b))
        params.append(rng.uniform(-limit, limit, size=(a, b)))
        params.append(np.zeros(b))
    return params


def _forward(params, x):
    acts = [x]
    zs = []
    h = x
    n = len(params) // 2
    for i in range(n):
        z = h @ params[2 * i] + params[2 * i + 1]
        zs.append(z)
        h = np.maximum(z, 0.0) if i < n - 1 else 1.0 / (1.0 + np.exp(-z))
        acts.append(h)
    return zs, acts


def _gradients(params, x, y):
    """Gradients of the mean squared error over the batch and all outputs."""
    zs, acts = _forward(params, x)
    out = acts[-1]
    delta = 2.0 * (out - y) / out.size * out * (1.0 - out)
    grads = [None] * len(params)
    n = len(params) // 2
    for i in reversed(range(n)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (zs[i - 1] > 0)
    return grads


def _adam_epoch(state, x, y, p: TrainParams, rng):
    params, m, v, t = state["params"], state["m"], state["v"], state["t"]
    order, size = rng.permutation(len(x)), max(1, p.batch_size // p.shards)
    for start in range(0, len(x), size):
        idx = order[start:start + size]
        grads = _gradients(params, x[idx], y[idx])
        t += 1
        lr_t = p.learning_rate * math.sqrt(1.0 - p.beta2 ** t) / (1.0 - p.beta1 ** t)
        for k, g in enumerate(grads):
            m[k] = p.beta1 * m[k] + (1.0 - p.beta1) * g
            v[k] = p.beta2 * v[k] + (1.0 - p.beta2) * g * g
            params[k] = params[k] - lr_t * m[k] / (np.sqrt(v[k]) + p.epsilon)
    return {"params": params, "m": m, "v": v, "t": t}


def _flatten(arrays) -> bytes:
    return np.concatenate([a.ravel() for a in arrays]).astype("<f8").tobytes()


def _unflatten(blob: bytes):
    flat = np.frombuffer(blob, dtype="<f8")
    out, pos = [], 0
    for a, b in _shapes():
        out.append(flat[pos:pos + a * b].reshape(a, b).copy())
        pos += a * b
        out.append(flat[pos:pos + b].copy())
        pos += b
    return out


_SHARD_OUT = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("n", T.LongType()),
                           T.StructField("t", T.LongType()), T.StructField("params", T.BinaryType()),
                           T.StructField("m", T.BinaryType()), T.StructField("v", T.BinaryType())])
_LOSS_OUT = T.StructType([T.StructField("split", T.StringType()), T.StructField("sse", T.DoubleType()),
                          T.StructField("n", T.LongType())])


def prepare(rows: DataFrame, stats, p: TrainParams) -> DataFrame:
    """Scaled features x0..x4, targets y0..y2, split tag and shard number of every training row.

    Fit rows beyond ``p.max_fit_rows`` have no shard: they count in the losses only.
    """
    drawn = min(1.0, p.max_fit_rows / max(1, rows.filter(F.col("split") == "fit").count()))
    cols = [F.col("situation_id"), F.col("split")]
    for i, (f, _, mean, scale) in enumerate(stats):
        cols.append(((F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f"x{i}"))
    for i, tgt in enumerate(TARGETS):
        cols.append(F.col(tgt).cast("double").alias(f"y{i}"))
    place = seeded_uniform("shard", F.col("situation_id"), p.seed) / F.lit(drawn)
    cols.append(F.when(place < 1, F.floor(place * p.shards)).cast("int").alias("shard"))
    return rows.select(*cols)


def train(prepared: DataFrame, stats, p: TrainParams) -> TrainResult:
    """Run up to ``p.epochs`` epochs with early stopping on the validation rows; returns the best weights."""
    spark = prepared.sparkSession
    sc = spark.sparkContext
    fit = (prepared.filter((F.col("split") == "fit") & F.col("shard").isNotNull()).repartition(p.shards, "shard")
           .persist(StorageLevel.MEMORY_AND_DISK))
    everything = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    params = glorot_init(p.seed)
    state = {"params": params, "m": [np.zeros_like(a) for a in params],
             "v": [np.zeros_like(a) for a in params], "t": 0}
    history, best, best_loss, best_params = [], 0, math.inf, None
    try:
        for epoch in range(1, p.epochs + 1):
            bc = sc.broadcast({"params": _flatten(state["params"]), "m": _flatten(state["m"]),
                               "v": _flatten(state["v"]), "t": state["t"]})
            rows = fit.groupBy("shard").applyInPandas(_epoch_fn(bc, p, epoch), _SHARD_OUT).collect()
            bc.unpersist()
            state = _average(sorted(rows, key=lambda r: r["shard"]), state)
            loss, val_loss = _losses(everything, state["params"], sc)
            history.append((epoch, loss, val_loss))
            if val_loss < best_loss:
                best, best_loss = epoch, val_loss
                best_params = [a.copy() for a in state["params"]]
            if epoch - best >= p.patience:
                break
    finally:
        fit.unpersist()
        everything.unpersist()
    chosen = best_params if best_params is not None else state["params"]
    weights = [chosen[2 * i] for i in range(len(chosen) // 2)]
    biases = [chosen[2 * i + 1] for i in range(len(chosen) // 2)]
    mean = np.array([s[2] for s in stats])
    scale = np.array([s[3] for s in stats])
    net = Network(weights, biases, mean, scale)
    return TrainResult(net, history, best, len(history))


def _epoch_fn(bc, p: TrainParams, epoch: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("situation_id", kind="stable")
        shard = int(pdf["shard"].iloc[0])
        x = pdf[list(X_COLS)].to_numpy(dtype="float64")
        y = pdf[list(Y_COLS)].to_numpy(dtype="float64")
        s = bc.value
        state = {"params": _unflatten(s["params"]), "m": _unflatten(s["m"]), "v": _unflatten(s["v"]), "t": s["t"]}
        rng = np.random.default_rng([p.seed, epoch, shard])
        state = _adam_epoch(state, x, y, p, rng)
        return pd.DataFrame([{"shard": shard, "n": len(pdf), "t": state["t"],
                              "params": _flatten(state["params"]), "m": _flatten(state["m"]),
                              "v": _flatten(state["v"])}])
    return run


def _average(rows, state):
    if not rows:
        return state
    total = float(sum(r["n"] for r in rows))
    acc = {}
    for key in ("params", "m", "v"):
        arrays = None
        for r in rows:
            w = r["n"] / total
            parts = _unflatten(r[key])
            arrays = [w * a for a in parts] if arrays is None else [acc_a + w * a for acc_a, a in zip(arrays, parts)]
        acc[key] = arrays
    acc["t"] = max(int(r["t"]) for r in rows)
    return acc


def _losses(everything: DataFrame, params, sc) -> tuple[float, float]:
    bc = sc.broadcast(_flatten(params))

    def run(batches):
        w = _unflatten(bc.value)
        sums = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(X_COLS)].to_numpy(dtype="float64")
            y = pdf[list(Y_COLS)].to_numpy(dtype="float64")
            out = _forward(w, x)[1][-1]
            err = ((out - y) ** 2).sum(axis=1)
            for split in ("fit", "validation"):
                mask = (pdf["split"] == split).to_numpy()
                s, n = sums.get(split, (0.0, 0))
                sums[split] = (s + float(err[mask].sum()), n + int(mask.sum()) * y.shape[1])
        yield pd.DataFrame([{"split": k, "sse": v[0], "n": v[1]} for k, v in sums.items()],
                           columns=["split", "sse", "n"])

    agg = (everything.mapInPandas(run, _LOSS_OUT).groupBy("split")
           .agg(F.sum("sse").alias("sse"), F.sum("n").alias("n")).collect())
    bc.unpersist()
    by = {r["split"]: (r["sse"] / r["n"] if r["n"] else math.nan) for r in agg}
    return by.get("fit", math.nan), by.get("validation", math.nan)
