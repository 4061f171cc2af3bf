"""Situations as a training data set: labels, feature arrays, validity and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import formulas as fx
from ..functions.formulas import FEATURES, TRAINING_RANGES, VALID_RANGES
from ..sources import clean

LABELS = ("pass_success", "goal_probability", "fatigue_risk")


def _f(name):
    return F.col(name).cast("double")


def with_labels(df: DataFrame, seed: int = 7, noise_sd: float = fx.NOISE_SD) -> DataFrame:
    """Add the three formula labels to cleaned situations (NaN already null)."""
    s, g, d, a, m = (_f(c) for c in FEATURES)
    return (df
            .withColumn("pass_success", fx.pass_success(s, g, d, a, m, F.col("situation_id"), seed, noise_sd))
            .withColumn("goal_probability", fx.goal_probability(s, g, d, a, m))
            .withColumn("fatigue_risk", fx.fatigue_risk(s, g, d, m)))


def generate_situations(spark, rows: int, seed: int = 7, id_offset: int = 0) -> DataFrame:
    """A seeded table of ``rows`` training situations with the five features drawn uniformly as integers
    from their training ranges, labelled by the formulas.

    Each value is ``low + h(feature, id) % (high - low + 1)``, a hash of the
    seed, the feature name and the row id, so the table is the same whatever
    the partitioning and ``spark.range`` spreads it over the cluster.
    """
    from ..functions.hashing import seeded_hash
    ids = spark.range(id_offset, id_offset + rows).select(F.col("id").alias("situation_id"))
    cols = [F.col("situation_id")]
    for f in FEATURES:
        lo, hi = (int(v) for v in TRAINING_RANGES[f])
        v = F.lit(lo) + F.pmod(seeded_hash(f, F.col("situation_id"), seed), F.lit(hi - lo + 1))
        cols.append((v.cast("int") if f in ("nearby_defenders", "match_minute") else v.cast("double")).alias(f))
    return with_labels(ids.select(*cols), seed).select("situation_id", *FEATURES, *LABELS)


def labelled_situations(situations: DataFrame, seed: int = 7) -> DataFrame:
    """Every distinct situation with cleaned features and the three labels."""
    return with_labels(clean.clean_features(clean.unique_situations(situations)), seed)


def training_situations(situations: DataFrame, seed: int = 7) -> DataFrame:
    """Generated situations with all five features present, labelled: the training data."""
    sit = situations.filter(F.col("source") == "generated")
    sit = clean.clean_features(clean.unique_situations(sit)).filter(clean.features_complete())
    return with_labels(sit, seed).select("situation_id", *FEATURES, *LABELS)


def feature_array(df: DataFrame) -> DataFrame:
    """The five features as one array<double> in the model's fixed order (NaN kept)."""
    return df.select("situation_id", F.array(*[_f(c) for c in FEATURES]).alias("features"))


def validity(situations: DataFrame) -> DataFrame:
    """Per distinct situation: valid flag and the first failing feature as 'feature:null|range'."""
    sit = clean.unique_situations(situations)
    reason = F.lit(None).cast("string")
    for f in reversed(FEATURES):
        c = _f(f)
        lo, hi = VALID_RANGES[f]
        reason = (F.when(c.isNull() | F.isnan(c), F.lit(f"{f}:null"))
                  .when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(f"{f}:range"))
                  .otherwise(reason))
    return sit.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def feature_bins(situations: DataFrame) -> DataFrame:
    """Long form (situation_id, source, feature, value, bin) over the training ranges, NaN/null left out."""
    sit = clean.clean_features(clean.unique_situations(situations))
    stacked = sit.select("source", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), _f(f).alias("value")) for f in FEATURES])).alias("fv"))
    long = stacked.select("source", "fv.feature", "fv.value").filter(F.col("value").isNotNull())
    lo = F.lit(None).cast("double")
    width = F.lit(None).cast("double")
    for f in FEATURES:
        flo, fhi = TRAINING_RANGES[f]
        lo = F.when(F.col("feature") == f, F.lit(flo)).otherwise(lo)
        width = F.when(F.col("feature") == f, F.lit(fhi - flo)).otherwise(width)
    b = F.floor((F.col("value") - lo) / width * F.lit(10.0))
    return long.withColumn("bin", F.least(F.lit(9), F.greatest(F.lit(0), b)).cast("int"))


def population_stability(situations: DataFrame) -> DataFrame:
    """PSI per feature between 'live' and 'generated' rows over 10 bins of the training range.

    Shares below 0.0001 are raised to 0.0001. Only per-(feature, source, bin)
    counts are shuffled (map-side combined), never the rows themselves.
    """
    bins = feature_bins(situations).filter(F.col("source").isin("live", "generated"))
    counts = bins.groupBy("feature", "source", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("source") == "live", F.col("n")).otherwise(0)).alias("live_rows"),
        F.sum(F.when(F.col("source") == "generated", F.col("n")).otherwise(0)).alias("generated_rows"))
    grid = totals.select("feature", "live_rows", "generated_rows",
                         F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    per_bin = (counts.groupBy("feature", "bin").agg(
        F.sum(F.when(F.col("source") == "live", F.col("n")).otherwise(0)).alias("live_n"),
        F.sum(F.when(F.col("source") == "generated", F.col("n")).otherwise(0)).alias("gen_n")))
    g = grid.join(per_bin, ["feature", "bin"], "left").fillna(0, ["live_n", "gen_n"])
    live = F.greatest(F.lit(0.0001), F.when(F.col("live_rows") > 0, F.col("live_n") / F.col("live_rows")).otherwise(0.0))
    gen = F.greatest(F.lit(0.0001), F.when(F.col("generated_rows") > 0, F.col("gen_n") / F.col("generated_rows")).otherwise(0.0))
    term = (live - gen) * F.log(live / gen)
    return (g.groupBy("feature", "live_rows", "generated_rows").agg(F.sum(term).alias("psi"))
            .select("feature", F.col("live_rows").cast("bigint"), F.col("generated_rows").cast("bigint"), "psi"))
