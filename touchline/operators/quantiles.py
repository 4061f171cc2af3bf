"""Approximate group quantiles with exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``rows`` and one approximate quantile column per entry of ``probs``.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged map-side, so a hot group costs no more memory
    than a small one and returns actual input values.
    """
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("q")
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q)
    return out.select(*keys, "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
