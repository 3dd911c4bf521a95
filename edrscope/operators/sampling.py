"""Reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 53


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the seed and its values.

    The same input always gives the same sample, on any partitioning, and exact copies of a
    row are kept or dropped together. Each stratum (an hour, say) with N rows gets close to
    ``fraction * N`` rows, with binomial spread.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(_UNIT)).cast("double") / float(_UNIT)
    return df.where(u < F.lit(float(fraction)))
