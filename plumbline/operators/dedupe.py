"""Keep the latest version of each key.

An aggregate takes the greatest struct of version and row, so ties on the version
are broken by the row's values, the same way every run. Unlike a ranking window,
the aggregate runs partially map-side: a key with many versions is reduced in every
task before the shuffle, and no task ever sorts all versions of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest `version`; columns unchanged.

    Every column is carried through the aggregate, so select the needed ones first.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    g = df.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("__v"))
    return g.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in df.columns])
