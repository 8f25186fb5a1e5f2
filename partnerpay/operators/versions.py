"""Versioned dimensions.

Dimension rows carry a ``removedate``; ``2200-01-01`` marks the live version
(a null remove date is also treated as the newest when ranking versions).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END_OF_TIME = dt.date(2200, 1, 1)


def newest_first(c: str) -> Column:
    """Descending order with nulls first: a null remove date counts as newest."""
    return F.col(c).desc_nulls_first()


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (which must end in a
    unique tiebreak). Spark plans ``row_number() = 1`` as a per-partition
    group limit before the shuffle, so only candidate rows move."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def live_rows(df: DataFrame, removedate: str = "removedate") -> DataFrame:
    """Rows at the end-of-time remove date; unlike ``latest_version`` this
    drops keys whose versions have all expired."""
    return df.where(F.col(removedate) == F.lit(END_OF_TIME))
