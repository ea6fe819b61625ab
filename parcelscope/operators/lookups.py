"""Small dimension tables joined to the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form

# Largest lookup broadcast to every task; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The count runs on the lookup only; a larger table is returned unmarked and
    Spark joins it with a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keyed_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """A lookup keyed by the key form of ``key``: one row per key form, rows
    without a key dropped; spellings sharing a key form keep the largest value."""
    return (
        df.select(key_form(key).alias(key), F.col(value))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(value).alias(value))
    )


def fetched_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``df``, computed once and marked for a broadcast join, when there are at
    most ``max_rows``; otherwise ``df`` itself, which Spark joins with a shuffle."""
    rows = df.limit(max_rows + 1).collect()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if len(rows) <= max_rows else df
