"""Approximate figures with stated error bounds, for very large inputs.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), distinct
counts its HyperLogLog++ sketch (``approx_count_distinct``); both merge partial
sketches across tasks.  The heaviest defect cells come from one partial hash
aggregation, exact within its stated error of zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.calendar import utc_day


def approx_redeliver_cost_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per carrier, over rows with a redelivery cost above 0: the exact row count
    and the approximate 50th, 90th and 99th percentiles of the cost.  Each is one of
    the carrier's values with rank error at most n / ``accuracy``."""
    q = F.percentile_approx("redeliver_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("redeliver_cost") > 0)
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_deliveries_by_day(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of ``updated_at`` over every stored report: the exact number of
    reports and the estimated number of distinct deliveries (relative standard
    deviation ``rsd``)."""
    return reports.groupBy(utc_day("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("delivery_id", rsd).alias("approx_deliveries"),
    )


def approx_heavy_defect_cells(current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (carrier, zone, hour) cells with the most defects.

    Partial aggregation counts defects per cell inside each task before the
    shuffle, so one pass yields exact counts; the estimate's error is 0, within any
    stated bound.
    """
    return (
        current.where(F.col("is_defect") == 1)
        .groupBy("carrier", "zone", "hour")
        .agg(F.count(F.lit(1)).alias("est_defects"))
        .orderBy(F.desc("est_defects"), F.asc_nulls_last("carrier"), F.asc_nulls_last("zone"), F.asc_nulls_last("hour"))
        .limit(k)
    )
