"""Where redelivery money goes: cost totals, the avoidable part in the costliest
segments, cost per carrier, per redelivery and per week.

Segment costs are aggregated once per segment; rankings of segments and carrier
totals come from that small table.  Money is summed through decimals, so totals do
not drift with partitioning and re-summing segment totals stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year
from parcelscope.functions.numeric import (
    exact_mean,
    exact_sum,
    exact_sum0,
    rint_round,
    safe_div,
    sql_exact_sum,
    sql_rint,
)
from parcelscope.operators.current import KEYED_CURRENT_SQL

def _segment_cost_order():
    return [F.desc("redeliver_cost"), F.asc_nulls_last("carrier"), F.asc_nulls_last("zone")]


def _segment_costs(current: DataFrame) -> DataFrame:
    return current.groupBy("carrier", "zone").agg(
        exact_sum0("redeliver_cost").alias("redeliver_cost"),
        exact_sum(F.when(F.col("redeliver_cost") > 0, F.col("redeliver_cost"))).alias("_paid_cost"),
        F.count_if(F.col("redeliver_cost") > 0).alias("_paid"),
    )


def cost_summary(current: DataFrame, k: int = 4) -> DataFrame:
    """One row: total_redeliver_cost (whole dollars), avoidable_cost (the ``k``
    costliest segments, whole dollars) and avg_redeliver_cost (mean over rows with
    a cost above 0, 2 places; defects with zero cost are skipped)."""
    seg = _segment_costs(current).withColumn(
        "_rank", F.row_number().over(Window.orderBy(*_segment_cost_order()))
    )
    return seg.agg(
        rint_round(F.coalesce(exact_sum("redeliver_cost"), F.lit(0.0)), 0).alias("total_redeliver_cost"),
        rint_round(
            F.coalesce(exact_sum(F.when(F.col("_rank") <= k, F.col("redeliver_cost"))), F.lit(0.0)), 0
        ).alias("avoidable_cost"),
        rint_round(safe_div(exact_sum("_paid_cost"), F.sum("_paid")), 2).alias("avg_redeliver_cost"),
    )


def redelivery_cost_by_carrier(current: DataFrame, k: int = 4) -> DataFrame:
    """Redelivery cost per carrier, lowest first, with ``in_top_cost`` when the
    carrier owns one of the ``k`` costliest segments."""
    seg = _segment_costs(current).withColumn(
        "_top", F.row_number().over(Window.orderBy(*_segment_cost_order())) <= k
    )
    return (
        seg.groupBy("carrier")
        .agg(exact_sum0("redeliver_cost").alias("redeliver_cost"), F.bool_or("_top").alias("in_top_cost"))
        .orderBy(F.asc("redeliver_cost"), F.asc_nulls_last("carrier"))
    )


def cost_per_defect_by_segment(current: DataFrame) -> DataFrame:
    """Per segment: defects, paid redeliveries (cost above 0), total, mean and
    largest redelivery cost, unrounded."""
    paid = F.when(F.col("redeliver_cost") > 0, F.col("redeliver_cost"))
    return current.groupBy("carrier", "zone").agg(
        F.sum("is_defect").cast("long").alias("defects"),
        F.count(paid).alias("paid_redeliveries"),
        exact_sum0("redeliver_cost").alias("redeliver_cost"),
        exact_mean(paid).alias("avg_redeliver_cost"),
        F.max("redeliver_cost").alias("max_redeliver_cost"),
    )


def weekly_cost_trend(current: DataFrame) -> DataFrame:
    """Per ISO (year, week) of the delivery date: deliveries, total and redelivery
    cost, paid redeliveries and mean cost, unrounded."""
    return current.groupBy(iso_year("date").alias("iso_year"), iso_week("date").alias("week")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        exact_sum0("total_cost").alias("total_cost"),
        exact_sum0("redeliver_cost").alias("redeliver_cost"),
        F.count_if(F.col("redeliver_cost") > 0).alias("redeliveries"),
        exact_mean("total_cost").alias("avg_cost"),
    )


def segment_cost_pareto(current: DataFrame) -> DataFrame:
    """Segments ranked by redelivery cost, costliest first, with the running total
    and running share of all redelivery cost: how few segments hold most of the
    avoidable money.  Ties rank by carrier, then zone, nulls last."""
    seg = _segment_costs(current).select("carrier", "zone", "redeliver_cost")
    order = Window.orderBy(*_segment_cost_order())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("redeliver_cost").over(Window.partitionBy())
    return seg.select(
        F.row_number().over(order).cast("int").alias("cost_rank"),
        "carrier", "zone", "redeliver_cost",
        F.sum("redeliver_cost").over(running).alias("cumulative_cost"),
    ).withColumn("cumulative_share_pct", safe_div("cumulative_cost", total) * F.lit(100.0))


# Expected-result SQL (DuckDB, over a view named deliveries) for the cost queries.
_SEGMENT_COSTS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), seg AS (
  SELECT carrier, zone, coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost
  FROM cur GROUP BY carrier, zone),
ranked AS (SELECT *, row_number() OVER (ORDER BY redeliver_cost DESC, carrier NULLS LAST, zone NULLS LAST) AS rk
           FROM seg)
"""

COST_SUMMARY_SQL = _SEGMENT_COSTS_SQL + f"""
SELECT (SELECT {sql_rint(f"coalesce({sql_exact_sum('redeliver_cost')}, 0.0)", 0)} FROM cur) AS total_redeliver_cost,
       (SELECT {sql_rint(f"coalesce({sql_exact_sum('redeliver_cost')}, 0.0)", 0)} FROM ranked WHERE rk <= 4)
         AS avoidable_cost,
       (SELECT {sql_rint(f"{sql_exact_sum('redeliver_cost')} / count(*)", 2)} FROM cur WHERE redeliver_cost > 0)
         AS avg_redeliver_cost
"""

REDELIVERY_COST_BY_CARRIER_SQL = _SEGMENT_COSTS_SQL + f"""
SELECT carrier, coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost, bool_or(rk <= 4) AS in_top_cost
FROM ranked GROUP BY carrier ORDER BY redeliver_cost, carrier NULLS LAST
"""

COST_PER_DEFECT_BY_SEGMENT_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT carrier, zone, CAST(sum(is_defect) AS BIGINT) AS defects,
       CAST(count(*) FILTER (WHERE redeliver_cost > 0) AS BIGINT) AS paid_redeliveries,
       coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost,
       {sql_exact_sum('CASE WHEN redeliver_cost > 0 THEN redeliver_cost END')}
         / nullif(count(*) FILTER (WHERE redeliver_cost > 0), 0) AS avg_redeliver_cost,
       max(redeliver_cost) AS max_redeliver_cost
FROM cur GROUP BY carrier, zone
"""

WEEKLY_COST_TREND_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS deliveries,
       coalesce({sql_exact_sum('total_cost')}, 0.0) AS total_cost,
       coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost,
       CAST(count(*) FILTER (WHERE redeliver_cost > 0) AS BIGINT) AS redeliveries,
       {sql_exact_sum('total_cost')} / nullif(count(total_cost), 0) AS avg_cost
FROM cur GROUP BY 1, 2
"""

SEGMENT_COST_PARETO_SQL = _SEGMENT_COSTS_SQL + """
SELECT CAST(rk AS INTEGER) AS cost_rank, carrier, zone, redeliver_cost,
       sum(redeliver_cost) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cost,
       sum(redeliver_cost) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif(sum(redeliver_cost) OVER (), 0) * 100 AS cumulative_share_pct
FROM ranked ORDER BY rk
"""
