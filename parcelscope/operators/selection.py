"""Every breakdown of the dashboard for one choice of carriers and zones, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year
from parcelscope.functions.numeric import SUM_DECIMAL, pct, safe_div, sql_exact_sum
from parcelscope.operators.current import KEYED_CURRENT_SQL
from parcelscope.operators.filters import filter_network

CARRIERS = tuple(f"Carrier {c}" for c in "ABCDEFGHIJKL")
ZONES = tuple(f"Zone {n:02d}" for n in range(1, 19))
COLUMNS = ("carrier", "zone", "hour", "date", "defect_type", "is_defect", "on_time", "total_cost", "redeliver_cost")


def selection_report(current: DataFrame, carriers=CARRIERS, zones=ZONES) -> DataFrame:
    """Volume, quality and cost of the chosen carriers and zones: for the selection as a
    whole, and by carrier, zone, segment, hour, week and defect type.

    ``ratio_to_avg`` compares each defect rate with that of the selection; segments are
    compared with the unweighted mean of all its segments.  Deliveries are counted once, by
    every combination of these columns, and the breakdowns are sums of those counts.
    """
    chosen = filter_network(current, carriers, zones, keyed=True)
    week = F.concat(iso_year("date").cast("string"), F.lit("-W"), F.lpad(iso_week("date").cast("string"), 2, "0"))
    counts = chosen.groupBy(
        "carrier", "zone", F.col("hour").cast("string").alias("hour"), week.alias("week"),
        F.when(F.col("is_defect") == 1, F.col("defect_type")).alias("defect_type"),
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum("on_time").alias("on_time"), F.sum("is_defect").alias("defects"),
        F.sum(F.col("total_cost").cast(SUM_DECIMAL)).alias("cost"), F.count("total_cost").alias("costs"),
        F.sum(F.col("redeliver_cost").cast(SUM_DECIMAL)).alias("redeliver_cost"),
    )
    items = {
        "network": F.lit("all"), "carrier": F.col("carrier"), "zone": F.col("zone"), "segment": F.concat_ws(" / ", "carrier", "zone"),
        "hour": F.col("hour"), "week": F.col("week"), "defect_type": F.col("defect_type"),
    }
    places = F.array(*[F.struct(F.lit(b).alias("breakdown"), item.alias("item")) for b, item in items.items()])
    placed = counts.select(F.explode(places).alias("place"), "n", "on_time", "defects", "cost", "costs", F.col("redeliver_cost"))
    rows = placed.where("place.breakdown <> 'defect_type' OR place.item IS NOT NULL").groupBy("place").agg(
        F.sum("n").cast("long").alias("deliveries"),
        pct(F.sum("on_time"), F.sum("n")).alias("otd_pct"),
        pct(F.sum("defects"), F.sum("n")).alias("defect_rate_pct"),
        safe_div(F.sum("cost").cast("double"), F.sum("costs")).alias("avg_cost"),
        F.coalesce(F.sum("redeliver_cost").cast("double"), F.lit(0.0)).alias("redeliver_cost"),
    )
    everything = Window.partitionBy()
    is_segment = F.col("breakdown") == "segment"
    network = F.max(F.when(F.col("breakdown") == "network", F.col("defect_rate_pct"))).over(everything)
    segments = F.avg(F.when(is_segment, F.col("defect_rate_pct"))).over(everything)
    return rows.select("place.*", "deliveries", "otd_pct", "defect_rate_pct", "avg_cost", "redeliver_cost").withColumn(
        "ratio_to_avg", safe_div("defect_rate_pct", F.when(is_segment, segments).otherwise(network))
    )


def _expected_sql() -> str:
    """DuckDB SQL over a view named deliveries, with the default selection."""
    listed = [", ".join(f"'{n.lower()}'" for n in names) for names in (CARRIERS, ZONES)]
    items = {
        "network": "'all'", "carrier": "carrier", "zone": "zone", "segment": "carrier || ' / ' || zone", "hour": "CAST(hour AS VARCHAR)",
        "week": "strftime(date, '%G-W%V')", "defect_type": "defect_type",
    }
    parts = [
        f"SELECT '{b}' AS breakdown, {item} AS item, * EXCLUDE (carrier) FROM cur" + (" WHERE is_defect = 1 AND defect_type IS NOT NULL" if b == "defect_type" else "")
        for b, item in items.items()
    ]
    return f"""
WITH cur AS (SELECT * FROM ({KEYED_CURRENT_SQL}) AS c WHERE carrier IN ({listed[0]}) AND zone IN ({listed[1]})),
r AS (
  SELECT breakdown, item, CAST(count(*) AS BIGINT) AS deliveries, avg(on_time) * 100 AS otd_pct, avg(is_defect) * 100 AS defect_rate_pct,
         {sql_exact_sum('total_cost')} / nullif(count(total_cost), 0) AS avg_cost, coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost
  FROM ({' UNION ALL '.join(parts)}) AS x GROUP BY breakdown, item)
SELECT *, defect_rate_pct / nullif(CASE WHEN breakdown = 'segment' THEN avg(defect_rate_pct) FILTER (WHERE breakdown = 'segment') OVER ()
                                        ELSE max(defect_rate_pct) FILTER (WHERE breakdown = 'network') OVER () END, 0) AS ratio_to_avg
FROM r
"""


SELECTION_REPORT_SQL = _expected_sql()
