"""Search for the attribute combinations in which defects cluster.

All combinations are counted from one table of cells, a row per carrier, zone, hour and
delivery type that occur together, so deliveries are read and shuffled once.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numeric import pct, safe_div
from parcelscope.operators.current import KEYED_CURRENT_SQL

ATTRIBUTES = ("carrier", "zone", "hour", "delivery_type")


def find_defect_clusters(current: DataFrame, factor: float = 2.0, min_deliveries: int = 100) -> DataFrame:
    """The simplest slices whose defect rate is at least ``factor`` times the network's.

    A slice fixes some of the attributes to a value and leaves the others free (null in the
    result).  A slice with at least ``min_deliveries`` qualifies by its rate; it is left out
    if it still qualifies with fewer attributes fixed, as that slice says more with less."""
    cells = current.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.sum("is_defect").cast("long").alias("d"))
    everything = Window.partitionBy()
    cells = cells.withColumn("pooled", pct(F.sum("d").over(everything), F.sum("n").over(everything)))
    slices = cells.cube(*ATTRIBUTES).agg(
        F.sum("n").alias("deliveries"), F.sum("d").alias("defects"), F.max("pooled").alias("pooled"),
        *[F.grouping(a).alias(f"free_{a}") for a in ATTRIBUTES],
    )
    named = [F.col(a).isNotNull() | (F.col(f"free_{a}") == 1) for a in ATTRIBUTES]
    some = reduce(lambda a, b: a | b, [F.col(a).isNotNull() for a in ATTRIBUTES])
    rated = slices.where(reduce(lambda a, b: a & b, named) & some).withColumn("defect_rate", pct("defects", "deliveries"))
    found = rated.where(
        (F.col("deliveries") >= min_deliveries) & (F.col("pooled") > 0) & (F.col("defect_rate") >= F.lit(factor) * F.col("pooled"))
    ).select(*ATTRIBUTES, "deliveries", "defects", "defect_rate", safe_div("defect_rate", "pooled").alias("ratio_to_pooled"))

    # Each slice asks for itself with every choice of its attributes freed.
    simpler = F.array(*[
        F.struct(*[(F.col(a) if kept else F.lit(None).cast(found.schema[a].dataType)).alias(f"simpler_{a}") for a, kept in zip(ATTRIBUTES, choice)])
        for choice in product((True, False), repeat=len(ATTRIBUTES)) if any(choice) and not all(choice)
    ])
    asked = found.select(*ATTRIBUTES, F.inline(simpler))
    asked = asked.where(~reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"simpler_{a}")) for a in ATTRIBUTES]))
    general = found.select(*[F.col(a).alias(f"general_{a}") for a in ATTRIBUTES])
    implied = asked.join(general, [F.col(f"simpler_{a}").eqNullSafe(F.col(f"general_{a}")) for a in ATTRIBUTES], "left_semi")
    implied = implied.select(*[F.col(a).alias(f"implied_{a}") for a in ATTRIBUTES])
    return found.join(implied, [F.col(a).eqNullSafe(F.col(f"implied_{a}")) for a in ATTRIBUTES], "left_anti")


# Expected-result SQL (DuckDB, over a view named deliveries).
FIND_DEFECT_CLUSTERS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
s AS (
  SELECT carrier, zone, hour, delivery_type, count(*) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
         grouping(carrier) AS fc, grouping(zone) AS fz, grouping(hour) AS fh, grouping(delivery_type) AS ft
  FROM cur GROUP BY CUBE (carrier, zone, hour, delivery_type)),
p AS (SELECT sum(is_defect) / count(*) * 100 AS pooled FROM cur),
q AS (
  SELECT s.*, defects / deliveries * 100 AS defect_rate, pooled FROM s, p
  WHERE (fc = 1 OR carrier IS NOT NULL) AND (fz = 1 OR zone IS NOT NULL) AND (fh = 1 OR hour IS NOT NULL)
    AND (ft = 1 OR delivery_type IS NOT NULL) AND fc + fz + fh + ft < 4
    AND deliveries >= 100 AND pooled > 0 AND defects / deliveries * 100 >= 2.0 * pooled)
SELECT carrier, zone, hour, delivery_type, deliveries, defects, defect_rate, defect_rate / pooled AS ratio_to_pooled
FROM q WHERE NOT EXISTS (
  SELECT 1 FROM q AS g WHERE g.fc + g.fz + g.fh + g.ft > q.fc + q.fz + q.fh + q.ft
    AND (g.fc = 1 OR g.carrier = q.carrier) AND (g.fz = 1 OR g.zone = q.zone)
    AND (g.fh = 1 OR g.hour = q.hour) AND (g.ft = 1 OR g.delivery_type = q.delivery_type))
"""
