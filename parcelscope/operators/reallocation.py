"""Moving volume between carriers: the best plan for the whole network, and a check of
what reallocating a carrier can bring, from deliveries that others made alike.

Both reduce the deliveries to counts first.  What follows works on one row per carrier
and zone, or per carrier, zone, hour and type, however many deliveries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year, monday
from parcelscope.functions.numeric import pct, safe_div
from parcelscope.operators.current import KEYED_CURRENT_SQL


def cheapest_flow(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Whole units from each row to each column at the least total cost, where row ``i``
    gives ``supply[i]`` and column ``j`` takes ``demand[j]``; an infinite cost forbids a pair.

    Units go along the cheapest path that is left, which may take back units sent before;
    no later step can then make the plan cheaper.  Raises ValueError if no plan exists.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply, demand = supply.astype(np.int64).copy(), demand.astype(np.int64).copy()
    while supply.any():
        # Cheapest way to each column from any row with units left, and back over used pairs.
        row_cost = np.where(supply > 0, 0.0, np.inf)
        column_cost = np.full(len(demand), np.inf)
        into_column, into_row = np.full(len(demand), -1), np.full(len(supply), -1)
        back = np.where(flow > 0, -cost, np.inf)
        while True:
            ways = row_cost[:, None] + cost
            best = ways.argmin(axis=0)
            reached = ways[best, np.arange(len(demand))]
            cheaper = reached < column_cost - 1e-12
            column_cost[cheaper], into_column[cheaper] = reached[cheaper], best[cheaper]
            ways = column_cost[None, :] + back
            best = ways.argmin(axis=1)
            reached = ways[np.arange(len(supply)), best]
            again = reached < row_cost - 1e-12
            row_cost[again], into_row[again] = reached[again], best[again]
            if not again.any():
                break
        end = int(np.where(demand > 0, column_cost, np.inf).argmin())
        if not (demand[end] > 0 and np.isfinite(column_cost[end])):
            raise ValueError("the totals cannot be kept with the pairs allowed")
        path, column, units = [], end, demand[end]
        while True:
            row = int(into_column[column])
            path.append((row, column, 1))
            if into_row[row] < 0:
                break
            column = int(into_row[row])
            path.append((row, column, -1))
            units = min(units, flow[row, column])
        units = min(units, supply[row])
        for i, j, sign in path:
            flow[i, j] += sign * units
        supply[row] -= units
        demand[end] -= units
    return flow


def network_reallocation_plan(seg: DataFrame, min_deliveries: int = 30) -> DataFrame:
    """The volume that each segment should carry so that the network expects the fewest
    defects, from the statistics of all segments.

    Only segments with at least ``min_deliveries`` deliveries, whose rates can be relied on,
    give or take volume.  Over these, every carrier and every zone keeps its total.
    ``planned`` is a whole number; where several plans are equally good, it is one of them.
    The plan is made in one task from one row per segment: carriers times zones, which does
    not grow with the deliveries.
    """
    open_segments = seg.where(F.col("carrier").isNotNull() & F.col("zone").isNotNull() & (F.col("deliveries") >= min_deliveries))
    columns = open_segments.select("carrier", "zone", "deliveries", "defect_rate")

    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(frames)
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True).sort_values(["carrier", "zone"], ignore_index=True)
        carrier, zone = pd.factorize(rows["carrier"])[0], pd.factorize(rows["zone"])[0]
        volume = rows["deliveries"].to_numpy()
        cost = np.full((carrier.max() + 1, zone.max() + 1), np.inf)
        cost[carrier, zone] = rows["defect_rate"].to_numpy() / 100
        flow = cheapest_flow(cost, np.bincount(carrier, volume), np.bincount(zone, volume))
        yield rows.assign(planned=flow[carrier, zone])

    schema = "carrier string, zone string, deliveries long, defect_rate double, planned long"
    return columns.repartition(1).mapInPandas(plan, schema)


def matched_reallocation_effect(current: DataFrame, assumed_pct: float = 38.0) -> DataFrame:
    """Per segment, the defects to expect had other carriers made its deliveries.

    A delivery's peers are those of all other carriers in the same zone, at the same hour
    and of the same type; what it is expected to do is their defect rate.  Deliveries
    without peers are left out of the comparison.  ``reduction_pct`` is how many per cent
    fewer defects the peers would have had, and ``meets_assumption`` whether that is at
    least ``assumed_pct``.  Peers are counted by taking a carrier's own deliveries from
    the totals of all carriers, so deliveries are never paired with each other.
    """
    known = current.where(F.col("carrier").isNotNull() & F.col("zone").isNotNull())
    cells = known.groupBy("carrier", "zone", "hour", "delivery_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_defect").cast("long").alias("d")
    )
    alike = Window.partitionBy("zone", "hour", "delivery_type")
    cells = cells.select(
        "carrier", "zone", "n", "d",
        (F.sum("n").over(alike) - F.col("n")).alias("peers"),
        (F.sum("d").over(alike) - F.col("d")).alias("peer_defects"),
    )
    matched = F.col("peers") > 0
    seg = cells.groupBy("carrier", "zone").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.sum(F.when(matched, F.col("d"))), F.lit(0)).cast("long").alias("observed_defects"),
        F.coalesce(F.sum(F.col("n") * safe_div("peer_defects", "peers")), F.lit(0.0)).alias("expected_defects"),
    )
    reduction = (F.lit(1.0) - safe_div("expected_defects", "observed_defects")) * F.lit(100.0)
    return seg.withColumn("reduction_pct", reduction).withColumn("meets_assumption", F.col("reduction_pct") >= assumed_pct)


def defect_rate_drivers(current: DataFrame) -> DataFrame:
    """Each week's change in the network's defect rate, split over its segments.

    ``rate_effect`` is the part due to the segment's own rate, ``mix_effect`` that due to
    its changed share of the volume, in percentage points against the calendar week
    before; over all segments both add up to the change.  Weeks without deliveries in the
    week before are left out.  A segment that delivered in one of the weeks only has the
    same rate in both, so that its change is one of volume.
    """
    weekly = current.where(F.col("date").isNotNull()).groupBy(monday("date").alias("monday"), "carrier", "zone").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_defect").cast("long").alias("d")
    )
    # Every row counts in its own week and as the past of the next one.
    none = F.lit(0).cast("long")

    def use(week_start, *counts):
        return F.struct(week_start.alias("week_start"), *[c.alias(n) for c, n in zip(counts, ("n1", "d1", "n0", "d0"))])

    n, d = F.col("n"), F.col("d")
    uses = F.explode(F.array(use(F.col("monday"), n, d, none, none), use(F.date_add("monday", 7), none, none, n, d)))
    both = weekly.select("carrier", "zone", uses.alias("use")).groupBy("use.week_start", "carrier", "zone").agg(
        *[F.sum(f"use.{c}").cast("long").alias(c) for c in ("n1", "d1", "n0", "d0")]
    )
    week = Window.partitionBy("week_start")
    both = both.withColumns({f"all_{c}": F.sum(c).over(week) for c in ("n1", "d1", "n0", "d0")}).where("all_n1 > 0 AND all_n0 > 0")
    r1, r0 = F.coalesce(pct("d1", "n1"), pct("d0", "n0")), F.coalesce(pct("d0", "n0"), pct("d1", "n1"))
    s1, s0 = safe_div("n1", "all_n1"), safe_div("n0", "all_n0")
    network = pct("all_d1", "all_n1") + pct("all_d0", "all_n0")
    return both.select(
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("week"),
        "carrier", "zone", F.col("n1").alias("deliveries"),
        ((s1 + s0) / F.lit(2.0) * (r1 - r0)).alias("rate_effect"),
        ((s1 - s0) * (r1 + r0 - network) / F.lit(2.0)).alias("mix_effect"),
    )


# Expected-result SQL (DuckDB, over a view named deliveries).
MATCHED_REALLOCATION_EFFECT_SQL = f"""
WITH cur AS (SELECT * FROM ({KEYED_CURRENT_SQL}) AS c WHERE carrier IS NOT NULL AND zone IS NOT NULL),
cell AS (SELECT carrier, zone, hour, delivery_type, count(*) AS n, sum(is_defect) AS d FROM cur GROUP BY ALL),
peer AS (
  SELECT a.carrier, a.zone, a.n, a.d, sum(b.n) AS pn, sum(b.d) AS pd
  FROM cell a LEFT JOIN cell b ON b.carrier <> a.carrier AND b.zone = a.zone AND b.hour IS NOT DISTINCT FROM a.hour
    AND b.delivery_type IS NOT DISTINCT FROM a.delivery_type
  GROUP BY a.carrier, a.zone, a.hour, a.delivery_type, a.n, a.d),
seg AS (
  SELECT carrier, zone, CAST(sum(n) AS BIGINT) AS deliveries,
         CAST(coalesce(sum(n) FILTER (WHERE pn > 0), 0) AS BIGINT) AS matched,
         CAST(coalesce(sum(d) FILTER (WHERE pn > 0), 0) AS BIGINT) AS observed_defects,
         coalesce(sum(n * pd / pn), 0.0) AS expected_defects
  FROM peer GROUP BY carrier, zone)
SELECT *, (1 - expected_defects / nullif(observed_defects, 0)) * 100 AS reduction_pct,
       (1 - expected_defects / nullif(observed_defects, 0)) * 100 >= 38 AS meets_assumption
FROM seg
"""

DEFECT_RATE_DRIVERS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS monday, carrier, zone, count(*) AS n, sum(is_defect) AS d
      FROM cur WHERE date IS NOT NULL GROUP BY ALL),
net AS (SELECT monday, sum(n) AS n, sum(d) AS d FROM w GROUP BY monday),
pair AS (
  SELECT b.monday, b.n AS bn, b.d AS bd, a.n AS an, a.d AS ad FROM net b JOIN net a ON a.monday = b.monday - 7),
seg AS (SELECT DISTINCT p.monday, w.carrier, w.zone FROM pair p JOIN w ON w.monday IN (p.monday, p.monday - 7)),
x AS (
  SELECT s.*, p.*, coalesce(w1.n, 0) AS n1, coalesce(w0.n, 0) AS n0,
         coalesce(w1.d / w1.n, w0.d / w0.n) * 100 AS r1, coalesce(w0.d / w0.n, w1.d / w1.n) * 100 AS r0
  FROM seg s JOIN pair p ON p.monday = s.monday
  LEFT JOIN w w1 ON w1.monday = s.monday AND w1.carrier IS NOT DISTINCT FROM s.carrier AND w1.zone IS NOT DISTINCT FROM s.zone
  LEFT JOIN w w0 ON w0.monday = s.monday - 7 AND w0.carrier IS NOT DISTINCT FROM s.carrier AND w0.zone IS NOT DISTINCT FROM s.zone)
SELECT CAST(isoyear(monday) AS INT) AS iso_year, CAST(week(monday) AS INT) AS week, carrier, zone, CAST(n1 AS BIGINT) AS deliveries,
       (n1 / bn + n0 / an) / 2 * (r1 - r0) AS rate_effect,
       (n1 / bn - n0 / an) * (r1 + r0 - bd / bn * 100 - ad / an * 100) / 2 AS mix_effect
FROM x
"""
