"""Carrier and zone segments: where defects and redelivery money concentrate.

A segment is a (carrier, zone) pair of key forms; a null part is a value of its
own.  ``segment_stats`` is the one fact-level aggregation: a partial hash aggregate
before the shuffle, so a carrier holding a large share of the rows costs no more
than any other.  Everything else here works on its output, a table with one row
per segment, so network-wide figures such as the unweighted mean of segment rates
come from windows over that small table and never from a second pass over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.functions.numeric import exact_sum0, pct, rint_round, safe_div, sql_exact_sum, sql_rint
from parcelscope.operators.current import KEYED_CURRENT_SQL

SEGMENT_KEYS = ("carrier", "zone")

# Segment rows sort by key ascending with nulls last wherever ranks tie.
def key_order(keys=SEGMENT_KEYS):
    return [F.asc_nulls_last(k) for k in keys]


def _all_rows() -> Window:
    # Global figures over an aggregated table (one row per group, never facts).
    return Window.partitionBy()


def segment_stats(current: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Per segment: deliveries, defects, redeliver_cost (sum of non-null costs, 0 if
    none) and the unrounded defect_rate = defects / deliveries * 100."""
    keys = list(keys)
    return (
        current.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("is_defect").cast("long").alias("defects"),
            exact_sum0("redeliver_cost").alias("redeliver_cost"),
        )
        .withColumn("defect_rate", pct("defects", "deliveries"))
    )


def segment_ratio_to_avg(seg: DataFrame) -> DataFrame:
    """Adds ``net_avg``, the unweighted mean of segment rates, and ``ratio_to_avg``
    = rint(defect_rate / net_avg, 2), null when net_avg is 0."""
    net_avg = F.avg("defect_rate").over(_all_rows())
    return (
        seg.withColumn("net_avg", net_avg)
        .withColumn("ratio_to_avg", rint_round(safe_div("defect_rate", "net_avg"), 2))
    )


def top_defect_segments(seg: DataFrame, k: int = 23) -> DataFrame:
    """The ``k`` segments with the highest unrounded defect_rate; no threshold."""
    return seg.orderBy(F.desc("defect_rate"), *key_order()).limit(k)


def top_cost_segments(seg: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` segments with the largest redelivery cost, as the cost table shows
    them: rate rounded to 1 place and cost to a whole number."""
    return (
        seg.orderBy(F.desc("redeliver_cost"), *key_order())
        .limit(k)
        .select(
            "carrier", "zone", "deliveries",
            rint_round("defect_rate", 1).alias("defect_rate"),
            rint_round("redeliver_cost", 0).cast("long").alias("redeliver_cost"),
        )
    )


def defect_heatmap(seg: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Carrier x zone grid of defect rates in long form: every pair of the carriers
    and zones present (null keys left out), 0.0 where the pair has no rows.

    Each carrier's rates are gathered into a map keyed by zone; the zones present
    come from a window over the per-carrier rows (one row per carrier), and each
    carrier row is expanded over them.  ``zones`` fixes the grid's zones instead.
    """
    known = seg.where(F.col("carrier").isNotNull() & F.col("zone").isNotNull())
    per_carrier = known.groupBy("carrier").agg(
        F.map_from_entries(F.collect_list(F.struct("zone", "defect_rate"))).alias("rates"),
        F.collect_set("zone").alias("zones"),
    )
    if zones is None:
        grid_zones = F.array_sort(F.array_distinct(F.flatten(F.collect_list("zones").over(_all_rows()))))
    else:
        grid_zones = F.array(*[F.lit(z) for z in zones])
    cells = per_carrier.select("carrier", "rates", grid_zones.alias("grid")).select(
        "carrier", "rates", F.explode("grid").alias("zone")
    )
    rate = F.element_at(F.col("rates"), F.col("zone"))
    return cells.select(
        "carrier", "zone", F.coalesce(rate, F.lit(0.0)).alias("defect_rate"), rate.isNotNull().alias("has_rows")
    )


def defect_cluster_summary(seg: DataFrame, k: int = 23, threshold: float = 2.0) -> DataFrame:
    """One row: ``top_segment_count`` (the size of the top-k list, not a threshold
    count), ``net_avg``, ``max_ratio`` (largest rounded ratio) and
    ``segments_over_threshold`` (segments whose ratio is at least ``threshold``)."""
    ratios = segment_ratio_to_avg(seg)
    return ratios.agg(
        F.least(F.count(F.lit(1)), F.lit(k)).cast("int").alias("top_segment_count"),
        F.avg("defect_rate").alias("net_avg"),
        F.max("ratio_to_avg").alias("max_ratio"),
        F.count_if(F.col("ratio_to_avg") >= threshold).cast("long").alias("segments_over_threshold"),
    )


def quality_cost_segments(seg: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per segment: defect_rate against redeliver_cost with a ``carrier / zone``
    label, flagged ``is_high_defect`` when the rounded ratio to the segment average
    is at least ``threshold``."""
    ratios = segment_ratio_to_avg(seg)
    return ratios.select(
        "carrier", "zone", "defect_rate", "redeliver_cost",
        F.concat_ws(" / ", "carrier", "zone").alias("label"),
        F.coalesce(F.col("ratio_to_avg") >= threshold, F.lit(False)).alias("is_high_defect"),
    )


EXPORT_COLUMNS = ("carrier", "zone", "deliveries", "defects", "redeliver_cost", "defect_rate", "ratio_to_avg")
EXPORT_SCHEMA = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("defects", T.LongType()),
    T.StructField("redeliver_cost", T.DoubleType()),
    T.StructField("defect_rate", T.DoubleType()),
    T.StructField("ratio_to_avg", T.DoubleType()),
])


def export_segments_csv(seg: DataFrame, path: str) -> DataFrame:
    """Write the segments with their ratio to the average as one headed CSV file in
    folder ``path``, by defect_rate descending then carrier and zone, and return the
    rows read back from the file.

    The input is an aggregate with one row per segment, so one writing task is
    enough; the sort runs inside that task.
    """
    rows = segment_ratio_to_avg(seg).select(*EXPORT_COLUMNS)
    (
        rows.repartition(1)
        .sortWithinPartitions(F.desc("defect_rate"), *key_order())
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )
    return seg.sparkSession.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)


# Expected-result SQL (DuckDB, over a view named deliveries) for the segment queries.
SEGMENT_STATS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT carrier, zone, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(is_defect) AS BIGINT) AS defects,
       coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost,
       sum(is_defect) / count(*) * 100.0 AS defect_rate
FROM cur GROUP BY carrier, zone
"""

SEGMENT_RATIO_TO_AVG_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}), r AS (
  SELECT *, avg(defect_rate) OVER () AS net_avg FROM seg)
SELECT carrier, zone, deliveries, defects, defect_rate, net_avg,
       CASE WHEN net_avg = 0 THEN NULL ELSE {sql_rint('defect_rate / net_avg', 2)} END AS ratio_to_avg
FROM r
"""

TOP_DEFECT_SEGMENTS_SQL = f"""
SELECT carrier, zone, deliveries, defects, redeliver_cost, defect_rate
FROM ({SEGMENT_STATS_SQL}) AS seg
ORDER BY defect_rate DESC, carrier ASC NULLS LAST, zone ASC NULLS LAST LIMIT 23
"""

TOP_COST_SEGMENTS_SQL = f"""
SELECT carrier, zone, deliveries, {sql_rint('defect_rate', 1)} AS defect_rate,
       CAST({sql_rint('redeliver_cost', 0)} AS BIGINT) AS redeliver_cost
FROM ({SEGMENT_STATS_SQL}) AS seg
ORDER BY seg.redeliver_cost DESC, carrier ASC NULLS LAST, zone ASC NULLS LAST LIMIT 4
"""

DEFECT_HEATMAP_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}),
known AS (SELECT * FROM seg WHERE carrier IS NOT NULL AND zone IS NOT NULL),
c AS (SELECT DISTINCT carrier FROM known), z AS (SELECT DISTINCT zone FROM known)
SELECT c.carrier, z.zone, coalesce(k.defect_rate, 0.0) AS defect_rate, k.defect_rate IS NOT NULL AS has_rows
FROM c CROSS JOIN z LEFT JOIN known k ON k.carrier = c.carrier AND k.zone = z.zone
"""

DEFECT_CLUSTER_SUMMARY_SQL = f"""
WITH r AS ({SEGMENT_RATIO_TO_AVG_SQL})
SELECT CAST(least(count(*), 23) AS INTEGER) AS top_segment_count, avg(defect_rate) AS net_avg,
       max(ratio_to_avg) AS max_ratio,
       CAST(count(*) FILTER (WHERE ratio_to_avg >= 2.0) AS BIGINT) AS segments_over_threshold
FROM r
"""

QUALITY_COST_SEGMENTS_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}), r AS (SELECT *, avg(defect_rate) OVER () AS net_avg FROM seg)
SELECT carrier, zone, defect_rate, redeliver_cost, concat_ws(' / ', carrier, zone) AS label,
       coalesce(CASE WHEN net_avg = 0 THEN NULL ELSE {sql_rint('defect_rate / net_avg', 2)} END >= 2.0, false)
         AS is_high_defect
FROM r
"""

EXPORT_SEGMENTS_CSV_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}), r AS (SELECT *, avg(defect_rate) OVER () AS net_avg FROM seg)
SELECT carrier, zone, deliveries, defects, redeliver_cost, defect_rate,
       CASE WHEN net_avg = 0 THEN NULL ELSE {sql_rint('defect_rate / net_avg', 2)} END AS ratio_to_avg
FROM r
"""
