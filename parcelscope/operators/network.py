"""Network-level figures: KPIs, on-time and defect rates by carrier, zone, hour,
week, date and delivery type, and the mix of defect types.

Each report is one aggregation over current deliveries.  Pooled network rates and
shares come from windows over the aggregated rows, so the facts are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year
from parcelscope.functions.numeric import (
    exact_mean,
    exact_sum,
    exact_sum0,
    pct,
    rint_round,
    safe_div,
    sql_exact_sum,
    sql_rint,
)
from parcelscope.operators.current import KEYED_CURRENT_SQL


def _all_rows() -> Window:
    # Global figures over an aggregated table (one row per group, never facts).
    return Window.partitionBy()


def _rate_pct(col: str):
    return F.avg(col) * F.lit(100.0)


def network_kpis(current: DataFrame) -> DataFrame:
    """One row: total_deliveries, otd_pct and defect_rate_pct (1 place), avg_cost
    (mean total_cost, 2 places) and total_redeliver_cost (whole dollars).  With no
    rows: zero deliveries and cost, the rest null."""
    return current.agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        rint_round(_rate_pct("on_time"), 1).alias("otd_pct"),
        rint_round(_rate_pct("is_defect"), 1).alias("defect_rate_pct"),
        rint_round(exact_mean("total_cost"), 2).alias("avg_cost"),
        rint_round(exact_sum0("redeliver_cost"), 0).alias("total_redeliver_cost"),
    )


def otd_by_carrier(current: DataFrame, target: float = 85.0) -> DataFrame:
    """On-time percentage per carrier (1 place), lowest first, with
    ``below_target`` when the rounded value is under ``target``."""
    return (
        current.groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("deliveries"), rint_round(_rate_pct("on_time"), 1).alias("otd_pct"))
        .withColumn("below_target", F.col("otd_pct") < F.lit(target))
        .orderBy(F.asc("otd_pct"), F.asc_nulls_last("carrier"))
    )


def _rate_by(current: DataFrame, key: str) -> DataFrame:
    rows = current.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("is_defect").alias("_defects")
    )
    pooled = rint_round(
        safe_div(F.sum("_defects").over(_all_rows()), F.sum("deliveries").over(_all_rows())) * F.lit(100.0), 1
    )
    return rows.withColumn(
        "defect_rate_pct", rint_round(safe_div("_defects", "deliveries") * F.lit(100.0), 1)
    ).withColumn("_pooled", pooled)


def defect_rate_by_zone(current: DataFrame) -> DataFrame:
    """Defect percentage per zone (1 place) in zone order, with ``above_network``
    when it exceeds the pooled network rate, both rounded."""
    return (
        _rate_by(current, "zone")
        .select("zone", "deliveries", "defect_rate_pct", (F.col("defect_rate_pct") > F.col("_pooled")).alias("above_network"))
        .orderBy(F.asc_nulls_last("zone"))
    )


def defect_rate_by_hour(current: DataFrame, factor: float = 1.3) -> DataFrame:
    """Defect percentage per stored hour (1 place) in hour order, with ``is_peak``
    when it exceeds ``factor`` times the rounded pooled rate."""
    return (
        _rate_by(current, "hour")
        .select(
            "hour", "deliveries", "defect_rate_pct",
            (F.col("defect_rate_pct") > F.lit(factor) * F.col("_pooled")).alias("is_peak"),
        )
        .orderBy(F.asc_nulls_last("hour"))
    )


def weekly_trend(current: DataFrame) -> DataFrame:
    """On-time and defect percentages (1 place) per ISO (year, week) of the
    delivery date, in calendar order; a null date is one group of its own."""
    return (
        current.groupBy(iso_year("date").alias("iso_year"), iso_week("date").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            rint_round(_rate_pct("on_time"), 1).alias("otd_pct"),
            rint_round(_rate_pct("is_defect"), 1).alias("defect_rate_pct"),
        )
        .orderBy(F.asc_nulls_last("iso_year"), F.asc_nulls_last("week"))
    )


def otd_by_carrier_week(current: DataFrame) -> DataFrame:
    """On-time percentage per carrier and ISO (year, week) of the delivery date,
    unrounded: tells steady lateness from episodes.  A null date is a week of its
    own."""
    return current.groupBy("carrier", iso_year("date").alias("iso_year"), iso_week("date").alias("week")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("on_time").cast("long").alias("on_time_deliveries"),
        _rate_pct("on_time").alias("otd_pct"),
    )


def _with_share(rows: DataFrame, group: list[str], count: str) -> DataFrame:
    """Add ``share_pct``, each row's share of its group's ``count``.

    Defect types include free-text notes, so a group may have any number of rows: its
    total is aggregated and joined back instead of gathering the group in one task."""
    totals = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.sum(count).alias("_total"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    joined = rows.join(totals, same) if group else rows.join(F.broadcast(totals))
    return joined.select(*rows.columns, pct(count, "_total").alias("share_pct"))


def defect_type_trend(current: DataFrame) -> DataFrame:
    """Defective deliveries per defect type and ISO (year, week) of the delivery
    date, with the type's share of that week's defects: whether mis-sorts, delays
    or damage drive a rise.  A null type is a type of its own."""
    rows = (
        current.where(F.col("is_defect") == 1)
        .groupBy(iso_year("date").alias("iso_year"), iso_week("date").alias("week"), "defect_type")
        .agg(F.count(F.lit(1)).alias("defects"))
    )
    return _with_share(rows, ["iso_year", "week"], "defects")


def defect_type_breakdown(current: DataFrame) -> DataFrame:
    """Count and share (1 place) of each defect type among defective deliveries
    with a type, largest first."""
    counts = (
        current.where((F.col("is_defect") == 1) & F.col("defect_type").isNotNull())
        .groupBy("defect_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    shares = _with_share(counts, [], "count").withColumn("share_pct", rint_round("share_pct", 1))
    return shares.orderBy(F.desc("count"), F.asc("defect_type"))


def daily_network_kpis(current: DataFrame) -> DataFrame:
    """Per delivery date: deliveries, defects, on-time deliveries, their
    percentages, redelivery cost and mean cost, unrounded."""
    return (
        current.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("is_defect").cast("long").alias("defects"),
            F.sum("on_time").cast("long").alias("on_time_deliveries"),
            exact_sum0("redeliver_cost").alias("redeliver_cost"),
            exact_mean("total_cost").alias("avg_cost"),
        )
        .select(
            "date", "deliveries", "defects", "on_time_deliveries",
            pct("on_time_deliveries", "deliveries").alias("otd_pct"),
            pct("defects", "deliveries").alias("defect_rate_pct"),
            "redeliver_cost", "avg_cost",
        )
    )


def _scorecard(current: DataFrame, key: str, extra=()) -> DataFrame:
    rows = current.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        _rate_pct("on_time").alias("otd_pct"),
        _rate_pct("is_defect").alias("defect_rate_pct"),
        exact_sum0("redeliver_cost").alias("redeliver_cost"),
        exact_mean("total_cost").alias("avg_cost"),
        *extra,
    )
    return rows.withColumn(
        "share_pct", pct("deliveries", F.sum("deliveries").over(_all_rows()))
    ).withColumn("defect_rank", F.rank().over(Window.orderBy(F.desc("defect_rate_pct"))).cast("int"))


def carrier_scorecard(current: DataFrame) -> DataFrame:
    """One row per carrier: volume and share, on-time and defect rates, costs and
    its rank by defect rate (ties share a rank), unrounded."""
    return _scorecard(current, "carrier").select(
        "carrier", "deliveries", "share_pct", "otd_pct", "defect_rate_pct", "redeliver_cost", "avg_cost", "defect_rank"
    )


def zone_scorecard(current: DataFrame) -> DataFrame:
    """One row per zone: as the carrier scorecard, plus the number of distinct
    carriers serving the zone."""
    return _scorecard(current, "zone", [F.count_distinct("carrier").alias("carriers")]).select(
        "zone", "deliveries", "share_pct", "otd_pct", "defect_rate_pct", "redeliver_cost", "avg_cost",
        "carriers", "defect_rank",
    )


def defect_rate_by_delivery_type(current: DataFrame) -> DataFrame:
    """Per delivery type: deliveries, defects, defect and on-time rates and mean
    cost, unrounded."""
    return current.groupBy("delivery_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("is_defect").cast("long").alias("defects"),
        pct(F.sum("is_defect"), F.count(F.lit(1))).alias("defect_rate_pct"),
        _rate_pct("on_time").alias("otd_pct"),
        exact_mean("total_cost").alias("avg_cost"),
    )


def defect_type_by_carrier(current: DataFrame) -> DataFrame:
    """Mix of defect types within each carrier's defects: count, share of the
    carrier's defects and redelivery cost; a null type is a type of its own."""
    rows = (
        current.where(F.col("is_defect") == 1)
        .groupBy("carrier", "defect_type")
        .agg(F.count(F.lit(1)).alias("defects"), exact_sum0("redeliver_cost").alias("redeliver_cost"))
    )
    shares = _with_share(rows, ["carrier"], "defects")
    return shares.select("carrier", "defect_type", "defects", "share_pct", "redeliver_cost")


def hour_band(hour) -> "F.Column":
    """'midday' for hours 11..14, 'evening' for 19..23, 'other' for the rest of
    0..23 and 'invalid' for a null or out-of-range hour."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when(h.between(11, 14), "midday")
        .when(h.between(19, 23), "evening")
        .when(h.between(0, 23), "other")
        .otherwise("invalid")
    )


def hour_band_rates(current: DataFrame) -> DataFrame:
    """Defect rate per carrier and hour band, with its lift over the carrier's
    rate in band 'other' (null when that is missing or 0)."""
    rows = (
        current.groupBy("carrier", hour_band("hour").alias("band"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("is_defect").cast("long").alias("defects"))
        .withColumn("defect_rate", pct("defects", "deliveries"))
    )
    other = F.max(F.when(F.col("band") == "other", F.col("defect_rate"))).over(Window.partitionBy("carrier"))
    return rows.withColumn("lift", safe_div("defect_rate", other))


def executive_brief_facts(current: DataFrame, k: int = 23, top_cost: int = 4, factor: float = 1.3) -> DataFrame:
    """The figures behind the executive brief in one row, from one pass over the
    facts: network KPIs, top_segment_count, segments_over_threshold (rounded ratio
    to the segment average at least 2), avoidable_cost (the ``top_cost`` costliest
    segments) and peak_hours (comma-separated hours whose rounded rate exceeds
    ``factor`` times the rounded network rate).

    One aggregation with three grouping sets yields the segment rows, the hour rows
    and the network row together; the rest are windows and one aggregate over
    those few rows.
    """
    g = current.groupingSets(
        [["carrier", "zone"], ["hour"], []], "carrier", "zone", "hour"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("is_defect").alias("d"),
        F.sum("on_time").alias("ot"),
        exact_sum("total_cost").alias("tc"),
        F.count("total_cost").alias("tcn"),
        exact_sum0("redeliver_cost").alias("rc"),
    )
    # grouping_id bits follow (carrier, zone, hour): 1 = segment row, 6 = hour row, 7 = total.
    is_seg, is_hour, is_total = F.col("gid") == 1, F.col("gid") == 6, F.col("gid") == 7
    rate = pct("d", "n")
    everything = _all_rows()
    net_avg = F.avg(F.when(is_seg, rate)).over(everything)
    network_rate = rint_round(F.max(F.when(is_total, rate)).over(everything), 1)
    cost_rank = F.row_number().over(
        Window.partitionBy(is_seg).orderBy(F.desc("rc"), F.asc_nulls_last("carrier"), F.asc_nulls_last("zone"))
    )
    g = g.select("*", net_avg.alias("net_avg"), network_rate.alias("network_rate"), cost_rank.alias("cost_rank"))
    ratio = rint_round(safe_div(rate, F.col("net_avg")), 2)
    peak = is_hour & F.col("hour").isNotNull() & (rint_round(rate, 1) > F.lit(factor) * F.col("network_rate"))
    return g.agg(
        F.max(F.when(is_total, F.col("n"))).cast("long").alias("total_deliveries"),
        F.max(F.when(is_total, rint_round(pct("ot", "n"), 1))).alias("otd_pct"),
        F.max(F.when(is_total, rint_round(pct("d", "n"), 1))).alias("defect_rate_pct"),
        F.max(F.when(is_total, rint_round(safe_div("tc", "tcn"), 2))).alias("avg_cost"),
        F.max(F.when(is_total, rint_round("rc", 0))).alias("total_redeliver_cost"),
        F.least(F.count_if(is_seg), F.lit(k)).cast("int").alias("top_segment_count"),
        F.count_if(is_seg & (ratio >= 2.0)).cast("long").alias("segments_over_threshold"),
        rint_round(
            F.coalesce(exact_sum(F.when(is_seg & (F.col("cost_rank") <= top_cost), F.col("rc"))), F.lit(0.0)), 0
        ).alias("avoidable_cost"),
        F.array_join(F.sort_array(F.collect_list(F.when(peak, F.col("hour")))), ",").alias("peak_hours"),
    ).select(
        F.coalesce("total_deliveries", F.lit(0)).cast("long").alias("total_deliveries"),
        "otd_pct", "defect_rate_pct", "avg_cost",
        F.coalesce("total_redeliver_cost", F.lit(0.0)).alias("total_redeliver_cost"),
        "top_segment_count", "segments_over_threshold", "avoidable_cost", "peak_hours",
    )


# Expected-result SQL (DuckDB, over a view named deliveries) for the network queries.
NETWORK_KPIS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_deliveries,
       {sql_rint('avg(on_time) * 100', 1)} AS otd_pct,
       {sql_rint('avg(is_defect) * 100', 1)} AS defect_rate_pct,
       {sql_rint(f"{sql_exact_sum('total_cost')} / count(total_cost)", 2)} AS avg_cost,
       {sql_rint(f"coalesce({sql_exact_sum('redeliver_cost')}, 0.0)", 0)} AS total_redeliver_cost
FROM cur
"""

OTD_BY_CARRIER_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT carrier, CAST(count(*) AS BIGINT) AS deliveries, {sql_rint('avg(on_time) * 100', 1)} AS otd_pct
  FROM cur GROUP BY carrier)
SELECT carrier, deliveries, otd_pct, otd_pct < 85.0 AS below_target FROM g
ORDER BY otd_pct, carrier NULLS LAST
"""


def _rate_by_sql(key: str) -> str:
    return f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT {key}, CAST(count(*) AS BIGINT) AS deliveries, sum(is_defect) AS d FROM cur GROUP BY {key}),
r AS (SELECT *, {sql_rint('d / deliveries * 100', 1)} AS defect_rate_pct,
             {sql_rint('sum(d) OVER () / sum(deliveries) OVER () * 100', 1)} AS pooled FROM g)
"""


DEFECT_RATE_BY_ZONE_SQL = _rate_by_sql("zone") + """
SELECT zone, deliveries, defect_rate_pct, defect_rate_pct > pooled AS above_network FROM r ORDER BY zone NULLS LAST
"""

DEFECT_RATE_BY_HOUR_SQL = _rate_by_sql("hour") + """
SELECT hour, deliveries, defect_rate_pct, defect_rate_pct > 1.3 * pooled AS is_peak FROM r ORDER BY hour NULLS LAST
"""

WEEKLY_TREND_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS deliveries,
       {sql_rint('avg(on_time) * 100', 1)} AS otd_pct, {sql_rint('avg(is_defect) * 100', 1)} AS defect_rate_pct
FROM cur GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

DEFECT_TYPE_BREAKDOWN_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT defect_type, CAST(count(*) AS BIGINT) AS count FROM cur
  WHERE is_defect = 1 AND defect_type IS NOT NULL GROUP BY defect_type)
SELECT defect_type, count, {sql_rint('count / sum(count) OVER () * 100', 1)} AS share_pct
FROM g ORDER BY count DESC, defect_type
"""

DAILY_NETWORK_KPIS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT date, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       CAST(sum(on_time) AS BIGINT) AS on_time_deliveries,
       sum(on_time) / count(*) * 100 AS otd_pct, sum(is_defect) / count(*) * 100 AS defect_rate_pct,
       coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost,
       {sql_exact_sum('total_cost')} / count(total_cost) AS avg_cost
FROM cur GROUP BY date
"""


def _scorecard_sql(key: str, extra: str = "") -> str:
    return f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT {key}, CAST(count(*) AS BIGINT) AS deliveries, avg(on_time) * 100 AS otd_pct,
         avg(is_defect) * 100 AS defect_rate_pct,
         coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost,
         {sql_exact_sum('total_cost')} / count(total_cost) AS avg_cost {extra}
  FROM cur GROUP BY {key})
SELECT *, deliveries / sum(deliveries) OVER () * 100 AS share_pct,
       CAST(rank() OVER (ORDER BY defect_rate_pct DESC) AS INTEGER) AS defect_rank
FROM g
"""


CARRIER_SCORECARD_SQL = f"""
SELECT carrier, deliveries, share_pct, otd_pct, defect_rate_pct, redeliver_cost, avg_cost, defect_rank
FROM ({_scorecard_sql('carrier')}) AS s
"""

ZONE_SCORECARD_SQL = f"""
SELECT zone, deliveries, share_pct, otd_pct, defect_rate_pct, redeliver_cost, avg_cost, carriers, defect_rank
FROM ({_scorecard_sql('zone', ', CAST(count(DISTINCT carrier) AS BIGINT) AS carriers')}) AS s
"""

DEFECT_RATE_BY_DELIVERY_TYPE_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT delivery_type, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       sum(is_defect) / count(*) * 100 AS defect_rate_pct, avg(on_time) * 100 AS otd_pct,
       {sql_exact_sum('total_cost')} / count(total_cost) AS avg_cost
FROM cur GROUP BY delivery_type
"""

DEFECT_TYPE_BY_CARRIER_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT carrier, defect_type, CAST(count(*) AS BIGINT) AS defects,
         coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost
  FROM cur WHERE is_defect = 1 GROUP BY carrier, defect_type)
SELECT carrier, defect_type, defects, defects / sum(defects) OVER (PARTITION BY carrier) * 100 AS share_pct,
       redeliver_cost FROM g
"""

HOUR_BAND_SQL = (
    "CASE WHEN hour BETWEEN 11 AND 14 THEN 'midday' WHEN hour BETWEEN 19 AND 23 THEN 'evening' "
    "WHEN hour BETWEEN 0 AND 23 THEN 'other' ELSE 'invalid' END"
)

HOUR_BAND_RATES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT carrier, {HOUR_BAND_SQL} AS band, CAST(count(*) AS BIGINT) AS deliveries,
         CAST(sum(is_defect) AS BIGINT) AS defects, sum(is_defect) / count(*) * 100 AS defect_rate
  FROM cur GROUP BY 1, 2)
SELECT *, defect_rate / nullif(max(CASE WHEN band = 'other' THEN defect_rate END) OVER (PARTITION BY carrier), 0)
  AS lift FROM g
"""

EXECUTIVE_BRIEF_FACTS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
seg AS (SELECT carrier, zone, sum(is_defect) / count(*) * 100 AS rate,
               coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS rc FROM cur GROUP BY carrier, zone),
sr AS (SELECT *, avg(rate) OVER () AS net_avg,
              row_number() OVER (ORDER BY rc DESC, carrier NULLS LAST, zone NULLS LAST) AS cost_rank FROM seg),
tot AS (SELECT CAST(count(*) AS BIGINT) AS total_deliveries,
               {sql_rint('avg(on_time) * 100', 1)} AS otd_pct,
               {sql_rint('avg(is_defect) * 100', 1)} AS defect_rate_pct,
               {sql_rint(f"{sql_exact_sum('total_cost')} / count(total_cost)", 2)} AS avg_cost,
               {sql_rint(f"coalesce({sql_exact_sum('redeliver_cost')}, 0.0)", 0)} AS total_redeliver_cost FROM cur),
hr AS (SELECT hour, {sql_rint('sum(is_defect) / count(*) * 100', 1)} AS r FROM cur
       WHERE hour IS NOT NULL GROUP BY hour)
SELECT tot.*,
       (SELECT CAST(least(count(*), 23) AS INTEGER) FROM sr) AS top_segment_count,
       (SELECT CAST(count(*) AS BIGINT) FROM sr
         WHERE net_avg <> 0 AND {sql_rint('rate / net_avg', 2)} >= 2) AS segments_over_threshold,
       (SELECT {sql_rint(f"coalesce({sql_exact_sum('rc')}, 0.0)", 0)} FROM sr WHERE cost_rank <= 4) AS avoidable_cost,
       (SELECT coalesce(string_agg(CAST(hour AS VARCHAR), ',' ORDER BY hour), '') FROM hr
         WHERE r > 1.3 * tot.defect_rate_pct) AS peak_hours
FROM tot
"""

OTD_BY_CARRIER_WEEK_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT carrier, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(on_time) AS BIGINT) AS on_time_deliveries,
       avg(on_time) * 100 AS otd_pct
FROM cur GROUP BY 1, 2, 3
"""

DEFECT_TYPE_TREND_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), g AS (
  SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week, defect_type,
         CAST(count(*) AS BIGINT) AS defects
  FROM cur WHERE is_defect = 1 GROUP BY 1, 2, 3)
SELECT *, defects / sum(defects) OVER (PARTITION BY iso_year, week) * 100 AS share_pct FROM g
"""
