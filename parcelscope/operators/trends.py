"""Segment trends over time, defect clusters by hour, anomalies and forecasts.

All of these aggregate current deliveries once to a small table keyed by segment
and a time or hour column; windows partitioned by segment then run over those
aggregated rows, never over facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import iso_week, iso_year
from parcelscope.functions.numeric import exact_sum0, pct, safe_div, sql_exact_sum
from parcelscope.operators.current import KEYED_CURRENT_SQL


def _known_segments(current: DataFrame) -> DataFrame:
    return current.where(F.col("date").isNotNull() & F.col("carrier").isNotNull() & F.col("zone").isNotNull())


def segment_hour_stats(current: DataFrame) -> DataFrame:
    """Per (carrier, zone, stored hour): deliveries, defects, redelivery cost and
    unrounded defect rate; nulls and out-of-range hours are values of their own."""
    return (
        current.groupBy("carrier", "zone", "hour")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("is_defect").cast("long").alias("defects"),
            exact_sum0("redeliver_cost").alias("redeliver_cost"),
        )
        .withColumn("defect_rate", pct("defects", "deliveries"))
    )


def segment_hour_clusters(current: DataFrame, factor: float = 2.0, min_deliveries: int = 20) -> DataFrame:
    """Carrier, zone and hour cells with at least ``min_deliveries`` rows whose
    defect rate is at least ``factor`` times the pooled network rate, worst first."""
    cells = current.groupBy("carrier", "zone", "hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("is_defect").cast("long").alias("defects")
    )
    everything = Window.partitionBy()
    pooled = pct(F.sum("defects").over(everything), F.sum("deliveries").over(everything))
    rated = cells.withColumn("defect_rate", pct("defects", "deliveries")).withColumn("_pooled", pooled)
    return (
        rated.where(
            F.col("carrier").isNotNull() & F.col("zone").isNotNull() & F.col("hour").isNotNull()
            & (F.col("deliveries") >= min_deliveries)
            & (F.col("defect_rate") >= F.lit(factor) * F.col("_pooled"))
        )
        .select(
            "carrier", "zone", "hour", "deliveries", "defects", "defect_rate",
            safe_div("defect_rate", "_pooled").alias("ratio_to_pooled"),
        )
        .orderBy(F.desc("defect_rate"), "carrier", "zone", "hour")
    )


def carrier_zone_band_rates(current: DataFrame) -> DataFrame:
    """Defect rate per carrier, zone and hour band ('midday', 'evening', 'other',
    'invalid'), with the cell's ratio to the pooled network rate: the three-way
    view of where defects cluster, at a grain coarse enough to read."""
    from parcelscope.operators.network import hour_band

    cells = current.groupBy("carrier", "zone", hour_band("hour").alias("band")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("is_defect").cast("long").alias("defects")
    )
    everything = Window.partitionBy()
    pooled = pct(F.sum("defects").over(everything), F.sum("deliveries").over(everything))
    return cells.withColumn("defect_rate", pct("defects", "deliveries")).withColumn(
        "ratio_to_pooled", safe_div("defect_rate", pooled)
    )


def weekly_segment_trend(current: DataFrame) -> DataFrame:
    """Per ISO week and segment: deliveries, defects, defect rate and redelivery
    cost; a null date gives null year and week."""
    return (
        current.groupBy(iso_year("date").alias("iso_year"), iso_week("date").alias("week"), "carrier", "zone")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("is_defect").cast("long").alias("defects"),
            exact_sum0("redeliver_cost").alias("redeliver_cost"),
        )
        .select("iso_year", "week", "carrier", "zone", "deliveries", "defects",
                pct("defects", "deliveries").alias("defect_rate"), "redeliver_cost")
    )


def rolling_7day_segment_rate(current: DataFrame, days: int = 7) -> DataFrame:
    """For each segment and date it delivered: rows, defects and defect rate over
    the trailing ``days`` days ending that date."""
    daily = (
        _known_segments(current)
        .groupBy("carrier", "zone", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_defect").alias("_d"))
    )
    trailing = (
        Window.partitionBy("carrier", "zone")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "carrier", "zone", "date",
        F.sum("_n").over(trailing).cast("long").alias("deliveries_7d"),
        F.sum("_d").over(trailing).cast("long").alias("defects_7d"),
    ).withColumn("defect_rate_7d", pct("defects_7d", "deliveries_7d"))


def weekly_segment_anomalies(current: DataFrame, min_deliveries: int = 30, z_min: float = 3.0) -> DataFrame:
    """Segment weeks whose defect rate is significantly above the segment's own
    rate over the whole period: a one-sided binomial z-score of at least ``z_min``
    on weeks with at least ``min_deliveries`` rows."""
    weekly = (
        _known_segments(current)
        .groupBy("carrier", "zone", iso_year("date").alias("iso_year"), iso_week("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_defect").cast("long").alias("d"))
    )
    seg = Window.partitionBy("carrier", "zone")
    p = safe_div(F.sum("d").over(seg), F.sum("n").over(seg))
    scored = weekly.withColumn("_p", p).withColumn(
        "z", safe_div(F.col("d") / F.col("n") - F.col("_p"), F.sqrt(F.col("_p") * (F.lit(1.0) - F.col("_p")) / F.col("n")))
    )
    return scored.where(
        (F.col("n") >= min_deliveries) & (F.col("_p") > 0) & (F.col("_p") < 1) & (F.col("z") >= z_min)
    ).select(
        "carrier", "zone", "iso_year", "week", "n", "d",
        (F.col("d") / F.col("n") * F.lit(100.0)).alias("week_rate"),
        (F.col("_p") * F.lit(100.0)).alias("segment_rate"),
        "z",
    )


def forecast_weekly_defects(current: DataFrame, weeks: int = 8, alpha: float = 0.5) -> DataFrame:
    """Forecast next week's deliveries, defects and defect rate per segment.

    Weekly history is keyed by the Monday of each ISO week.  The forecast for the
    week after the last week in the data is an exponentially weighted mean of the
    segment's last ``weeks`` weeks (weight (1 - alpha)^age, a week without deliveries
    counting as zero), and the rate is the ratio of the two forecasts.  Weeks before the
    network's first do not count at all, and neither do dates later than the latest
    ``updated_at``, which no delivery can have.
    """
    everything = Window.partitionBy()
    daily = (
        _known_segments(current)
        .groupBy("carrier", "zone", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_defect").alias("d"), F.max("updated_at").alias("_seen"))
        .withColumn("_seen", F.max("_seen").over(everything))
        .where(F.col("date") <= F.to_date("_seen"))
    )
    weekly = daily.groupBy("carrier", "zone", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")).agg(
        F.sum("n").alias("n"), F.sum("d").alias("d")
    )
    age = (F.datediff("_last", "week_start") / 7).cast("int")
    aged = (
        weekly.withColumn("_last", F.max("week_start").over(everything))
        .withColumn("_age", age)
        .withColumn("_weeks", F.least(F.max("_age").over(everything) + 1, F.lit(weeks)))
        .where(F.col("_age") < weeks)
    )
    weight = F.pow(F.lit(1.0 - alpha), F.col("_age"))
    norm = (F.lit(1.0) - F.pow(F.lit(1.0 - alpha), F.max("_weeks"))) / F.lit(alpha)
    fc = aged.groupBy("carrier", "zone").agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("history_weeks"),
        (F.sum(weight * F.col("n")) / norm).alias("forecast_deliveries"),
        (F.sum(weight * F.col("d")) / norm).alias("forecast_defects"),
    )
    target = F.date_add("_last", 7)
    return fc.select(
        "carrier", "zone",
        target.alias("week_start"),
        iso_year(target).alias("iso_year"),
        iso_week(target).alias("week"),
        "history_weeks", "forecast_deliveries", "forecast_defects",
        pct("forecast_defects", "forecast_deliveries").alias("forecast_defect_rate"),
    )


# Expected-result SQL (DuckDB, over a view named deliveries) for the trend queries.
SEGMENT_HOUR_STATS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT carrier, zone, hour, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost, sum(is_defect) / count(*) * 100 AS defect_rate
FROM cur GROUP BY carrier, zone, hour
"""

SEGMENT_HOUR_CLUSTERS_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
pooled AS (SELECT sum(is_defect) / count(*) * 100 AS p FROM cur),
cells AS (SELECT carrier, zone, hour, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
                 sum(is_defect) / count(*) * 100 AS defect_rate
          FROM cur WHERE carrier IS NOT NULL AND zone IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2, 3)
SELECT carrier, zone, hour, deliveries, defects, defect_rate, defect_rate / pooled.p AS ratio_to_pooled
FROM cells, pooled WHERE deliveries >= 20 AND defect_rate >= 2.0 * pooled.p
ORDER BY defect_rate DESC, carrier, zone, hour
"""

WEEKLY_SEGMENT_TREND_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week, carrier, zone,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       sum(is_defect) / count(*) * 100 AS defect_rate, coalesce({sql_exact_sum('redeliver_cost')}, 0.0) AS redeliver_cost
FROM cur GROUP BY 1, 2, 3, 4
"""

ROLLING_7DAY_SEGMENT_RATE_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
daily AS (SELECT carrier, zone, date, count(*) AS n, sum(is_defect) AS d FROM cur
          WHERE date IS NOT NULL AND carrier IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.carrier, a.zone, a.date, CAST(sum(b.n) AS BIGINT) AS deliveries_7d, CAST(sum(b.d) AS BIGINT) AS defects_7d,
       sum(b.d) / sum(b.n) * 100 AS defect_rate_7d
FROM daily a JOIN daily b ON a.carrier = b.carrier AND a.zone = b.zone AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY 1, 2, 3
"""

WEEKLY_SEGMENT_ANOMALIES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
w AS (SELECT carrier, zone, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
             CAST(count(*) AS BIGINT) AS n, CAST(sum(is_defect) AS BIGINT) AS d
      FROM cur WHERE date IS NOT NULL AND carrier IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3, 4),
s AS (SELECT *, sum(d) OVER (PARTITION BY carrier, zone) / sum(n) OVER (PARTITION BY carrier, zone) AS p FROM w),
z AS (SELECT *, (d / n - p) / sqrt(p * (1 - p) / n) AS z FROM s WHERE p > 0 AND p < 1)
SELECT carrier, zone, iso_year, week, n, d, d / n * 100 AS week_rate, p * 100 AS segment_rate, z
FROM z WHERE n >= 30 AND z >= 3
"""

CARRIER_ZONE_BAND_RATES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), c AS (
  SELECT carrier, zone, CASE WHEN hour BETWEEN 11 AND 14 THEN 'midday' WHEN hour BETWEEN 19 AND 23 THEN 'evening'
         WHEN hour BETWEEN 0 AND 23 THEN 'other' ELSE 'invalid' END AS band,
         CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects
  FROM cur GROUP BY 1, 2, 3)
SELECT carrier, zone, band, deliveries, defects, defects / deliveries * 100 AS defect_rate,
       (defects / deliveries * 100) / nullif(sum(defects) OVER () / sum(deliveries) OVER () * 100, 0) AS ratio_to_pooled
FROM c
"""
