"""SQL access to current deliveries.

Current deliveries, text keys in key form, are exposed to Spark SQL as a temporary
view named ``deliveries``; callers run SQL over it with bound parameters.  The
dashboard's high-defect screen is one such query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators.current import KEYED_CURRENT_SQL
from parcelscope.plans.inputs import current

VIEW = "deliveries"


def query_deliveries(current_deliveries: DataFrame, sql: str, args: dict | None = None, view: str = VIEW) -> DataFrame:
    """Register ``current_deliveries`` as temporary view ``view`` and return the
    result of ``sql``, with named parameters (``:name``) bound from ``args``."""
    current_deliveries.createOrReplaceTempView(view)
    return current_deliveries.sparkSession.sql(sql, args=args or None)


# The dashboard's screen: segments whose defect rate, rounded to 1 place with
# halves away from zero, is at least twice the unrounded pooled rate, worst first.
# The rate is rounded in integer arithmetic and the cost while still a decimal,
# so no floating-point tie can round the wrong way.
HIGH_DEFECT_SCREEN_SPARK_SQL = """
SELECT carrier, zone,
       count(*) AS deliveries,
       sum(is_defect) AS defects,
       ((2000 * sum(is_defect) + count(*)) div (2 * count(*))) / 10.0D AS defect_rate_pct,
       CAST(round(sum(CAST(redeliver_cost AS DECIMAL(38,10))), 0) AS DOUBLE) AS redeliver_cost_usd
FROM deliveries
GROUP BY carrier, zone
HAVING defect_rate_pct >= :factor * (
  SELECT 100.0D * count_if(is_defect = 1) / count(*) FROM deliveries
)
ORDER BY defect_rate_pct DESC, carrier ASC NULLS LAST, zone ASC NULLS LAST
LIMIT :limit
"""


def high_defect_screen(current_deliveries: DataFrame, factor: float = 2.0, limit: int = 23) -> DataFrame:
    """Segments at ``factor`` times the pooled defect rate or more, by one SQL query
    over the ``deliveries`` view; pass all current deliveries, before any
    selection."""
    view = current_deliveries.select("carrier", "zone", "is_defect", "redeliver_cost")
    return query_deliveries(view, HIGH_DEFECT_SCREEN_SPARK_SQL, {"factor": float(factor), "limit": int(limit)})


def high_defect_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-defect screen over all current deliveries of ``tables_dir``."""
    return high_defect_screen(current(spark, tables_dir, ["carrier", "zone", "is_defect", "redeliver_cost"]))


# An example of a caller's query with bound parameters: defects per carrier in the
# midday hours.
MIDDAY_DEFECTS_SQL = """
SELECT carrier, count(*) AS deliveries, sum(is_defect) AS defects,
       100.0D * sum(is_defect) / count(*) AS defect_rate_pct
FROM deliveries
WHERE hour BETWEEN :first_hour AND :last_hour
GROUP BY carrier
"""


def query_deliveries_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the midday-defects example over current deliveries of ``tables_dir``."""
    # A view reads every column that it is made with, so it gets those that the query names.
    cur = current(spark, tables_dir, ["carrier", "hour", "is_defect"])
    return query_deliveries(cur, MIDDAY_DEFECTS_SQL, {"first_hour": 11, "last_hour": 14})


# Expected-result SQL (DuckDB, over a view named deliveries).
HIGH_DEFECT_SCREEN_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
g AS (SELECT carrier, zone, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
             floor((2000 * sum(is_defect) + count(*)) / (2 * count(*))) / 10 AS defect_rate_pct,
             CAST(round(sum(CAST(redeliver_cost AS DECIMAL(38,10))), 0) AS DOUBLE) AS redeliver_cost_usd
      FROM cur GROUP BY carrier, zone)
SELECT carrier, zone, deliveries, defects, CAST(defect_rate_pct AS DOUBLE) AS defect_rate_pct, redeliver_cost_usd
FROM g WHERE defect_rate_pct >= 2 * (SELECT 100.0 * count(*) FILTER (WHERE is_defect = 1) / count(*) FROM cur)
ORDER BY defect_rate_pct DESC, carrier NULLS LAST, zone NULLS LAST LIMIT 23
"""

QUERY_DELIVERIES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT carrier, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(is_defect) AS BIGINT) AS defects,
       100.0 * sum(is_defect) / count(*) AS defect_rate_pct
FROM cur WHERE hour BETWEEN 11 AND 14 GROUP BY carrier
"""
