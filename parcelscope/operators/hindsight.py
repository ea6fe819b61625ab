"""What a past moment's knowledge was worth: weeks completed by how reports arrive, and
reallocation advice held against what followed.

Both read the versions of a delivery side by side.  Copies are dropped before the one
shuffle, and a delivery has few versions that differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import MICROS_PER_DAY, date_start_micros, iso_week, iso_year, monday, utc_day
from parcelscope.functions.numeric import pct
from parcelscope.operators.current import KEYED_CURRENT_SQL, with_key_forms
from parcelscope.functions.keys import key_form_sql


def delivery_versions(reports: DataFrame, columns: list[str]) -> DataFrame:
    """(delivery_id, versions): each delivery's distinct versions, earliest first."""
    version = F.struct("updated_at", *columns)
    return reports.groupBy("delivery_id").agg(F.sort_array(F.collect_set(version)).alias("versions"))


def nowcast_weekly_defects(reports: DataFrame, as_of: dt.datetime, horizon: int = 60) -> DataFrame:
    """What each week's deliveries and defects will come to once all reports are in.

    Only reports from before ``as_of``, a UTC midnight, are used.  From all dates that are
    old enough, the growth of the known figures from one day after delivery to the next is
    taken (the chain-ladder method); each date's figures then grow by what days of its age
    still had before them.  After ``horizon`` days a date counts as complete."""
    first_day = F.lit(as_of.date())
    known = delivery_versions(reports.where(F.col("updated_at") < F.lit(as_of)), ["date", "is_defect"])
    known = known.withColumn("date", F.element_at("versions", -1)["date"]).where(F.col("date") < first_day)

    def lag(version: Column) -> Column:
        days = F.floor((F.unix_micros(version["updated_at"]) - date_start_micros("date")) / F.lit(MICROS_PER_DAY))
        return F.greatest(F.lit(0), F.least(F.lit(horizon), days)).cast("int")

    # Each version adds to what was known of the date by then: the first one a delivery,
    # each one the change in its defects.
    def step(version: Column, place: Column) -> Column:
        before = F.when(place > 0, F.get("versions", place - 1)["is_defect"]).otherwise(0)
        return F.struct(lag(version).alias("lag"), (place == 0).cast("int").alias("n"), (version["is_defect"] - before).alias("d"))

    steps = known.select("date", F.inline(F.transform("versions", step))).groupBy("date", "lag").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    age = F.least(F.lit(horizon), F.datediff(first_day, "date") - 1)
    steps = steps.withColumn("age", age).withColumn("lag", F.least("lag", "age"))
    # A date of age a tells of the days 0 to a after delivery.
    seen = steps.select("lag", "n", "d", F.explode(F.sequence("lag", "age")).alias("day"))
    new = F.col("lag") == F.col("day")
    days = seen.groupBy("day").agg(*[x for c in ("n", "d") for x in (F.sum(c).alias(c), F.sum(F.when(new, F.col(c)).otherwise(0)).alias(f"new_{c}"))])
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)

    def still_to_grow(c: str) -> Column:
        before = F.col(c) - F.col(f"new_{c}")
        growth = F.when((F.col(c) > 0) & (before > 0), F.log(F.col(c) / before)).otherwise(0.0)
        return F.exp(F.coalesce(F.sum(growth).over(later), F.lit(0.0))).alias(f"growth_{c}")

    growth = days.select(F.col("day").alias("age"), still_to_grow("n"), still_to_grow("d"))
    dates = steps.groupBy("date", "age").agg(F.sum("n").alias("n"), F.sum("d").alias("d")).join(growth, "age")
    return dates.groupBy(iso_year("date").alias("iso_year"), iso_week("date").alias("week")).agg(
        F.sum("n").cast("long").alias("known_deliveries"),
        F.sum("d").cast("long").alias("known_defects"),
        F.sum(F.col("n") * F.col("growth_n")).alias("expected_deliveries"),
        F.sum(F.col("d") * F.col("growth_d")).alias("expected_defects"),
    )


def backtest_reallocation_advice(reports: DataFrame, worst: int = 5, min_deliveries: int = 30) -> DataFrame:
    """For every Monday, the ``worst`` segments by the defect rate known then, the carrier
    that the zone's deliveries would have gone to, and the defects this promised to avoid in
    the next four weeks, beside those that the rates of these weeks bear out.

    A version counts from the first Monday after it and its date to the last one before the
    next version.  So it is counted once where it begins and once where it ends, and running
    totals over the weeks give what was known on each Monday."""
    versions = delivery_versions(reports, ["date", "carrier", "zone", "is_defect"])
    following = F.transform("versions", lambda v, i: F.struct(v.alias("v"), F.get("versions", i + 1)["updated_at"].alias("next")))
    told = versions.select(F.inline(following)).select("v.*", "next")
    next_monday = lambda day: F.date_add(monday(day), 7)
    begins = F.greatest(next_monday(utc_day("updated_at")), next_monday("date"))
    ends = next_monday(utc_day("next"))
    defects, one = F.col("is_defect").cast("long"), F.lit(1).cast("long")
    event = lambda week, n, d, after, out: F.struct(week.alias("week"), n.alias("n"), d.alias("d"), after.alias("out_n"), out.alias("out_d"))
    none = F.lit(0).cast("long")
    known = F.col("next").isNull() | (begins < ends)
    events = F.array_compact(F.array(
        F.when(known, event(begins, one, defects, none, none)),
        F.when(known & F.col("next").isNotNull(), event(ends, -one, -defects, none, none)),
        F.when(F.col("next").isNull(), event(monday("date"), none, none, one, defects)),
    ))
    weekly = told.select("date", "carrier", "zone", F.explode_outer(F.when(F.col("date").isNotNull(), events)).alias("event"))
    # Spellings are joined after counting, when few rows are left.
    figures = ("n", "d", "out_n", "out_d")
    weekly = weekly.groupBy("carrier", "zone", "event.week").agg(
        *[F.sum(f"event.{c}").alias(c) for c in figures], F.min("date").alias("first"), F.max("date").alias("last")
    )
    everything = Window.partitionBy()
    weekly = weekly.withColumns({"first": F.min("first").over(everything), "last": F.max("last").over(everything)})
    weekly = with_key_forms(weekly, ["carrier", "zone"]).where("carrier IS NOT NULL AND zone IS NOT NULL AND week IS NOT NULL")
    weekly = weekly.groupBy("carrier", "zone", "week").agg(*[F.sum(c).alias(c) for c in figures], F.max("first").alias("first"), F.max("last").alias("last"))

    # A row for each week from a segment's first to the last decision; outcomes of a week
    # belong to the decisions of that Monday and the three before.
    segment = Window.partitionBy("carrier", "zone")
    until = F.greatest(F.date_sub(F.lead("week").over(segment.orderBy("week")), 7), F.col("week"))
    until = F.coalesce(until, F.greatest(monday("last"), F.col("week")))
    weeks = F.explode(F.sequence("week", "_until", F.expr("INTERVAL 7 DAYS"))).alias("decision_date")
    filled = weekly.withColumn("_until", until).select("*", weeks)
    opened = F.col("decision_date") == F.col("week")
    filled = filled.select("carrier", "zone", "decision_date", "first", "last", *[F.when(opened, F.col(c)).otherwise(0).alias(c) for c in figures])
    by_week = segment.orderBy("decision_date")
    so_far, next_four = by_week.rowsBetween(Window.unboundedPreceding, 0), by_week.rowsBetween(0, 3)
    totals = filled.select(
        "carrier", "zone", "decision_date", "first", "last",
        F.sum("n").over(so_far).alias("n"), F.sum("d").over(so_far).alias("d"),
        F.sum("out_n").over(next_four).alias("deliveries"), F.sum("out_d").over(next_four).alias("out_d"),
    ).where((F.col("decision_date") >= F.date_add("first", 28)) & (F.col("decision_date") <= F.date_sub("last", 27)))

    candidates = totals.where(F.col("n") >= min_deliveries).select(
        "carrier", "zone", "decision_date", "deliveries", pct("d", "n").alias("rate"), pct("out_d", "deliveries").alias("out_rate")
    )
    best = Window.partitionBy("decision_date", "zone").orderBy("rate", "carrier")
    offer = F.struct("carrier", "rate", "out_rate")
    other = F.when(F.row_number().over(best) == 1, F.lead(offer).over(best)).otherwise(F.first(offer).over(best))
    rank = F.row_number().over(Window.partitionBy("decision_date").orderBy(F.desc("rate"), "carrier", "zone"))
    advised = candidates.withColumn("other", other).withColumn("_rank", rank).where(F.col("_rank") <= worst)
    return advised.select(
        "decision_date", "carrier", "zone", "rate",
        F.col("other.carrier").alias("alt_carrier"),
        F.col("other.rate").alias("alt_rate"),
        "deliveries",
        (F.col("deliveries") * (F.col("rate") - F.col("other.rate")) / 100).alias("promised"),
        (F.col("deliveries") * (F.col("out_rate") - F.col("other.out_rate")) / 100).alias("borne_out"),
    )


# Expected-result SQL (DuckDB, over a view named deliveries).
BACKTEST_REALLOCATION_ADVICE_SQL = f"""
WITH m AS (
  SELECT CAST(unnest(generate_series(date_trunc('week', min(date) + 34), CAST(max(date) - 27 AS TIMESTAMP), INTERVAL 7 DAYS)) AS DATE) AS m
  FROM deliveries),
v AS (SELECT DISTINCT delivery_id, updated_at, date, {key_form_sql('carrier')} AS carrier, {key_form_sql('zone')} AS zone, is_defect FROM deliveries),
k AS (
  SELECT m, delivery_id, max_by(v, v.updated_at) AS r FROM m JOIN v ON v.updated_at < CAST(m AS TIMESTAMP) GROUP BY ALL),
s AS (
  SELECT m, r.carrier AS carrier, r.zone AS zone, sum(r.is_defect) / count(*) * 100 AS rate FROM k
  WHERE r.date < m AND r.carrier IS NOT NULL AND r.zone IS NOT NULL GROUP BY ALL HAVING count(*) >= 30),
cur AS ({KEYED_CURRENT_SQL}),
o AS (
  SELECT m, carrier, zone, count(*) AS n, sum(is_defect) / count(*) * 100 AS rate FROM m JOIN cur ON date BETWEEN m AND m + 27 GROUP BY ALL),
c AS (SELECT s.*, coalesce(o.n, 0) AS deliveries, o.rate AS out_rate FROM s LEFT JOIN o USING (m, carrier, zone)),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY m ORDER BY rate DESC, carrier, zone) <= 5),
a AS (
  SELECT t.*, b.carrier AS alt_carrier, b.rate AS alt_rate, b.out_rate AS alt_out FROM t
  LEFT JOIN c AS b ON b.m = t.m AND b.zone = t.zone AND b.carrier != t.carrier
  QUALIFY row_number() OVER (PARTITION BY t.m, t.carrier, t.zone ORDER BY b.rate, b.carrier) = 1)
SELECT m AS decision_date, carrier, zone, rate, alt_carrier, alt_rate, deliveries,
       deliveries * (rate - alt_rate) / 100 AS promised, deliveries * (out_rate - alt_out) / 100 AS borne_out
FROM a
"""
