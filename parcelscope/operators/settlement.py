"""What is known about a delivery, and when: settling deliveries with later outcome
reports, and how long defects take to be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.calendar import MICROS_PER_DAY, date_start_micros, iso_week, iso_year, monday
from parcelscope.functions.keys import key_form, key_form_sql
from parcelscope.functions.numeric import safe_div, sql_rint
from parcelscope.operators.current import CURRENT_DELIVERIES_SQL, latest_versions, with_key_forms
from parcelscope.operators.quality import apply_outcome_rules

OUTCOME_COLUMNS = ("is_defect", "defect_type", "on_time", "base_cost", "redeliver_cost", "total_cost")
LAGS = (0, 1, 2, 7, 14, 28)


def deliveries_with_outcomes(reports: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """The current row of each delivery beside its latest outcome by the network's rules,
    in columns ``stored`` and ``outcome``; either is null where the other feed alone knows
    the delivery.  Both are reduced to a row per delivery before they meet, so each feed is
    shuffled once."""
    stored = with_key_forms(latest_versions(reports, ["date", "carrier", "zone", *OUTCOME_COLUMNS]), ["carrier", "zone", "defect_type"])
    latest = latest_versions(raw_outcomes, ["is_defect", "defect_type", "on_time", "base_cost", "redeliver_cost"], version="reported_at")
    ruled = apply_outcome_rules(latest, latest=True)
    one = stored.select("delivery_id", F.struct("updated_at", "date", "carrier", "zone", *OUTCOME_COLUMNS).alias("stored"))
    other = ruled.select("delivery_id", F.struct("reported_at", *OUTCOME_COLUMNS).alias("outcome"))
    return one.join(other, "delivery_id", "full")


def settled_deliveries(both: DataFrame) -> DataFrame:
    """Each delivery with the outcome reported last: the separate outcome where it is later
    than the delivery's own row, otherwise what the row says.  Date, carrier and zone are
    always the delivery's."""
    later = F.coalesce(F.col("outcome.reported_at") > F.col("stored.updated_at"), F.lit(False))
    chosen = [F.when(later, F.col(f"outcome.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in OUTCOME_COLUMNS]
    by_name = dict(zip(OUTCOME_COLUMNS, chosen))
    return both.where("stored IS NOT NULL").select(
        "delivery_id", "stored.date", "stored.carrier", "stored.zone",
        *[by_name[c] for c in ("is_defect", "defect_type", "on_time", "base_cost", "redeliver_cost", "total_cost")],
        later.alias("from_outcome"),
    )


def orphan_outcomes(both: DataFrame) -> DataFrame:
    """The latest outcomes, by the network's rules, of deliveries that no report names."""
    return both.where("stored IS NULL").select("delivery_id", "outcome.*")


def defect_reporting_maturity(reports: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """How many of each week's defects were known so many days after delivery.

    At a lag of ``n`` days a delivery is known by the last version reported before the end
    of its date plus ``n`` days.  A week and lag are left out while that time has not passed
    for the whole week, by the latest report of all.  ``known_share`` compares with the
    defects known today, and exceeds 1 where defects were cleared since.

    One shuffle brings the versions of a delivery together.  Copies are dropped before it,
    and a delivery has few versions that differ.  The counts of all lags are then taken
    side by side, not from a row per lag.
    """
    version = F.struct("updated_at", "date", "is_defect")
    deliveries = reports.groupBy("delivery_id").agg(F.collect_set(version).alias("versions")).select(
        "versions", F.array_max("versions").alias("current")
    )
    end_of_day = date_start_micros("current.date") + F.lit(MICROS_PER_DAY)

    def known(lag: int):
        cut = F.timestamp_micros(end_of_day + F.lit(lag * MICROS_PER_DAY))
        return F.array_max(F.filter("versions", lambda v: v["updated_at"] < cut))["is_defect"].alias(f"known_{lag}")

    told = deliveries.select(monday("current.date").alias("monday"), F.col("current.updated_at").alias("latest"), F.col("current.is_defect").alias("is_defect"), *[known(n) for n in lags])
    weeks = told.groupBy("monday").agg(
        F.max("latest").alias("latest"),
        F.sum("is_defect").cast("long").alias("current_defects"),
        F.array(*[
            F.struct(F.lit(n).alias("lag_days"), F.count(f"known_{n}").alias("deliveries"), F.coalesce(F.sum(f"known_{n}"), F.lit(0)).cast("long").alias("defects"))
            for n in lags
        ]).alias("lags"),
    )
    # Deliveries without a date have no week, but their reports count for the latest one.
    weeks = weeks.withColumn("latest", F.max("latest").over(Window.partitionBy())).where("monday IS NOT NULL")
    rows = weeks.select("monday", "latest", "current_defects", F.explode("lags").alias("lag"))
    passed = date_start_micros("monday") + (F.lit(7) + F.col("lag.lag_days")) * F.lit(MICROS_PER_DAY)
    return rows.where(passed <= F.unix_micros("latest")).select(
        iso_year("monday").alias("iso_year"),
        iso_week("monday").alias("week"),
        "lag.lag_days",
        F.col("lag.deliveries").alias("known_deliveries"),
        F.col("lag.defects").alias("known_defects"),
        "current_defects",
        safe_div("lag.defects", "current_defects").alias("known_share"),
    )


# Expected-result SQL (DuckDB, over views deliveries and raw_outcomes).
SETTLE_DELIVERIES_SQL = f"""
WITH d AS ({CURRENT_DELIVERIES_SQL}),
o AS (SELECT * FROM raw_outcomes QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY reported_at DESC) = 1),
x AS (SELECT d.*, coalesce(o.reported_at > d.updated_at, false) AS late, o.is_defect AS od, o.defect_type AS ot,
             o.on_time AS oo, o.base_cost AS ob, CASE WHEN o.is_defect THEN o.redeliver_cost ELSE 0 END AS orc
      FROM d LEFT JOIN o ON o.delivery_id = d.delivery_id)
SELECT delivery_id, date, {key_form_sql('carrier')} AS carrier, {key_form_sql('zone')} AS zone,
       CAST(CASE WHEN late THEN CAST(od AS INT) ELSE is_defect END AS INT) AS is_defect,
       {key_form_sql('CASE WHEN NOT late THEN defect_type WHEN od THEN ot END')} AS defect_type,
       CAST(CASE WHEN late THEN CAST(oo AND NOT od AS INT) ELSE on_time END AS INT) AS on_time,
       CASE WHEN late THEN {sql_rint('ob', 2)} ELSE base_cost END AS base_cost,
       CASE WHEN late THEN {sql_rint('orc', 2)} ELSE redeliver_cost END AS redeliver_cost,
       CASE WHEN late THEN {sql_rint('ob + orc', 2)} ELSE total_cost END AS total_cost,
       late AS from_outcome
FROM x
"""

DEFECT_REPORTING_MATURITY_SQL = f"""
WITH v AS (SELECT DISTINCT delivery_id, updated_at, is_defect FROM deliveries),
c AS (SELECT delivery_id, date, is_defect, CAST(date_trunc('week', date) AS DATE) AS monday FROM ({CURRENT_DELIVERIES_SQL}) AS cur
      WHERE date IS NOT NULL),
lag AS (SELECT unnest([{', '.join(map(str, LAGS))}]) AS lag_days),
k AS (
  SELECT c.monday, lag_days, c.delivery_id, max_by(v.is_defect, v.updated_at) AS known
  FROM c CROSS JOIN lag JOIN v ON v.delivery_id = c.delivery_id
    AND v.updated_at < CAST(c.date AS TIMESTAMP) + to_days(CAST(1 + lag_days AS INT))
  GROUP BY ALL),
w AS (SELECT monday, sum(is_defect) AS current_defects FROM c GROUP BY monday)
SELECT CAST(isoyear(w.monday) AS INT) AS iso_year, CAST(week(w.monday) AS INT) AS week, CAST(lag.lag_days AS INT) AS lag_days,
       CAST(count(k.delivery_id) AS BIGINT) AS known_deliveries, CAST(coalesce(sum(known), 0) AS BIGINT) AS known_defects,
       CAST(any_value(current_defects) AS BIGINT) AS current_defects,
       coalesce(sum(known), 0) / nullif(any_value(current_defects), 0) AS known_share
FROM w CROSS JOIN lag LEFT JOIN k ON k.monday = w.monday AND k.lag_days = lag.lag_days
WHERE CAST(w.monday AS TIMESTAMP) + to_days(CAST(7 + lag.lag_days AS INT)) <= (SELECT max(updated_at) FROM deliveries)
GROUP BY w.monday, lag.lag_days
"""
