"""The history of what was reported about each delivery, and figures as known in the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form_sql
from parcelscope.operators.current import KEY_COLUMNS, with_key_forms
from parcelscope.schema import FACT_COLUMNS

REPORTED = tuple(FACT_COLUMNS[1:])


def delivery_history(versions: DataFrame) -> DataFrame:
    """One row per period in which the reports about a delivery said the same.

    ``versions`` holds each version of a delivery once.  A version that repeats the one
    before it, other than in spelling, opens no period.  ``changed`` names the columns that
    differ from the period before.  ``valid_to`` is null for what holds today."""
    by_time = Window.partitionBy("delivery_id").orderBy("updated_at")
    keyed = with_key_forms(versions.select("delivery_id", "updated_at", *REPORTED), KEY_COLUMNS)
    before = keyed.withColumn("before", F.lag(F.struct(*REPORTED)).over(by_time))
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in REPORTED])
    opened = before.withColumn("changed", F.when(F.col("before").isNotNull(), differing)).where("changed IS NULL OR changed != ''")
    return opened.select(
        "delivery_id",
        F.row_number().over(by_time).alias("period"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        "changed",
        *REPORTED,
    )


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The deliveries as they were known at ``moment``, one row each."""
    at = F.lit(moment)
    held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return held.select("delivery_id", F.col("valid_from").alias("updated_at"), *REPORTED)


# Expected-result SQL (DuckDB, over a view named deliveries).
DELIVERY_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT delivery_id, updated_at, {', '.join(f'{key_form_sql(c)} AS {c}' if c in KEY_COLUMNS else c for c in REPORTED)}
  FROM deliveries),
b AS (
  SELECT *, row_number() OVER w AS nr, {', '.join(f'lag({c}) OVER w AS was_{c}' for c in REPORTED)}
  FROM v WINDOW w AS (PARTITION BY delivery_id ORDER BY updated_at)),
c AS (
  SELECT *, CASE WHEN nr > 1 THEN concat_ws(',', {', '.join(f"CASE WHEN {c} IS DISTINCT FROM was_{c} THEN '{c}' END" for c in REPORTED)}) END AS changed
  FROM b)
SELECT delivery_id, CAST(row_number() OVER w AS INT) AS period, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       changed, {', '.join(REPORTED)}
FROM c WHERE nr = 1 OR changed != '' WINDOW w AS (PARTITION BY delivery_id ORDER BY updated_at)
"""
