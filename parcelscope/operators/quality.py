"""Feed quality: validation rules, quarantine, versions, late arrivals, key
spellings and reconciliation of raw device outcomes.

Rule counts over every stored row are one aggregation with a conditional count per
rule.  Reports about versions aggregate by delivery first, with partial aggregation
before each shuffle, so a delivery reported very often never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.calendar import MICROS_PER_HOUR, event_start, iso_week, iso_year
from parcelscope.functions.keys import key_form, key_form_sql
from parcelscope.functions.numeric import exact_sum, rint_round, sql_exact_sum
from parcelscope.operators.current import CURRENT_DELIVERIES_SQL, KEYED_CURRENT_SQL, latest_versions
from parcelscope.schema import DEFECT_TYPES

COSTS = ("base_cost", "redeliver_cost", "total_cost")


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return out


def validation_rules(df: DataFrame, keyed: bool = False) -> dict:
    """The twelve feed rules as boolean columns, true where a row breaks them."""
    kf = (lambda c: F.col(c)) if keyed else key_form
    dtype = kf("defect_type")
    defect, clean = F.col("is_defect") == 1, F.col("is_defect") == 0
    costs = [F.col(c) for c in COSTS]
    iso = iso_week("date")
    mismatch = F.abs(F.col("total_cost") - F.col("base_cost") - F.col("redeliver_cost")) >= 0.005
    return {
        "null_date": F.col("date").isNull(),
        "null_carrier": kf("carrier").isNull(),
        "null_zone": kf("zone").isNull(),
        "bad_hour": F.col("hour").isNull() | ~F.col("hour").between(0, 23),
        "week_mismatch": F.col("date").isNull() | F.col("week").isNull() | (F.col("week") != iso),
        "defect_on_time": defect & (F.col("on_time") == 1),
        "defect_without_type": defect & dtype.isNull(),
        "clean_with_type": clean & dtype.isNotNull(),
        "defect_without_cost": defect & (F.col("redeliver_cost").isNull() | (F.col("redeliver_cost") == 0)),
        "negative_cost": _any([c < 0 for c in costs]),
        "cost_mismatch": _any([c.isNull() for c in costs]) | mismatch,
        "unknown_defect_type": dtype.isNotNull() & ~dtype.isin(*DEFECT_TYPES),
    }


def validate_deliveries(reports: DataFrame) -> DataFrame:
    """Rows breaking each rule, over every stored row; all twelve rules appear."""
    rules = validation_rules(reports)
    # Flags are projected first: the key form's NFKC call may not sit inside an aggregate.
    flags = reports.select(*[F.coalesce(c, F.lit(False)).alias(name) for name, c in rules.items()])
    counts = flags.agg(*[F.count_if(name).alias(name) for name in rules])
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("bad_rows")) for n in rules]))
    return counts.select(pairs.alias("r")).select("r.rule", F.col("r.bad_rows").cast("long").alias("bad_rows"))


def quarantine_reason(keyed: DataFrame) -> "F.Column":
    """The first load rule a keyed current row breaks, or null: missing_key,
    bad_hour, bad_flag, bad_cost, bad_defect_type."""
    costs = [F.col(c) for c in COSTS]
    return (
        F.when(F.col("date").isNull() | F.col("carrier").isNull() | F.col("zone").isNull(), "missing_key")
        .when(F.col("hour").isNull() | ~F.col("hour").between(0, 23), "bad_hour")
        .when(
            ~F.coalesce(F.col("is_defect").isin(0, 1), F.lit(False))
            | ~F.coalesce(F.col("on_time").isin(0, 1), F.lit(False)),
            "bad_flag",
        )
        .when(_any([c.isNull() | (c < 0) for c in costs]), "bad_cost")
        .when(F.col("defect_type").isNotNull() & ~F.col("defect_type").isin(*DEFECT_TYPES), "bad_defect_type")
    )


def quarantine_deliveries(keyed_current: DataFrame) -> DataFrame:
    """Current deliveries that fail load validation, with the first rule broken."""
    return (
        keyed_current.withColumn("reason", quarantine_reason(keyed_current))
        .where(F.col("reason").isNotNull())
        .select("delivery_id", "updated_at", "reason")
    )


def curated_deliveries(keyed_current: DataFrame) -> DataFrame:
    """Current deliveries passing load validation, with ``week`` recomputed as the
    ISO week of ``date``; every other value stays as stored."""
    from parcelscope.schema import REPORT_COLUMNS

    good = keyed_current.where(quarantine_reason(keyed_current).isNull())
    return good.withColumn("week", iso_week("date")).select(*REPORT_COLUMNS)


OUTCOME_INPUTS = ("delivery_id", "is_defect", "defect_type", "on_time", "base_cost", "redeliver_cost")


def apply_outcome_rules(raw_outcomes: DataFrame, latest: bool = False) -> DataFrame:
    """Delivery outcomes from the latest raw report of each delivery by the
    network's rules: a defect is never on time and keeps its key-formed type and
    cost; a clean delivery has no type and no redelivery cost.  The total is base
    plus redelivery before rounding; each cost is then rounded to cents, halves to
    even.  With ``latest`` the input has one report per delivery already, and its other
    columns are kept."""
    outcomes, others = raw_outcomes, [c for c in raw_outcomes.columns if c not in OUTCOME_INPUTS]
    if not latest:
        outcomes, others = latest_versions(raw_outcomes, OUTCOME_INPUTS[1:], version="reported_at"), []
    defect = F.coalesce(F.col("is_defect"), F.lit(False))
    redeliver = F.when(defect, F.col("redeliver_cost")).otherwise(F.lit(0.0))
    total = F.col("base_cost") + redeliver
    return outcomes.select(
        "delivery_id", *others,
        defect.cast("int").alias("is_defect"),
        F.when(defect, key_form("defect_type")).alias("defect_type"),
        F.when(defect, F.lit(0)).otherwise(F.coalesce(F.col("on_time"), F.lit(False)).cast("int")).alias("on_time"),
        rint_round("base_cost", 2).alias("base_cost"),
        rint_round(redeliver, 2).alias("redeliver_cost"),
        rint_round(total, 2).alias("total_cost"),
    )


def outcome_reconciliation(raw_outcomes: DataFrame, reports: DataFrame) -> DataFrame:
    """One row comparing the latest raw outcome of each delivery with its current
    delivery row: matches, orphans, defect-flag agreement and base-cost
    differences of half a cent or more.

    Both sides are aggregated by delivery_id first, so the join reuses their hash
    partitioning.
    """
    o = latest_versions(raw_outcomes, ["is_defect", "base_cost"], version="reported_at").select(
        "delivery_id", F.col("is_defect").cast("int").alias("o_defect"), F.col("base_cost").alias("o_base")
    )
    d = latest_versions(reports, ["is_defect", "base_cost"]).select(
        "delivery_id", F.lit(True).alias("_hit"), F.col("is_defect").alias("d_defect"), F.col("base_cost").alias("d_base")
    )
    j = o.join(d, "delivery_id", "left")
    matched = F.col("_hit").isNotNull()
    cost_diff = (
        F.col("o_base").isNull() | F.col("d_base").isNull()
        | (F.abs(rint_round("o_base", 2) - F.col("d_base")) >= 0.005)
    )
    return j.agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & (F.col("o_defect") == F.col("d_defect"))).alias("defect_agree"),
        F.count_if(matched & cost_diff).alias("base_cost_diff"),
    ).select(
        "outcomes", "matched", (F.col("outcomes") - F.col("matched")).alias("orphans"),
        "defect_agree", (F.col("matched") - F.col("defect_agree")).alias("defect_disagree"), "base_cost_diff",
    )


def key_variants_audit(reports: DataFrame, columns=("carrier", "zone", "delivery_type", "defect_type")) -> DataFrame:
    """For each text column and key form: distinct raw spellings, rows, and rows
    spelled exactly as the key form, over every stored row.

    Rows are first counted per raw spelling, so the key form is computed once per
    distinct spelling rather than once per row.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in columns]))
    spellings = reports.select(pairs.alias("p")).select("p.column", "p.raw").groupBy("column", "raw").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keyed = spellings.withColumn("key_form", key_form("raw"))
    return keyed.groupBy("column", "key_form").agg(
        F.count("raw").alias("spellings"),
        F.sum("_rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("raw") == F.col("key_form"), F.col("_rows"))), F.lit(0)).cast("long").alias("raw_exact_rows"),
    )


def _versions(reports: DataFrame, columns) -> DataFrame:
    # One row per (delivery, version): re-sent copies collapse here.
    aggs = [F.count(F.lit(1)).alias("_copies")] + [F.first(c).alias(c) for c in columns]
    return reports.groupBy("delivery_id", "updated_at").agg(*aggs)


def duplicate_versions_report(reports: DataFrame) -> DataFrame:
    """Deliveries with more than one stored row: stored rows, versions, copies,
    first and last update, and whether the defect flag changed between the
    earliest and the latest version."""
    v = _versions(reports, ["is_defect"])
    per = v.groupBy("delivery_id").agg(
        F.sum("_copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min_by("is_defect", "updated_at").alias("_first"),
        F.max_by("is_defect", "updated_at").alias("_last"),
    )
    return per.where(F.col("stored_rows") > 1).select(
        "delivery_id", "stored_rows", "versions", (F.col("stored_rows") - F.col("versions")).alias("copies"),
        "first_updated_at", "last_updated_at", (~F.col("_first").eqNullSafe(F.col("_last"))).alias("defect_changed"),
    )


def version_change_summary(reports: DataFrame) -> DataFrame:
    """How the latest version of a delivery differs from its earliest: per change
    ('became_defect', 'defect_cleared', 'cost_changed', 'unchanged_outcome') the
    number of deliveries and the summed change in redelivery cost."""
    cols = ["is_defect", *COSTS]
    v = _versions(reports, cols)
    packed = F.struct(*[F.col(c) for c in cols])
    per = v.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(packed, "updated_at").alias("a"),
        F.max_by(packed, "updated_at").alias("b"),
    ).where(F.col("versions") >= 2)
    a, b = F.col("a"), F.col("b")
    cost_changed = _any([~a[c].eqNullSafe(b[c]) for c in COSTS])
    change = (
        F.when((a["is_defect"] == 0) & (b["is_defect"] == 1), "became_defect")
        .when((a["is_defect"] == 1) & (b["is_defect"] == 0), "defect_cleared")
        .when(cost_changed, "cost_changed")
        .otherwise("unchanged_outcome")
    )
    delta = F.coalesce(b["redeliver_cost"], F.lit(0.0)) - F.coalesce(a["redeliver_cost"], F.lit(0.0))
    return per.groupBy(change.alias("change")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.coalesce(exact_sum(delta), F.lit(0.0)).alias("redeliver_cost_delta")
    )


def late_arrivals_report(reports: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per delivery date: distinct reports, those with a known event time (the
    start of the stored hour on the stored date, UTC), those arriving more than
    ``late_hours`` after it, their share and the largest lag in hours."""
    v = reports.select("delivery_id", "updated_at", "date", "hour").dropDuplicates(["delivery_id", "updated_at"])
    start = event_start("date", "hour")
    lag = (F.unix_micros("updated_at") - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))
    return (
        v.select("date", lag.alias("lag"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count("lag").alias("known"),
            F.count_if(F.col("lag") > late_hours).alias("late_reports"),
            F.max("lag").alias("max_lag_hours"),
        )
        .select(
            "date", "reports", "known", "late_reports",
            F.try_divide(F.col("late_reports").cast("double"), F.col("known").cast("double")).alias("late_share"),
            "max_lag_hours",
        )
    )


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``iso_year`` and ``iso_week`` of the date and ``week_ok``: whether the
    stored week equals the ISO week (null when either is null)."""
    return df.withColumns({
        "iso_year": iso_year(date_col),
        "iso_week": iso_week(date_col),
    }).withColumn("week_ok", F.col("week") == F.col("iso_week"))


# Expected-result SQL (DuckDB, over views deliveries and raw_outcomes) for the quality queries.
def _kf(c: str) -> str:
    return key_form_sql(c)


_RULES_SQL = {
    "null_date": "date IS NULL",
    "null_carrier": f"{_kf('carrier')} IS NULL",
    "null_zone": f"{_kf('zone')} IS NULL",
    "bad_hour": "hour IS NULL OR hour NOT BETWEEN 0 AND 23",
    "week_mismatch": "date IS NULL OR week IS NULL OR week <> weekofyear(date)",
    "defect_on_time": "is_defect = 1 AND on_time = 1",
    "defect_without_type": f"is_defect = 1 AND {_kf('defect_type')} IS NULL",
    "clean_with_type": f"is_defect = 0 AND {_kf('defect_type')} IS NOT NULL",
    "defect_without_cost": "is_defect = 1 AND (redeliver_cost IS NULL OR redeliver_cost = 0)",
    "negative_cost": "base_cost < 0 OR redeliver_cost < 0 OR total_cost < 0",
    "cost_mismatch": "base_cost IS NULL OR redeliver_cost IS NULL OR total_cost IS NULL "
                     "OR abs(total_cost - base_cost - redeliver_cost) >= 0.005",
    "unknown_defect_type": f"{_kf('defect_type')} NOT IN ('mis-sort', 'delay', 'damage')",
}

VALIDATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS bad_rows FROM deliveries"
    for name, cond in _RULES_SQL.items()
)

_REASON_SQL = """CASE
  WHEN date IS NULL OR carrier IS NULL OR zone IS NULL THEN 'missing_key'
  WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
  WHEN coalesce(is_defect NOT IN (0, 1), true) OR coalesce(on_time NOT IN (0, 1), true) THEN 'bad_flag'
  WHEN base_cost IS NULL OR redeliver_cost IS NULL OR total_cost IS NULL
       OR base_cost < 0 OR redeliver_cost < 0 OR total_cost < 0 THEN 'bad_cost'
  WHEN defect_type IS NOT NULL AND defect_type NOT IN ('mis-sort', 'delay', 'damage') THEN 'bad_defect_type'
END"""

QUARANTINE_DELIVERIES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), r AS (SELECT delivery_id, updated_at, {_REASON_SQL} AS reason FROM cur)
SELECT * FROM r WHERE reason IS NOT NULL
"""

INGEST_DELIVERIES_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL})
SELECT delivery_id, date, CAST(weekofyear(date) AS INTEGER) AS week, hour, zone, carrier, delivery_type, is_defect,
       defect_type, on_time, base_cost, redeliver_cost, total_cost, updated_at
FROM cur WHERE ({_REASON_SQL}) IS NULL
"""

APPLY_OUTCOME_RULES_SQL = f"""
WITH o AS (SELECT * FROM raw_outcomes
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY reported_at DESC) = 1),
r AS (SELECT delivery_id, coalesce(is_defect, false) AS d, defect_type, on_time, base_cost,
             CASE WHEN coalesce(is_defect, false) THEN redeliver_cost ELSE 0.0 END AS rc FROM o)
SELECT delivery_id, CAST(d AS INTEGER) AS is_defect, CASE WHEN d THEN {_kf('defect_type')} END AS defect_type,
       CASE WHEN d THEN 0 ELSE CAST(coalesce(on_time, false) AS INTEGER) END AS on_time,
       round_even(base_cost * 100, 0) / 100 AS base_cost, round_even(rc * 100, 0) / 100 AS redeliver_cost,
       round_even((base_cost + rc) * 100, 0) / 100 AS total_cost
FROM r
"""

OUTCOME_RECONCILIATION_SQL = f"""
WITH o AS (SELECT * FROM raw_outcomes
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY reported_at DESC) = 1),
d AS ({CURRENT_DELIVERIES_SQL}),
j AS (SELECT o.delivery_id, CAST(o.is_defect AS INTEGER) AS od, o.base_cost AS ob, d.delivery_id IS NOT NULL AS m,
             d.is_defect AS dd, d.base_cost AS db
      FROM o LEFT JOIN d ON o.delivery_id = d.delivery_id)
SELECT CAST(count(*) AS BIGINT) AS outcomes, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE NOT m) AS BIGINT) AS orphans,
       CAST(count(*) FILTER (WHERE m AND od = dd) AS BIGINT) AS defect_agree,
       CAST(count(*) FILTER (WHERE m AND NOT coalesce(od = dd, false)) AS BIGINT) AS defect_disagree,
       CAST(count(*) FILTER (WHERE m AND (ob IS NULL OR db IS NULL OR abs(round_even(ob * 100, 0) / 100 - db) >= 0.005))
            AS BIGINT) AS base_cost_diff
FROM j
"""

KEY_VARIANTS_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", {_kf(c)} AS key_form, CAST(count(DISTINCT {c}) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} = {_kf(c)}) AS BIGINT) AS raw_exact_rows
FROM deliveries GROUP BY 2"""
    for c in ("carrier", "zone", "delivery_type", "defect_type")
)

DUPLICATE_VERSIONS_REPORT_SQL = """
WITH v AS (SELECT delivery_id, updated_at, count(*) AS c, any_value(is_defect) AS is_defect
           FROM deliveries GROUP BY 1, 2),
p AS (SELECT delivery_id, CAST(sum(c) AS BIGINT) AS stored_rows, CAST(count(*) AS BIGINT) AS versions,
             min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
             arg_min(is_defect, updated_at) AS f, arg_max(is_defect, updated_at) AS l
      FROM v GROUP BY delivery_id)
SELECT delivery_id, stored_rows, versions, stored_rows - versions AS copies, first_updated_at, last_updated_at,
       f IS DISTINCT FROM l AS defect_changed
FROM p WHERE stored_rows > 1
"""

VERSION_CHANGE_SUMMARY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (delivery_id, updated_at) * FROM deliveries),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC) = 1),
n AS (SELECT delivery_id FROM v GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT CASE WHEN e.is_defect = 0 AND l.is_defect = 1 THEN 'became_defect'
                  WHEN e.is_defect = 1 AND l.is_defect = 0 THEN 'defect_cleared'
                  WHEN e.base_cost IS DISTINCT FROM l.base_cost OR e.redeliver_cost IS DISTINCT FROM l.redeliver_cost
                       OR e.total_cost IS DISTINCT FROM l.total_cost THEN 'cost_changed'
                  ELSE 'unchanged_outcome' END AS change,
             coalesce(l.redeliver_cost, 0.0) - coalesce(e.redeliver_cost, 0.0) AS delta
      FROM n JOIN e USING (delivery_id) JOIN l USING (delivery_id))
SELECT change, CAST(count(*) AS BIGINT) AS deliveries, coalesce({sql_exact_sum('delta')}, 0.0) AS redeliver_cost_delta
FROM c GROUP BY change
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT ON (delivery_id, updated_at) delivery_id, updated_at, date, hour FROM deliveries),
l AS (SELECT date, CASE WHEN date IS NOT NULL AND hour BETWEEN 0 AND 23 THEN
        (epoch_us(updated_at) - (epoch_us(CAST(date AS TIMESTAMP)) + hour * 3600000000)) / 3600000000.0 END AS lag
      FROM v)
SELECT date, CAST(count(*) AS BIGINT) AS reports, CAST(count(lag) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE lag > 48) AS BIGINT) AS late_reports,
       count(*) FILTER (WHERE lag > 48) / nullif(count(lag), 0) AS late_share, max(lag) AS max_lag_hours
FROM l GROUP BY date
"""

WITH_CALENDAR_SQL = """
SELECT delivery_id, date, week, updated_at, CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, week = weekofyear(date) AS week_ok
FROM deliveries
"""
