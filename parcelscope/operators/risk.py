"""Defect risk from the published lookups, and refits of those lookups.

The published carrier base rates and zone multipliers score each delivery; an
hour-of-day multiplier raises midday and evening deliveries, and the product is
clipped to fixed bounds.  ``risk_calibration`` compares those scores with observed
defects and ``fit_risk_factors`` refits multiplicative factors to the data with a
Poisson generalised linear model trained by Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form, key_form_sql
from parcelscope.functions.numeric import exact_sum, rint_round, safe_div, sql_exact_sum
from parcelscope.operators.current import KEYED_CURRENT_SQL
from parcelscope.operators.lookups import broadcast_if_small, keyed_lookup
from parcelscope.operators.network import hour_band


def hour_multiplier(hour):
    """1.5 for hours 11..14, 1.4 for 19 and above, else 1.0; null hour stays null."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h.isNull(), F.lit(None).cast("double")).when(h.between(11, 14), 1.5).when(h >= 19, 1.4).otherwise(1.0)


def score_defect_risk(
    current: DataFrame,
    carrier_rates: DataFrame,
    zone_multipliers: DataFrame,
    lo: float = 0.002,
    hi: float = 0.60,
) -> DataFrame:
    """Add ``base_rate``, ``multiplier`` and ``p_defect`` = clip(base_rate *
    multiplier * hour multiplier, lo, hi) to keyed current deliveries; p_defect is
    null when any input is null, never clipped up from null."""
    rates = broadcast_if_small(keyed_lookup(carrier_rates, "carrier", "base_rate"))
    mults = broadcast_if_small(keyed_lookup(zone_multipliers, "zone", "multiplier"))
    scored = current.join(rates, "carrier", "left").join(mults, "zone", "left")
    raw = F.col("base_rate") * F.col("multiplier") * hour_multiplier("hour")
    return scored.withColumn("p_defect", F.when(raw.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), raw))))


def risk_calibration(scored: DataFrame) -> DataFrame:
    """Per segment: deliveries, scored rows, observed and expected defects over the
    scored rows, and their ratio."""
    is_scored = F.col("p_defect").isNotNull()
    return (
        scored.groupBy("carrier", "zone")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count("p_defect").alias("scored"),
            F.coalesce(F.sum(F.when(is_scored, F.col("is_defect"))), F.lit(0)).cast("long").alias("observed_defects"),
            exact_sum("p_defect").alias("expected_defects"),
        )
        .withColumn("ratio", safe_div("observed_defects", "expected_defects"))
    )


def lookup_coverage(current: DataFrame, carrier_rates: DataFrame, zone_multipliers: DataFrame) -> DataFrame:
    """Every carrier and zone key form seen in the deliveries or in its lookup,
    with its current deliveries (0 if none) and whether the lookup has it."""

    def side(kind: str, col: str, lookup: DataFrame) -> DataFrame:
        used = current.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_form")).agg(
            F.count(F.lit(1)).alias("deliveries")
        )
        published = lookup.select(key_form(col).alias("key_form")).where(F.col("key_form").isNotNull()).distinct()
        return used.join(published.withColumn("in_lookup", F.lit(True)), "key_form", "full").select(
            F.lit(kind).alias("kind"),
            "key_form",
            F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
            F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
        )

    return side("carrier", "carrier", carrier_rates).unionByName(side("zone", "zone", zone_multipliers))


def fit_risk_factors(current: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """Maximum-likelihood multiplicative carrier, zone and hour-band factors.

    Rows with known carrier and zone and an hour in 0..23 form cells (carrier,
    zone, band) with n rows and d defects.  Expected defects n * c * z * b are
    fitted by a Poisson GLM with log link and offset log(n), trained by iteratively
    reweighted least squares over the cell table; at the optimum each carrier's,
    zone's and band's expected defects equal its observed ones.  A group without
    defects gets factor 0 and its cells are left out of the fit.  Zone and band
    factors are scaled to a row-weighted mean of 1.
    """
    base = current.where(
        F.col("carrier").isNotNull() & F.col("zone").isNotNull() & F.col("hour").between(0, 23)
    ).select("carrier", "zone", hour_band("hour").alias("band"), "is_defect")
    cells = base.groupBy("carrier", "zone", "band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_defect").cast("long").alias("d")
    ).cache()
    groups = {
        kind: cells.groupBy(F.col(kind).alias("key")).agg(
            F.sum("n").cast("long").alias("deliveries"), F.sum("d").cast("long").alias("defects")
        )
        for kind in ("carrier", "zone", "band")
    }
    fit_cells = cells
    for kind, g in groups.items():
        fit_cells = fit_cells.join(g.where(F.col("defects") > 0).select(F.col("key").alias(kind)), kind, "left_semi")
    fit_cells = fit_cells.withColumn("log_n", F.log(F.col("n").cast("double")))

    kinds = ("carrier", "zone", "band")
    factors = _log_factors(fit_cells, kinds, max_iter, tol)
    factors = current.sparkSession.createDataFrame(factors, "kind string, key string, log_factor double")

    all_groups = None
    for kind, g in groups.items():
        tagged = g.withColumn("kind", F.lit(kind))
        all_groups = tagged if all_groups is None else all_groups.unionByName(tagged)
    joined = all_groups.join(factors, ["kind", "key"], "left").withColumn(
        "raw", F.coalesce(F.exp("log_factor"), F.lit(0.0))
    )
    total = F.sum("deliveries").over(Window.partitionBy("kind"))
    weighted_mean = F.sum(F.col("raw") * F.col("deliveries")).over(Window.partitionBy("kind")) / total
    with_means = joined.withColumn("_mean", weighted_mean)
    zone_mean = F.max(F.when(F.col("kind") == "zone", F.col("_mean"))).over(Window.partitionBy())
    band_mean = F.max(F.when(F.col("kind") == "band", F.col("_mean"))).over(Window.partitionBy())
    factor = (
        F.when(F.col("kind") == "carrier", F.col("raw") * zone_mean * band_mean)
        .otherwise(safe_div("raw", "_mean"))
    )
    result = with_means.select("kind", "key", F.coalesce(factor, F.lit(0.0)).alias("factor"), "deliveries", "defects")
    # One row per carrier, zone and band: small enough to bring in and free the cells.
    rows = result.collect()
    cells.unpersist()
    return current.sparkSession.createDataFrame(rows, result.schema)


PUBLISHED_BANDS = {"midday": 1.5, "evening": 1.4, "other": 1.0}


def refreshed_factors(factors: DataFrame, carrier_rates: DataFrame, zone_multipliers: DataFrame) -> DataFrame:
    """Published risk values beside those refitted to observed defects: ``kind``, ``key``,
    ``current_value``, ``new_value`` and their ``ratio``.

    ``factors`` come from ``fit_risk_factors``, which leaves their scale free.  Here the
    'other' hour band gets 1, and zones keep the mean level of their published values,
    weighted by deliveries, so that a refresh moves values for what was observed and not
    for a change of scale.  Where defects do not allow that, the scale stays as fitted.
    Keys without deliveries keep their value, and unpublished ones have no current one.
    """
    spark = factors.sparkSession
    bands = spark.createDataFrame([("band", k, v) for k, v in PUBLISHED_BANDS.items()], "kind string, key string, current_value double")
    published = bands.unionByName(
        keyed_lookup(carrier_rates, "carrier", "base_rate").toDF("key", "current_value").withColumn("kind", F.lit("carrier"))
    ).unionByName(keyed_lookup(zone_multipliers, "zone", "multiplier").toDF("key", "current_value").withColumn("kind", F.lit("zone")))
    both = factors.join(published, ["kind", "key"], "full")
    everything = Window.partitionBy()
    zone = (F.col("kind") == "zone") & F.col("current_value").isNotNull()
    level = safe_div(
        F.sum(F.when(zone, F.col("current_value") * F.col("deliveries"))).over(everything),
        F.sum(F.when(zone, F.col("factor") * F.col("deliveries"))).over(everything),
    )
    other = F.max(F.when((F.col("kind") == "band") & (F.col("key") == "other"), F.col("factor"))).over(everything)
    scaled = both.withColumn("zone_scale", F.coalesce(F.nullif(level, F.lit(0.0)), F.lit(1.0)))
    scaled = scaled.withColumn("band_scale", safe_div(F.lit(1.0), F.coalesce(F.nullif(other, F.lit(0.0)), F.lit(1.0))))
    scale = (
        F.when(F.col("kind") == "zone", F.col("zone_scale")).when(F.col("kind") == "band", F.col("band_scale"))
        .otherwise(safe_div(F.lit(1.0), F.col("zone_scale") * F.col("band_scale")))
    )
    return scaled.select(
        "kind", "key", "current_value", F.coalesce(F.col("factor") * scale, F.col("current_value")).alias("new_value")
    ).withColumn("ratio", safe_div("new_value", "current_value"))


def refreshed_lookup(refreshed: DataFrame, published: DataFrame, key: str, value: str, places: int) -> DataFrame:
    """The lookup ``published`` with its new values from ``refreshed``, rounded to
    ``places``.  Keys keep their published spelling; added ones get capitals."""
    spelled = published.select(key_form(key).alias("key"), F.col(key).alias("spelling")).where("key IS NOT NULL")
    new = refreshed.where(F.col("kind") == key).join(spelled.groupBy("key").agg(F.min("spelling").alias("spelling")), "key", "left")
    return new.select(F.coalesce("spelling", F.initcap("key")).alias(key), rint_round("new_value", places).alias(value))


def _log_factors(cells: DataFrame, kinds: tuple[str, ...], max_iter: int, tol: float) -> list[tuple[str, str, float]]:
    """(kind, key, log factor) from a Poisson fit over the cells; a kind with a single
    key has nothing to tell apart and gets log factor 0.  No cells give no factors."""
    defects, deliveries = cells.agg(F.sum("d"), F.sum("n")).first()
    if not defects:
        return []
    indexer = StringIndexer(
        inputCols=list(kinds), outputCols=[f"{k}_ix" for k in kinds], stringOrderType="alphabetAsc"
    ).fit(cells)
    labels = dict(zip(kinds, (list(a) for a in indexer.labelsArray)))
    varying = [k for k in kinds if len(labels[k]) > 1]
    coefficients, intercept = [], math.log(defects / deliveries)
    if varying:
        encoder = OneHotEncoder(inputCols=[f"{k}_ix" for k in varying], outputCols=[f"{k}_vec" for k in varying], dropLast=True)
        assembler = VectorAssembler(inputCols=[f"{k}_vec" for k in varying], outputCol="features")
        indexed = indexer.transform(cells)
        model = GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="d", featuresCol="features",
            offsetCol="log_n", maxIter=max_iter, tol=tol, regParam=0.0,
        ).fit(assembler.transform(encoder.fit(indexed).transform(indexed)))
        coefficients, intercept = list(model.coefficients.toArray()), model.intercept
    rows = []
    for kind in kinds:
        own = [coefficients.pop(0) for _ in labels[kind][1:]] + [0.0]
        rows += [(kind, key, float(beta + (intercept if kind == "carrier" else 0.0))) for key, beta in zip(labels[kind], own)]
    return rows


# Expected-result SQL (DuckDB, over views deliveries, carrier_rates, zone_multipliers).
_SCORED_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
cr AS (SELECT {key_form_sql('carrier')} AS carrier, max(base_rate) AS base_rate FROM carrier_rates GROUP BY 1),
zm AS (SELECT {key_form_sql('zone')} AS zone, max(multiplier) AS multiplier FROM zone_multipliers GROUP BY 1),
scored AS (
  SELECT cur.delivery_id, cur.carrier, cur.zone, cur.hour, cur.is_defect, cr.base_rate, zm.multiplier,
         CASE WHEN cr.base_rate IS NULL OR zm.multiplier IS NULL OR cur.hour IS NULL THEN NULL
              ELSE least(0.60e0, greatest(0.002e0, cr.base_rate * zm.multiplier *
                   CASE WHEN cur.hour BETWEEN 11 AND 14 THEN 1.5e0 WHEN cur.hour >= 19 THEN 1.4e0 ELSE 1.0e0 END))
         END AS p_defect
  FROM cur LEFT JOIN cr ON cr.carrier = cur.carrier LEFT JOIN zm ON zm.zone = cur.zone)
"""

SCORE_DEFECT_RISK_SQL = _SCORED_SQL + """
SELECT delivery_id, carrier, zone, hour, base_rate, multiplier, p_defect FROM scored
"""

RISK_CALIBRATION_SQL = _SCORED_SQL + f"""
SELECT carrier, zone, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(p_defect) AS BIGINT) AS scored,
       CAST(coalesce(sum(is_defect) FILTER (WHERE p_defect IS NOT NULL), 0) AS BIGINT) AS observed_defects,
       {sql_exact_sum('p_defect')} AS expected_defects,
       coalesce(sum(is_defect) FILTER (WHERE p_defect IS NOT NULL), 0) / nullif({sql_exact_sum('p_defect')}, 0)
         AS ratio
FROM scored GROUP BY carrier, zone
"""

LOOKUP_COVERAGE_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}),
uc AS (SELECT carrier AS key_form, count(*) AS deliveries FROM cur WHERE carrier IS NOT NULL GROUP BY 1),
lc AS (SELECT DISTINCT {key_form_sql('carrier')} AS key_form FROM carrier_rates),
uz AS (SELECT zone AS key_form, count(*) AS deliveries FROM cur WHERE zone IS NOT NULL GROUP BY 1),
lz AS (SELECT DISTINCT {key_form_sql('zone')} AS key_form FROM zone_multipliers)
SELECT 'carrier' AS kind, coalesce(uc.key_form, lc.key_form) AS key_form,
       CAST(coalesce(uc.deliveries, 0) AS BIGINT) AS deliveries, lc.key_form IS NOT NULL AS in_lookup
FROM uc FULL JOIN (SELECT * FROM lc WHERE key_form IS NOT NULL) lc ON uc.key_form = lc.key_form
UNION ALL
SELECT 'zone', coalesce(uz.key_form, lz.key_form), CAST(coalesce(uz.deliveries, 0) AS BIGINT), lz.key_form IS NOT NULL
FROM uz FULL JOIN (SELECT * FROM lz WHERE key_form IS NOT NULL) lz ON uz.key_form = lz.key_form
"""
