"""Reallocation what-ifs and the A/B experiment framework.

The effect sizes are fixed modelling assumptions passed as parameters: reallocating
a segment's carrier keeps ``retained`` of its defect rate, saves ``cost_share`` of
the cost tied to the removed defects, and the top-k projection assumes a
``reduction`` share of each worst segment's rate and cost.

``ab_split`` draws an exact, repeatable control arm of rint(n * fraction) rows in
every segment.  Ranking all rows of a segment would shuffle every delivery and put a
large segment in one task, so the place where the control arm ends is looked for
instead: counts per hash bucket tell the one bucket of each segment that it falls
into, and only the rows of that bucket are ranked.  Every delivery is then compared
with its segment's last control row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.numeric import exact_mean, pct, rint_round, sql_exact_sum, sql_rint
from parcelscope.operators.current import KEYED_CURRENT_SQL
from parcelscope.operators.filters import filter_segment
from parcelscope.operators.lookups import fetched_if_small
from parcelscope.operators.segments import SEGMENT_STATS_SQL, key_order


def _impact_columns(pre, pre_cost, deliveries, retained: float, cost_share: float):
    post = pre * F.lit(retained)
    reduction = pre - post
    post_cost = F.when(pre != 0, pre_cost * (F.lit(1.0) - reduction / pre * F.lit(cost_share)))
    saving = (pre_cost - post_cost) * deliveries
    return post, reduction, post_cost, saving


def reallocation_impact(current: DataFrame, retained: float = 0.60, cost_share: float = 0.35) -> DataFrame:
    """For every segment: modelled defect rate, mean cost and cost saving before
    and after reallocating its carrier, unrounded."""
    seg = current.groupBy("carrier", "zone").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.avg("is_defect") * F.lit(100.0)).alias("pre_defect_pct"),
        exact_mean("total_cost").alias("pre_cost"),
    )
    post, reduction, post_cost, saving = _impact_columns(
        F.col("pre_defect_pct"), F.col("pre_cost"), F.col("deliveries"), retained, cost_share
    )
    return seg.select(
        "carrier", "zone", "deliveries", "pre_defect_pct",
        post.alias("post_defect_pct"), reduction.alias("reduction_pp"), "pre_cost",
        post_cost.alias("post_cost"), saving.alias("cost_saving"),
        (F.lit(100.0) - F.col("pre_defect_pct")).alias("pre_defect_free_pct"),
        (F.lit(100.0) - post).alias("post_defect_free_pct"),
    )


def experiment_plan(
    current: DataFrame,
    carrier: str = "Carrier B",
    zone: str = "Zone 02",
    retained: float = 0.60,
    cost_share: float = 0.35,
    fraction: float = 0.5,
) -> DataFrame:
    """The planner for one segment: volume, defect-free rates before and after,
    cost saving and the A/B arm sizes; no row when the segment is empty."""
    seg = filter_segment(current, carrier, zone, keyed=True).agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.avg("is_defect") * F.lit(100.0)).alias("pre"),
        exact_mean("total_cost").alias("pre_cost"),
    )
    post, reduction, _, saving = _impact_columns(
        F.col("pre"), F.col("pre_cost"), F.col("deliveries"), retained, cost_share
    )
    control = F.rint(F.col("deliveries") * F.lit(fraction)).cast("long")
    return seg.where(F.col("deliveries") > 0).select(
        "deliveries",
        (F.lit(100.0) - F.col("pre")).alias("pre_defect_free_pct"),
        (F.lit(100.0) - post).alias("post_defect_free_pct"),
        reduction.alias("reduction_pp"),
        saving.alias("cost_saving"),
        control.alias("control_n"),
        (F.col("deliveries") - control).alias("treatment_n"),
    )


def experiment_duration(current: DataFrame, retained: float = 0.60, certainty: float = 7.84) -> DataFrame:
    """How many weeks each segment's A/B test must run to prove that reallocation keeps only
    ``retained`` of its defect rate.

    ``certainty`` is the squared sum of the normal quantiles for the significance and power
    asked for: 1.96 and 0.84 for 5% two-sided and 80%.  Segments without defects have
    nothing to prove, so what they need is null."""
    segments = current.where("date IS NOT NULL AND carrier IS NOT NULL AND zone IS NOT NULL").groupBy("carrier", "zone").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("is_defect").alias("p"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    everything = Window.partitionBy()
    days = F.datediff(F.max("last").over(everything), F.min("first").over(everything)) + 1
    p, q = F.col("p"), F.col("p") * F.lit(retained)
    needed = F.when(p > 0, F.lit(certainty) * (p * (1 - p) + q * (1 - q)) / ((p - q) * (p - q)))
    rated = segments.withColumn("weekly_deliveries", F.col("deliveries") * 7 / days).withColumn("needed_per_arm", needed)
    weeks = 2 * F.col("needed_per_arm") / F.col("weekly_deliveries")
    return rated.select("carrier", "zone", "deliveries", "weekly_deliveries", "needed_per_arm", weeks.alias("weeks_needed"))


def top_reallocations(seg: DataFrame, k: int = 5, reduction: float = 0.38) -> DataFrame:
    """The ``k`` worst segments by unrounded rate with the projected reduction in
    points and redelivery saving; the rate is rounded only after projecting."""
    return (
        seg.orderBy(F.desc("defect_rate"), *key_order())
        .limit(k)
        .select(
            "carrier", "zone", "deliveries",
            rint_round("defect_rate", 1).alias("defect_rate"),
            "redeliver_cost",
            rint_round(F.col("defect_rate") * F.lit(reduction), 1).alias("projected_reduction"),
            rint_round(F.col("redeliver_cost") * F.lit(reduction), 0).cast("long").alias("projected_saving"),
        )
    )


def reallocation_summary(seg: DataFrame, k: int = 5, reduction: float = 0.38) -> DataFrame:
    """One row from the top-k projection's rounded values: total_saving,
    defects_avoided and pct_reduction of all defects (null without defects)."""
    everything = Window.partitionBy()
    ranked = seg.select(
        "deliveries", "defect_rate", "redeliver_cost",
        F.sum("defects").over(everything).alias("_all_defects"),
        F.row_number().over(Window.orderBy(F.desc("defect_rate"), *key_order())).alias("_rank"),
    )
    top = F.col("_rank") <= k
    projected_reduction = rint_round(F.col("defect_rate") * F.lit(reduction), 1)
    projected_saving = rint_round(F.col("redeliver_cost") * F.lit(reduction), 0).cast("long")
    avoided = F.sum(F.when(top, F.col("deliveries") * projected_reduction / F.lit(100.0)))
    return ranked.agg(
        F.coalesce(F.sum(F.when(top, projected_saving)), F.lit(0)).cast("long").alias("total_saving"),
        F.coalesce(avoided, F.lit(0.0)).alias("defects_avoided"),
        pct(F.coalesce(avoided, F.lit(0.0)), F.max("_all_defects")).alias("pct_reduction"),
    )


def reallocation_targets(seg: DataFrame, k: int = 5, min_deliveries: int = 30) -> DataFrame:
    """For each of the ``k`` worst segments with known carrier and zone, the other
    carrier with the lowest rate in the same zone among segments with at least
    ``min_deliveries`` rows, and the defects a full reallocation would avoid.

    Only the best and second-best eligible carrier of each zone are kept, so the
    lookup is a join on zone against at most two rows per zone.
    """
    known = seg.where(F.col("carrier").isNotNull() & F.col("zone").isNotNull())
    worst = (
        known.orderBy(F.desc("defect_rate"), F.asc("carrier"), F.asc("zone"))
        .limit(k)
        .select("carrier", "zone", "deliveries", F.col("defect_rate").alias("rate"))
    )
    best = (
        known.where(F.col("deliveries") >= min_deliveries)
        .withColumn("_pos", F.row_number().over(Window.partitionBy("zone").orderBy("defect_rate", "carrier")))
        .where(F.col("_pos") <= 2)
        .groupBy("zone")
        .agg(
            F.max(F.when(F.col("_pos") == 1, F.struct(F.col("carrier").alias("c"), F.col("defect_rate").alias("r")))).alias("b1"),
            F.max(F.when(F.col("_pos") == 2, F.struct(F.col("carrier").alias("c"), F.col("defect_rate").alias("r")))).alias("b2"),
        )
    )
    joined = worst.join(best, "zone", "left")
    alt = F.when(F.col("b1.c") != F.col("carrier"), F.col("b1")).otherwise(F.col("b2"))
    return joined.select(
        "carrier", "zone", "deliveries", "rate",
        alt.getField("c").alias("alt_carrier"),
        alt.getField("r").alias("alt_rate"),
        (F.col("deliveries") * (F.col("rate") - alt.getField("r")) / F.lit(100.0)).alias("defects_avoided"),
    )


def ab_split(
    current: DataFrame,
    fraction: float = 0.5,
    seed: int = 1,
    keys=("carrier", "zone"),
    bucket_bits: int = 10,
    carry=(),
) -> DataFrame:
    """Assign every current delivery to arm 'control' or 'treatment'.

    In a segment of n rows exactly rint(n * fraction) rows (halves to even) are
    control: those ranked first by a 64-bit hash of (seed, delivery_id), then by
    delivery_id.  A row's arm depends only on the seed, its id and its segment's
    rows, never on partitioning.  The hash's top ``bucket_bits`` bits split each
    segment into ordered buckets, of which one is ranked.  Columns named in ``carry``
    are passed through.

    ``current`` is read three times, so a table that is costly to make is better stored
    first.
    """
    keys = list(keys)
    h = F.xxhash64(F.lit(seed), F.col("delivery_id"))
    carry = [c for c in carry if c not in ("delivery_id", "is_defect", *keys)]
    rows = current.select("delivery_id", *keys, "is_defect", *carry, h.alias("_h"))
    bucket = F.shiftright("_h", 64 - bucket_bits)

    def of_segment(table: DataFrame) -> list:
        return [F.col(k).eqNullSafe(table[f"_seg_{k}"]) for k in keys]

    counts = rows.groupBy(*[F.col(k).alias(f"_seg_{k}") for k in keys], bucket.alias("_end")).agg(F.count(F.lit(1)).alias("_n"))
    segment = Window.partitionBy(*[f"_seg_{k}" for k in keys])
    control = F.rint(F.sum("_n").over(segment) * F.lit(fraction)).cast("long")
    left = control - F.coalesce(F.sum("_n").over(segment.orderBy("_end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = fetched_if_small(counts.withColumn("_left", left).where("_left BETWEEN 1 AND _n").drop("_n"))
    inside = rows.select(*keys, "delivery_id", "_h").join(ends, [*of_segment(ends), bucket == F.col("_end")])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_h", "delivery_id"))
    last = inside.withColumn("_place", place).where("_place = _left").select(
        *[F.col(k).alias(f"_seg_{k}") for k in keys], F.struct("_h", "delivery_id").alias("_last")
    )
    last = fetched_if_small(last)
    # A segment whose control arm is empty has no last row, and all its rows are treated.
    is_control = F.coalesce(F.struct("_h", "delivery_id") <= F.col("_last"), F.lit(False))
    return rows.join(last, of_segment(last), "left").select(
        "delivery_id", *keys, "is_defect", F.when(is_control, F.lit("control")).otherwise(F.lit("treatment")).alias("arm"), *carry
    )


def ab_readout(split: DataFrame, retained: float = 0.60, keys=("carrier", "zone")) -> DataFrame:
    """Per segment and arm: size and defect percentage, the treatment arm's rate
    modelled at ``retained`` of its observed rate."""
    keys = list(keys)
    observed = F.avg("is_defect") * F.lit(100.0)
    return split.groupBy(*keys, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.col("arm") == "treatment", observed * F.lit(retained)).otherwise(observed).alias("defect_pct"),
    )


def ab_readout_by_week(split: DataFrame, retained: float = 0.60, keys=("carrier", "zone")) -> DataFrame:
    """Per segment, arm and ISO week of the delivery date: size, defects and defect
    percentage (treatment modelled at ``retained`` of its observed rate), to watch
    an experiment week by week.  ``split`` must carry ``date``."""
    from parcelscope.functions.calendar import iso_week, iso_year

    keys = list(keys)
    observed = F.avg("is_defect") * F.lit(100.0)
    return split.groupBy(*keys, "arm", iso_year("date").alias("iso_year"), iso_week("date").alias("week")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_defect").cast("long").alias("defects"),
        F.when(F.col("arm") == "treatment", observed * F.lit(retained)).otherwise(observed).alias("defect_pct"),
    )


# Expected-result SQL (DuckDB, over a view named deliveries) for the experiment queries.
REALLOCATION_IMPACT_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), s AS (
  SELECT carrier, zone, CAST(count(*) AS BIGINT) AS deliveries, avg(is_defect) * 100 AS pre,
         {sql_exact_sum('total_cost')} / nullif(count(total_cost), 0) AS pre_cost
  FROM cur GROUP BY carrier, zone),
p AS (SELECT *, pre * 0.60e0 AS post,
             CASE WHEN pre <> 0 THEN pre_cost * (1 - (pre - pre * 0.60e0) / pre * 0.35e0) END AS post_cost FROM s)
SELECT carrier, zone, deliveries, pre AS pre_defect_pct, post AS post_defect_pct, pre - post AS reduction_pp,
       pre_cost, post_cost, (pre_cost - post_cost) * deliveries AS cost_saving,
       100 - pre AS pre_defect_free_pct, 100 - post AS post_defect_free_pct
FROM p
"""

EXPERIMENT_PLAN_SQL = f"""
WITH cur AS ({KEYED_CURRENT_SQL}), s AS (
  SELECT CAST(count(*) AS BIGINT) AS deliveries, avg(is_defect) * 100 AS pre,
         {sql_exact_sum('total_cost')} / nullif(count(total_cost), 0) AS pre_cost
  FROM cur WHERE carrier = 'carrier b' AND zone = 'zone 02'),
p AS (SELECT *, pre * 0.60e0 AS post,
             CASE WHEN pre <> 0 THEN pre_cost * (1 - (pre - pre * 0.60e0) / pre * 0.35e0) END AS post_cost FROM s)
SELECT deliveries, 100 - pre AS pre_defect_free_pct, 100 - post AS post_defect_free_pct,
       pre - post AS reduction_pp, (pre_cost - post_cost) * deliveries AS cost_saving,
       CAST(round_even(deliveries * 0.5e0, 0) AS BIGINT) AS control_n,
       deliveries - CAST(round_even(deliveries * 0.5e0, 0) AS BIGINT) AS treatment_n
FROM p WHERE deliveries > 0
"""

TOP_REALLOCATIONS_SQL = f"""
SELECT carrier, zone, deliveries, {sql_rint('defect_rate', 1)} AS defect_rate, redeliver_cost,
       {sql_rint('defect_rate * 0.38e0', 1)} AS projected_reduction,
       CAST({sql_rint('redeliver_cost * 0.38e0', 0)} AS BIGINT) AS projected_saving
FROM ({SEGMENT_STATS_SQL}) AS seg
ORDER BY seg.defect_rate DESC, carrier NULLS LAST, zone NULLS LAST LIMIT 5
"""

REALLOCATION_SUMMARY_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}), top AS ({TOP_REALLOCATIONS_SQL})
SELECT CAST(coalesce(sum(projected_saving), 0) AS BIGINT) AS total_saving,
       coalesce(sum(deliveries * projected_reduction / 100), 0.0) AS defects_avoided,
       coalesce(sum(deliveries * projected_reduction / 100), 0.0) / nullif((SELECT sum(defects) FROM seg), 0) * 100
         AS pct_reduction
FROM top
"""

REALLOCATION_TARGETS_SQL = f"""
WITH seg AS ({SEGMENT_STATS_SQL}), known AS (SELECT * FROM seg WHERE carrier IS NOT NULL AND zone IS NOT NULL),
worst AS (SELECT carrier, zone, deliveries, defect_rate AS rate FROM known
          ORDER BY defect_rate DESC, carrier, zone LIMIT 5),
alt AS (SELECT w.carrier, w.zone, k.carrier AS alt_carrier, k.defect_rate AS alt_rate,
               row_number() OVER (PARTITION BY w.carrier, w.zone ORDER BY k.defect_rate, k.carrier) AS pos
        FROM worst w JOIN known k ON k.zone = w.zone AND k.carrier <> w.carrier AND k.deliveries >= 30)
SELECT w.carrier, w.zone, w.deliveries, w.rate, a.alt_carrier, a.alt_rate,
       w.deliveries * (w.rate - a.alt_rate) / 100 AS defects_avoided
FROM worst w LEFT JOIN alt a ON a.carrier = w.carrier AND a.zone = w.zone AND a.pos = 1
"""

EXPERIMENT_DURATION_SQL = f"""
WITH cur AS (SELECT * FROM ({KEYED_CURRENT_SQL}) AS c WHERE date IS NOT NULL AND carrier IS NOT NULL AND zone IS NOT NULL),
s AS (SELECT carrier, zone, count(*) AS deliveries, sum(is_defect) / count(*) AS p FROM cur GROUP BY carrier, zone),
d AS (SELECT max(date) - min(date) + 1 AS days FROM cur),
n AS (
  SELECT *, deliveries * 7 / days AS weekly_deliveries,
         CASE WHEN p > 0 THEN 7.84 * (p * (1 - p) + p * 0.6 * (1 - p * 0.6)) / pow(p - p * 0.6, 2) END AS needed_per_arm
  FROM s, d)
SELECT carrier, zone, deliveries, weekly_deliveries, needed_per_arm, 2 * needed_per_arm / weekly_deliveries AS weeks_needed FROM n
"""
