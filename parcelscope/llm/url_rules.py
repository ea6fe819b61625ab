"""Allow and block rules for URLs, matched by hashed expressions.

Each URL is expanded into the expressions that rules could name it by: every suffix of
its host with every prefix of its path that is as long as some rule's path.  Rules are
found by an equi-join on short prefixes of the expressions' digests and confirmed by the
full digests; of the rules that fit, the longest decides.  Everything is expressed in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import column, without_clashes

PREFIX = 8  # hex digits of the digest that are joined on


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty without a ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), "^[^?#]*", 0)
    return lower_ascii(host), path


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep=None, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, or to its columns ``keep``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path`` starting with
    ``/``.  A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest rule wins, by its host if lengths are equal, and of equal rules
    the blocking one.  Without a fitting rule, ``rule`` is null and ``verdict`` is
    ``default``.  A URL that is null or has no ``://`` has an empty host and path and fits
    none.  Repeated rows are judged each; an input column with such a name is replaced.
    """
    kept = without_clashes(pages.columns if keep is None else keep, ["host", "path", "rule", "verdict"])
    host, path = url_parts(F.coalesce(column(url), F.lit("")))
    rows = pages.select(F.struct(*(column(c) for c in kept)).alias("page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    known = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    known = known.select("verdict", lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
    rank = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )
    known = known.select(digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"), rank.alias("rank"))
    known = known.groupBy("rule_digest").agg(F.max("rank").alias("rank")).withColumn("short", F.substring("rule_digest", 1, PREFIX))
    # One row: the lengths of rule paths and the numbers of labels in rule hosts.
    sizes = rules.agg(F.collect_set(F.length("path")).alias("lengths"), F.collect_set(F.size(F.split("host", "[.]"))).alias("depths"))

    labels = F.split("host", "[.]")
    suffixes = F.transform(F.filter("depths", lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    spread = (
        rows.join(F.broadcast(sizes))
        .select("*", F.explode_outer(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("row", "page", "host", "path", "suffix", F.explode_outer("prefixes").alias("prefix"))
        .withColumn("url_digest", digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short", F.substring("url_digest", 1, PREFIX))
    )
    matched = spread.join(known, "short", "left").withColumn("fitting", F.when(F.col("url_digest") == F.col("rule_digest"), F.col("rank")))
    judged = matched.groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("fitting").alias("best"))
    return judged.select("page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
