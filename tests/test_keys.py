"""The key form in Spark against a plain Python rendering of its definition."""

from pyspark.sql import functions as F

from parcelscope.functions.keys import key_form, key_form_py

# Made-up spellings for the test, with odd spacing, widths and compatibility forms.
SPELLINGS = [
    "Carrier F", "carrier f", " CARRIER  F\t", "Ｃａｒｒｉｅｒ F", "carrier　f", "Zone 01",
    "zone\t01 ", "ﬁx", "①", "㎏", "", "   ", "\t\n", None, "Grocery", " Retail ", "mis-sort",
    "MIS－SORT", "a  b   c", "İstanbul", "ß", "x\u0085y", "x y", "Ａ", "  lead",
]


def test_key_form_matches_definition(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "s string")
    got = {r.s: r.k for r in df.select("s", key_form("s").alias("k")).collect()}
    for s in SPELLINGS:
        assert got[s] == key_form_py(s), (s, got[s], key_form_py(s))


def test_key_form_inside_aggregation_and_filter(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "s string")
    counts = {r.k: r.n for r in df.groupBy(key_form("s").alias("k")).agg(F.count("*").alias("n")).collect()}
    assert counts["carrier f"] == 5
    assert counts[None] == 4
    assert df.where(key_form("s") == "zone 01").count() == 2
