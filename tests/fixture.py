"""A nine-row delivery table small enough to check by hand (made up for the tests)."""

import datetime as dt

from parcelscope.schema import REPORT_SCHEMA

NINE_ROWS = """\
1,2024-12-27,52,11,Zone 1,Carrier A,Food,0,,1,5.00,0.00,5.00
2,2024-12-27,52,14,Zone 1,Carrier A,Grocery,0,,1,6.00,0.00,6.00
3,2024-12-30,1,15,Zone 1,Carrier A,Retail,0,,0,7.00,0.00,7.00
4,2024-12-30,1,10,Zone 1,Carrier A,Food,0,,1,5.00,0.00,5.00
5,2025-01-02,1,18,Zone 1,Carrier A,Food,0,,1,7.00,0.00,7.00
6,2024-12-28,52,19,Zone 2,Carrier A,Food,1,delay,0,5.00,40.25,45.25
7,2025-01-03,1,9,Zone 2,Carrier A,Grocery,0,,1,6.00,0.00,6.00
8,2025-01-06,2,9,Zone 2,Carrier A,Retail,0,,1,8.00,0.00,8.00
9,2025-01-06,2,12,Zone 2,Carrier D,Food,1,mis-sort,0,9.00,40.25,49.25
"""


def _parse(line: str):
    f = line.split(",")
    return (
        int(f[0]), dt.date.fromisoformat(f[1]), int(f[2]), int(f[3]), f[4], f[5], f[6], int(f[7]), f[8] or None,
        int(f[9]), float(f[10]), float(f[11]), float(f[12]), dt.datetime(2025, 2, 1, 12, 0, 0),
    )


def nine_row_reports(spark, extra=()):
    rows = [_parse(line) for line in NINE_ROWS.splitlines()] + list(extra)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def lookups(spark):
    rates = spark.createDataFrame(
        [("Carrier A", 0.016), ("Carrier B", 0.018), ("Carrier C", 0.014), ("Carrier D", 0.31)],
        "carrier string, base_rate double",
    )
    mults = spark.createDataFrame([("Zone 1", 0.55), ("Zone 2", 1.90)], "zone string, multiplier double")
    return rates, mults
