"""Column expressions shared by the operators: key forms, rounding, exact sums and
calendar arithmetic.  All are built-in Spark expressions evaluated in the JVM."""

from parcelscope.functions.calendar import (
    event_start,
    iso_week,
    iso_year,
    utc_day,
    utc_hour_start,
)
from parcelscope.functions.keys import key_form, nfkc
from parcelscope.functions.numeric import (
    exact_mean,
    exact_sum,
    pct,
    rint_round,
    safe_div,
)

__all__ = [
    "event_start", "iso_week", "iso_year", "utc_day", "utc_hour_start",
    "key_form", "nfkc",
    "exact_mean", "exact_sum", "pct", "rint_round", "safe_div",
]
