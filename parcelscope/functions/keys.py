"""Key form of a text value.

Feeds spell the same carrier, zone, delivery type or defect type in many ways: case,
surrounding or doubled white space, tabs, no-break spaces, full-width letters.  The
key form makes them one value: the NFKC form of the text, each white-space run made
one space, trimmed and lower-cased; an empty result is null.

NFKC runs in the JVM through ICU4J, which ships with Spark, called by the built-in
``reflect`` expression.  Pure-ASCII values, nearly all of them, skip that call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java and RE2 regex class.
WHITE_SPACE_RUN = (
    "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfkc(c) -> Column:
    """NFKC normal form of a string column; ASCII values are returned unchanged."""
    c = _col(c)
    # The call never sees a null: generated code may evaluate it ahead of the guard.
    icu = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(True)
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.octet_length(c) == F.length(c), c)
        .otherwise(icu)
    )


def _is_plain(c: Column) -> Column:
    """True for ASCII text whose only white space is single inner spaces: its key
    form is just its lower case."""
    no_controls = c.contains("\t") | c.contains("\n") | c.contains("\x0b") | c.contains("\x0c") | c.contains("\r")
    return (F.octet_length(c) == F.length(c)) & (F.trim(c) == c) & ~c.contains("  ") & ~no_controls


def key_form(c) -> Column:
    """Key form of a string column: NFKC, white-space runs as one space, trimmed,
    lower-cased, empty as null.

    Plain ASCII values take a fast path of native string functions; only the rare
    values with odd spacing or non-ASCII letters go through the regex and NFKC.
    """
    c = _col(c)
    full = F.lower(F.trim(F.regexp_replace(nfkc(c), WHITE_SPACE_RUN, " ")))
    return F.nullif(F.when(_is_plain(c), F.lower(c)).otherwise(full), F.lit(""))


def key_form_py(value):
    """The key form of one Python string, for building small parameter lists."""
    import re
    import unicodedata

    if value is None:
        return None
    k = re.sub(
        "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+",
        " ",
        unicodedata.normalize("NFKC", value),
    ).strip(" ").lower()
    return k or None


# Full-width ASCII forms (U+FF01..U+FF5E), the ideographic and the no-break space,
# with the ASCII characters NFKC maps them to, for the DuckDB expected-result queries,
# which have no NFKC function.
_FULL_WIDTH = "".join(chr(cp) for cp in range(0xFF01, 0xFF5F)) + chr(0x3000) + chr(0xA0)
_ASCII = "".join(chr(cp) for cp in range(0x21, 0x7F)) + "  "


def key_form_sql(expr: str) -> str:
    """DuckDB SQL for the key form of ``expr`` over width and space variants."""
    return (
        f"nullif(lower(trim(regexp_replace(translate(nfc_normalize({expr}), "
        f"'{_FULL_WIDTH}', '{_ASCII.replace(chr(39), chr(39) * 2)}'), "
        f"'{WHITE_SPACE_RUN}', ' ', 'g'))), '')"
    )
