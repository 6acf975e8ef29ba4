"""Lenient number parsing for text columns.

``try_cast`` alone accepts spellings the JVM parsers reject (``nan``, ``inf``,
ints with surrounding spaces), so each parser first checks the exact grammar
and falls back to 0 for anything else. Each rule is written once as SQL text
(``*_sql``), so wide projections such as the 85-column ingest are built in a
single call; the Column functions apply the same text to a named column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits ０..９ parse as digits in Integer.parseInt.
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"

# Patterns as they appear inside SQL string literals (backslashes doubled).
_TRIM = r"'^[\\x00-\\x20]+|[\\x00-\\x20]+\\z'"
_INT_GRAMMAR = r"'^[+-]?[0-9]+\\z'"
_DECIMAL_GRAMMAR = r"'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z'"
# Double.parseDouble additionally takes NaN, Infinity and a d/f type suffix.
_JVM_DOUBLE_GRAMMAR = (r"'^[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)"
                       r"([eE][+-]?[0-9]+)?[dDfF]?)\\z'")


def jvm_trim_sql(expr: str) -> str:
    """Strip characters up to U+0020 at both ends (Java ``String.trim``)."""
    return f"regexp_replace({expr}, {_TRIM}, '')"


def lenient_decimal_sql(expr: str) -> str:
    t = jvm_trim_sql(expr)
    return f"coalesce(CASE WHEN {t} rlike {_DECIMAL_GRAMMAR} THEN try_cast({t} AS DOUBLE) END, 0.0D)"


def jvm_int_sql(expr: str) -> str:
    t = f"translate({expr}, '{_FULL_WIDTH_DIGITS}', '{_ASCII_DIGITS}')"
    return f"coalesce(CASE WHEN {t} rlike {_INT_GRAMMAR} THEN try_cast({t} AS INT) END, 0)"


def jvm_double_sql(expr: str) -> str:
    t = jvm_trim_sql(expr)
    body = f"regexp_replace({t}, '[dDfF]\\\\z', '')"
    return (f"coalesce(CASE WHEN {t} rlike {_JVM_DOUBLE_GRAMMAR} "
            f"THEN try_cast({body} AS DOUBLE) END, 0.0D)")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lenient_decimal(name: str) -> Column:
    """Column ``name`` read as a trimmed, optionally signed decimal with
    fraction and exponent; anything else is 0.0."""
    return F.expr(lenient_decimal_sql(_quoted(name)))


def jvm_int(name: str) -> Column:
    """Column ``name`` read with Integer.parseInt semantics; 0 where it would fail.

    No trimming; an optional sign; full-width digits count; out-of-range
    values give 0.
    """
    return F.expr(jvm_int_sql(_quoted(name)))


def jvm_double(name: str) -> Column:
    """Column ``name`` read with Double.parseDouble semantics; 0.0 where it would fail."""
    return F.expr(jvm_double_sql(_quoted(name)))
