"""String tests and splits with the exact semantics the log data needs.

Spark's ``trim`` and ``length`` differ from the JVM string methods the log
rules are written against, so these helpers state the rules directly:
blank means empty or only Java white space, lengths count UTF-16 units,
and splits either keep or drop trailing empty pieces explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java white space: tab, line breaks, U+000B, U+000C, U+001C..U+001F and the
# Unicode space, line and paragraph separators except the no-break spaces.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# Java's String.split(regex) with the single ASCII white-space class \s.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def not_blank(c: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return ~not_blank(c)


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as JVM strings count it."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_empty(c: Column, pattern: str) -> Column:
    """Split at every match, keeping all empty pieces (trailing ones too)."""
    return F.split(c, pattern, -1)


def split_drop_trailing(c: Column, pattern: str) -> Column:
    """Split like Java's ``String.split(regex)``: trailing empty pieces go.

    Text made only of separators gives an empty array; empty text gives one
    empty piece.
    """
    stripped = F.regexp_replace(c, rf"(?:{pattern})+\z", "")
    return (F.when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))
