"""The app dictionary and the stop-word list.

The dictionary file has one app per line. Field 1 (zero-based) is the app's
name and field 4 its id; lines with fewer than five fields are ignored and a
later line for the same id replaces an earlier one. Two split rules exist:
tagging splits at every ASCII white-space character, so a name holding a
space is cut and later fields shift; loading the stored dictionary splits at
tabs only. The media report splits at white space but, like Java's
``String.split``, drops trailing empty fields before counting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ASCII_WHITESPACE, split_drop_trailing, split_keep_empty

SPLIT_RULES = {
    "whitespace": (ASCII_WHITESPACE, True),
    "whitespace_drop_trailing": (ASCII_WHITESPACE, False),
    "tab": ("\t", True),
}


def app_dictionary(lines: DataFrame, split: str = "whitespace") -> DataFrame:
    """(appid, appname) from dictionary lines ``(line_no, line)``; last line wins."""
    pattern, keep_trailing = SPLIT_RULES[split]
    line = F.col("line")
    fields = split_keep_empty(line, pattern) if keep_trailing else split_drop_trailing(line, pattern)
    entries = (lines.select(F.col("line_no"), fields.alias("f"))
               .where(F.size("f") >= 5)
               .select(F.col("f")[4].alias("appid"), F.col("f")[1].alias("appname"),
                       F.col("line_no")))
    return (entries.groupBy("appid")
            .agg(F.max_by("appname", "line_no").alias("appname")))


def stop_word_set(words: DataFrame) -> DataFrame:
    """Distinct stop words, compared exactly (no trimming or case folding)."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()


def upsert_dictionary(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored dictionary after applying ``updates``: new names replace old ones."""
    kept = stored.select("appid", "appname").join(updates.select("appid"), "appid", "left_anti")
    return kept.unionByName(updates.select("appid", "appname"))
