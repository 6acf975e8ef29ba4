"""Ingest and loader jobs, the number parsers, and a text round trip of the log."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.log import clean_log
from adlens.functions.numbers import jvm_double, jvm_int, lenient_decimal
from adlens.plans import ingest
from adlens.schema import LOG_COLUMNS
from adlens.sources.raw_log import rejected_lines, split_lines, typed_log
from tests.oracle import assert_same, duckdb_over

CASES = [
    (ingest.log_split_lines, ingest.SPLIT_LOG_LINES_SQL),
    (ingest.log_rejected_lines, ingest.REJECTED_LOG_LINES_SQL),
    (ingest.log_to_parquet, ingest.TYPED_LOG_FROM_LINES_SQL),
    (ingest.app_dict_load, ingest.APP_DICTIONARY_SQL),
    (ingest.app_dict_load_tab, ingest.APP_DICTIONARY_TAB_SQL),
    (ingest.stopwords_load, ingest.STOP_WORD_SET_SQL),
    (ingest.app_dict_upsert, ingest.APP_CATALOG_AFTER_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_job_matches_duckdb(spark, job, sql, folder, sf001, odd):
    base = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_int_parsing(spark):
    vals = ["abc", "1.0", "2147483648", " 1", "1 ", "+1", "-7", "", None, "１２", "-2147483648"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(jvm_int("s")).collect()]
    assert got == [0, 0, 0, 0, 0, 1, -7, 0, 0, 12, -2147483648]


def test_double_parsing(spark):
    vals = ["1e3", "1.5d", " 1", "abc", "nan", "inf", "NaN", "Infinity", "-Infinity", "", "2.5F", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(jvm_double("s")).collect()]
    assert got[:6] == [1000.0, 1.5, 1.0, 0.0, 0.0, 0.0]
    assert math.isnan(got[6]) and got[7] == math.inf and got[8] == -math.inf
    assert got[9:] == [0.0, 2.5, 0.5]


def test_lenient_coordinates(spark):
    vals = [" 116.3 ", "116.3\t", "abc", "", None, "1e2", "NaN", "+3.5", "116.3x"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(lenient_decimal("s")).collect()]
    assert got == [116.3, 116.3, 0.0, 0.0, 0.0, 100.0, 0.0, 3.5, 0.0]


def test_split_rules_on_made_up_lines(spark):
    full = ",".join(str(i) for i in range(85))
    lines = [
        (1, "f", ""),
        (2, "f", "," * 84),
        (3, "f", "," * 85),
        (4, "f", full + "\r"),
        (5, "f", full + ",extra,more"),
        (6, "f", '"a,b"' + "," * 84),
        (7, "f", ",".join(["x"] * 84)),
    ]
    df = spark.createDataFrame(lines, "line_no long, file_name string, line string")
    kept = {r.line_no: r.fields for r in split_lines(df).collect()}
    assert set(kept) == {3, 4, 5, 6}
    assert kept[3] == [""] * 84 + [","]
    assert kept[4] == [str(i) for i in range(85)]
    assert len(kept[5]) == 87 and kept[6][:2] == ['"a', 'b"']
    rej = {r.line_no: r.field_count for r in rejected_lines(df).collect()}
    assert rej == {1: 1, 2: 85, 7: 84}


def test_typed_round_trip_of_stored_log(spark, sf001):
    """Rendering the stored log as text and ingesting it gives the log back."""
    log = clean_log(spark.read.parquet(f"{sf001}/ad_events.parquet"))
    strings = [f.name for f in log.schema.fields if f.dataType.simpleString() == "string"]
    clean = F.lit(True)
    for c in strings:
        clean = clean & ~F.col(c).rlike("[,\r\n]")
    log = log.where(clean)
    text = log.select(F.monotonically_increasing_id().alias("line_no"), F.lit("f").alias("file_name"),
                      F.concat_ws(",", *[F.col(c).cast("string") for c in LOG_COLUMNS]).alias("line"))
    back = typed_log(split_lines(text))
    assert log.count() > 3000
    assert log.exceptAll(back).count() == 0 and back.exceptAll(log).count() == 0


def test_dictionary_rules_on_made_up_lines(spark):
    from adlens.operators.dictionary import app_dictionary
    # Made-up dictionary lines: a short line, a re-registered id, a name with a space.
    lines = [
        (1, "1\tNews\tcom.a\tcat\ta1\turl"),
        (2, "2\tOld\tcom.b\tcat"),
        (3, "3\tMail\tcom.c\tcat\ta2\turl"),
        (4, "4\tMail Pro\tcom.c\tcat\ta2\turl"),
        (5, ""),
        (6, "6\tTail\tcom.d\tcat\t"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    tab = {r.appid: r.appname for r in app_dictionary(df, "tab").collect()}
    assert tab == {"a1": "News", "a2": "Mail Pro", "": "Tail"}
    ws = {r.appid: r.appname for r in app_dictionary(df, "whitespace").collect()}
    assert ws == {"a1": "News", "a2": "Mail", "cat": "Mail", "": "Tail"}
    dropped = {r.appid: r.appname for r in app_dictionary(df, "whitespace_drop_trailing").collect()}
    assert dropped == {"a1": "News", "a2": "Mail", "cat": "Mail"}


def _python_lenient(s):
    import re
    if s is None:
        return 0.0
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return 0.0


def test_lenient_decimal_matches_a_plain_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up coordinate text from a number-like alphabet, spaces and tabs included.
    text = st.text(alphabet="0123456789.+-eE \t\n　ax", max_size=8)

    @settings(max_examples=1, deadline=None)
    @given(st.lists(text, min_size=300, max_size=300))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(lenient_decimal("s")).collect()]
        assert got == [_python_lenient(v) for v in values]

    check()


def _python_jvm_int(s):
    import re
    if s is None:
        return 0
    t = s.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return 0
    v = int(t)
    return v if -2**31 <= v < 2**31 else 0


def test_jvm_int_matches_a_plain_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up integer text: digits, full-width digits, signs, spaces, junk and long runs.
    text = st.text(alphabet="0123456789+- １２x.", max_size=12)

    @settings(max_examples=1, deadline=None)
    @given(st.lists(text, min_size=300, max_size=300))
    def check(values):
        values = values + ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0"]
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(jvm_int("s")).collect()]
        assert got == [_python_jvm_int(v) for v in values]

    check()
