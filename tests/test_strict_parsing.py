"""Numbers, stored tag pairs and geocoder answers with line breaks and stray text, on made-up rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from adlens.functions.numbers import jvm_double, jvm_int
from adlens.operators.profiles import parse_tag_pairs
from adlens.plans.outputs import read_report_lines
from adlens.session import fresh_path
from adlens.sources.geocoder import accepted_answers


def test_line_breaks_are_no_part_of_an_integer(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-3",)], "v string")
    assert [tuple(r) for r in rows.select(jvm_int("v"), jvm_double("v")).collect()] == [
        (12, 12.0), (0, 12.0), (0, 12.0), (-3, -3.0)]


def test_tag_pairs_with_bad_weights_and_a_trailing_piece(spark):
    rows = spark.createDataFrame([("u", "a,1,b,5\n,c,x,d,+2,,7,e"), ("v", "alone"), ("w", None)], "user_key string, tags string")
    got = sorted(map(tuple, parse_tag_pairs(rows, ["user_key"]).collect()))
    assert got == [("u", "", 7), ("u", "a", 1), ("u", "d", 2)]


def test_long_profiles_parse_in_linear_time(spark):
    tags = ",".join(f"t{i},{i}" for i in range(100_000))
    began = time.monotonic()
    total = parse_tag_pairs(spark.createDataFrame([("u", tags)], "user_key string, tags string"), ["user_key"]).agg(
        F.count("tag"), F.sum("weight")).first()
    assert tuple(total) == (100_000, sum(range(100_000))) and time.monotonic() - began < 20


@pytest.mark.parametrize("body, accepted", [
    ('{"status":"1","regeocode":{"a":1}}', True), (' {"status":1,"regeocode":{"a":1}}\n', True),
    ('{"status":"1","regeocode":{"a":1}}{"b":2}', False), ('{"status":"1","regeocode":{"a":1}} junk }', False),
    ('{"status":"1","regeocode":{"a":1}}] }', False), ('{"status":"1\\n","regeocode":{"a":1}}', False),
    ('{"status":"1","status":"1","regeocode":{"a":1}}', False), ('[{"status":"1"}]', False)])
def test_only_one_whole_object_is_an_answer(spark, body, accepted):
    assert accepted_answers(spark.createDataFrame([(body,)], "body string")).count() == int(accepted)


def test_report_keys_may_hold_carriage_returns(spark):
    path = fresh_path(spark, "test-report-lines")
    spark.createDataFrame([("a\rb,1,2,3,4,5,6,7,8,9",)], "value string").write.text(path)
    assert [r.name for r in read_report_lines(spark, path, "name", "string").collect()] == ["a\rb"]
