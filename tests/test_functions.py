"""Column functions on odd values, and dates that ignore the session time zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sitegauge.functions import urls
from sitegauge.functions.text import decimal_number, is_blank, js_trim, json_string, plain_decimal
from sitegauge.functions.time import utc_date


def values(spark, data, expr):
    df = spark.createDataFrame([(v,) for v in data], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_js_trim_strips_unicode_spaces_and_bom(spark):
    assert values(spark, ["﻿　a b\xa0\t", " x ", None], js_trim) == ["a b", "x", None]


def test_blank(spark):
    assert values(spark, [None, "", " \n\xa0　", " x", "​"], is_blank) == [
        True, True, True, False, False]


def test_numbers(spark):
    assert values(spark, ["24", "15.5", "0", "1.", "-1", "12\n", "", None], plain_decimal) == [
        Decimal("24.00"), Decimal("15.50"), Decimal("0.00"), None, None, None, None, None]
    assert values(spark, ["88", "-1.5e3", ".5", "3,100", "n/a", "1e"], decimal_number) == [
        88.0, -1500.0, 0.5, None, None, None]


def test_json_string(spark):
    assert values(spark, ['a"b\\c/é\n\x1f\x7f', None], json_string) == [
        '"a\\"b\\\\c/é\\n\\u001f\x7f"', None]


def test_utc_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1,)], "x int").select(
            F.lit("2026-03-01 03:00:00+00:00").cast("timestamp").alias("ts"))
        assert df.select(utc_date("ts")).first()[0] == dt.date(2026, 3, 1)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2026, 2, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_references_are_resolved_as_the_standard_says(spark):
    # the examples of RFC 3986, section 5.4, for the base http://a/b/c/d;p?q, without fragments
    cases = {
        "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
        "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q",
        "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
        "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
        "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
        "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
        "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
        "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x", "http:g": "http:g",
    }
    df = spark.createDataFrame([(k,) for k in cases], "reference string")
    found = df.select("reference", urls.resolved(F.col("reference"), F.lit("http://a/b/c/d;p?q")).alias("url")).collect()
    assert {r.reference: r.url for r in found} == cases
    df = spark.createDataFrame([("HTTPS://Site.Example?Q#x",), ("http://a/B/#",), (None,)], "url string")
    assert [r[0] for r in df.select(urls.address(F.col("url"))).collect()] == ["https://site.example/?Q", "http://a/B/", None]
