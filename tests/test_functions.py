"""Measure parsing and number formatting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewise.functions.formatting import fixed_text, percent_text
from slicewise.functions.parsing import is_fractional, is_unreadable, whole_number

# Made-up feed texts, including deliberately malformed ones: text, value, unreadable, fractional.
TEXT_CASES = [
    ("12.7", 12, False, True),
    ("-3.9", -3, False, True),
    ("1e2", 100, False, False),
    ("  45 ", 45, False, False),
    ("87.0", 87, False, False),
    ("+5", 5, False, False),
    (".5", 0, False, True),
    ("abc", 0, True, False),
    ("", 0, True, False),
    (" ", 0, True, False),
    ("n/a", 0, True, False),
    ("NA", 0, True, False),
    ("N/A", 0, True, False),
    ("--", 0, True, False),
    ("null", 0, True, False),
    ("NaN", 0, True, False),
    ("Infinity", 0, True, False),
    ("1d", 0, True, False),
    ("1e400", 0, False, False),
    ("9007199254740993", 9007199254740993, False, False),
    ("12.99999999999", 12, False, True),
    ("\u0661\u0662", 0, True, False),
    ("\t7\t", 7, False, False),
    (None, 0, False, False),
]


def test_text_measures_parse_and_truncate(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TEXT_CASES], "t string")
    out = df.select(
        "t",
        whole_number(F.col("t"), T.StringType()).alias("v"),
        is_unreadable(F.col("t")).alias("bad"),
        F.coalesce(is_fractional(F.col("t")), F.lit(False)).alias("frac"),
    ).collect()
    got = {r.t: (r.v, r.bad, r.frac) for r in out}
    for text, value, bad, frac in TEXT_CASES:
        assert got[text] == (value, bad, frac), text


def test_numeric_measures_keep_integers_and_truncate_fractions(spark):
    df = spark.createDataFrame([(7, 2.9), (None, -2.9), (-4, None)], "i bigint, d double")
    out = df.select(
        whole_number(F.col("i"), T.LongType()).alias("i"),
        whole_number(F.col("d"), T.DoubleType()).alias("d"),
    ).collect()
    assert [(r.i, r.d) for r in out] == [(7, 2), (0, -2), (-4, 0)]


def test_formats_round_half_even_on_the_exact_double(spark):
    rng = random.Random(7)
    values = [0.125, 0.525, 0.005, 0.015, 0.45, 0.7333333, 1.3333333, -0.125, 0.0, 2.675, 1e-9]
    values += [rng.randint(-5000, 5000) / rng.randint(1, 997) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        "x",
        percent_text(F.col("x")).alias("pct"),
        fixed_text(F.col("x"), 2).alias("two"),
        fixed_text(F.col("x"), 1).alias("one"),
    ).collect()
    for r in out:
        assert r.pct == f"{r.x * 100:.0f}%", r.x
        assert r.two == f"{r.x:.2f}", r.x
        assert r.one == f"{r.x:.1f}", r.x


@pytest.mark.parametrize("share,text", [(0.125, "12%"), (0.7333, "73%"), (1.3333, "133%"), (0.45, "45%")])
def test_percent_examples(spark, share, text):
    assert spark.range(1).select(percent_text(F.lit(share)).alias("p")).first().p == text
