"""Spark operators against plain-Python versions on generated inputs."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicewise.functions.parsing import is_fractional, is_unreadable, whole_number
from slicewise.operators.rankings import rank_slices

DECIMAL = re.compile(r"^[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$")


def _python_whole(text):
    m = DECIMAL.match(text) if text is not None else None
    if not m:
        return 0
    value = int(Decimal(m.group(1)))
    return value if -(2**63) <= value < 2**63 else 0


def _python_fractional(text):
    m = DECIMAL.match(text) if text is not None else None
    return bool(m) and Decimal(m.group(1)) != Decimal(m.group(1)).to_integral_value()


def _generated_texts(n: int, seed: int) -> list:
    # Made-up measure texts: mostly numbers in varied spellings, some junk.
    rng = random.Random(seed)

    def ws():
        return rng.choice(["", "", " ", "  ", "\t"])

    out = []
    for _ in range(n):
        if rng.random() < 0.1:
            out.append(rng.choice([None, "", " ", "n/a", "--", "abc", "1.2.3", "e5", "+-3", ".", "NaN", "12a"]))
            continue
        sign = rng.choice(["", "", "-", "+"])
        whole = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
        frac = "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 6))) if rng.random() < 0.4 else ""
        exp = (rng.choice("eE") + rng.choice(["", "-", "+"]) + str(rng.randint(0, 4))) if rng.random() < 0.15 else ""
        out.append(ws() + sign + whole + frac + exp + ws())
    return out


def test_measure_parsing_matches_python(spark):
    texts = _generated_texts(4000, seed=11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        whole_number(F.col("t"), T.StringType()).alias("v"),
        is_unreadable(F.col("t")).alias("bad"),
        F.coalesce(is_fractional(F.col("t")), F.lit(False)).alias("frac"),
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.v == _python_whole(text), text
        assert r.bad == (text is not None and not DECIMAL.match(text)), text
        assert r.frac == _python_fractional(text), text


def test_every_slice_rankings_match_python(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([2029, 2030]),
            rng.randint(1, 4),
            rng.choice("ABCDEFG"),
            rng.choice(["H", "I", "J", None]),
            rng.choice([None, 0.25, 0.5, 0.5, 0.75, rng.random()]),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "season int, week int, team string, opponent string, pass_share double")
    got = {(r.season, r.week, r.rank): (r.team, r.opponent, r.pass_share) for r in rank_slices(df, "balance", 3, ["team", "opponent", "pass_share"]).collect()}

    def key(row):
        # distance from one half, then team, then opponent with NULL last
        return (abs(row[4] - 0.5), row[2], row[3] is None, row[3] or "")

    expected = {}
    for season, week in {(r[0], r[1]) for r in rows}:
        members = sorted((r for r in rows if (r[0], r[1]) == (season, week) and r[4] is not None), key=key)
        for rank, r in enumerate(members[:3], start=1):
            expected[(season, week, rank)] = (r[2], r[3], r[4])
    assert got == expected
