import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setweave.functions.text import clean_cells, clean_text, leading_whitespace_count, normalize_account

# Cleaning cases: (input, expected).
CASES = [
    ("\ufeff  a ", "a"),
    ("a\u00a0\u00a0b", "a b"),
    ("Ａﬁ²", "Afi2"),
    ("a\u200bb", "ab"),
    ("a \u200b b", "a b"),
    ("a\r\nb", "a\nb"),
    ("a\tb", "a\tb"),
    ("a \tb", "a b"),
    ("\n a\u0085", "a"),
    ("\u00ada", "\u00ada"),
    ("é", "é"),
    ("e\u200b́", "é"),
    ("\u200b", ""),
    ("\u3000x\u3000", "x"),
    ("\x1cx\x1f", "x"),
    ("\u2066x", "\u2066x"),
    (None, None),
]


def python_clean(value):
    """Plain-Python statement of the cleaning rules, used as the reference."""
    if value is None:
        return None
    deleted = "".join(
        ch
        for ch in value
        if not (
            ord(ch) <= 0x08
            or 0x0B <= ord(ch) <= 0x1F
            or ord(ch) == 0x7F
            or 0x200B <= ord(ch) <= 0x200F
            or 0x202A <= ord(ch) <= 0x202E
            or ord(ch) in (0x2060, 0xFEFF)
        )
    ).replace("\u00a0", " ")
    text = unicodedata.normalize("NFKC", deleted).strip()
    out, run = [], 0
    for ch in text:
        if ch in " \t":
            run += 1
            out.append(ch)
        else:
            if run >= 2:
                del out[-run:]
                out.append(" ")
            run = 0
            out.append(ch)
    if run >= 2:
        del out[-run:]
        out.append(" ")
    return "".join(out)


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("v")).alias("c")).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, (value, got[i], expected)
        assert python_clean(value) == expected


def test_clean_cells_matches_scalar(spark):
    values = [v for v, _ in CASES if v is not None]
    df = spark.createDataFrame([(values,)], "cells array<string>")
    row = df.select(clean_cells("cells").alias("c")).first()
    assert row.c == [e for v, e in CASES if v is not None]


text_chars = st.sampled_from(
    list("ab \t\n\r") + ["\u00a0", "\u200b", "\ufeff", "́", "Ａ", "\u3000", " ", "\x1c", "\u00ad", "ﬁ", "\u2066", "é"]
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=text_chars, max_size=12), min_size=1, max_size=20))
def test_clean_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(values,)], "cells array<string>")
    once = df.select(clean_cells("cells").alias("c")).first().c
    assert once == [python_clean(v) for v in values]
    twice = spark.createDataFrame([(once,)], "cells array<string>").select(clean_cells("cells").alias("c")).first().c
    assert twice == once


def test_normalize_account(spark):
    rows = [
        (" ANN@Example.com\u00a0",),
        ("\ufeffbob@x",),
        ("a\u200b@x ",),
        (None,),
        ("\tCy@X\u3000",),
    ]
    df = spark.createDataFrame(rows, "v string")
    got = [r.k for r in df.select(normalize_account(F.col("v")).alias("k")).collect()]
    assert got == ["ann@example.com", "\ufeffbob@x", "a\u200b@x", "", "cy@x"]


@pytest.mark.parametrize(
    "value, count", [("  a", 2), ("\ta", 1), ("\u00a0a", 1), ("\ufeffa", 0), ("\u00ada", 0), ("\x1c a", 2)]
)
def test_leading_whitespace_count(spark, value, count):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(leading_whitespace_count(F.col("v")).alias("n")).first().n == count
