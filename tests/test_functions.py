"""Price reading rules and the decoding of stored report lines."""

import math

from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.functions import results as D

# (token, whole-number reading, decimal reading)
PRICE_TOKENS = [
    ("42", 42, 42.0),
    ("+42", 42, 42.0),
    ("-5", -5, -5.0),
    ("007", 7, 7.0),
    (" 42", None, 42.0),
    ("42 ", None, 42.0),
    ("99.5", None, 99.5),
    ("1e2", None, 100.0),
    ("42d", None, 42.0),
    ("2147483647", 2147483647, 2147483647.0),
    ("2147483648", None, 2147483648.0),
    ("-2147483648", -2147483648, -2147483648.0),
    ("NaN", None, float("nan")),
    ("Infinity", None, float("inf")),
    ("nan", None, float("nan")),
    ("inf", None, float("inf")),
    ("", None, None),
    ("abc", None, None),
    ("$42", None, None),
    ("0x1p3", None, None),
    ("٤٢", None, None),
]


def test_price_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICE_TOKENS], "price string")
    got = {r.price: (r.i, r.d) for r in df.select(
        "price", P.price_int_or_null("price").alias("i"), P.price_double_or_null("price").alias("d")
    ).collect()}
    for token, want_int, want_double in PRICE_TOKENS:
        i, d = got[token]
        assert i == want_int, token
        if want_double is None:
            assert d is None, token
        elif math.isnan(want_double):
            assert math.isnan(d), token
        else:
            assert d == want_double, token


def test_price_bands_are_inclusive(spark):
    df = spark.createDataFrame([(p,) for p in [-1, 0, 50, 51, 100, 101, 200, 201, None]], "p int")
    got = [r.b for r in df.select(P.price_band("p").alias("b")).collect()]
    assert got == ["0-50", "0-50", "0-50", "51-100", "51-100", "101-200", "101-200", "200+", None]


def test_field_count_rules(spark):
    lines = ["a,b,,", ",,,", "", "x", "1,2,3"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r.n for r in df.select(P.field_count("line").alias("n")).collect()]
    assert got == [2, 1, 1, 1, 3]
    sizes = [r.n for r in df.select(F.size(P.split_fields("line")).alias("n")).collect()]
    assert sizes == got


# Stored report lines and how the dashboard decodes them.
RESULT_LINES = [
    ("(Stay (NYC),3)", "Stay NYC", 3.0),
    ("( Ana ,2)", "Ana", 2.0),
    ("(Big,1.0E7)", "Big", 1.0e7),
    ("(Unit,12abc)", "Unit", 12.0),
    ("(a,b,4)", "a", None),
    ("(After,1)", "After", 1.0),
    ("(\tTab\t,-0.5)", "Tab", -0.5),
    ("(Gap,NaN)", "Gap", None),
    ("(Far,Infinity)", "Far", float("inf")),
    ("(Dot,.5e1)", "Dot", 5.0),
]


def test_decode_result_lines(spark):
    skipped = ["", "   ", " \t ", "broken"]
    df = spark.createDataFrame([(l,) for l, _, _ in RESULT_LINES] + [(l,) for l in skipped], "line string")
    rows = df.where(D.is_decodable_result_line("line")).select(
        "line", D.decode_result_key("line").alias("k"), D.decode_result_value("line").alias("v")
    ).collect()
    assert len(rows) == len(RESULT_LINES)
    got = {r.line: (r.k, r.v) for r in rows}
    for line, key, value in RESULT_LINES:
        assert got[line] == (key, value), line


def test_tuple_text_round_trip_keeps_keys(spark):
    rows = [("Stay (Old Mill)", 3.0), ("a,b", 1.0e7), ("plain", -0.0), ("Café", 150.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    text = df.select(D.tuple_text("k", "v").alias("line"))
    back = text.select(D.tuple_key_exact("line").alias("k"), D.tuple_value_exact("line").alias("v"))
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(r.line for r in text.collect())[0] == "(Café,150.0)"
