"""Property tests: the line rules against a plain Python statement of them, on random lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.functions import parsing as P
from staylens.operators import ingest as I

# Random lines made up of the characters that matter to the rules.
LINE = st.lists(st.sampled_from(list(',"ab1 \t.-') + ["id", "é"]), max_size=40).map("".join)


def python_field_count(line: str) -> int:
    return len(line.rstrip(",").split(","))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=40))
def test_split_rules_match_plain_python(spark, lines):
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = {r.line_no: r.field_count for r in I.line_field_counts(df).collect()}
    want = {i + 1: python_field_count(l) for i, l in enumerate(lines) if not l.startswith("id")}
    assert got == want
    accepted = I.accepted_listings(df).collect()
    headers = sum(l.startswith("id") for l in lines)
    assert headers + I.malformed_rows(df).count() + len(accepted) == len(lines)
    for r in accepted:
        assert ",".join(r[2:]) == lines[r.line_no - 1].rstrip(",")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-3_000_000_000, 3_000_000_000).map(str), st.text(alphabet="+-0123456789 .e", max_size=8)), min_size=1, max_size=30))
def test_whole_number_rule_matches_plain_python(spark, tokens):
    import re

    df = spark.createDataFrame([(t,) for t in tokens], "price string")
    got = [r.p for r in df.select(P.price_int_or_null("price").alias("p")).collect()]

    def rule(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -2**31 <= v < 2**31 else None

    assert got == [rule(t) for t in tokens]


# White space as the dashboard's trim sees it.
JS_SPACE = "\t\n\x0b\f\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
RESULT_TOKENS = ["(", ")", ",", "a", "K", "1", "2", ".", "e", "E", "+", "-", "Infinity", "NaN", " ", "\t", "\xa0", "\u3000", "\ufeff", "\u2028", "x"]


def python_decode(line: str):
    """The dashboard's reading of a result line, stated with Python's own tools."""
    import re

    if not line.strip(JS_SPACE) or "," not in line:
        return None
    pieces = line.replace("(", "").replace(")", "").split(",")
    key = pieces[0].strip(JS_SPACE)
    rest = pieces[1].lstrip(JS_SPACE)
    m = re.match(r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", rest)
    value = float(m.group(0).replace("Infinity", "inf")) if m else None
    return key, value


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(RESULT_TOKENS), max_size=12).map("".join), min_size=1, max_size=40))
def test_result_decoding_matches_plain_python(spark, lines):
    from staylens.functions import results as D

    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    rows = df.where(D.is_decodable_result_line("line")).select(
        "i", D.decode_result_key("line").alias("k"), D.decode_result_value("line").alias("v")
    ).collect()
    got = {r.i: (r.k, r.v) for r in rows}
    want = {i: python_decode(l) for i, l in enumerate(lines) if python_decode(l) is not None}
    assert got == want
