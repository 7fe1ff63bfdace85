"""Column expressions that read raw listing lines and their price text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.schema import FIELD_COUNT, HEADER_PREFIX, PRICE_BANDS

# A whole number: optional sign, then ASCII digits only, nothing around them.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number as the JVM reads it: white space around it, optional sign,
# digits with optional fraction and exponent, an optional d/D/f/F suffix,
# or one of the words NaN, Infinity, nan, inf.
DECIMAL_NUMBER_PATTERN = (
    r"^\s*[+-]?(?:NaN|Infinity|nan|inf|"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?)\s*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: Column | str = "line") -> Column:
    """True for header lines: those starting with 'id' (case-sensitive)."""
    return _col(line).startswith(HEADER_PREFIX)


def strip_trailing_commas(line: Column | str = "line") -> Column:
    """The line with every trailing comma removed."""
    return F.expr(f"trim(TRAILING ',' FROM {_sql_ref(line)})") if isinstance(line, str) else (
        F.regexp_replace(line, ",+$", "")
    )


def _sql_ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def field_count(line: Column | str = "line") -> Column:
    """Number of fields of the naive comma split, as an INT.

    Trailing commas are dropped first and quotes are ordinary characters, so
    the count is the number of remaining commas plus one; an empty remainder
    is one empty field.  Counting commas avoids building the array twice.
    """
    t = strip_trailing_commas(line)
    return (F.length(t) - F.length(F.replace(t, F.lit(","), F.lit(""))) + 1).cast("int")


def split_fields(line: Column | str = "line") -> Column:
    """The naive comma split of a line, after removing trailing commas."""
    return F.split(strip_trailing_commas(line), ",")


def is_accepted(line: Column | str = "line") -> Column:
    """True for a non-header line that splits into exactly 16 fields."""
    return ~is_header(line) & (field_count(line) == FIELD_COUNT)


def price_int_or_null(price: Column | str = "price") -> Column:
    """Whole-number price: optional sign and ASCII digits within 32 bits, else null."""
    p = _col(price)
    return F.when(p.rlike(WHOLE_NUMBER_PATTERN), p.try_cast("int"))


def price_double_or_null(price: Column | str = "price") -> Column:
    """Decimal price as the JVM parses it (see DECIMAL_NUMBER_PATTERN), else null."""
    p = _col(price)
    # The JVM conversion itself skips the surrounding white space.
    return F.when(p.rlike(DECIMAL_NUMBER_PATTERN), p.try_cast("double"))


def _strict(parsed: Column, raw: Column, rule: str) -> Column:
    # The parse appears once, which keeps the generated code small.
    message = F.concat(F.lit(f"unreadable price under the {rule} rule: '"), raw, F.lit("'"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def parse_price_int(price: Column | str = "price") -> Column:
    """Whole-number price; fails the job on a non-null text that is not one."""
    p = _col(price)
    return _strict(price_int_or_null(p), p, "whole-number")


def parse_price_double(price: Column | str = "price") -> Column:
    """Decimal price; fails the job on a non-null text that is not one."""
    p = _col(price)
    return _strict(price_double_or_null(p), p, "decimal")


def price_band(price: Column | str = "price") -> Column:
    """Band label of a whole-number price; upper bounds are inclusive.

    Negative prices fall in the first band and a null price has no band.
    """
    p = _col(price)
    expr = None
    lower = None
    for label, upper in PRICE_BANDS:
        cond = (p <= upper) if upper is not None else (p > lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def non_empty(c: Column | str) -> Column:
    """True when a key is neither null nor the empty text."""
    return F.coalesce(_col(c), F.lit("")) != ""
