"""Column expressions for the text of stored report folders.

A report folder holds ``(key,value)`` lines.  The dashboard service decodes
them loosely: it deletes every parenthesis, splits at commas, trims the first
piece and reads the longest numeric prefix of the second.  The expressions
below reproduce that reading, plus a lossless reading for folders this
library wrote itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the dashboard's trim sees it: ASCII spaces and controls,
# no-break space, the Unicode space separators, line and paragraph
# separators and the byte-order mark.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# The longest numeric prefix that the dashboard's number reading accepts.
NUMERIC_PREFIX_PATTERN = (
    "^" + _WS + r"*([+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only white space."""
    return _col(text).rlike("^" + _WS + r"*\z")


def trim_unicode(text: Column | str) -> Column:
    """The text without leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(_col(text), "^" + _WS + "+|" + _WS + "+$", "")


def result_pieces(line: Column | str = "line") -> Column:
    """The pieces of a result line after deleting every parenthesis."""
    return F.split(F.translate(_col(line), "()", ""), ",")


def decode_result_key(line: Column | str = "line") -> Column:
    """Key of a result line: its first piece, trimmed.  Parentheses are lost."""
    return trim_unicode(F.get(result_pieces(line), 0))


def decode_result_value(line: Column | str = "line") -> Column:
    """Value of a result line: the numeric prefix of its second piece, else null."""
    piece = F.get(result_pieces(line), 1)
    prefix = F.regexp_extract(piece, NUMERIC_PREFIX_PATTERN, 1)
    return F.when(prefix != "", prefix.try_cast("double"))


def is_decodable_result_line(line: Column | str = "line") -> Column:
    """Lines the dashboard turns into a row: not blank and holding a comma."""
    c = _col(line)
    return ~is_blank(c) & c.contains(",")


def tuple_text(key: Column | str, value: Column | str) -> Column:
    """The ``(key,value)`` text of one report row, the value in JVM number form."""
    v = _col(value).cast("string")
    return F.concat(F.lit("("), F.coalesce(_col(key), F.lit("")), F.lit(","),
                    F.coalesce(v, F.lit("null")), F.lit(")"))


def tuple_key_exact(line: Column | str = "line") -> Column:
    """Key of a ``(key,value)`` line written by this library, kept exactly.

    The value never holds a comma, so the key is everything between the
    opening parenthesis and the last comma.
    """
    return F.regexp_extract(_col(line), r"(?s)^\((.*),[^,]*\)\z", 1)


def tuple_value_exact(line: Column | str = "line") -> Column:
    """Value of a ``(key,value)`` line written by this library."""
    return F.regexp_extract(_col(line), r"(?s),([^,]*)\)\z", 1).try_cast("double")
