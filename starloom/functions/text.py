"""Strict parsers for raw input text. Each returns null for invalid values.

Nearly all values are well formed, so a fast path checks a few bytes to skip the slower general case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z"
_DIGITS = r"\A[0-9]+\z"
_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.when(_is_unpadded(text), text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def to_integer(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign and surrounding whitespace."""
    digits = F.when(_is_unpadded(text), text).otherwise(
        F.regexp_extract(text, _INTEGER, 1)
    )
    return digits.try_cast("bigint")


def to_year(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, rejecting signs and whitespace."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def to_day(text: Column) -> Column:
    """Parse a date in ``yyyy-M-d`` format.

    The format is checked first because a plain cast also accepts ``2019`` and ``2019-06-14 late``.
    """
    is_iso = (
        (F.octet_length(text) == 10)
        & (_byte_at(text, 5) == b"-")
        & (_byte_at(text, 8) == b"-")
    )
    is_iso &= _byte_at(text, 1).between(b"1", b"9") & _byte_at(text, 10).between(
        b"0", b"9"
    )
    return F.when(is_iso | text.rlike(_DAY), text.try_cast("date"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _byte_at(text: Column, position: int) -> Column:
    return F.substring(text.cast("binary"), position, 1)


def _is_unpadded(text: Column) -> Column:
    """Check whether the text starts and ends with a visible ASCII character."""
    return _byte_at(text, 1).between(b"!", b"~") & _byte_at(text, -1).between(
        b"!", b"~"
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
