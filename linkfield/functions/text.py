"""Column expressions for parsing text into tokens, fields and numbers.

The patterns use possessive quantifiers, so matching stays linear on very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record delimiters within a line.
WHITESPACE = r" \t\r\n\f"
SPACE = " "

# Numeric formats for text inputs, from strict to lenient. Only ASCII digits match.
IDENTIFIER = r"[0-9]{1,18}"
INTEGER = r"[-+]?[0-9]++"
PLAIN_NUMBER = r"[-+]?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)"
DECIMAL_NUMBER = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"

# A CSV field is either fully quoted, with embedded quotes doubled, or contains no quotes.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Null input returns false."""
    return text.rlike(rf"\A(?:{pattern})\z").eqNullSafe(True)


def tokens(line: Column, separators: str = WHITESPACE) -> Column:
    """Split a line on the separators into non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(f"[^{separators}]++"), 0)


def strip_trailing_commas(text: Column) -> Column:
    """Drop trailing empty fields, so that ``1,2,`` has two fields."""
    return F.rtrim(text, F.lit(","))


def split_on_commas(text: Column) -> Column:
    """Split a record on commas, ignoring quoting."""
    return F.split(strip_trailing_commas(text), ",")


def first_field(text: Column) -> Column:
    return F.substring_index(text, ",", 1)


def second_field(text: Column) -> Column:
    """Return the second field. Assumes the record has at least two fields."""
    return F.substring_index(F.substring_index(text, ",", 2), ",", -1)


def is_pair(text: Column, field_pattern: str) -> Column:
    """Check whether a record has exactly two fields, both matching ``field_pattern``."""
    return matches(text, f"{field_pattern},{field_pattern},*+")


def split_csv_fields(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),"), 1)


def unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape embedded quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date, returning null for other formats and invalid dates."""
    return F.when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def require(condition: Column, message: str, text: Column) -> Column:
    """Build a filter predicate that drops no rows but fails the job if a row violates the condition."""
    return F.assert_true(condition, F.concat_ws(": ", F.lit(message), text)).isNull()
