"""Expressions for parsing text fields in trip and zone files. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too permissive (they accept "NaN", "1d", "0x1p3" and date-only strings), so text is
# validated against a regex before casting.
_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_TIME_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+ [0-9]{1,2}+:[0-9]{1,2}+:[0-9]{1,2}+(?:\.[0-9]++)?+ *+\z"

# Matches one field of a semicolon-delimited line, either fully double-quoted or unquoted.
_FIELD_PATTERN = r'(?>(?:"[^"]*+")++(?=;|\z)|[^;]*+)'


def strip_parens_sql(text: str) -> str:
    """Remove all `(` and `)` characters from the text."""
    return f"replace(replace({text}, '('), ')')"


def leading_numbers_sql(text: str, count: int) -> str:
    """Parse the first `count` comma-separated fields as doubles. Values that overflow become infinite."""
    pattern = "^" + ",".join([_NUMBER_PATTERN] * count) + r"(?:,|\z)"
    fields = f"slice(split({text}, ',', {count + 1}), 1, {count})"
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN CAST({fields} AS ARRAY<DOUBLE>) END"
    )


def all_finite_sql(numbers: str) -> str:
    """Check whether all values in an array of doubles are finite."""
    return f"greatest(array_max({numbers}), -array_min({numbers})) < double('inf')"


def parse_time_sql(text: str) -> str:
    """Parse text like `2010-03-07 13:05:00` as a `TIMESTAMP_NTZ`, truncated to whole seconds."""
    whole_seconds = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {text} RLIKE r'{_TIME_PATTERN}' THEN try_cast({whole_seconds} AS TIMESTAMP_NTZ) END"


def parse_passengers(text: Column | str) -> Column:
    """Parse a passenger count from 1 to 9. Surrounding spaces and leading zeros are allowed."""
    return F.regexp_extract(text, r"^ *+0*+([1-9]) *+\z", 1).try_cast("int")


def line_field(line: Column | str, position: int) -> Column:
    """Extract the field at 1-based `position` from a semicolon-delimited line, or an empty string if missing.

    Enclosing quotes are preserved; see `unquote`.
    """
    return F.regexp_extract(
        line, f"^(?:{_FIELD_PATTERN};){{{position - 1}}}({_FIELD_PATTERN})", 1
    )


def has_fields(line: Column, count: int) -> Column:
    """Check whether a semicolon-delimited line has at least `count` fields."""
    return line.rlike(f"^(?:{_FIELD_PATTERN};){{{count - 1}}}")


def unquote(field: Column) -> Column:
    """Strip the enclosing pair of double quotes from a field, if present."""
    return F.when(
        field.like('"%"'), F.substring(field, 2, F.length(field) - 2)
    ).otherwise(field)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so that non-ASCII letters are never case-folded to ASCII ones."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
