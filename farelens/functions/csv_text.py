"""Column expressions for splitting raw CSV lines and parsing their fields.

Spark's CSV reader applies one schema to all files and silently repairs bad quoting. Use these
expressions when each file has its own header and malformed records must be reported.
All repetitions in the patterns are possessive, so very long lines match in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf"( *+{_QUOTED} *+|[^,]*+),"
_DECIMAL = r"\A *+-?[0-9]{1,308}+(?:\.[0-9]++)? *+\z"
_INTEGER = r"\A *+(-?[0-9]++)(?:\.0++)? *+\z"


def is_well_quoted(line: Column) -> Column:
    """Return true if quotes only enclose whole fields and inner quotes are doubled."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED)


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving each field's quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into unquoted, trimmed column names."""
    return F.transform(split_fields(line), lambda field: F.trim(unquote(F.trim(field))))


def parse_decimal(text: Column) -> Column:
    """Parse a plain ASCII decimal such as ``-2.5``; anything else, including ``NaN``, is null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, accepting forms like ``1.0``; return null if invalid or out of range."""
    digits = F.regexp_extract(text, _INTEGER, 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse an unquoted field as the given type; return null if it is empty or invalid."""
    if data_type == "double":
        return parse_decimal(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return F.nullif(text, F.lit("")).try_cast(data_type)
