"""Strict validation and parsing of single CSV lines.

Spark's CSV parser repairs malformed input, such as a line truncated inside a quoted field, and in
``from_csv`` a byte-order mark on one line can corrupt the next. To keep such records out of an
allocation, lines are validated and split with regular expressions that follow the CSV grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_TEXT_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_FIELD = r'("?)([+-]?[0-9]++)\1'
_EMPTY_FIELD = r'(?:"")?'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return from ``line``, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_valid_record(line: Column, schema: StructType) -> Column:
    """Check whether ``line`` is a single well-formed CSV record matching ``schema``.

    The schema must have exactly one integer field. Its value must be empty or a plain integer
    within the range of the field's type.
    """
    (integer_field,) = (
        field for field in schema if isinstance(field.dataType, IntegralType)
    )
    digits = F.regexp_extract(
        line, _build_record_pattern(schema, integer_field, _INTEGER_FIELD), 2
    )
    has_empty_integer = line.rlike(
        _build_record_pattern(schema, integer_field, _EMPTY_FIELD)
    )
    return digits.try_cast(integer_field.dataType).isNotNull() | has_empty_integer


def split_fields(line: Column) -> Column:
    """Split a line that passes :func:`is_valid_record` into an array of fields, keeping quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_TEXT_FIELD}),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Unquote the output of :func:`split_fields` and cast it to the columns of ``schema``.

    Whitespace is not trimmed, and empty fields become null.
    """
    return [
        F.nullif(_unquote(F.get(fields, index)), F.lit(""))
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(schema)
    ]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _build_record_pattern(
    schema: StructType, integer_field: StructField, integer_pattern: str
) -> str:
    field_patterns = (
        integer_pattern if field == integer_field else _TEXT_FIELD for field in schema
    )
    return rf"\A{','.join(field_patterns)}\z"
