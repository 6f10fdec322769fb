"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader is permissive: it accepts malformed quoting and parses ``+7`` or ``1e3`` as a
number. External files with these errors must be rejected, so their lines are validated with these expressions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Possessive quantifiers keep matching linear and non-recursive regardless of line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required text format for each data type.
_TYPE_PATTERNS = {
    IntegerType(): r"\A-?[0-9]++\z",
    LongType(): r"\A-?[0-9]++\z",
    DoubleType(): r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Formats that are guaranteed to be in range. They cover nearly all real values.
_FAST_PATH_PATTERNS = {
    StringType(): r'[^",]++',
    IntegerType(): r"-?[0-9]{1,9}",
    LongType(): r"-?[0-9]{1,18}",
    DoubleType(): r"-?[0-9]{1,18}(?:\.[0-9]++)?",
    DateType(): r"[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-01",
}


def matches_fast_path(
    line: Column, schema: StructType, required_columns: Collection[str]
) -> Column:
    """Check with a single regex whether a line has only unquoted, fast-path values in schema order."""
    field_patterns = [
        f"(?:{_FAST_PATH_PATTERNS[field.dataType]})"
        + ("" if field.name in required_columns else "?")
        for field in schema
    ]
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if the quoting is malformed."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether text matches the format of a numeric or date type, without checking its range."""
    return text.rlike(_TYPE_PATTERNS[data_type])


def fits_type(text: Column, type_name: Column) -> Column:
    """Check whether a field is empty or a well-formed, in-range value of the SQL type ``type_name``."""
    is_valid = when(text == "", True)
    for data_type in _TYPE_PATTERNS:
        value = text.try_cast(data_type)
        in_range = (
            F.abs(value) < float("inf")
            if data_type == DoubleType()
            else value.isNotNull()
        )
        is_valid = is_valid.when(
            type_name == data_type.simpleString(),
            matches_type_format(text, data_type) & in_range,
        )
    return is_valid.otherwise(True)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a validated field to ``data_type``. Empty fields become null."""
    return when(text != "", text.try_cast(data_type))
