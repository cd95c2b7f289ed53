"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``+1`` or ``NaN``, which
masks corrupt input. These expressions accept only the RFC 4180 field syntax. The patterns use
possessive quantifiers, so a line of any length is matched in one pass without deep recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes. Return null for malformed quoting."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_CONTENT_PATTERN), 1)
    return when(line.rlike(_LINE_PATTERN), fields)


def unescape_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_DECIMAL_PATTERN), text.cast(data_type))
    raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}")
