"""CSV line splitting and field parsing, shared by ingestion and the quarantine."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

INTEGER_PATTERN = r"\A[+-]?\d++\z"
NUMBER_PATTERN = r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Inf(?:inity)?) *+\z"

QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def split_line(line: Column, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields, still quoted, plus one extra element if more follow.

    Quotes that do not enclose a whole field are treated as literal text.
    """
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"(?s)({QUOTED_FIELD_PATTERN}|[^;]*+);"), 1
    )
    return when(
        line.contains('"'), F.slice(quote_aware_fields, 1, num_fields + 1)
    ).otherwise(split(line, ";", num_fields + 1))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_line`. Empty fields become null, even if quoted."""
    unescaped = regexp_replace(
        field.substr(lit(2), length(field) - 2), r'\\(["\\])', "$1"
    )
    is_quoted = field.startswith('"') & field.rlike(rf"(?s)\A{QUOTED_FIELD_PATTERN}\z")
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed.

    A cast alone is too lenient: it accepts a padded ID, and parses ``12d`` as 12.
    """
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(INTEGER_PATTERN), text)
    elif isinstance(data_type, FractionalType):
        text = when(text.rlike(NUMBER_PATTERN), text)
    return text.try_cast(data_type)
