"""Column expressions for parsing raw CSV lines before a schema is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import to_column

DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
# Matches a comma and the next field. Possessive quantifiers keep matching linear on long fields.
FIELD_AFTER_COMMA_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(to_column(line)) == ""


def csv_fields(line: Column | str) -> Column:
    """Split a line on commas outside double quotes, allowing any number of fields."""
    line = to_column(line)
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def unquoted(field: Column | str) -> Column:
    """Strip the enclosing double quotes from a field."""
    return F.regexp_replace(to_column(field), r'(?s)\A"(.*)"\z', "$1")


def decimal_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a decimal string as a floating-point number, returning null if it is invalid.

    A plain cast would also accept Java literals such as ``45f`` or ``3d`` as amounts.
    """
    text = to_column(text)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast(data_type))
