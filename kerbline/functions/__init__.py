"""Column expressions shared by all jobs. All are built-in Spark functions and run in the JVM."""

from kerbline.functions.columns import as_text, named
from kerbline.functions.csv_text import csv_fields, decimal_number, is_blank, unquoted
from kerbline.functions.geo import great_circle_km, space_coordinates
from kerbline.functions.money import exact_cent_sums, finite
from kerbline.functions.times import epoch_seconds, month_text, strict_date, utc_day

__all__ = [
    "as_text",
    "csv_fields",
    "decimal_number",
    "epoch_seconds",
    "exact_cent_sums",
    "finite",
    "great_circle_km",
    "is_blank",
    "month_text",
    "named",
    "space_coordinates",
    "strict_date",
    "unquoted",
    "utc_day",
]
