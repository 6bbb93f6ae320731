"""Quality checks on delivered CSV files, run against their lines in the raw zone.

Fields are mapped by position, so a file with swapped or missing columns loads without error. These
checks detect such files before their values reach a KPI.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import (
    csv_fields,
    epoch_seconds,
    is_blank,
    named,
    strict_date,
    unquoted,
)
from kerbline.functions.csv_text import DECIMAL_NUMBER_PATTERN
from kerbline.sources.raw_zone import filter_by_table_names, with_header_flag

# Numeric types and temporal types are each ordered from narrowest to widest.
NUMERIC_TYPES = ("int", "bigint", "double")
TYPES = (*NUMERIC_TYPES, "date", "timestamp", "string")


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Validate each extract file's header and count its blank, short, long and duplicate lines."""
    header_map_entries = ", ".join(
        f"'{table}.csv', '{','.join(schema.names)}'"
        for table, schema in schemas.EXTRACTS.items()
    )
    expected_header = F.expr(f"map({header_map_entries})[file_name]")
    distinct_lines = (
        with_header_flag(filter_by_table_names(lines, *schemas.EXTRACTS))
        .groupBy("file_path", "file_name", "is_header", "line_text")
        .agg(F.expr("count(*) AS copies"))
        .withColumns(
            {
                "as_expected": F.col("line_text") == expected_header,
                "is_data": ~F.col("is_header") & ~is_blank("line_text"),
                "extra_fields": F.size(csv_fields("line_text"))
                - F.size(F.split(expected_header, ",")),
            }
        )
    )
    return distinct_lines.groupBy("file_path").agg(
        *named(
            header_ok="bool_or(is_header AND as_expected)",
            data_lines="sum(IF(is_data, copies, 0))",
            blank_lines="sum(IF(is_header OR is_data, 0, copies))",
            short_lines="sum(IF(is_data AND extra_fields < 0, copies, 0))",
            long_lines="sum(IF(is_data AND extra_fields > 0, copies, 0))",
            repeated_lines="sum(IF(is_data, copies - 1, 0))",
        )
    )


def inferred_column_types(lines: DataFrame) -> DataFrame:
    """Return the most common column name and narrowest type for each extract and field position.

    Files with the same name are combined, even if their headers differ. There is no sampling, so a
    single incompatible value makes a column ``string``.
    """
    fields = (
        with_header_flag(filter_by_table_names(lines, *schemas.EXTRACTS))
        .select("file_name", "is_header", F.posexplode(csv_fields("line_text")))
        .select(
            "file_name", "is_header", *named(position="pos + 1", field=unquoted("col"))
        )
    )
    # Header fields are grouped by name; all data fields at a position share a null name.
    field_stats = fields.groupBy(
        "file_name", "position", F.expr("IF(is_header, field, NULL) AS column_name")
    ).agg(
        *named(
            copies="count(*)",
            narrowest=F.min(_narrowest_type("field")),
            widest=F.max(_narrowest_type("field")),
        )
    )
    position_stats = field_stats.groupBy("file_name", "position").agg(
        *named(
            usual="min(struct(-copies, column_name)) FILTER (WHERE column_name IS NOT NULL)",
            narrowest="min(narrowest) FILTER (WHERE column_name IS NULL)",
            widest="max(widest) FILTER (WHERE column_name IS NULL)",
        )
    )
    types_compatible = F.expr(
        f"widest < {len(NUMERIC_TYPES)} OR narrowest >= {len(NUMERIC_TYPES)}"
    )
    inferred_type = F.when(
        types_compatible, F.get(F.lit(list(TYPES)), "widest")
    ).otherwise("string")
    return position_stats.filter("usual IS NOT NULL").select(
        "file_name",
        "position",
        "usual.column_name",
        inferred_type.alias("inferred_type"),
    )


def _narrowest_type(col_name: str) -> Column:
    """Return the ``TYPES`` index of the narrowest type that fits a field, or null if empty."""
    field = F.col(col_name)
    is_integer = field.rlike(r"\A[+-]?\d+\z")
    return (
        F.when(field == "", None)
        .when(is_integer & field.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(is_integer & field.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .when(field.rlike(DECIMAL_NUMBER_PATTERN), TYPES.index("double"))
        .when(strict_date(col_name).isNotNull(), TYPES.index("date"))
        .when(epoch_seconds(col_name).isNotNull(), TYPES.index("timestamp"))
        .otherwise(TYPES.index("string"))
    )
