"""Readers and writers for CSV files with a header row, using an explicit or inferred schema.

With an explicit schema, fields are mapped by position. Missing, empty or malformed fields become
null and the row is kept. Extra fields are dropped, and whitespace in strings is preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from kerbline.functions import decimal_number
from kerbline.sources.files import escape_glob

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FLOAT_TYPES = (FloatType(), DoubleType())


def parser_schema(schema: StructType) -> StructType:
    """Return a schema that reads floating-point fields as strings for :func:`cast_to_schema`."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType in FLOAT_TYPES
                else field
            )
            for field in schema
        ]
    )


def cast_to_schema(schema: StructType) -> list[Column | str]:
    """Return expressions that cast the :func:`parser_schema` columns to their declared types."""
    return [
        (
            decimal_number(field.name, field.dataType.simpleString()).alias(field.name)
            if field.dataType in FLOAT_TYPES
            else field.name
        )
        for field in schema
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
    check_header: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of them, with an explicit schema.

    ``multiline`` allows line breaks in quoted fields, but prevents Spark from splitting a file
    across tasks. ``check_header`` fails the read if a header does not match the schema.
    """
    reader = spark.read.schema(parser_schema(schema)).options(**CSV_OPTIONS)
    df = reader.csv(
        escape_glob(path),
        header=True,
        multiLine=multiline,
        enforceSchema=not check_header,
    )
    return df.select(*cast_to_schema(schema))


def read_csv_inferred(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV with column names from the header and types inferred in one extra pass."""
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(
        escape_glob(path), header=True, multiLine=multiline, inferSchema=True
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite ``path`` with CSV files, including headers, that :func:`read_csv` can read back."""
    df.write.options(**CSV_OPTIONS).csv(
        path, mode="overwrite", header=True, compression=compression
    )
