"""Column profiling for any table. Each profile takes one scan, regardless of column count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from kerbline.functions import finite, named


def _columns_of_type(table: DataFrame, data_type: type[DataType]) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, data_type)
    ]


def _compute_column_stats(
    table: DataFrame, aggs_by_column: dict[str, dict[str, str]]
) -> DataFrame:
    stat_structs = [
        F.struct(*named(column_name=F.lit(name), **aggs))
        for name, aggs in aggs_by_column.items()
    ]
    return table.agg(F.array(*stat_structs).alias("columns")).select(
        F.inline("columns")
    )


def numeric_profile(table: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min and max of each numeric column's finite values."""
    numeric_cols = _columns_of_type(table, NumericType)
    aggs_by_column = {
        name: {
            "value_count": f"count(`{name}`)",
            "mean": f"avg(`{name}`)",
            "stddev": f"stddev_samp(`{name}`)",
            "min_value": f"min(`{name}`)",
            "max_value": f"max(`{name}`)",
        }
        for name in numeric_cols
    }
    return _compute_column_stats(
        table.withColumns({name: finite(name) for name in numeric_cols}), aggs_by_column
    )


def text_profile(table: DataFrame) -> DataFrame:
    """Return the non-null, null and exact distinct counts, min and max of each string column.

    Strings are compared by code point.
    """
    return (
        table.unpivot([], _columns_of_type(table, StringType), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("column_name")
        .agg(
            *named(
                value_count="sum(IF(value IS NULL, 0, copies))",
                null_count="sum(IF(value IS NULL, copies, 0))",
                distinct_count="count(value)",
                min_value="min(value)",
                max_value="max(value)",
            )
        )
        .transform(_with_missing_column_rows, _columns_of_type(table, StringType))
    )


def _with_missing_column_rows(profile: DataFrame, names: list[str]) -> DataFrame:
    """Ensure every column has a profile row, since an empty table produces no groups."""
    expected_columns = profile.sparkSession.tvf.explode(F.lit(names)).toDF(
        "column_name"
    )
    return expected_columns.join(profile, "column_name", "left").fillna(0)


def describe(table: DataFrame) -> DataFrame:
    """Return summary statistics for every column, regardless of type.

    Count, min and max cover all non-null values, with min and max cast to strings. Mean and
    standard deviation cover the finite values of numeric columns and are null for other types.
    """
    numeric_cols = _columns_of_type(table, NumericType)
    numeric_exprs = {
        f"{name} as number": (
            finite(name) if name in numeric_cols else F.lit(None).cast("double")
        )
        for name in table.columns
    }
    aggs_by_column = {
        name: {
            "value_count": f"count(`{name}`)",
            "mean": f"avg(`{name} as number`)",
            "stddev": f"stddev_samp(`{name} as number`)",
            "min_value": f"string(min(`{name}`))",
            "max_value": f"string(max(`{name}`))",
        }
        for name in table.columns
    }
    return _compute_column_stats(table.withColumns(numeric_exprs), aggs_by_column)
