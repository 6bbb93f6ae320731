"""Union and unpivot helpers for combining several tables into one report."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def stack_keys(
    df: DataFrame, key_exprs: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Unpivot key expressions into ``kind`` and string ``key`` columns in a single scan."""
    stack_args = ", ".join(
        f"'{kind}', string({expr})" for kind, expr in key_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(key_exprs)}, {stack_args}) AS (kind, key)", *extra_cols
    )


def union_table_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``build_report`` to each table and union the results, adding ``table_name``."""
    return union_all(
        build_report(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_table_reports(
        tables, lambda df: df.selectExpr("count(*) AS row_count")
    )
