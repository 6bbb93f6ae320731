"""Column expressions for monetary amounts: non-finite value handling and exact decimal sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.columns import named


def finite(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"IF(abs(double(`{col_name}`)) < double('Infinity'), double(`{col_name}`), NULL)"
    )


def exact_cent_sums(amount_col: str) -> list[Column]:
    """Return aggregate expressions that sum amounts exactly, regardless of row order.

    ``exact_sum`` is the decimal sum of the amounts, each rounded to cents (half away from zero).
    Amounts that overflow the decimal type are summed as doubles in ``oversize_sum``, which is
    otherwise null, so they are never silently dropped.
    """
    decimal_amount = f"try_cast(`{amount_col}` AS DECIMAL(24, 2))"
    return named(
        exact_sum=f"try_sum({decimal_amount})",
        oversize_sum=f"sum(IF(abs(`{amount_col}`) >= 1e22, `{amount_col}`, NULL))",
    )
