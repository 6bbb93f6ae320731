"""Typed rental facts. Parsing of rental times and amounts is centralized here.

Functions across the library that take ``facts`` expect the result of :func:`rental_facts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import epoch_seconds, finite, utc_day


def rental_facts(rentals: DataFrame) -> DataFrame:
    """Add the derived columns used by metrics, preserving all input rows and columns.

    ``started``, ``ended``
        The rental times in epoch seconds, null if unparseable.
    ``seconds``, ``hours``
        End minus start; negative durations are kept.
    ``day``
        The UTC start date.
    ``amount``
        ``total_amount`` if it is finite, else null.
    """
    parsed = {
        "started": epoch_seconds("rental_start_time"),
        "ended": epoch_seconds("rental_end_time"),
        "amount": finite("total_amount"),
    }
    derived = {
        "seconds": F.expr("ended - started"),
        "hours": F.expr("(ended - started) / 3600"),
        "day": utc_day("started"),
    }
    return rentals.withColumns(parsed).withColumns(derived)


def filter_valid_start(facts: DataFrame) -> DataFrame:
    """Keep rentals with a parseable start time."""
    return filter_without_pushdown(facts, "day IS NOT NULL")


def filter_positive_duration(facts: DataFrame) -> DataFrame:
    """Keep rentals that end after they start."""
    return filter_without_pushdown(facts, "ended > started")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on parsed columns, blocking predicate pushdown to avoid parsing twice.

    A plain ``where`` is pushed below the projection and repeats the parse there, which doubles
    the cost of the scan. A filter on a generator's output cannot be pushed down.
    """
    keep_flag = F.expr(f"explode(array({condition}))")
    return df.withColumn("_keep", keep_flag).filter("_keep").drop("_keep")
