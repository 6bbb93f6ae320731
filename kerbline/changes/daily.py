"""Stored daily metrics that are refreshed incrementally as rentals are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.changes.rentals import (
    RentalStore,
    apply_changes,
    to_change_records,
    get_live_rentals,
)
from kerbline.facts import rental_facts
from kerbline.functions import as_text
from kerbline.kpis.published import compute_daily_metrics
from kerbline.kpis.totals import Totals
from kerbline.sources.scratch import materialized
from kerbline.sources.stored_table import NO_PARTITION, StoredTable

METRIC_COLUMNS = (
    "rental_date",
    "total_transactions",
    "total_revenue",
    "max_transaction_amount",
)


class DailyMetricsStore:
    """Metrics by start day for a rental store. ``refreshed`` flags days from the last refresh."""

    def __init__(self, spark: SparkSession, folder: str, rentals: RentalStore) -> None:
        self.table = StoredTable(spark, folder)
        self.rentals = rentals

    def publish(self) -> None:
        """Rebuild the metrics for all days from the stored rentals."""
        metrics = _compute_metrics(rental_facts(self.rentals.read()))
        self.table.overwrite(metrics.withColumn("refreshed", F.lit(False)))

    def refresh(self, updates: DataFrame) -> None:
        """Merge ``updates`` into the rentals and recompute only the affected days.

        A day is affected if a rental in ``updates`` starts on it before or after the merge. Days
        left with no rentals are removed. Metrics must be committed before rentals so that a
        refresh interrupted between the two commits can be safely retried: once the rentals are
        merged, their previous start days are no longer known.
        """
        self.rentals.compact()
        changes = to_change_records(updates)
        with materialized(self.rentals.named_in(changes)) as before:
            self._recompute_days(before, apply_changes(before, changes))
        self.rentals.add(updates)

    def _recompute_days(self, before: DataFrame, after: DataFrame) -> None:
        affected_facts = rental_facts(get_live_rentals(before.unionByName(after)))
        # Safe to collect: the list is bounded by the date range, not the number of updates.
        days = [
            row.day
            for row in affected_facts.select(as_text("day")).distinct().collect()
        ]
        is_affected = F.expr(_build_in_predicate("rental_date", days))

        stored_rentals = self.rentals.table.read(
            {day[:7] if day else NO_PARTITION for day in days}
        )
        recomputed = _compute_metrics(
            rental_facts(get_live_rentals(apply_changes(stored_rentals, after)))
        ).filter(is_affected)
        unchanged = self.table.read().select(*METRIC_COLUMNS).filter(~is_affected)
        self.table.overwrite(
            unchanged.union(recomputed).withColumn("refreshed", is_affected)
        )


def _compute_metrics(facts: DataFrame) -> DataFrame:
    return compute_daily_metrics(Totals(facts)).select(*METRIC_COLUMNS)


def _build_in_predicate(column: str, days: list[str | None]) -> str:
    literals = ", ".join(f"'{day or ''}'" for day in days)
    return f"coalesce({column}, '') IN ({literals})" if days else "false"
