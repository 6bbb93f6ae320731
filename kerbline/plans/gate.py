"""Data quality gate: abort the workflow on too many rejected rows, else publish the valid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbline.plans.publisher import Publisher
from kerbline.plans.workflow import WorkflowResult, run_workflow
from kerbline.quality.validation import read_accepted_rentals, load_validated_rentals
from kerbline.sources.catalog import DEFAULT_DATABASE
from kerbline.sources.tables import Tables


@dataclass(frozen=True)
class Inspection:
    """Rejected and total row counts from rental validation."""

    rejected_rows: int
    total_rows: int

    @classmethod
    def of(cls, validation_log: DataFrame) -> "Inspection":
        """Summarize a validation log, which is small enough to collect (one row per outcome)."""
        counts = dict(validation_log.select("outcome", "row_count").collect())
        return cls(
            sum(counts.values()) - counts.get("accepted", 0), sum(counts.values())
        )


class QualityGateError(Exception):
    """Raised when the percentage of rejected rentals exceeds the threshold."""

    def __init__(self, inspection: Inspection, limit: float) -> None:
        rejected = inspection.rejected_rows
        total = inspection.total_rows
        super().__init__(
            f"{rejected} of {total} rentals were rejected, which is over {limit}%"
        )
        self.inspection = inspection


def run_gated_workflow(
    inputs: Tables,
    publisher: Publisher,
    results_folder: str,
    validation_folder: str,
    max_rejected_percent: float,
    database: str = DEFAULT_DATABASE,
    result_format: str = "parquet",
) -> tuple[Inspection, WorkflowResult]:
    """Validate all rentals, then run the workflow on the accepted ones.

    The accepted rentals, quarantined rows and validation log are always written to
    ``validation_folder``. If ``max_rejected_percent`` is exceeded, :class:`QualityGateError` is
    raised before any published table or query result is modified.
    """
    dimensions = (inputs.locations, inputs.vehicles, inputs.users)
    inspection = Inspection.of(
        load_validated_rentals(inputs.rentals, *dimensions, validation_folder)
    )
    if 100 * inspection.rejected_rows > max_rejected_percent * inspection.total_rows:
        raise QualityGateError(inspection, max_rejected_percent)
    valid_inputs = inputs.with_rentals(
        read_accepted_rentals(publisher.spark, validation_folder)
    )
    return inspection, run_workflow(
        valid_inputs, publisher, results_folder, database, result_format
    )
