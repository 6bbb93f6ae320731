"""Entry points for running data quality checks on a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.stacking import union_table_reports
from kerbline.quality import deliveries, profile, reconciliation, rules, validation
from kerbline.sources.raw_zone import parse_landed_table
from kerbline.sources.scratch import resolve_output_folder
from kerbline.sources.tables import Tables


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of every numeric column in the four inputs."""
    return union_table_reports(
        Tables.parquet(spark, data_dir).extracts(), profile.numeric_profile
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, cardinality and range of every string column in the four inputs."""
    return union_table_reports(
        Tables.parquet(spark, data_dir).extracts(), profile.text_profile
    )


def describe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of every column in the four inputs."""
    return union_table_reports(
        Tables.parquet(spark, data_dir).extracts(), profile.describe
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule violations in the four inputs and append the report to the data quality log."""
    log_dir = f"{resolve_output_folder(spark, output_dir)}/data_quality_log"
    return rules.log_data_quality(Tables.parquet(spark, data_dir), log_dir)


def validated_rental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid rentals, quarantine the rest with a reason, and return counts by outcome."""
    tables = Tables.parquet(spark, data_dir)
    target_dir = resolve_output_folder(spark, output_dir)
    return validation.load_validated_rentals(
        tables.rentals, tables.locations, tables.vehicles, tables.users, target_dir
    )


def repeated_rental_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate rental IDs and the excess revenue that the duplicates add."""
    return rules.repeated_rental_ids(Tables.parquet(spark, data_dir).rentals)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published totals against raw rentals, counting the rows behind any discrepancy."""
    tables = Tables.parquet(spark, data_dir)
    return reconciliation.kpi_reconciliation(
        tables.facts, tables.locations, tables.vehicles, tables.users
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and field counts of each delivered CSV file in the raw zone."""
    return deliveries.csv_file_audit(Tables.parquet(spark, data_dir).landing_lines)


def inferred_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the delivered CSV files in the raw zone."""
    return deliveries.inferred_column_types(
        Tables.parquet(spark, data_dir).landing_lines
    )


def landed_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rentals from the raw zone with their source file, for tracing bad values."""
    return parse_landed_table(
        Tables.parquet(spark, data_dir).landing_lines, "rental_transactions"
    )
