"""Access to the input tables, independent of storage format."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.facts import rental_facts
from kerbline.kpis.totals import Totals
from kerbline.sources.csv_files import read_csv
from kerbline.sources.files import escape_glob
from kerbline.sources.raw_zone import parse_landed_table


class Tables:
    """Catalog of input tables, each loaded on first access. A missing table raises an error."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self.read = read

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Tables":
        """Read tables from ``<folder>/<name>.parquet``, each a file or a folder of files."""

        def read(name: str) -> DataFrame:
            path = escape_glob(f"{folder}/{name}.parquet")
            return spark.read.schema(schemas.TABLES[name]).parquet(path)

        return cls(read)

    @classmethod
    def csv(
        cls,
        spark: SparkSession,
        folder: str,
        multiline: bool = False,
        check_header: bool = False,
    ) -> "Tables":
        """Read tables from ``<folder>/<name>.csv``, each a file or folder of files with headers."""

        def read(name: str) -> DataFrame:
            path = f"{folder}/{name}.csv"
            schema = schemas.TABLES[name]
            return read_csv(
                spark, path, schema, multiline=multiline, check_header=check_header
            )

        return cls(read)

    @classmethod
    def raw_zone(cls, spark: SparkSession, folder: str) -> "Tables":
        """Read each table as the union of all ``<name>.csv`` files landed in ``folder``."""
        lines = cls.parquet(spark, folder).landing_lines

        def read(name: str) -> DataFrame:
            if name == "landing_lines":
                return lines
            return parse_landed_table(lines, name).drop("file_path")

        return cls(read)

    def with_rentals(self, rentals: DataFrame) -> "Tables":
        """Return a copy with the rentals table replaced by ``rentals``."""
        return Tables(
            lambda name: rentals if name == "rental_transactions" else self.read(name)
        )

    @cached_property
    def rentals(self) -> DataFrame:
        """Source rental transactions, one row per rental."""
        return self.read("rental_transactions")

    @cached_property
    def facts(self) -> DataFrame:
        """Rental facts with parsed timestamps and finite amounts."""
        return rental_facts(self.rentals)

    @cached_property
    def totals(self) -> Totals:
        """Mergeable rental aggregates for any grouping keys."""
        return Totals(self.facts)

    @cached_property
    def locations(self) -> DataFrame:
        """The branch locations."""
        return self.read("locations")

    @cached_property
    def vehicles(self) -> DataFrame:
        """The vehicle inventory."""
        return self.read("vehicles")

    @cached_property
    def users(self) -> DataFrame:
        """The customer accounts."""
        return self.read("users")

    @cached_property
    def rental_updates(self) -> DataFrame:
        """Change events for late-arriving, amended and cancelled rentals."""
        return self.read("rental_updates")

    @cached_property
    def vehicle_updates(self) -> DataFrame:
        """Subsequent extracts of the vehicle inventory."""
        return self.read("vehicle_updates")

    @cached_property
    def rental_audits(self) -> DataFrame:
        """Rentals held for audit, with the outcome of each closed audit."""
        return self.read("rental_audits")

    @cached_property
    def landing_lines(self) -> DataFrame:
        """One row per source file line, excluding the raw zone's placeholders for empty files."""
        return (
            self.read("landing_lines").filter("line_text IS NOT NULL").drop("file_id")
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Return the rentals, locations, vehicles and users tables, keyed by table name."""
        return {name: self.read(name) for name in schemas.EXTRACTS}
