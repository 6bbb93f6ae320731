"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.files import HadoopFiles, OwnFolder
from kerbline.sources.parquet import replace_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str = "work") -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = HadoopFiles(spark).new_folder(
        get_shared_folder(spark), f"kerbline-{label}"
    )
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, ensures that all consumers see
    the same floating-point sums, and gives Spark accurate size statistics for join planning.
    """
    return replace_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


class Workspace:
    """Context manager that materializes intermediate tables and deletes them on exit.

    Iterative callers pass the tables that each new one supersedes, so at most two iterations are
    stored at once. Call :func:`materialize` inside the block on any result that must outlive it.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize ``rows``, release the ``superseded`` tables, and return the stored copy."""
        spark = rows.sparkSession
        self._folders[rows] = HadoopFiles(spark).new_folder(
            get_shared_folder(spark), "kerbline-work"
        )
        materialized_df = replace_table(rows, f"{self._folders[rows].path}/rows")
        self._folders[materialized_df] = self._folders.pop(rows)
        self.release(*superseded)
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. Other tables are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not leak files."""
    with Workspace() as workspace:
        yield workspace.store(rows)


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, or a temporary scratch folder for a query's tables."""
    return output_folder or create_scratch_folder(spark, "output")
