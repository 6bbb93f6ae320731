"""Staged table publishing, so that a failed run leaves live tables intact and can be resumed."""

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.sources.files import HadoopFiles, escape_glob
from kerbline.sources.parquet import replace_table

PREVIEW_ROWS = 5
RUN_MARKER = "_RUN"
BACKUP_FOLDER = "_replaced"

log = logging.getLogger(__name__)


def log_preview(name: str, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Log a table's column names and first ``num_rows`` rows if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        lines = [df.columns, *df.take(num_rows)]
        log.info(
            "%s\n%s", name, "\n".join(" | ".join(map(str, line)) for line in lines)
        )


class Publisher:
    """Stages and publishes the tables of a single run in ``folder``.

    Tables are staged next to the live ones, then :meth:`commit` swaps them in by renaming. Each
    fully staged table gets a marker file containing the run id, so a restart with the same id
    rebuilds only the remaining tables. Replaced tables are backed up to ``_replaced/<time>`` for
    comparison with newer versions; cleanup is left to a retention policy.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self.run_id = run_id or uuid4().hex
        self._files = HadoopFiles(spark)
        self._schemas: dict[str, StructType] = {}

    def draft(
        self, name: str, build: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        """Stage ``build(*inputs)`` as table ``name``, unless this run has already written it.

        Returns a DataFrame over the written files, which remains readable until the commit.
        """
        staging_path = self._draft_path(name)
        if completed_paths := [
            path
            for path in (staging_path, f"{self.folder}/{name}")
            if self._is_finished(path)
        ]:
            log.info("%s was already written by run %s", name, self.run_id)
            df = self.spark.read.parquet(escape_glob(completed_paths[0]))
        else:
            df = replace_table(build(*inputs), staging_path)
            self._files.create_text(f"{staging_path}/{RUN_MARKER}", self.run_id)
            log_preview(name, df)
        self._schemas[name] = df.schema
        return df

    def commit(self) -> dict[str, DataFrame]:
        """Promote all staged tables to live and return them by name."""
        backup_path = f"{self.folder}/{BACKUP_FOLDER}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
        tables = {}
        for name, schema in sorted(self._schemas.items()):
            live_path = f"{self.folder}/{name}"
            if self._files.exists(self._draft_path(name)):
                if self._files.exists(live_path):
                    self._files.rename(live_path, f"{backup_path}/{name}")
                self._files.rename(self._draft_path(name), live_path)
            tables[name] = self.spark.read.schema(schema).parquet(
                escape_glob(live_path)
            )
        return tables

    def _draft_path(self, name: str) -> str:
        return f"{self.folder}/{name}.draft-{sha256(self.run_id.encode()).hexdigest()[:16]}"

    def _is_finished(self, path: str) -> bool:
        marker = f"{path}/{RUN_MARKER}"
        return (
            self._files.exists(marker) and self._files.read_text(marker) == self.run_id
        )


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Stage and commit a single table, and return the published DataFrame."""
    publisher = Publisher(df.sparkSession, folder)
    publisher.draft(name, lambda: df)
    return publisher.commit()[name]
