"""A Parquet table with atomic, snapshot-based commits for safe merges.

Spark cannot overwrite a folder that it is reading, and a job that fails during an overwrite loses
data. Each change therefore writes the affected partitions to a new folder and then commits a
small JSON snapshot listing the table's data folders. A change has no effect until its snapshot is
committed. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.session import limit_listing_parallelism
from kerbline.sources.files import HadoopFiles, OwnFolder, escape_glob
from kerbline.sources.parquet import rebalance_by, write_unsorted

NO_PARTITION = "none"
SNAPSHOTS_KEPT_READABLE = 10


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version, mapping each partition to its data folders."""

    version: int = 0
    schema: dict | None = None
    last_batch: int = -1
    partitions: dict[str, list[str]] = field(default_factory=dict)
    stream: str | None = None


class StoredTable:
    """A partitioned table in ``folder`` whose partitions are replaced atomically.

    Writers may pass ``partition``, a low-cardinality expression with path-safe values such as a
    month; the default is a single partition. Readers only need
    ``StoredTable(spark, folder).read()``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: Column | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self._partition = partition
        self._files = HadoopFiles(spark)
        self._snapshots = deque(
            [self._latest_snapshot()], maxlen=SNAPSHOTS_KEPT_READABLE
        )
        self._written: list[OwnFolder] = []

    @property
    def snapshot(self) -> Snapshot:
        """The snapshot loaded on open, or the latest one committed through this instance."""
        return self._snapshots[-1]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.snapshot.version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"There is no stored table in {self.folder}")
        paths = [
            escape_glob(f"{self.folder}/{folder}/part={partition}")
            for partition, folders in self.snapshot.partitions.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(
                StructType.fromJson(self.snapshot.schema)
            ).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {
            row.part
            for row in self._with_partition(df).select("part").distinct().collect()
        }

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._commit(Snapshot(version=1, schema=schema.jsonValue()))

    def claim(self, stream: str) -> None:
        """Bind the table to the streaming query whose batch IDs it tracks, rejecting any other."""
        if self.snapshot.stream is None:
            self._commit(
                replace(self.snapshot, version=self.snapshot.version + 1, stream=stream)
            )
        elif self.snapshot.stream != stream:
            raise RuntimeError(
                f"{self.folder} was filled from another checkpoint; restore it"
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(self.snapshot.partitions, df)

    def append(self, df: DataFrame, batch: int = -1, into: str | None = None) -> None:
        """Append rows by partition value, or write them all to partition ``into`` if given."""
        self.replace([], df, batch, into)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch: int = -1,
        into: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Atomically drop ``partitions``, append ``df`` and record ``batch`` as committed.

        Rows are shuffled by partition value to avoid small files. Set ``arranged`` to skip the
        shuffle when ``df`` is already distributed that way.
        """
        version = self.snapshot.version + 1
        folder = self._files.new_folder(self.folder, f"data-{version:08d}")
        self._written.append(folder)
        if into or self._partition is None:
            df.write.parquet(f"{folder.path}/part={into or NO_PARTITION}")
        elif arranged:
            write_unsorted(self._with_partition(df), folder.path, "part")
        else:
            rebalanced_df = rebalance_by(self._with_partition(df), "part")
            rebalanced_df.write.parquet(folder.path, mode="append", partitionBy="part")

        manifest = {
            p: dirs
            for p, dirs in self.snapshot.partitions.items()
            if p not in partitions
        }
        for name in self._files.folder_names(folder.path):
            partition = name.removeprefix("part=")
            manifest[partition] = [*manifest.get(partition, []), folder.name]
        last_batch = max(batch, self.snapshot.last_batch)
        schema = df.schema.jsonValue()
        self._commit(
            Snapshot(version, schema, last_batch, manifest, self.snapshot.stream)
        )
        self._remove_own_superseded_data()

    def defragment(
        self, most_folders: int = 100, only: Collection[str] | None = None
    ) -> None:
        """Compact partitions that appends have split across more than ``most_folders`` folders."""
        fragmented = [
            p
            for p, dirs in self.snapshot.partitions.items()
            if len(dirs) > most_folders
        ]
        if fragmented := [p for p in fragmented if only is None or p in only]:
            self.replace(fragmented, self.read(fragmented))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partition_value = F.coalesce(
            F.lit(self._partition).cast("string"), F.lit(NO_PARTITION)
        )
        return df.withColumn("part", partition_value)

    def _latest_snapshot(self) -> Snapshot:
        log_path = f"{self.folder}/_snapshots"
        file_names = (
            self._files.file_names(log_path) if self._files.exists(log_path) else []
        )
        if snapshot_files := [name for name in file_names if name.endswith(".json")]:
            return Snapshot(
                **json.loads(self._files.read_text(f"{log_path}/{snapshot_files[-1]}"))
            )
        return Snapshot()

    def _commit(self, snapshot: Snapshot) -> None:
        path = f"{self.folder}/_snapshots/{snapshot.version:012d}.json"
        self._files.create_text(path, json.dumps(asdict(snapshot)))
        self._snapshots.append(snapshot)

    def _remove_own_superseded_data(self) -> None:
        """Delete data folders written by this instance that no retained snapshot references.

        This stops a long-running writer from filling the disk. Folders from earlier runs are kept.
        """
        referenced = {
            name
            for snapshot in self._snapshots
            for folders in snapshot.partitions.values()
            for name in folders
        }
        for folder in self._written:
            if folder.name not in referenced:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced
        ]
