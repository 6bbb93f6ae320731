"""A merge-on-read table to which each micro-batch appends its partial aggregates."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from kerbline.operators.skew import skew_join
from kerbline.session import estimate_size_bytes
from kerbline.sources.scratch import Workspace
from kerbline.sources.stored_table import StoredTable

PENDING = "pending"
BATCHES_BEFORE_TIDYING = 20
MAX_WRITE_AMPLIFICATION = 10


class MergeOnReadTable:
    """Partitioned base rows plus pending partial aggregates, merged by ``combine``.

    ``combine`` must only merge rows with equal, non-null ``keys``, and must accept its own output.
    A batch is visible as soon as it is added, and reads re-aggregate only keys with pending rows.
    """

    def __init__(
        self,
        table: StoredTable,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = table
        self._keys = list(keys)
        self.combine = combine

    def read(self) -> DataFrame:
        """Return the current aggregates, merging in any pending rows."""
        if PENDING not in self.table.snapshot.partitions:
            return self.table.read()
        unmerged_df = self._settled("left_semi").unionByName(self._pending())
        return self.combine(unmerged_df).unionByName(self._settled("left_anti"))

    def add(self, df: DataFrame, batch: int = -1) -> None:
        """Append a batch's partial aggregates. Base rows are only read or rewritten to compact."""
        self.table.append(self.combine(df), batch, into=PENDING)
        if len(self.table.snapshot.partitions[PENDING]) >= BATCHES_BEFORE_TIDYING:
            self._tidy()

    def compact(self) -> None:
        """Merge pending rows into the base rows, rewriting only the partitions that change."""
        with Workspace() as workspace:
            before = workspace.store(self._settled("left_semi"))
            after = workspace.store(self.combine(before.unionByName(self._pending())))
            before = before.select(after.columns)
            changed_partitions = self.table.partitions_of(
                before.subtract(after).union(after.subtract(before))
            )
            df = self.combine(
                self._settled("left_semi", changed_partitions).unionByName(
                    self._pending()
                )
            )
            df = df.unionByName(self._settled("left_anti", changed_partitions))
            self.table.replace({*changed_partitions, PENDING}, df)

    def _tidy(self) -> None:
        """Compact the table if write amplification is acceptable, else only the pending rows."""
        max_rewrite_bytes = MAX_WRITE_AMPLIFICATION * estimate_size_bytes(
            self._pending()
        )
        if estimate_size_bytes(self.table.read()) <= max_rewrite_bytes:
            self.compact()
        else:
            self.table.replace([PENDING], self.combine(self._pending()), into=PENDING)

    def _pending(self) -> DataFrame:
        return self.table.read([PENDING])

    def _settled(
        self, how: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the base rows with (``left_semi``) or without (``left_anti``) a pending key."""
        if partitions is None:
            partitions = self.table.snapshot.partitions.keys() - {PENDING}
        pending_keys = self._pending().select(self._keys).distinct()
        return skew_join(self.table.read(partitions), pending_keys, self._keys, how)
