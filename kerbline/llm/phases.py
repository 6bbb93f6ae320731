"""Split a table stored in training order into consecutive phases.

Spark reads files in order of size, so a sorted table loses its ordering when read back. The
ordering can be recovered from the file paths and the row index within each file.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.ordered import with_preceding_in_ranges
from kerbline.sources.scratch import Workspace, materialize

PHASES = 10


def with_phase(df: DataFrame, num_phases: int = PHASES) -> DataFrame:
    """Add or replace a zero-based ``phase`` that splits the table into equal contiguous ranges.

    The phase depends only on row position, so nulls, ties and duplicates need no special handling.
    Rows are not shuffled. A DataFrame that is not read directly from files is first materialized
    with its current partitioning.
    """
    try:
        position = _place(df)
    except AnalysisException:
        df = materialize(df)
        position = _place(df)
    boundary_flags = [
        (position >= boundary).cast("int")
        for boundary in _compute_phase_boundaries(df.select(position), num_phases)
    ]
    return df.withColumn("phase", sum(boundary_flags, F.lit(0)))


def _place(df: DataFrame) -> Column:
    """Build a row's sort key from file metadata.

    Shorter paths sort first, because part numbers can exceed their zero-padded width.
    """
    metadata = df.metadataColumn("_metadata")
    fields = named(
        width=F.length(metadata.file_path),
        path=metadata.file_path,
        row=metadata.row_index,
    )
    return F.struct(*fields).alias("place")


def _compute_phase_boundaries(positions_df: DataFrame, num_phases: int) -> list[Column]:
    """Return the starting sort key of every phase after the first."""
    file_counts_df = positions_df.groupBy("place.width", "place.path").agg(
        *named(size="max(place.row) + 1")
    )
    with Workspace() as workspace:
        file_counts_df = workspace.store(file_counts_df)
        total_rows = file_counts_df.agg(F.sum("size")).first()[0] or 0
        start_indices = F.lit(
            [total_rows * phase // num_phases for phase in range(1, num_phases)]
        ).cast("array<long>")
        boundaries = (
            with_preceding_in_ranges(
                file_counts_df,
                [],
                ["width", "path"],
                workspace.store,
                done=(F.sum, "size"),
            )
            .withColumn("first", F.explode(start_indices))
            .withColumn("row", F.expr("first - coalesce(done, 0)"))
            .filter("row BETWEEN 0 AND size - 1")
            .select("width", "path", "row")
            .collect()
        )
    return [
        F.struct(
            *named(
                width=F.lit(path_length),
                path=F.lit(path),
                row=F.lit(row_index).cast("long"),
            )
        )
        for path_length, path, row_index in boundaries
    ]
