"""Recursively read text files as numbered lines.

Spark's built-in file sources skip names starting with ``_`` or ``.`` and do not provide line
numbers, but lossless ingestion needs both. Files are split into byte ranges that tasks read through
Arrow filesystems, so a single large file can be read in parallel.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.stacking import union_all
from kerbline.sources.files import HadoopFiles
from kerbline.sources.scratch import Workspace, materialize

RANGE_BYTES = 32 * 2**20
READ_AHEAD_BYTES = 2**16

FILES_SCHEMA = "file_path string, size bigint"
RANGES_SCHEMA = f"{FILES_SCHEMA}, offset bigint"


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI for Arrow, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return re.sub("^s3a:", "s3:", HadoopFiles(spark).uri(folder))


def list_tree(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """List the relative ``file_path`` and ``size`` of every file under ``folder``.

    The listing is distributed and breadth-first, and includes hidden files. The result is valid for
    the lifetime of ``workspace``, or of the application if none is given. Raises
    ``FileNotFoundError`` if the folder does not exist.
    """
    if not HadoopFiles(spark).exists(folder):
        raise FileNotFoundError(folder)
    store = workspace.store if workspace else materialize
    list_entries = partial(_list_folders, arrow_uri(spark, folder))
    levels = []
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    while num_folders := folders.count():
        num_tasks = min(num_folders, spark.sparkContext.defaultParallelism)
        levels.append(
            store(folders.repartition(num_tasks).mapInArrow(list_entries, FILES_SCHEMA))
        )
        folders = levels[-1].filter("size IS NULL")
    return union_all(levels).filter("size IS NOT NULL")


def read_lines(
    folder: str, files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read ``files`` as ``file_path``, 1-based ``line_no`` and ``line_text`` without LF or CRLF.

    Bytes are preserved even if they are not valid UTF-8. Files that span multiple ranges get a
    line-counting pass first, so lines are numbered as they are read and are never shuffled.
    """
    spark = files.sparkSession
    root = arrow_uri(spark, folder)
    num_files, total_size, max_size = (
        files.agg(F.count("*"), F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_tasks = max(
        1,
        total_size // RANGE_BYTES,
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    ranges = files.select("file_path", "size").withColumn(
        "offset", F.expr(f"explode(sequence(0, greatest(size - 1, 0), {range_bytes}))")
    )
    numbered_ranges = ranges.filter("offset = 0").withColumn(
        "lines_before", F.lit(0).cast("bigint")
    )
    if max_size > range_bytes:
        subsequent_ranges = (
            ranges.filter(f"offset + {range_bytes} < size")
            .repartition(num_tasks, "file_path", "offset")
            .mapInArrow(
                partial(_count_lines, root, range_bytes),
                f"{RANGES_SCHEMA}, lines bigint",
            )
            .selectExpr(
                "file_path",
                "size",
                f"offset + {range_bytes}",
                "sum(lines) OVER (PARTITION BY file_path ORDER BY offset)",
            )
        )
        numbered_ranges = numbered_ranges.union(subsequent_ranges)
    return (
        numbered_ranges.repartition(num_tasks, "file_path", "offset")
        .mapInArrow(
            partial(_emit_lines, root, range_bytes),
            "file_path string, line_no bigint, line_text binary",
        )
        .withColumn("line_text", F.col("line_text").cast("string"))
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each folder. Subfolders have a null size."""
    filesystem, root_path = fs.FileSystem.from_uri(root)
    for folder in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root_path}/{folder}".rstrip("/"))
        )
        entries = [
            entry
            for entry in entries
            if entry.is_file or entry.type == fs.FileType.Directory
        ]
        paths = pa.array(
            [f"{folder}/{entry.base_name}".lstrip("/") for entry in entries], "string"
        )
        sizes = pa.array(
            [entry.size if entry.is_file else None for entry in entries], "int64"
        )
        yield pa.record_batch({"file_path": paths, "size": sizes})


def _count_lines(
    root: str, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_counts = [
            len(lines) for _, lines in _read_ranges(root, range_bytes, batch)
        ]
        yield batch.append_column("lines", pa.array(line_counts, pa.int64()))


def _emit_lines(
    root: str, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range, lines in _read_ranges(root, range_bytes, batch):
            first_line_no = byte_range["lines_before"] + 1
            yield pa.record_batch(
                {
                    "file_path": pa.repeat(byte_range["file_path"], len(lines)),
                    "line_no": pa.arange(first_line_no, first_line_no + len(lines)),
                    "line_text": lines,
                }
            )


def _read_ranges(
    root: str, range_bytes: int, ranges: pa.RecordBatch
) -> Iterator[tuple[dict, pa.Array]]:
    filesystem, root_path = fs.FileSystem.from_uri(root)
    for byte_range in ranges.to_pylist():
        with filesystem.open_input_file(
            f"{root_path}/{byte_range['file_path']}"
        ) as file:
            start = _find_line_start(file, byte_range["offset"], byte_range["size"])
            stop = _find_line_start(
                file, byte_range["offset"] + range_bytes, byte_range["size"]
            )
            content = file.read_at(stop - start, start).replace(b"\r\n", b"\n")
        content_array = pa.array(
            [content.removesuffix(b"\n")] if content else [], pa.binary()
        )
        yield byte_range, pc.split_pattern(content_array, "\n").flatten()


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the position of the first line that starts at or after ``offset``.

    A line belongs to the byte range in which it starts.
    """
    if offset == 0:
        return 0
    for position in range(offset - 1, size, READ_AHEAD_BYTES):
        newline_index = file.read_at(
            min(READ_AHEAD_BYTES, size - position), position
        ).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return size
