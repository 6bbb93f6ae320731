"""Read and write a tokenized corpus as entropy-coded binary files, sorted by ``doc_id``.

A folder contains one ``data/*.rans`` file per task and a Parquet ``manifest`` of their segments.
Each segment is self-contained and has the following little-endian layout:

    header       magic, counts of documents, table entries, blocks and steps per block
    documents    doc_id, null flag, token count
    table        token id and frequency, shared by the segment's blocks
    checkpoints  one per block, see :mod:`kerbline.llm.rans`
    checksum     CRC-32 of all the above
    words        the blocks' interleaved 32-bit words

Every task attempt writes to a unique file name, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import rans
from kerbline.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from kerbline.llm.columns import sanitize_utf8
from kerbline.llm.tokens import BATCH_BYTES, Encoder, Vocabulary
from kerbline.operators.ordered import with_preceding
from kerbline.session import get_shuffle_partitions
from kerbline.sources.files import HadoopFiles, escape_glob
from kerbline.sources.scratch import materialized
from kerbline.sources.text_tree import arrow_uri

MAGIC = b"KRANS/1\n"
HEADER_FORMAT = "<8s4I"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
CHECKSUM_BYTES = 4
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])
SECTION_DTYPES = (DOCUMENT_DTYPE, rans.TABLE_ENTRY_DTYPE, rans.CHECKPOINT_DTYPE)
IDS_PER_SEGMENT = 2**21
MANIFEST_SCHEMA = "part bigint, file string, offset bigint, n_bytes bigint, n_docs bigint, n_ids bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    segment_ids: int = IDS_PER_SEGMENT,
) -> DataFrame:
    """Tokenize each ``text``, append the end id, write the token ids, and return the manifest.

    A segment is flushed once it reaches ``segment_ids`` ids. The manifest records each segment's
    location, size and ``start``, its global token offset. Raises ``FileExistsError`` if the folder
    already has a manifest.

    An empty text is encoded as just the end id. No rows are dropped: a null ``doc_id`` sorts first,
    and ties are broken by a hash of the text. Executors must be able to access ``folder`` via Arrow.
    """
    spark = docs.sparkSession
    if HadoopFiles(spark).exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder}/manifest")
    sort_keys = ["doc_id", F.xxhash64("text")]
    write = partial(_write_partition, arrow_uri(spark, folder), vocabulary, segment_ids)
    segments = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, MANIFEST_SCHEMA)
    )
    with materialized(segments) as segments:
        manifest = with_preceding(
            segments, [], ["offset"], F.col("part"), start=(F.sum, "n_ids")
        )
        manifest.fillna({"start": 0}).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``ids`` (packed little-endian 32-bit integers).

    Segments are decoded in parallel, and any checksum mismatch fails the job.
    """
    segments = _read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    read = partial(_read_segments, arrow_uri(spark, folder))
    return segments.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


class Segment:
    """Random-access reader for the token ids of the segment at ``offset`` in an open file."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        magic, *counts, steps = struct.unpack(
            HEADER_FORMAT, file.read_at(HEADER_BYTES, offset)
        )
        sizes = [
            count * dtype.itemsize
            for count, dtype in zip(counts, SECTION_DTYPES, strict=True)
        ]
        *starts, end = lengths_to_offsets([HEADER_BYTES, *sizes])[1:].tolist()
        if magic != MAGIC or offset + end > file.size():
            raise rans.CorruptDataError(f"no segment starts at byte {offset}")
        metadata = file.read_at(end + CHECKSUM_BYTES, offset)
        if metadata[end:] != _checksum(metadata[:end]):
            raise rans.CorruptDataError(
                f"the segment at byte {offset} does not match its checksum"
            )
        sections = zip(SECTION_DTYPES, counts, starts, strict=True)
        self.documents, table, checkpoints = (
            np.frombuffer(metadata, *section) for section in sections
        )
        self._code = rans.CodecMetadata(table, checkpoints, steps)
        self._file = file
        self._words_at = offset + len(metadata)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        block_size = self._code.block_ids
        blocks = range(start // block_size, -(-stop // block_size))
        word_start, word_stop = self._code.word_bounds(blocks)[[0, -1]].tolist()
        content = self._file.read_at(
            4 * (word_stop - word_start), self._words_at + 4 * word_start
        )
        decoded = rans.decode(
            self._code, blocks, np.frombuffer(content, "<u4", len(content) // 4)
        )
        return decoded[
            start - blocks.start * block_size : stop - blocks.start * block_size
        ]


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(f"{MANIFEST_SCHEMA}, start bigint")
    return reader.parquet(escape_glob(f"{folder}/manifest"))


def _write_partition(
    root: str,
    vocabulary: Vocabulary,
    segment_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    relative_path = f"data/tokens-{partition_id:06}-{uuid4().hex}.rans"
    filesystem, folder = fs.FileSystem.from_uri(root)
    filesystem.create_dir(f"{folder}/data")
    manifest_rows = []
    with filesystem.open_output_stream(f"{folder}/{relative_path}") as file:
        for documents, ids in _iter_tokenized_segments(
            chain([first_batch], batches), vocabulary, segment_ids
        ):
            location = {
                "part": partition_id,
                "file": relative_path,
                "offset": file.tell(),
            }
            size = file.write(_serialize_segment(documents, ids))
            manifest_rows.append(
                location
                | {"n_bytes": size, "n_docs": len(documents), "n_ids": len(ids)}
            )
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _iter_tokenized_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, segment_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document records and token ids of each segment."""
    encoder = Encoder(vocabulary)
    documents = []
    ids = []
    for batch in split_batches(batches, min(BATCH_BYTES, 2 * segment_ids)):
        encoded, doc_offsets = encoder.encode(batch["text"])
        doc_ids = batch["doc_id"]
        fields = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(doc_offsets)]
        documents.append(np.rec.fromarrays(fields, DOCUMENT_DTYPE))
        ids.append(encoded)
        if sum(map(len, ids)) >= segment_ids:
            yield np.concatenate(documents), np.concatenate(ids)
            documents, ids = [], []
    if ids:
        yield np.concatenate(documents), np.concatenate(ids)


def _serialize_segment(documents: np.ndarray, ids: np.ndarray) -> bytes:
    codec, words = rans.encode(ids)
    sections = (documents, codec.table, codec.checkpoints)
    header = struct.pack(HEADER_FORMAT, MAGIC, *map(len, sections), codec.steps)
    metadata = header + b"".join(section.tobytes() for section in sections)
    return metadata + _checksum(metadata) + words.tobytes()


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(CHECKSUM_BYTES, "little")


def _read_segments(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{entry['file']}") as file:
            segment = Segment(file, entry["offset"])
            documents = segment.documents
            doc_offsets = lengths_to_offsets(documents["length"])
            ids = segment.ids(0, doc_offsets[-1])
        doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
        columns = [
            doc_ids,
            entry["start"] + doc_offsets[:-1],
            to_binary_array(ids, doc_offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
