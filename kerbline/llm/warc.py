"""Read web archives (WARC 1.0 and 1.1, ISO 28500).

Python tasks only find record boundaries. Fields are parsed with built-in Spark functions, so
column pruning skips any field that a query does not use.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.sources.files import escape_glob

BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
BATCH_BYTES = 8 * 2**20


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every raw ``record`` from the ``*.warc`` and ``*.warc.gz`` files under a folder.

    Files are streamed rather than loaded into memory. A file truncated mid-record raises an error.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris = files.select(
        F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("uri")
    )
    return uris.mapInArrow(_read_files, "record binary")


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each raw ``record`` into columns, with nulls for missing or malformed fields.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to_uri``, ``captured_at``,
    ``profile``, ``truncated``, and from the embedded HTTP message: ``status``, ``headers`` as an
    array of unfolded ``Name: value`` lines, and the ``payload`` bytes as they were transferred.
    """
    content_length = _header_field("Content-Length").try_cast("int")
    sections = (
        raw_records.select("record", _header_block("record").alias("head"))
        .select(
            "head", _body_after_header("record", "head", content_length).alias("block")
        )
        .withColumn("http", _header_block("block"))
    )
    status = F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    header_lines = F.split(F.regexp_replace("http", r"\r\n[ \t]+", " "), r"\r\n")
    return sections.select(
        *named(
            record_id=_header_field("WARC-Record-ID"),
            record_type=F.lower(_header_field("WARC-Type")),
            target_uri=F.btrim(_header_field("WARC-Target-URI"), F.lit("<>")),
            refers_to_uri=F.btrim(
                _header_field("WARC-Refers-To-Target-URI"), F.lit("<>")
            ),
            captured_at=_header_field("WARC-Date").try_cast("timestamp"),
            profile=_header_field("WARC-Profile"),
            truncated=_header_field("WARC-Truncated").isNotNull(),
            status=status,
            headers=F.when(status.isNotNull(), F.slice(header_lines, 2, 2**30)),
            payload=F.when(
                status.isNotNull(),
                _body_after_header("block", "http", F.length("block")),
            ),
        )
    )


def _header_block(message_col: str) -> Column:
    return F.substring_index(F.col(message_col).cast("string"), BLANK_LINE, 1)


def _body_after_header(message_col: str, header_col: str, length: Column) -> Column:
    return F.substring(
        message_col, F.octet_length(header_col) + len(BLANK_LINE) + 1, length
    )


def _header_field(name: str) -> Column:
    value = F.regexp_extract("head", rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = fs.FileSystem.from_uri(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path, compression=None)
        ) as file:
            stream = gzip.open(file) if file.peek(2).startswith(GZIP_MAGIC) else file
            while records := _read_record_batch(stream, uri):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _read_record_batch(stream: BinaryIO, uri: str) -> list[bytes]:
    records, total_bytes = [], 0
    while total_bytes < BATCH_BYTES and (line := stream.readline()):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{uri}: expected a WARC record, found {line[:40]!r}")
        header = line
        while line.strip():
            header += (line := stream.readline())
        length_match = CONTENT_LENGTH.search(header)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(f"{uri}: incomplete WARC record")
        records.append(header + block)
        total_bytes += len(records[-1])
    return records
