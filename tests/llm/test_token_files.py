"""Round-trip tests for the rANS entropy coder and the token file format."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import rans
from kerbline.llm.token_files import Segment, read_token_files, write_token_files
from kerbline.llm.tokens import Vocabulary
from kerbline.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    with_clashing_columns,
)


def zipf_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 50_257).astype("<u4")


@pytest.mark.parametrize(
    "ids",
    [
        *map(zipf_ids, (1, 33, rans.IDS_PER_BLOCK, 100_001)),
        np.full(999, 7),
        np.arange(70_000),
    ],
    ids=len,
)
def test_encode_decode_round_trip(ids):
    code, words = rans.encode(ids)
    assert (
        rans.decode(code, range(len(code.checkpoints)), words)[: len(ids)] == ids
    ).all()


def test_encoded_size_is_close_to_entropy():
    ids = zipf_ids(400_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert 32 * len(rans.encode(ids)[1]) < 1.02 * -(counts @ np.log2(counts / len(ids)))


def test_corrupt_block_raises_and_other_blocks_still_decode():
    ids = zipf_ids(3 * rans.IDS_PER_BLOCK)
    code, words = rans.encode(ids)
    # Deliberately flip a bit to corrupt the first block.
    words[5] ^= 1
    with pytest.raises(rans.CorruptDataError, match="block 0"):
        rans.decode(code, range(3), words)
    start = code.word_bounds(range(1, 3))[0]
    assert (
        rans.decode(code, range(1, 3), words[start:]) == ids[rans.IDS_PER_BLOCK :]
    ).all()


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(300, 10, -1))]
    docs_df = with_clashing_columns(documents(spark, rows))
    output_dir = str(tmp_path / "token files")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs_df, output_dir, Vocabulary.default(2), 5000
        ).collect()
    assert 1 < len({entry.file for entry in manifest}) < len(manifest)

    loaded_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = [
        (row.doc_id or 0, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    expected = zip(
        [row[0] or 0 for row in rows], token_ids([r[1] for r in rows], 2), strict=True
    )
    assert sorted(actual) == sorted(expected)
    assert [row.doc_id for row in loaded_rows] == sorted(
        (row[0] for row in rows), key=lambda n: n or 0
    )
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]


def test_random_access_checksums_and_overwrite_protection(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 30_000))])
    vocabulary = Vocabulary.default(2)
    [entry] = write_token_files(docs_df, str(tmp_path), vocabulary).collect()
    content = bytearray((tmp_path / entry.file).read_bytes())
    span = Segment(pa.BufferReader(content), 0).ids(20_000, 40_000)
    assert span.tolist() == token_ids([generate_text(1, 30_000)], 2)[0][20_000:40_000]

    # Deliberately flip a bit to cause a checksum mismatch.
    content[30] ^= 1
    with pytest.raises(rans.CorruptDataError, match="checksum"):
        Segment(pa.BufferReader(content), 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary)


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), Vocabulary.default(2))
    assert read_token_files(spark, str(tmp_path)).collect() == []
