"""Test reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from kerbline.llm.revisits import canonical_url, resolve_revisits
from kerbline.llm.warc import parse_records, read_warc
from tests.llm.corpora import with_clashing_columns

URL = "http://example.org/a"
PROFILES = "http://netpreserve.org/warc/1.1/revisit"


def make_record(
    record_id, record_type, url, minute, status, headers, payload=b"", extra=()
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {url}")
    if minute is not None:
        fields.append(f"WARC-Date: 2024-01-01T{minute // 60:02}:{minute % 60:02}:00Z")
    return "\r\n".join(["WARC/1.1", *fields, *extra, "", ""]).encode() + block


def make_response(
    record_id, minute, *headers, url=URL, status=200, payload=None, extra=()
):
    content = record_id.encode() if payload is None else payload
    return make_record(
        record_id, "response", url, minute, status, headers, content, extra
    )


def make_revisit(record_id, minute, *headers, url=URL, profile="server-not-modified"):
    extra = [f"WARC-Profile: {PROFILES}/{profile}"]
    return make_record(record_id, "revisit", url, minute, 304, headers, extra=extra)


def collect_resolved_revisits(spark, records):
    raw_df = spark.createDataFrame([(record,) for record in records], "record binary")
    parsed_df = with_clashing_columns(parse_records(with_clashing_columns(raw_df)))
    return resolve_revisits(parsed_df).orderBy("record_id").collect()


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/?utm_medium=x": "https://example.org:80/",
        "no url": "no url",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_merges_only_allowed_headers_and_preserves_payload(spark):
    payload = b"\xff\xfe\r\n\r\nWARC/1.1" + bytes(range(256)) * 4000
    response_headers = [
        'ETag: "1"',
        "Vary: A",
        "Vary: B",
        "Content-Length: 9",
        "X-Note: é",
        "\tfolded",
    ]
    revisit_headers = [
        'etag: "1"',
        "vary: C",
        "Content-Length: 0",
        "Connection: close",
        "Age: 3",
    ]
    records = [
        make_response("r", 0, *response_headers, payload=payload),
        make_revisit("v", 1, *revisit_headers, url=f"{URL}#x"),
    ]
    [row] = collect_resolved_revisits(spark, records)
    assert row.headers == [
        "Content-Length: 9",
        "X-Note: é folded",
        *revisit_headers[:2],
        "Age: 3",
    ]
    assert (row.outcome, row.response_id, row.payload) == ("resolved", "r", payload)


def test_checks_etag_and_last_modified_validators(spark):
    monday = "Last-Modified: Mon"
    tuesday = "Last-Modified: Tue"
    cases = [
        (['ETag: "1"', monday], ['ETag: "1"', tuesday], "resolved"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', monday], [monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        ([monday], ['ETag: "1"'], "no_common_validator"),
        ([], [], "no_common_validator"),
    ]
    records = [
        make_response(f"r{n}", 0, *case[0], url=f"{URL}{n}")
        for n, case in enumerate(cases)
    ]
    records += [
        make_revisit(f"v{n}", 1, *case[1], url=f"{URL}{n}")
        for n, case in enumerate(cases)
    ]
    rows = collect_resolved_revisits(spark, records)
    assert [row.outcome for row in rows] == [case[2] for case in cases]
    assert all((row.payload is None) == (row.outcome != "resolved") for row in rows)


def test_handles_ties_duplicates_partial_responses_and_missing_fields(spark):
    etag = 'ETag: "1"'
    records = [
        *[make_response("r1", 1, etag), make_response("r2", 1, etag, payload=b"")] * 2,
        make_response("r3", 2, etag, status=206),
        make_response("r4", 3, etag, extra=["WARC-Truncated: length"]),
        make_response("r5", 5, etag),
        make_response("r6", None, etag),
        make_response("r7", 0, etag, url=None),
        *[make_revisit("v1", 5, etag)] * 2,
        make_revisit("v2", 1, etag),
        make_revisit("v3", None, etag),
        make_revisit("v4", 9, etag, url=None),
        make_revisit("v5", 9, etag, profile="identical-payload-digest"),
        b"",
        b"not a record",
        None,
    ]
    unmatched = [
        (record_id, None, "no_earlier_response", None)
        for record_id in ("v2", "v3", "v4")
    ]
    actual = [
        (r.record_id, r.response_id, r.outcome, r.payload)
        for r in collect_resolved_revisits(spark, records)
    ]
    assert actual == [("v1", "r2", "resolved", b"")] * 2 + unmatched


def test_resolves_skewed_url_across_range_partitions(spark, like_a_cluster):
    rng = random.Random(0)
    records = []
    expected = {}
    latest_payloads = {}
    for minute in range(600):
        record_id = f"{minute:03}"
        url = rng.choice([URL, URL, f"{URL}{rng.randrange(20)}"])
        if rng.random() < 0.05:
            records.append(make_response(record_id, minute, 'ETag: "1"', url=url))
            latest_payloads[url] = record_id.encode()
        else:
            records.append(make_revisit(record_id, minute, 'ETag: "1"', url=url))
            expected[record_id] = latest_payloads.get(url)
    rng.shuffle(records)
    assert {
        row.record_id: row.payload for row in collect_resolved_revisits(spark, records)
    } == expected


def test_empty_input(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_splits_files_into_records_by_content_length(spark, tmp_path):
    records = [
        make_response(f"r{n}", n, payload=b"\r\n\r\nWARC/1.1\r\n" * n) for n in range(4)
    ]
    terminated = [record + b"\r\n\r\n" for record in records]
    (tmp_path / "plain file.warc").write_bytes(b"".join(terminated[:2]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated[2:]))
    )
    assert sorted(
        row[0] for row in read_warc(spark, str(tmp_path)).collect()
    ) == sorted(records)

    # Deliberately truncate the record.
    (tmp_path / "broken.warc").write_bytes(records[3][:-5])
    with pytest.raises(Exception, match="incomplete WARC record"):
        read_warc(spark, str(tmp_path)).collect()
