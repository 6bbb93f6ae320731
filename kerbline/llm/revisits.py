"""Resolve a web archive's "not modified" revisit records to their original payloads.

A crawler that receives ``304 Not Modified`` stores no payload. The payload is taken from the latest
earlier full response for the same canonical URL, provided that their validators match. Headers
that a 304 may update are taken from the revisit (RFC 9110, 15.4.5 and RFC 9111, 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.facts import filter_without_pushdown
from kerbline.functions import named
from kerbline.operators.ordered import with_preceding_in_ranges
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import Workspace, materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers a 304 may update. Excludes hop-by-hop headers and those describing the stored payload.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
URL_PARTS_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)\??([^#]*)"
DEFAULT_PORT_PATTERN = r"^(?:(http://.*):80|(https://.*):443)$"
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    The scheme and host are lowercased, and an empty path becomes ``/``. Default ports, fragments
    and tracking parameters are dropped, and the remaining query parameters are sorted.
    """
    origin, path, query = (
        F.regexp_extract(F.trim(url), URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        F.split(query, "&"), lambda param: ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    return F.concat(
        F.regexp_replace(F.lower(origin), DEFAULT_PORT_PATTERN, "$1$2"),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?"),
    )


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`warc.parse_records`.

    The columns are ``record_id``, the canonical ``url``, ``captured_at``, the ``response_id`` and
    ``response_at`` of the matched response, and the ``outcome``. The merged ``headers`` and the
    ``payload`` are set only when the outcome is ``resolved``. The other outcomes are
    ``no_earlier_response``, ``no_common_validator`` and ``validator_mismatch``.

    A full response has status 200 and is not truncated. It must strictly precede the revisit, and
    timestamp ties are broken by the greatest ``record_id``. Records with a null URL or timestamp
    never match. Responses are deduplicated, while each duplicate revisit produces its own row.

    The as-of join is range-partitioned by URL and time, so it tolerates arbitrary URL skew. It
    excludes payloads, which are shuffled only once, when joined to the matched revisits.
    """
    is_full_response = (
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_revisit = (
        f"record_type = 'revisit' AND endswith(profile, '{NOT_MODIFIED_PROFILE}')"
    )
    join_key = F.xxhash64("record_id", "target_uri", "captured_at")
    events = filter_without_pushdown(
        records, f"({is_full_response}) OR ({is_revisit})"
    ).select(
        "record_id",
        "captured_at",
        *named(
            url=canonical_url(F.coalesce("refers_to_uri", "target_uri")),
            is_response="record_type = 'response'",
            own_key=join_key,
            fresh="IF(record_type = 'revisit', coalesce(headers, array()), NULL)",
        ),
    )
    with Workspace() as workspace:
        revisits = materialize(
            _with_latest_response(workspace.store(events), workspace)
        )

    response_columns = named(
        key=join_key, stored="coalesce(headers, array())", payload="payload"
    )
    responses = (
        filter_without_pushdown(records, is_full_response)
        .select(*response_columns)
        .dropDuplicates(["key"])
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        skew_join(revisits, responses, ["key"])
        .withColumn("outcome", _revalidation_outcome())
        .select(
            "record_id",
            "url",
            "captured_at",
            "response_id",
            "response_at",
            "outcome",
            F.when(is_resolved, _merge_headers(updatable_headers)).alias("headers"),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first ``Name: value`` line matching lowercase ``name``, or null."""
    line = F.get(F.filter(headers, lambda header: _header_name(header) == name), 0)
    return F.btrim(F.substr(line, F.lit(len(name) + 2)), F.lit(" \t"))


def _with_latest_response(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each revisit with its latest earlier response's ``key``, or its own if unmatched."""
    is_candidate = F.expr("is_response AND url IS NOT NULL AND captured_at IS NOT NULL")
    candidate = F.when(is_candidate, F.struct("captured_at", "record_id", "own_key"))
    sort_columns = ["captured_at", "is_response", "own_key"]
    as_of_df = with_preceding_in_ranges(
        events, ["url"], sort_columns, workspace.store, last=(F.max, candidate)
    )
    return as_of_df.filter("NOT is_response").selectExpr(
        "record_id",
        "url",
        "captured_at",
        "fresh",
        "coalesce(last.own_key, own_key) AS key",
        "last.record_id AS response_id",
        "last.captured_at AS response_at",
    )


def _header_name(line: Column) -> Column:
    return F.lower(F.substring_index(line, ":", 1))


def _revalidation_outcome() -> Column:
    """Derive the outcome from ``ETag`` if both records have one, else from ``Last-Modified``."""
    revisit_etag = header_value("fresh", "etag")
    response_etag = header_value("stored", "etag")
    # A weak revisit ETag also matches a stored strong ETag with the same value, but not vice versa.
    etag_matches = (revisit_etag == response_etag) | (
        revisit_etag == F.concat(F.lit("W/"), response_etag)
    )
    last_modified_matches = header_value("fresh", "last-modified") == header_value(
        "stored", "last-modified"
    )
    outcome_map = F.expr("map(true, 'resolved', false, 'validator_mismatch')")
    outcome = F.try_element_at(
        outcome_map, F.coalesce(etag_matches, last_modified_matches)
    )
    return F.when(F.col("response_at").isNull(), "no_earlier_response").otherwise(
        F.coalesce(outcome, F.lit("no_common_validator"))
    )


def _merge_headers(updatable_headers: Sequence[str]) -> Column:
    """Drop the stored headers that the revisit updates, then append the updated headers."""
    names = [name.lower() for name in updatable_headers]
    updates = F.filter("fresh", lambda line: _header_name(line).isin(names))

    def drop_header(lines: Column, name: Column) -> Column:
        return F.filter(lines, lambda line: _header_name(line) != name)

    return F.concat(
        F.aggregate(F.transform(updates, _header_name), "stored", drop_header), updates
    )
