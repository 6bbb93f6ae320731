"""Tests that streaming matches batch results after out-of-order batches, a crash and a restart."""

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.changes.rentals import RentalStore
from kerbline.definitions import load_query_sql
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import Tables
from kerbline.streaming import folded, loading, metrics
from kerbline.streaming.running import stream_parquet
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import (
    BASE_TIME,
    EDGE_CASE_CSV_FILES,
    EDGE_CASE_CSV_ROWS,
    make_arrow_table,
    generate_dirty_tables,
    make_landing_files,
    make_rental,
    write_files,
)

READERS = {
    metrics.keep_pickup_windows: metrics.pickup_windows,
    metrics.keep_user_sessions: metrics.user_sessions,
    metrics.keep_vehicle_positions: metrics.vehicle_positions,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input file, runs a stream to completion and reads its output."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(start, rows, table="rental_transactions"):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        start(
            stream_parquet(spark, str(input_dir), table), f"{tmp_path}/table"
        ).awaitTermination()
        return READERS.get(start, StoredTable)(spark, f"{tmp_path}/table").read()

    return ingest_batch


@pytest.fixture
def eventful_run(deliver, monkeypatch, like_a_cluster):
    """Return a helper that streams a table in three batches with an injected crash.

    The crash occurs after the second batch is written but before its checkpoint commit.
    """
    original_replace = StoredTable.replace

    def replace_and_crash(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise InterruptedError("staged crash")

    def run_with_crash(start, table="rental_transactions"):
        rows = generate_dirty_tables()[table]
        deliver(start, rows[0::3], table)
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "replace", replace_and_crash)
            with pytest.raises(StreamingQueryException, match="staged crash"):
                deliver(start, rows[1::3], table)
        return deliver(start, rows[2::3], table)

    return run_with_crash


@pytest.fixture(params=[1, 20])
def any_tidying(request, monkeypatch):
    monkeypatch.setattr(folded, "BATCHES_BEFORE_TIDYING", request.param)


@pytest.fixture(scope="module")
def facts(spark, awkward_dir):
    return Tables.parquet(spark, awkward_dir).facts.collect()


def from_epoch_seconds(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def count_and_revenue(rows):
    amounts = [row.amount for row in rows if row.amount is not None]
    return len(rows), sum(amounts) if amounts else None


def test_daily_metrics(eventful_run, awkward_dir):
    result_df = eventful_run(metrics.keep_daily_metrics)
    assert_matches_sql(result_df, awkward_dir, load_query_sql("kpis", "daily_metrics"))


def test_vehicle_type_performance(spark, eventful_run, awkward_dir):
    vehicles_df = Tables.parquet(spark, awkward_dir).vehicles
    result_df = eventful_run(
        lambda df, folder: metrics.maintain_vehicle_type_performance(
            df, vehicles_df, folder
        )
    )
    expected_sql = load_query_sql("kpis", "vehicle_type_performance")
    assert_matches_sql(result_df.drop("totals"), awkward_dir, expected_sql)


def test_distinct_rentals_deduplicates_redelivered_rows(
    eventful_run, deliver, awkward_dir
):
    eventful_run(loading.store_distinct_rentals)
    result_df = deliver(
        loading.store_distinct_rentals, generate_dirty_tables()["rental_transactions"]
    )
    assert_matches_sql(
        result_df, awkward_dir, "SELECT DISTINCT * FROM rental_transactions"
    )


@pytest.mark.parametrize("compact_after", [1, 20])
def test_rental_upsert(spark, eventful_run, awkward_dir, tmp_path, compact_after):
    def start_merge(updates_df, folder):
        store = RentalStore(spark, folder)
        store.load_if_missing(Tables.parquet(spark, awkward_dir).rentals)
        return loading.merge_rental_updates(
            updates_df, store, compact_after=compact_after
        )

    eventful_run(start_merge, "rental_updates")
    merged_df = RentalStore(spark, f"{tmp_path}/table").read()
    assert_matches_sql(
        merged_df, awkward_dir, load_query_sql("changes", "rental_upsert")
    )


def test_pickup_windows(eventful_run, facts, any_tidying):
    windows = defaultdict(list)
    for row in facts:
        if None not in (row.pickup_location, row.started):
            for offset in (0, 1800):
                windows[
                    row.pickup_location, row.started // 1800 * 1800 - offset
                ].append(row)
    expected = [
        (
            location,
            from_epoch_seconds(start),
            from_epoch_seconds(start + 3600),
            *count_and_revenue(rows),
        )
        for (location, start), rows in windows.items()
    ]
    assert_same_rows(eventful_run(metrics.keep_pickup_windows), expected)


def test_vehicle_positions(eventful_run, facts, any_tidying):
    dropoffs = defaultdict(list)
    for row in facts:
        if None not in (row.vehicle_id, row.dropoff_location, row.ended):
            dropoffs[row.vehicle_id].append(
                (from_epoch_seconds(row.ended), row.dropoff_location)
            )
    expected = [
        (vehicle, *reversed(max(rows)), len(rows)) for vehicle, rows in dropoffs.items()
    ]
    assert_same_rows(eventful_run(metrics.keep_vehicle_positions), expected)


def test_user_sessions(eventful_run, facts, any_tidying):
    sessions_by_user = defaultdict(list)
    valid_rentals = [
        row for row in facts if row.user_id is not None and (row.seconds or 0) > 0
    ]
    for row in sorted(valid_rentals, key=lambda row: row.started):
        sessions = sessions_by_user[row.user_id]
        if (
            not sessions
            or row.started > max(previous.ended for previous in sessions[-1]) + 86_400
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected = [
        (
            user,
            from_epoch_seconds(rows[0].started),
            from_epoch_seconds(max(row.ended for row in rows)),
            *count_and_revenue(rows),
        )
        for user, sessions in sessions_by_user.items()
        for rows in sessions
    ]
    assert_same_rows(eventful_run(metrics.keep_user_sessions), expected)


def test_late_rental_merges_sessions_without_rewriting_older_partitions(
    deliver, monkeypatch
):
    monkeypatch.setattr(folded, "BATCHES_BEFORE_TIDYING", 1)

    def get_march_files(sessions_df):
        return [file for file in sessions_df.inputFiles() if "2024-03" in file]

    end_of_april = 53 * 24
    rows = [
        make_rental("march"),
        make_rental("april", 1200, end_of_april - 1),
        make_rental("may", 1330, 1340),
    ]
    before_df = deliver(metrics.keep_user_sessions, rows)
    assert before_df.count() == 3
    deliver(metrics.keep_user_sessions, [make_rental("unusable", 5, 5)])
    after_df = deliver(
        metrics.keep_user_sessions, [make_rental("bridge", end_of_april + 23, 1306)]
    )

    times = [BASE_TIME + timedelta(hours=hours) for hours in (0, 1, 1200, 1340)]
    assert_same_rows(
        after_df, [("u1", *times[:2], 1, 10.0), ("u1", *times[2:], 3, 30.0)]
    )
    assert get_march_files(after_df) == get_march_files(before_df) != []


def test_each_csv_file_is_loaded_once_across_restarts(spark, awkward_dir, tmp_path):
    files = list(make_landing_files().items())
    for new_files in (files[:2], [], files[2:]):
        input_dir = write_files(tmp_path / "inbox", dict(new_files))
        loading.load_csv_rentals(
            spark, input_dir, f"{tmp_path}/table", 1
        ).awaitTermination()
    loaded_df = loading.read_loaded_rentals(spark, f"{tmp_path}/table")
    assert_matches_sql(
        loaded_df, awkward_dir, load_query_sql("quality", "landed_rentals")
    )


def test_csv_load_handles_edge_case_lines_and_respects_skip_hidden(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", EDGE_CASE_CSV_FILES)
    table_dir = f"{tmp_path}/table"
    for skip_hidden, expected in (
        (True, EDGE_CASE_CSV_ROWS[2:]),
        (False, EDGE_CASE_CSV_ROWS),
    ):
        loading.load_csv_rentals(
            spark, input_dir, table_dir, skip_hidden=skip_hidden
        ).awaitTermination()
        loaded_df = loading.read_loaded_rentals(spark, table_dir)
        assert_same_rows(
            loaded_df.select("file_path", "rental_id", "total_amount"), expected
        )


@pytest.mark.parametrize(
    "start", [loading.store_distinct_rentals, metrics.keep_daily_metrics]
)
def test_restart_fails_when_table_checkpoint_is_missing(deliver, tmp_path, start):
    deliver(start, [make_rental("first")])
    (tmp_path / "table/_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(start, [make_rental("second")])


@pytest.mark.parametrize("start", [*READERS, loading.store_distinct_rentals])
def test_late_row_is_written_without_rewriting_history(spark, deliver, tmp_path, start):
    def count_rows_by_file():
        files = (tmp_path / "table").glob("data-*/*/*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in files}

    hours = range(0, 2 * 365 * 24, 10 * 24)
    history = [
        make_rental(f"r{hour}", hour, hour + 1, vehicle_id=f"v{hour}") for hour in hours
    ]
    count_before = deliver(start, history).count()
    if start in READERS:
        READERS[start](spark, f"{tmp_path}/table").compact()
    files_before = count_rows_by_file()
    result_df = deliver(start, [make_rental("late", 100, 101)])
    rows_written = sum(
        n for file, n in count_rows_by_file().items() if file not in files_before
    )
    assert (
        rows_written
        == result_df.count() - count_before
        == (2 if start is metrics.keep_pickup_windows else 1)
    )


@pytest.mark.parametrize("files_per_batch", [None, 0, 1])
def test_stream_without_csv_files_terminates_with_empty_table(
    spark, tmp_path, files_per_batch
):
    input_dir = write_files(tmp_path / "inbox", {"notes.txt": []})
    table_dir = f"{tmp_path}/table"
    assert loading.load_csv_rentals(
        spark, input_dir, table_dir, files_per_batch
    ).awaitTermination(120)
    assert loading.read_loaded_rentals(spark, table_dir).count() == 0
