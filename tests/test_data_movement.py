"""Tests that jobs avoid unnecessary shuffles of full rental rows, even without broadcast joins."""

import pytest

from kerbline.analytics.fleet import double_bookings
from kerbline.changes.rentals import RentalStore
from kerbline.facts import rental_facts
from kerbline.kpis.rentals import enriched_rentals, with_pickup_location, with_vehicle
from kerbline.models.anomalies import build_anomaly_features
from kerbline.models.audits import audit_triage
from kerbline.operators import skew
from kerbline.quality.validation import load_validated_rentals
from kerbline.session import settings
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import Tables
from kerbline.streaming import loading
from kerbline.streaming.running import stream_parquet
from tests.comparing import assert_same_rows, to_tuples
from tests.samples import make_df, make_rental, update, write_tables
from tests.shuffles import (
    count_shuffled_rows,
    no_spills,
    collect_shuffles,
    shuffles_of_writes,
)

NUM_RENTALS = 6_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build synthetic, evenly distributed rentals, plus a few amendments and audited rentals."""

    def make_nth_rental(n, **overrides):
        keys = {"user_id": f"u{n % 1500}", "vehicle_id": f"v{n % 301}"}
        return make_rental(f"r{n}", n / 20, n / 20 + 1 + n % 7, **keys | overrides)

    data_dir = write_tables(
        tmp_path_factory.mktemp("even"),
        rental_transactions=map(make_nth_rental, range(NUM_RENTALS)),
        rental_updates=[
            update(n, 0, "amend", make_nth_rental(n, total_amount=1.0))
            for n in range(50)
        ],
        rental_audits=[
            make_nth_rental(NUM_RENTALS + n, audit_id=n, finding="ok")
            for n in range(20)
        ],
        users=[{"user_id": f"u{n}"} for n in range(1, 1500)],
        vehicles=[
            {"vehicle_id": f"v{n}", "vehicle_type": f"t{n % 3}"} for n in range(301)
        ],
        locations=[{"location_id": "1", "location_name": "Desk"}],
    )
    return Tables.parquet(spark, data_dir)


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_account_history_shuffles_rentals_once(spark, tables):
    # High enough to broadcast the vehicles and the price model, but not a per-account table.
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": 5_000}
    with settings(spark, broadcast_conf), shuffles_of_writes() as shuffles:
        shuffles += collect_shuffles(
            build_anomaly_features(tables.facts, tables.users, tables.vehicles)
        )
    assert count_shuffled_rows(shuffles, "rental_id") == NUM_RENTALS


def test_anomaly_features_match_with_and_without_hot_key_handling(
    spark, awkward_dir, monkeypatch
):
    inputs = Tables.parquet(spark, awkward_dir)
    args = (rental_facts(inputs.rentals), inputs.users, inputs.vehicles)
    assert skew.HotKeys.of(inputs.rentals, ["user_id"])
    features_with_hot_keys = to_tuples(build_anomaly_features(*args))
    monkeypatch.setattr(
        skew.HotKeys, "of", lambda _, columns: skew.HotKeys(columns, {})
    )
    assert_same_rows(build_anomaly_features(*args), features_with_hot_keys)


def test_triage_shuffles_only_rentals_of_audited_accounts(tables, no_broadcasts):
    with shuffles_of_writes() as shuffles:
        triage = audit_triage(
            tables.rental_audits, tables.rentals, tables.users, tables.vehicles
        )
    assert triage.count() == 20
    assert 0 < count_shuffled_rows(shuffles, "user_id") < NUM_RENTALS


def test_validation_shuffles_only_potentially_invalid_rentals(
    tables, no_broadcasts, tmp_path
):
    rentals = tables.rentals.union(tables.rentals.filter("rental_id = 'r1'"))
    dimension_tables = (tables.locations, tables.vehicles, tables.users)
    with shuffles_of_writes() as shuffles:
        validation_log = load_validated_rentals(
            rentals, *dimension_tables, str(tmp_path)
        )
    expected = [("accepted", NUM_RENTALS - 4), ("repeated_row", 1), ("unknown_user", 4)]
    assert_same_rows(validation_log.select("outcome", "row_count"), expected)
    assert count_shuffled_rows(shuffles, "rental_id") < NUM_RENTALS / 4


@pytest.mark.parametrize("rows_per_task", [100, 250_000])
def test_streaming_deduplication_shuffles_each_batch_once(
    spark, tables, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(loading, "ROWS_PER_TASK", rows_per_task)
    input_dir = f"{tmp_path}/inbox"
    table_dir = f"{tmp_path}/table"
    for predicate in ("rental_id <= 'r4'", "rental_id >= 'r4'"):
        tables.rentals.filter(predicate).write.parquet(input_dir, mode="append")
    with shuffles_of_writes() as shuffles:
        rental_stream = stream_parquet(
            spark, input_dir, "rental_transactions", files_per_batch=1
        )
        loading.store_distinct_rentals(rental_stream, table_dir).awaitTermination()
    assert_same_rows(StoredTable(spark, table_dir).read(), tables.rentals)
    assert count_shuffled_rows(shuffles, "rental_id") < 1.1 * NUM_RENTALS


def test_merge_does_not_shuffle_unchanged_rentals(
    spark, tables, no_broadcasts, tmp_path
):
    store = RentalStore(spark, str(tmp_path))
    with shuffles_of_writes() as shuffles:
        store.load_if_missing(tables.rentals)
        store.merge(tables.rental_updates)
    amount_counts = store.read().groupBy("total_amount").count()
    assert_same_rows(amount_counts, [(1.0, 50), (10.0, NUM_RENTALS - 50)])
    assert count_shuffled_rows(shuffles, "rental_id") < NUM_RENTALS / 4


def test_double_bookings_scales_partition_count_with_input_size(tables, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    with shuffles_of_writes() as shuffles:
        assert to_tuples(double_bookings(tables.facts)) == []
    assert count_shuffled_rows(shuffles, "started") == NUM_RENTALS
    assert max(shuffle.rows / shuffle.tasks for shuffle in shuffles) <= 200


def test_vehicle_join_does_not_shuffle_location_columns(tables, no_broadcasts):
    enriched_df = enriched_rentals(tables.rentals, tables.locations, tables.vehicles)
    assert (
        count_shuffled_rows(collect_shuffles(enriched_df), "location_name")
        < NUM_RENTALS / 4
    )
    expected_df = with_vehicle(
        with_pickup_location(tables.rentals, tables.locations), tables.vehicles
    )
    assert enriched_df.dtypes == expected_df.dtypes
    assert_same_rows(enriched_df, expected_df)


@pytest.mark.parametrize("compact_after", [2, 20])
def test_streaming_merge_does_not_shuffle_unchanged_rentals(
    spark, tables, no_broadcasts, tmp_path, compact_after
):
    store = RentalStore(spark, f"{tmp_path}/table")
    store.load_if_missing(tables.rentals)
    tables.rental_updates.repartition(2).write.parquet(f"{tmp_path}/inbox")
    updates = stream_parquet(
        spark, f"{tmp_path}/inbox", "rental_updates", files_per_batch=1
    )
    with shuffles_of_writes() as shuffles:
        loading.merge_rental_updates(
            updates, store, compact_after=compact_after
        ).awaitTermination()
    amount_counts = store.read().groupBy("total_amount").count()
    assert_same_rows(amount_counts, [(1.0, 50), (10.0, NUM_RENTALS - 50)])
    assert (
        count_shuffled_rows(shuffles + collect_shuffles(store.read()), "rental_id")
        < NUM_RENTALS / 4
    )


def test_streaming_merge_does_not_spill_when_task_input_exceeds_spill_threshold(
    spark, tmp_path
):
    rentals = [make_rental(f"r{n}", n % 3 * 24 * 31) for n in range(3 * NUM_RENTALS)]
    amended = [rental | {"total_amount": 1.0} for rental in rentals[:50]]
    update_rows = [update(n, 0, "amend", rental) for n, rental in enumerate(amended)]
    data_dir = write_tables(
        tmp_path / "in", rental_transactions=rentals, rental_updates=update_rows
    )
    inputs = Tables.parquet(spark, data_dir)
    store = RentalStore(spark, f"{tmp_path}/table")
    inputs.rental_updates.repartition(2).write.parquet(f"{tmp_path}/inbox")
    updates = stream_parquet(
        spark, f"{tmp_path}/inbox", "rental_updates", files_per_batch=1
    )
    with no_spills(spark, sortable_rows=1_000):
        store.load_if_missing(inputs.rentals)
        loading.merge_rental_updates(updates, store, compact_after=2).awaitTermination()
    assert store.table.snapshot.partitions.keys() == {"2024-03", "2024-04", "2024-05"}
    assert_same_rows(
        store.read(), make_df(spark, "rental_transactions", amended + rentals[50:])
    )
