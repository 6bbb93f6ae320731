"""Tests that merges are idempotent, handle out-of-order updates and recover from interruption."""

import pytest

from kerbline.changes import queries
from kerbline.changes.daily import DailyMetricsStore
from kerbline.changes.inventory import merge_inventory
from kerbline.changes.rentals import RentalStore
from kerbline.definitions import load_query_sql
from kerbline.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import make_df, make_rental, update

APRIL, MAY = 24 * 30, 24 * 60


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        make_rental("a"),
        make_rental("a"),
        make_rental("b", APRIL),
        make_rental("c", MAY),
        make_rental(None, MAY),
    ]
    store = RentalStore(spark, str(tmp_path / "rentals"))
    store.load_if_missing(make_df(spark, "rental_transactions", rows))
    return store


def messages(spark, *rows):
    return make_df(spark, "rental_updates", rows)


def stop(*_):
    raise InterruptedError


def test_merge_moves_rental_between_partitions_without_rewriting_others(spark, store):
    may_files = store.table.read(["2024-05"]).inputFiles()
    store.merge(
        messages(
            spark, update(1, 0, "amend", make_rental("a", APRIL, total_amount=None))
        )
    )
    assert store.table.snapshot.partitions.keys() == {"2024-04", "2024-05"}
    april_df = store.table.read(["2024-04"]).select("rental_id", "total_amount")
    assert_same_rows(april_df, [("a", None), ("b", 10.0)])
    assert store.table.read(["2024-05"]).inputFiles() == may_files


def test_appended_changes_are_immediately_visible_without_partition_rewrite(
    spark, store
):
    original_files = set(store.table.read().inputFiles())
    store.add(messages(spark, update(1, 0, "cancel", {"rental_id": "a"})))
    assert original_files < set(store.table.read().inputFiles())
    assert_same_rows(store.read().select("rental_id"), [("b",), ("c",), (None,)])


@pytest.mark.parametrize("first", [RentalStore.add, RentalStore.merge])
@pytest.mark.parametrize("second", [RentalStore.add, RentalStore.merge])
def test_stale_update_does_not_restore_cancelled_rental(spark, store, first, second):
    first(store, messages(spark, update(1, 5, "Cancel", {"rental_id": "a"})))
    second(store, messages(spark, update(2, 4, "amend", make_rental("a"))))
    assert_same_rows(store.read().select("rental_id"), [("b",), ("c",), (None,)])


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    queries.rental_upsert(spark, awkward_dir, str(tmp_path))
    rerun_df = queries.rental_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        rerun_df, awkward_dir, load_query_sql("changes", "rental_upsert")
    )


def test_retry_completes_refresh_interrupted_between_table_writes(
    spark, store, tmp_path, monkeypatch
):
    store.merge(messages(spark, update(1, 9, "cancel", {"rental_id": "c"})))
    daily_store = DailyMetricsStore(spark, str(tmp_path / "daily"), store)
    daily_store.publish()
    late_updates = messages(
        spark,
        update(2, 1, "amend", make_rental("a", APRIL)),
        update(3, 1, "amend", make_rental("c", APRIL)),
    )
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(store.table, "replace", stop)
        daily_store.refresh(late_updates)

    daily_store.refresh(late_updates)
    assert_same_rows(
        daily_store.table.read(),
        [("2024-04-08", 2, 20.0, 10.0, True), ("2024-05-08", 0, 10.0, 10.0, False)],
    )
    april_df = store.read().filter("rental_start_time LIKE '2024-04%'")
    assert_same_rows(april_df.select("rental_id"), [("a",), ("b",)])


def test_incremental_and_replayed_inventory_merges_match_single_merge(
    spark, awkward_dir, tmp_path
):
    tables = Tables.parquet(spark, awkward_dir)
    for predicate in ("active <=> 1", "NOT active <=> 1", "true"):
        updates = tables.vehicle_updates.filter(predicate)
        inventory = merge_inventory(spark, str(tmp_path), tables.vehicles, updates)
    assert_matches_sql(
        inventory, awkward_dir, load_query_sql("changes", "vehicle_inventory_upsert")
    )
