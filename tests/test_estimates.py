"""Tests for sketch-based estimates against exact results, on groups that exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest

from kerbline.analytics import estimates, queries
from kerbline.definitions import resolve_sql_dependencies
from kerbline.sources.tables import Tables
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.samples import make_rental, write_tables

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["crowded", "awkward", "empty"], indirect=True
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    def make_user_id(index):
        frequent_user_ids = (
            f"regular{period}" for period in (7, 401, 449, 1201) if index % period == 1
        )
        return next(frequent_user_ids, f"u{index % 50_021}")

    rows = [
        make_rental(
            "r",
            start=index % 1201,
            user_id=make_user_id(index),
            vehicle_id=f"v{index % 9001}",
            pickup_location=min(index % 5, 2),
            total_amount=(index * 7919 % 20_011) ** 2 / 1000,
        )
        for index in range(90_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), rental_transactions=rows)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_values(data_dir, sql):
    return {
        key: values
        for key, *values in to_tuples(run_sql(data_dir, resolve_sql_dependencies(sql)))
    }


def assert_close_counts(result, expected):
    estimated = {key: values for key, *values in to_tuples(result)}
    assert estimated.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert estimated[key] == [
            row_count,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        ]


@parametrize_datasets
def test_distinct_vehicle_and_user_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT pickup_location, count(*), count(DISTINCT vehicle_id), count(DISTINCT user_id)
        FROM facts GROUP BY ALL
    """
    assert_close_counts(
        queries.approx_location_uniques(spark, data_dir),
        query_exact_values(data_dir, sql),
    )


@parametrize_datasets
def test_rolling_active_user_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        WITH visits AS (FROM facts WHERE user_id IS NOT NULL AND started IS NOT NULL)
        SELECT
            today,
            count(*) FILTER (start_day = today),
            count(DISTINCT user_id) FILTER (start_day = today),
            count(DISTINCT user_id) FILTER (start_day > today - 7),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT start_day AS today FROM visits)
        JOIN visits ON start_day BETWEEN today - 29 AND today
        GROUP BY today
    """
    result = queries.approx_rolling_active_users(spark, data_dir)
    assert_close_counts(result, query_exact_values(data_dir, sql))


@pytest.mark.parametrize(
    "estimate",
    [estimates.approx_location_uniques, estimates.approx_rolling_active_users],
)
def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark, crowded_dir, estimate
):
    facts = Tables.parquet(spark, crowded_dir).facts
    duplicated_facts = facts.union(facts).repartition(5)
    assert_same_rows(
        estimate(duplicated_facts).drop("rentals"), estimate(facts).drop("rentals")
    )


@parametrize_datasets
def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = "SELECT pickup_location, list(amount ORDER BY amount) FROM facts WHERE amount NOT NULL"
    expected = query_exact_values(data_dir, f"{sql} GROUP BY ALL")
    result = to_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (key, len(values)) for key, (values,) in expected.items()
    }
    for location, count, *quantiles in result:
        (amounts,), tolerance = expected[location], 0.001 * count + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


@parametrize_datasets
@pytest.mark.parametrize("partitions", [1, 70])
def test_frequent_users_includes_all_heavy_hitters_and_excludes_rare_users(
    spark, data_dir, partitions
):
    expected = query_exact_values(
        data_dir,
        "SELECT user_id, count(*) FROM facts WHERE user_id NOT NULL GROUP BY 1",
    )
    total = sum(count for (count,) in expected.values())
    facts = Tables.parquet(spark, data_dir).facts.repartition(partitions)
    result = to_tuples(estimates.approx_frequent_users(facts))
    frequent_users = {
        user for user, (count,) in expected.items() if count >= 0.002 * total
    }
    assert frequent_users <= {user for user, *_ in result}
    for user, estimate, reported_total in result:
        assert expected[user][0] >= 0.001 * total
        assert abs(estimate - expected[user][0]) <= 0.0005 * total
        assert reported_total == total
