"""Test KPI results against six hand-checkable rentals, and verify their query plans."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from kerbline.analytics import queries as analytics
from kerbline.changes import queries as changes
from kerbline.facts import rental_facts
from kerbline.kpis import adhoc, published, queries, questions, summaries
from kerbline.sources.catalog import DEFAULT_DATABASE
from kerbline.sources.tables import Tables
from tests.comparing import assert_same_rows, to_tuples
from tests.samples import timestamp_at, make_df, make_rental, write_tables

COLUMNS = ("user_id", "vehicle_id", "pickup_location", "total_amount")


def hire(rental_id, start, end, *values):
    return make_rental(rental_id, start, end, **dict(zip(COLUMNS, values, strict=True)))


@pytest.fixture(scope="module")
def six_rentals(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("six"),
        rental_transactions=[
            hire("r1", 8, 10, "u1", "v1", 1, 100.0),
            hire("r2", 9, 12, "u1", "v1", 1, 50.0),
            hire("r3", 23.5, 25, "u2", "v2", 2, 150.0),
            hire(None, 34, 33, "u2", "v2", 2, None),
            hire("r5", 0, 36, "u9", "v9", 9, 30.0) | {"rental_start_time": "n/a"},
            hire("r6", 36, 40, "u1", "v2", None, 20.0),
        ],
        locations=[
            {
                "location_id": "1",
                "location_name": "Harbor",
                "city": "Alton",
                "state": "AA",
            },
            {
                "location_id": "2",
                "location_name": "Airport",
                "city": "Brill",
                "state": "AA",
            },
            {
                "location_id": "3",
                "location_name": "Depot",
                "city": "Corby",
                "state": "BB",
            },
        ],
        vehicles=[
            {"vehicle_id": "v1", "brand": "Acme", "vehicle_type": "sedan"},
            {"vehicle_id": "v2", "brand": "Bolt", "vehicle_type": "van"},
            {"vehicle_id": "v3", "brand": "Acme", "vehicle_type": "van"},
        ],
        users=[
            {"user_id": "u1", "first_name": "A", "creation_date": date(2024, 1, 31)},
            {"user_id": "u2", "first_name": "B", "creation_date": date(2024, 3, 1)},
            {"user_id": "u3", "first_name": "C", "creation_date": date(2024, 1, 1)},
        ],
        vehicle_updates=[
            {
                "vehicle_id": "v1",
                "last_update_timestamp": timestamp_at(hour),
                "active": active,
            }
            for hour, active in ((1, 1), (2, 0), (2, 1), (3, 0), (4, 0))
        ],
    )


EXPECTED_KPI_ROWS = {
    queries.location_performance: [
        ("1", "Harbor", "Alton", "AA", 150.0, 2, 75.0, 100.0, 50.0, 1),
        ("2", "Airport", "Brill", "AA", 150.0, 1, 150.0, 150.0, 150.0, 1),
        ("9", None, None, None, 30.0, 1, 30.0, 30.0, 30.0, 1),
        (None, None, None, None, 20.0, 1, 20.0, 20.0, 20.0, 1),
    ],
    queries.vehicle_type_performance: [
        ("sedan", 2.5, 3.0, 2.0, 150.0, 2, 75.0),
        ("van", 1.5, 4.0, -1.0, 170.0, 2, 85.0),
        (None, None, None, None, 30.0, 1, 30.0),
    ],
    queries.top_vehicles: [
        ("sedan", "Acme", 2, 150.0),
        ("van", "Bolt", 2, 170.0),
        (None, None, 1, 30.0),
    ],
    queries.daily_metrics: [
        (None, 1, 30.0, 30.0, 30.0, 30.0, None),
        ("2024-03-09", 3, 300.0, 100.0, 150.0, 50.0, 6.5),
        ("2024-03-10", 1, 20.0, 20.0, 20.0, 20.0, 3.0),
    ],
    queries.avg_transaction_value: [(70.0, 20.0, 150.0, 5, 350.0)],
    queries.sql_top_location: [("Harbor", "Alton", "AA", 150.0)],
    queries.sql_top_vehicle_type: [("sedan", 2)],
    queries.sql_top_users: [
        ("u1", "A", None, None, 170.0),
        ("u2", "B", None, None, 150.0),
        ("u9", None, None, None, 30.0),
    ],
    analytics.vehicle_utilization: [
        ("sedan", 1, 4.0, 0.125),
        ("van", 2, 5.5, 0.0859375),
    ],
    analytics.double_bookings: [("v1", "r1", "r2", 3600)],
    analytics.user_cohort_retention: [
        ("2024-01", 2, 2, 1, 0.5, 170.0),
        ("2024-03", 0, 1, 1, 1.0, 150.0),
    ],
    analytics.user_rfm_scores: [
        ("u1", 0, 3, 170.0, 1, 3, 3),
        ("u2", 0, 2, 150.0, 1, 1, 1),
    ],
    analytics.revenue_concentration: [
        (34, 1, 170.0, 170.0, 170 / 350),
        (67, 1, 150.0, 150.0, 320 / 350),
        (100, 1, 30.0, 30.0, 1.0),
    ],
    analytics.daily_prorated_revenue: [
        (date(2024, 3, 9), 3, 5.5, 200.0),
        (date(2024, 3, 10), 2, 5.0, 120.0),
    ],
    analytics.vehicle_turnaround: [("v1", 2, 0.0, 0.0, 1), ("v2", 2, 11.0, 11.0, 0)],
    changes.vehicle_status_history: [
        ("v1", datetime(2024, 3, 9, 1), datetime(2024, 3, 9, 3), 1, False),
        ("v1", datetime(2024, 3, 9, 3), None, 0, True),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_KPI_ROWS, ids=lambda query: query.__name__)
def test_kpis_match_hand_calculated_results(spark, six_rentals, query):
    assert_same_rows(query(spark, six_rentals), EXPECTED_KPI_ROWS[query])


def test_days_are_sorted_by_revenue_descending(spark, six_rentals):
    expected = [("2024-03-09", 300.0), (None, 30.0), ("2024-03-10", 20.0)]
    assert to_tuples(adhoc.days_by_revenue(spark, six_rentals)) == expected


def test_revenues_equal_to_the_cent_share_a_rank(spark):
    revenues = [(0.1 + 0.2,), (0.3,), (0.31,), (-5.0,), (None,), (None,)]
    ranked_df = published.with_revenue_rank(
        spark.createDataFrame(revenues, "total_revenue double")
    )
    assert sorted(rank for _, rank in to_tuples(ranked_df)) == [1, 2, 2, 4, 5, 5]


def test_decimal_amounts_are_null_on_overflow_and_mean_rounds_half_up(spark):
    amounts = {
        1: [0.01, 0.02],
        2: [-0.01, -0.02],
        3: [9e15, 9e15],
        4: [1e300, 5.0],
        5: [2e8],
    }
    rows = [
        make_rental("r", pickup_location=location, total_amount=amount)
        for location, location_amounts in amounts.items()
        for amount in location_amounts
    ]
    facts_df = rental_facts(make_df(spark, "rental_transactions", rows))
    assert_same_rows(
        summaries.location_performance_typed(facts_df).drop(
            "transaction_count", "utilization_rate"
        ),
        [
            (1, Decimal("0.03"), Decimal("0.02")),
            (2, Decimal("-0.03"), Decimal("-0.02")),
            (3, None, None),
            (4, None, None),
            (5, Decimal("200000000.00"), None),
        ],
    )


def test_count_raises_on_int32_overflow(spark):
    with pytest.raises(Exception, match="does not fit"):
        spark.sql(
            f"SELECT {summaries.INT_COUNT} FROM VALUES ({2**31}) totals(rentals)"
        ).collect()


def test_location_performance_prunes_time_and_user_columns(spark, six_rentals, capsys):
    tables = Tables.parquet(spark, six_rentals)
    published.location_performance(tables.totals, tables.locations).explain("formatted")
    schema = "struct<rental_id:string,vehicle_id:string,pickup_location:int,total_amount:double>"
    assert f"ReadSchema: {schema}" in capsys.readouterr().out


def test_top_users_query_avoids_global_sort(spark, six_rentals, capsys):
    queries.sql_top_users(spark, six_rentals)
    spark.sql(questions.TOP_USERS.sql(DEFAULT_DATABASE)).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_top_vehicles_per_location_applies_limit_before_shuffle(
    spark, six_rentals, capsys
):
    analytics.top_vehicles_per_location(spark, six_rentals).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
