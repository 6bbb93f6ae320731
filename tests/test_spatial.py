"""Tests comparing spatial joins and transfer planning with brute-force implementations."""

import math
import random
from collections import Counter

import pytest

from kerbline.analytics import queries
from kerbline.definitions import resolve_sql_dependencies
from kerbline.operators.spatial import (
    TARGETS_PER_CELL,
    find_nearest_neighbors,
    sum_within_radius,
)
from kerbline.operators.transport import plan_greedy_transfers
from tests.comparing import assert_same_rows, to_tuples, run_sql

SITE_SCHEMA = "id int, position struct<latitude: double, longitude: double>"


def haversine_km(origin, destination):
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def plan_greedy_by_distance(positions, surplus):
    """Build a reference plan by greedily matching surplus and deficit sites, nearest pair first."""
    balance, plan = dict(surplus), []
    pairs = [(a, b) for a in balance for b in balance if balance[a] > 0 > balance[b]]
    for distance, a, b in sorted(
        (haversine_km(positions[a], positions[b]), a, b) for a, b in pairs
    ):
        if units := min(balance[a], -balance[b]):
            balance[a] -= units
            balance[b] += units
            plan.append((a, b, units, distance))
    return plan


@pytest.fixture(scope="module")
def places():
    """Return coordinates by site ID: clustered, polar, antimeridian, isolated and duplicate."""
    rng = random.Random(4)
    cluster = [(48 + rng.gauss(0, 0.1), 11 + rng.gauss(0, 0.1)) for _ in range(80)]
    polar = [(90 - rng.random() / 10, rng.uniform(-180, 180)) for _ in range(15)]
    antimeridian = [
        (rng.random() / 10, sign * (180 - rng.random() / 20)) for sign in (1, -1) * 8
    ]
    isolated = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(10)]
    return dict(enumerate([*cluster, *polar, *antimeridian, *isolated, *cluster[:3]]))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("targets_per_cell", [TARGETS_PER_CELL, 2])
def test_sum_within_radius_matches_brute_force(spark, places, targets_per_cell):
    sites_df = spark.createDataFrame(places.items(), SITE_SCHEMA).selectExpr(
        "*", "1 AS one", "id AS ids"
    )
    neighbors = {
        a: [b for b in places if haversine_km(places[a], places[b]) <= 10]
        for a in places
    }
    assert_same_rows(
        sum_within_radius(sites_df, sites_df, 10, ["one", "ids"], targets_per_cell),
        [
            (site, len(neighbor_ids), sum(neighbor_ids))
            for site, neighbor_ids in neighbors.items()
        ],
    )


def test_sum_within_radius_handles_dense_points_without_pairwise_join(spark):
    position_expr = (
        "struct(48 + id % 300 / 1e4 AS latitude, 11 + id DIV 300 / 1e4 AS longitude)"
    )
    dense_df = spark.range(90_000).selectExpr(
        "id", f"{position_expr} AS position", "1 AS one"
    )
    assert to_tuples(
        sum_within_radius(dense_df, dense_df, 10, ["one"]).groupBy("one").count()
    ) == [(90_000,) * 2]


@pytest.mark.usefixtures("like_a_cluster")
def test_nearest_neighbors_match_brute_force_at_any_distance(spark, places):
    sites_df = spark.createDataFrame(places.items(), SITE_SCHEMA)
    nearest = {
        a: min((haversine_km(places[a], places[b]), b) for b in places if b != a)
        for a in places
    }
    assert_same_rows(
        find_nearest_neighbors(sites_df, sites_df),
        [(a, b, distance) for a, (distance, b) in nearest.items()],
    )


def test_nearest_neighbors_include_antipode_and_omit_unmatched_point(spark):
    sites_df = spark.createDataFrame([(1, (0.0, 0.0)), (2, (0.0, 180.0))], SITE_SCHEMA)
    assert_same_rows(
        find_nearest_neighbors(sites_df, sites_df.filter("id = 2")),
        [(1, 2, 6371 * math.pi)],
    )


def test_greedy_transfers_match_reference_plan(spark, places):
    rng = random.Random(6)
    surplus = {site: rng.randint(-6, 6) for site in places}
    surplus[0] -= sum(surplus.values())
    rows = [(site, position, surplus[site]) for site, position in places.items()]
    sites_df = spark.createDataFrame(rows, f"{SITE_SCHEMA}, surplus bigint")
    expected = [transfer[:3] for transfer in plan_greedy_by_distance(places, surplus)]
    assert_same_rows(plan_greedy_transfers(sites_df), expected)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_rebalancing_plan_balances_all_locations_and_matches_greedy_cost(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    positions_sql = resolve_sql_dependencies(
        "SELECT location_id, degrees(lat), degrees(lon) FROM positions"
    )
    coords = {
        site: (lat, lon)
        for site, lat, lon in to_tuples(run_sql(data_dir, positions_sql))
    }
    surplus = Counter()
    routes_sql = "SELECT pickup_location, dropoff_location FROM rental_transactions"
    for pickup, dropoff in to_tuples(run_sql(data_dir, routes_sql)):
        if str(pickup) in coords and str(dropoff) in coords:
            surplus[pickup] -= 1
            surplus[dropoff] += 1
    positions = {site: coords[str(site)] for site in surplus}
    expected_cost = sum(
        units * distance
        for *_, units, distance in plan_greedy_by_distance(positions, surplus)
    )

    plan = to_tuples(queries.fleet_rebalancing_plan(spark, data_dir))
    assert sum(units * distance for *_, units, distance in plan) == pytest.approx(
        expected_cost
    )
    for origin, destination, units, _ in plan:
        assert surplus[origin] >= units > 0
        surplus[origin] -= units
        surplus[destination] += units
    assert not any(surplus.values())
