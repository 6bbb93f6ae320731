"""Graph analytics on the network of one-way rentals between locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.dimensions import with_location_join_key, location_positions
from kerbline.functions import great_circle_km, named
from kerbline.operators.communities import detect_communities
from kerbline.operators.pagerank import pagerank
from kerbline.operators.skew import skew_join
from kerbline.operators.transport import plan_greedy_transfers
from kerbline.sources.scratch import materialize


def _aggregate_routes(facts: DataFrame) -> DataFrame:
    return (
        facts.filter("pickup_location IS NOT NULL AND dropoff_location IS NOT NULL")
        .groupBy("pickup_location", "dropoff_location")
        .agg(*named(rentals="count(*)", revenue="sum(amount)"))
    )


def _build_one_way_graph(facts: DataFrame) -> DataFrame:
    routes = _aggregate_routes(facts).filter("pickup_location <> dropoff_location")
    return materialize(routes.drop("revenue").toDF("src", "dst", "weight"))


def _aggregate_node_traffic(graph: DataFrame) -> DataFrame:
    endpoints = graph.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, sent, received)"
    )
    return endpoints.groupBy("node").agg(
        *named(departures="sum(sent)", arrivals="sum(received)")
    )


def _with_distance(
    df: DataFrame, locations: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Add ``distance_km`` between two location id columns; null if either lacks coordinates."""
    joined = df
    for key in (src_col, dst_col):
        positions = with_location_join_key(location_positions(locations), key)
        joined = skew_join(
            joined, positions.withColumnRenamed("position", f"{key}_at"), [key]
        )
    distance = great_circle_km(f"{src_col}_at", f"{dst_col}_at")
    return joined.select(*df.columns, distance.alias("distance_km"))


def route_flows(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute rentals, revenue, reverse flow and distance for each pickup and drop-off pair."""
    route_keys = ("pickup_location", "dropoff_location")
    bidirectional_rentals = F.sum("rentals").over(
        Window.partitionBy(F.least(*route_keys), F.greatest(*route_keys))
    )
    forward_rentals = F.expr("IF(pickup_location = dropoff_location, 0, rentals)")
    routes = _aggregate_routes(facts).withColumn(
        "reverse_rentals", bidirectional_rentals - forward_rentals
    )
    return _with_distance(routes, locations, *route_keys)


def location_flow_rank(facts: DataFrame) -> DataFrame:
    """Compute each location's PageRank score in the graph of one-way rentals."""
    graph = _build_one_way_graph(facts)
    return (
        _aggregate_node_traffic(graph)
        .join(pagerank(graph), "node")
        .withColumnRenamed("node", "location_id")
    )


def location_service_areas(facts: DataFrame) -> DataFrame:
    """Cluster locations into service areas that mostly exchange vehicles internally.

    The area id is its smallest location id. Community detection uses only the rentals, so areas
    reflect actual fleet movement rather than geographic boundaries.
    """
    graph = _build_one_way_graph(facts)
    return (
        _aggregate_node_traffic(graph)
        .join(detect_communities(graph), "node")
        .selectExpr(
            "node AS location_id",
            "label AS area_id",
            "departures + arrivals AS one_way_rentals",
        )
    )


def fleet_rebalancing_plan(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan short-distance transfers that offset the fleet imbalance caused by one-way rentals.

    Only rentals with coordinates at both endpoints count, so surpluses and deficits sum to zero.
    """
    positions = location_positions(locations)
    routes = _aggregate_routes(facts).filter("pickup_location <> dropoff_location")
    for key in ("pickup_location", "dropoff_location"):
        geocoded_ids = with_location_join_key(positions, key).select(key)
        routes = skew_join(routes, geocoded_ids, [key], "left_semi", like=facts)
    signed_flows_sql = (
        "stack(2, pickup_location, -rentals, dropoff_location, rentals) AS (id, gain)"
    )
    balances = (
        routes.selectExpr(signed_flows_sql)
        .groupBy("id")
        .agg(F.expr("sum(gain) AS surplus"))
        .join(with_location_join_key(positions, "id"), "id")
    )
    transfers = plan_greedy_transfers(balances).toDF(
        "from_location", "to_location", "vehicles"
    )
    return _with_distance(transfers, locations, "from_location", "to_location")
