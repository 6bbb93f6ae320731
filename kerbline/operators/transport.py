"""Greedy matching of supply and demand between sites, closest pair first.

Pairs are processed in increasing distance bands, each limited to the sites that are still
unbalanced. Within a band, a pair is guaranteed the units that its sender and receiver would have
left even if all their closer pairs got their maximum allocation. Repeatedly allocating these units
to all pairs in parallel gives exactly the same plan as the sequential greedy algorithm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.spatial import join_within_radius
from kerbline.operators.stacking import union_all
from kerbline.sources.scratch import Workspace, materialize

# The last band covers the whole Earth.
BANDS_KM = [4**power for power in range(9)]
MOVES_PER_JOB = 4
OPEN_PAIR_CONDITION = "spare > 0 AND lacking > 0"
CLOSER_PAIRS_WINDOW = "ORDER BY distance_km, sender, receiver ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def plan_greedy_transfers(sites: DataFrame) -> DataFrame:
    """Return the transfers (``sender``, ``receiver``, ``units``) that bring every surplus to 0.

    ``sites`` must have ``id``, ``position`` and a ``surplus`` column that sums to 0. Distance ties
    are broken by smallest sender id, then smallest receiver id.
    """
    with Workspace() as workspace:
        sites = workspace.store(
            sites.filter("surplus <> 0").select("id", "position", "surplus")
        )
        transfers = []
        for radius_km in BANDS_KM:
            transfers.append(_match_within_band(sites, radius_km, workspace))
            sites = workspace.store(_get_unbalanced_sites(sites, transfers[-1]), sites)
            if sites.isEmpty():
                return materialize(union_all(transfers))
    raise ValueError("The surpluses do not add up to 0")


def _match_within_band(
    sites: DataFrame, radius_km: float, workspace: Workspace
) -> DataFrame:
    """Allocate transfers until no remaining supply is within ``radius_km`` of unmet demand."""
    candidates = join_within_radius(
        sites.filter("surplus > 0"), sites.filter("surplus < 0"), radius_km
    )
    pair_cols = named(
        sender="id", receiver="target.id", spare="surplus", lacking="-target.surplus"
    )
    pairs = workspace.store(
        candidates.select(*pair_cols, "distance_km", *named(units="0L"))
    )
    while not pairs.filter(OPEN_PAIR_CONDITION).isEmpty():
        next_pairs = pairs
        for _ in range(MOVES_PER_JOB):
            next_pairs = _allocate_guaranteed_units(next_pairs)
        pairs = workspace.store(next_pairs, pairs)
    return pairs.select("sender", "receiver", "units")


def _allocate_guaranteed_units(pairs: DataFrame) -> DataFrame:
    """Run one allocation round, dropping exhausted pairs that have no allocated units."""
    reserved_sql = f"coalesce(sum(least(spare, lacking)) OVER (PARTITION BY {{}} {CLOSER_PAIRS_WINDOW}), 0)".format
    return (
        pairs.withColumn("offered", F.expr(f"spare - {reserved_sql('sender')}"))
        .withColumn(
            "sure",
            F.expr(
                f"greatest(least(offered, lacking - {reserved_sql('receiver')}), 0)"
            ),
        )
        .withColumn(
            "lacking", F.expr("lacking - sum(sure) OVER (PARTITION BY receiver)")
        )
        .withColumn("spare", F.expr("spare - sum(sure) OVER (PARTITION BY sender)"))
        .withColumn("units", F.expr("units + sure"))
        .filter(f"units > 0 OR {OPEN_PAIR_CONDITION}")
        .drop("offered", "sure")
    )


def _get_unbalanced_sites(sites: DataFrame, transfers: DataFrame) -> DataFrame:
    deltas = transfers.selectExpr(
        "stack(2, sender, -units, receiver, units) AS (id, change)"
    )
    return (
        sites.join(
            deltas.groupBy("id").agg(F.expr("sum(change) AS change")), "id", "left"
        )
        .selectExpr("id", "position", "surplus + coalesce(change, 0) AS surplus")
        .filter("surplus <> 0")
    )
