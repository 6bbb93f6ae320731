"""Geospatial radius and nearest-neighbor queries, implemented as equi-joins on grid cells.

Points have an ``id`` and a ``position``. Cells are 3D cubes, ``4 ** level`` kilometres wide.
Regions with a higher density of targets are searched at a finer grid level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import great_circle_km, named, space_coordinates
from kerbline.functions.geo import EARTH_RADIUS_KM
from kerbline.operators.skew import skew_join
from kerbline.operators.stacking import union_all
from kerbline.sources.scratch import materialize

# Cell sizes range from about one metre to the size of the whole Earth.
LEVELS = range(-5, 8)
AXES = ("x", "y", "z")
CELL_KEYS = ("level", *AXES)
TARGETS_PER_CELL = 256
TOLERANCE_KM = 1e-6


def sum_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    sum_cols: Sequence[str],
    max_targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Compute exact sums of ``sum_cols`` over targets within ``radius_km``, per point ``id``.

    Points with no targets in range are omitted. Points are joined to individual targets only in
    sparse cells. Dense cells are subdivided: subcells fully inside the radius contribute one
    pre-aggregated row, and only those on the boundary are searched further.
    """
    level = math.ceil(math.log(radius_km, 4))
    searches = points.select(
        "id", "position", *named(radius=F.lit(radius_km), level=F.lit(level))
    )
    probes = _explode_search_cells(searches)
    targets = targets.select("position", *sum_cols)
    matches = []
    while level > LEVELS[0]:
        indexed = _assign_cells(targets, [level])
        dense_cells = (
            indexed.groupBy(*CELL_KEYS)
            .count()
            .filter(F.col("count") > max_targets_per_cell)
        )
        if dense_cells.isEmpty():
            break
        sparse_targets = skew_join(indexed, dense_cells, CELL_KEYS, "left_anti").select(
            *targets.columns
        )
        matches.append(_join_nearby_targets(probes, sparse_targets, [level]))
        targets = materialize(
            skew_join(indexed, dense_cells, CELL_KEYS, "left_semi").select(
                *targets.columns
            )
        )
        level -= 1
        refined_probes = materialize(_refine_probes(probes, targets, level, sum_cols))
        matches.append(refined_probes.filter("is_whole"))
        probes = refined_probes.filter("NOT is_whole").drop("is_whole", "target")
    matches.append(_join_nearby_targets(probes, targets, [level]))
    partial_sums = union_all(
        df.select("id", *[f"target.{name}" for name in sum_cols]) for df in matches
    )
    return partial_sums.groupBy("id").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def join_within_radius(
    points: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join points to all targets within ``radius_km``, adding ``target`` and ``distance_km``."""
    level = math.ceil(math.log(radius_km, 4))
    searches = points.select("*", *named(radius=F.lit(radius_km), level=F.lit(level)))
    matches = _join_nearby_targets(_explode_search_cells(searches), targets, [level])
    return matches.select(*points.columns, "target", "distance_km")


def find_nearest_neighbors(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each point's nearest target with a different id.

    Returns ``id``, ``nearest_id`` and ``nearest_km``. Results are exact at any distance, ties are
    broken by smallest id, and points with no other target are omitted. Any target in the same cell
    as a point gives an upper bound on the nearest distance, which is used as the search radius.
    """
    points = points.select("id", "position")
    targets = targets.select("id", "position")
    cell_representatives = (
        _assign_cells(targets, LEVELS)
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr(
                "array(min(struct(id, position)), max(struct(id, position))) AS witnesses"
            )
        )
    )
    search_level_sql = (
        f"int(least(greatest(ceil(log(4, radius)), {LEVELS[0]}), {LEVELS[-1]}))"
    )
    searches = (
        skew_join(
            _assign_cells(points, LEVELS), cell_representatives, CELL_KEYS, "inner"
        )
        .select("id", "position", F.explode("witnesses").alias("witness"))
        .filter("witness.id <> id")
        .groupBy("id", "position")
        .agg(
            F.min(great_circle_km("position", "witness.position") + TOLERANCE_KM).alias(
                "radius"
            )
        )
        .withColumn("level", F.expr(search_level_sql))
    )
    return (
        _join_nearby_targets(_explode_search_cells(searches), targets, LEVELS)
        .filter("target.id <> id")
        .groupBy("id")
        .agg(F.expr("min(struct(distance_km, target.id)) AS best"))
        .selectExpr("id", "best.id AS nearest_id", "best.distance_km AS nearest_km")
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate}) / pow(4, level))"


def _assign_cells(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each row by grid level and add the indices of the cell that contains it."""
    with_coords = df.select(
        "*",
        *named(space=space_coordinates("position"), level=F.explode(F.lit([*levels]))),
    )
    return with_coords.select(
        "*", *named(**{axis: _cell_index_sql(f"space.{axis}") for axis in AXES})
    )


def _explode_search_cells(searches: DataFrame) -> DataFrame:
    """Explode each search into one probe per cell at its ``level`` that may be in ``radius``."""
    probes = searches.withColumn("space", space_coordinates("position"))
    for axis in AXES:
        low, high = (
            _cell_index_sql(f"space.{axis} {sign} (radius + {TOLERANCE_KM})")
            for sign in "-+"
        )
        probes = probes.withColumn(axis, F.expr(f"explode(sequence({low}, {high}))"))
    return probes


def _join_nearby_targets(
    probes: DataFrame, targets: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Join each probe to every ``target`` in the same cell that is within its radius."""
    indexed = _assign_cells(targets, levels).select(
        *CELL_KEYS, F.struct(*targets.columns).alias("target")
    )
    return (
        skew_join(probes, indexed, CELL_KEYS, "inner")
        .withColumn("distance_km", great_circle_km("position", "target.position"))
        .filter("distance_km <= radius")
    )


def _refine_probes(
    probes: DataFrame, targets: DataFrame, level: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Refine probes to the non-empty subcells at ``level``, with the subcell sums as ``target``."""
    subcells = (
        _assign_cells(targets, [level])
        .groupBy(F.struct(*CELL_KEYS).alias("finer"))
        .agg(F.struct(*[F.sum(name).alias(name) for name in sum_cols]).alias("target"))
        .selectExpr(
            "*", "finer.level + 1 AS level", *[f"finer.{a} DIV 4 AS {a}" for a in AXES]
        )
    )
    width = 4.0**level
    center_offsets = [
        f"abs(space.{axis} - (finer.{axis} + 0.5D) * {width}D)" for axis in AXES
    ]
    min_dist_sq = " + ".join(
        f"pow(greatest({offset} - {width / 2}D, 0), 2)" for offset in center_offsets
    )
    max_dist_sq = " + ".join(
        f"pow({offset} + {width / 2}D, 2)" for offset in center_offsets
    )
    chord = f"2 * {EARTH_RADIUS_KM} * sin(least(double(radius) / {EARTH_RADIUS_KM}, pi()) / 2)"
    return (
        skew_join(probes, subcells, CELL_KEYS, "inner")
        .filter(f"sqrt({min_dist_sq}) <= {chord} + {TOLERANCE_KM}")
        .withColumn(
            "is_whole", F.expr(f"sqrt({max_dist_sq}) < {chord} - {TOLERANCE_KM}")
        )
        .select("id", "position", "radius", "space", "finer.*", "target", "is_whole")
    )
