"""Exact single-linkage clustering of geographic points, avoiding all-pairs comparisons in dense areas.

Points are indexed in a 3D grid, which has no discontinuity at the antimeridian or the poles. Cells
are small enough that all points in a cell are linked, so only links between cells need to be found.
Two neighbouring cells are linked if any pair of their points is. Bounding boxes and a small sample of
points from each cell resolve nearly all pairs. Unresolved pairs are subdivided into smaller boxes and
compared again until none remain.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate, count_by, top_per_group
from tillstream.operators.components import connected_components
from tillstream.operators.skew import join_lookup
from tillstream.storage import checkpoint_dataframe

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Linkage distance in cell widths: longer than a cell's diagonal, but too short to span two full cells.
_RADIUS_IN_CELLS = 1.75
# Number of subdivisions of a box along each axis at each level.
_SUBDIVISIONS = 4
# Coordinates are quantized to this fraction of a cell so that subdivision terminates at single positions.
_RESOLUTION = 2.0**-36


def _cartesian_coordinates(radius_km: float) -> dict[str, Column]:
    """Convert the ``latitude`` and ``longitude`` columns to Cartesian coordinates in cell widths."""
    globe_radius = _RADIUS_IN_CELLS / (2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)))
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return {
        axis: F.rint(coord * (globe_radius / _RESOLUTION)) * _RESOLUTION
        for axis, coord in zip(_AXES, unit_vector)
    }


def _box_key(level: int) -> Column:
    """Return the key of the box containing a position at ``level``. Level 0 boxes are the grid cells."""
    return F.array(
        *[F.floor(F.col(axis) * float(_SUBDIVISIONS**level)) for axis in _AXES]
    )


def _neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return each unordered pair of occupied cells that may be within the linkage distance."""
    offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    offset = F.explode(
        F.expr(f"array({', '.join(f'array{offset}' for offset in offsets)})")
    )
    left = cells.select(
        F.col("cell_id").alias("cell_a"),
        F.col("cell").alias("box_a"),
        offset.alias("step"),
    )
    right = cells.select(F.col("cell_id").alias("cell_b"), F.col("cell").alias("box_b"))
    neighbour_key = F.array(
        *[F.col("box_a")[axis] + F.col("step")[axis] for axis in range(3)]
    )
    return left.withColumn("box_b", neighbour_key).drop("step").join(right, "box_b")


def _summarize_boxes(positions: DataFrame, level: int, probes: int) -> DataFrame:
    """Return each box's bounds, a sample of up to ``probes`` positions, and whether the sample is exhaustive."""
    binned = positions.withColumn("box", _box_key(level))
    bounds = aggregate(
        binned,
        ["box"],
        is_whole=F.count("*") <= probes,
        low=F.struct(*[F.min(axis).alias(axis) for axis in _AXES]),
        high=F.struct(*[F.max(axis).alias(axis) for axis in _AXES]),
    )
    samples = top_per_group(binned, ["box"], [F.xxhash64(*_AXES)], probes)
    return bounds.join(
        aggregate(samples, ["box"], probes=F.collect_list(F.struct(*_AXES))), "box"
    ).select("box", F.struct("is_whole", "low", "high", "probes").alias("summary"))


def _is_within_radius(deltas: list[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= _RADIUS_IN_CELLS**2


def _compare_boxes(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return box pairs that are ``linked`` or still unresolved, pruning those known to be out of range."""
    a, b = F.col("a"), F.col("b")
    is_linked = F.exists(
        a.probes,
        lambda p: F.exists(
            b.probes, lambda q: _is_within_radius([p[axis] - q[axis] for axis in _AXES])
        ),
    )
    gaps = [
        F.greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0))
        for axis in _AXES
    ]
    return (
        pairs.join(summaries.toDF("box_a", "a"), "box_a")
        .join(summaries.toDF("box_b", "b"), "box_b")
        .where(_is_within_radius(gaps))
        .withColumn("linked", is_linked)
        .where("linked OR NOT (a.is_whole AND b.is_whole)")
        .drop("a", "b")
    )


def _subdivide_pairs(pairs: DataFrame, positions: DataFrame, level: int) -> DataFrame:
    """Expand each box pair into all pairs of their occupied child boxes."""
    child_boxes = positions.select(_box_key(level), _box_key(level + 1)).distinct()
    for side in ("box_a", "box_b"):
        pairs = (
            pairs.join(child_boxes.toDF(side, "part"), side)
            .drop(side)
            .withColumnRenamed("part", side)
        )
    return pairs


def _find_linked_cells(
    cells: DataFrame, positions: DataFrame, probes: int
) -> DataFrame:
    edges = []
    pairs = _neighbouring_cells(cells)
    for level in itertools.count():
        compared = checkpoint_dataframe(
            _compare_boxes(pairs, _summarize_boxes(positions, level, probes))
        )
        edges.append(compared.where("linked").select("cell_a", "cell_b"))
        unresolved = compared.where("NOT linked").join(
            edges[-1], ["cell_a", "cell_b"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        boxes = unresolved.select(
            F.explode(F.array("box_a", "box_b")).alias("box")
        ).distinct()
        positions = checkpoint_dataframe(
            join_lookup(
                positions.withColumn("box", _box_key(level)), boxes, ["box"]
            ).drop("box")
        )
        pairs = _subdivide_pairs(unresolved, positions, level)


def cluster_by_proximity(
    points: DataFrame, id_column: str, radius_km: float, probes: int = 16
) -> DataFrame:
    """Add ``cluster_id`` (the minimum ID in the point's cluster) and ``cluster_size``.

    IDs must be unique. ``probes`` controls the amount of work per level and does not affect the result.
    """
    indexed = checkpoint_dataframe(
        points.withColumns(_cartesian_coordinates(radius_km)).withColumn(
            "cell", _box_key(0)
        )
    )
    cells = checkpoint_dataframe(aggregate(indexed, ["cell"], cell_id=F.min(id_column)))
    edges = _find_linked_cells(cells, indexed.select(*_AXES).distinct(), probes)
    components = connected_components(edges, "cell_a", "cell_b").withColumnRenamed(
        "node", "cell_id"
    )
    labelled = cells.join(components, "cell_id", "left").withColumn(
        "cluster_id", F.coalesce("component", "cell_id")
    )
    members = join_lookup(indexed, labelled.select("cell", "cluster_id"), ["cell"])
    with_sizes = join_lookup(
        members, count_by(members, ["cluster_id"], "cluster_size"), ["cluster_id"]
    )
    return with_sizes.select(*points.columns, "cluster_id", "cluster_size")
