"""Density-based hot spots of any shape, using grid DBSCAN (Gan and Tao, "DBSCAN Revisited", 2015).

Any two points in a grid cell are neighbours, so in a dense cell all points are core and belong to
one hot spot. Only the few points in sparse cells need a neighbour search. Connectivity between core
cells is tested using a representative point and a bounding box for each, subdividing only while a
pair is unresolved. This avoids pairwise point comparisons in dense regions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.operators.components import weak_components
from linkfield.operators.seeding import distinct_positions
from linkfield.operators.skew import LookupTable, skew_aware_join
from linkfield.sources.positions import POSITION
from linkfield.storage.scratch import releasing_scratch, save

# Subdivisions per axis for an unresolved square. A power of two keeps the floating-point division exact.
DIVISIONS = 4


@dataclass(frozen=True)
class Grid:
    """A grid whose cell side is the largest power of two that keeps the diagonal under ``radius``."""

    radius: float

    @property
    def side(self) -> float:
        return 2.0 ** math.floor(math.log2(self.radius / 1.415))

    @property
    def steps(self) -> list[float]:
        """The offsets along one axis of the cells that may contain neighbours."""
        max_step = math.floor(self.radius / self.side) + 1
        return [step * self.side for step in range(-max_step, max_step + 1)]

    def around(self, cell: Column) -> Column:
        """Explode to the distinct cells in range. Far from the origin, offsets may round to the same cell."""

        def build_cell_row(d_lat: Column) -> Column:
            return F.transform(
                F.lit(self.steps),
                lambda d_lon: _point_struct(cell.lat + d_lat, cell.lon + d_lon),
            )

        return F.explode(
            F.array_distinct(F.flatten(F.transform(F.lit(self.steps), build_cell_row)))
        )

    def reaches(self, d_lat: Column, d_lon: Column) -> Column:
        return F.sqrt(d_lat * d_lat + d_lon * d_lon) <= self.radius


@releasing_scratch
def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add a ``role`` and a ``hotspot_id`` to ``point_id, lat, lon`` rows with finite positions.

    A point is core if at least ``min_points`` lie within ``radius`` of it, itself included. A hot spot is
    a connected component of neighbouring core points, identified by their lowest id. A non-core point
    is a border point of the lowest-id hot spot among its core neighbours, or noise if it has none.
    """
    if not 0 < radius < math.inf:
        raise ValueError("the radius must be positive")
    grid = Grid(radius)
    positions = save(
        distinct_positions(points, POSITION, "point_id").withColumn(
            "cell", _cell_origin(grid.side)
        )
    ).table
    totals = F.sum("weight").alias("points"), F.count("*").alias("positions")
    cells = LookupTable(
        positions.groupBy("cell").agg(*totals), "cell", weight="positions"
    )
    flagged = cells.attach(positions, "cell", is_core=f"points >= {min_points}")
    flagged = save(flagged, sparse=F.expr("count_if(NOT is_core)"))

    def find_neighbours(probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each target to every ``probe`` within the radius. A cell has fewer than ``min_points`` probes."""
        queries = probes.select(
            F.struct(*positions.columns).alias("probe"),
            grid.around(F.col("cell")).alias("cell"),
        )
        queries = queries.groupBy("cell").agg(F.collect_list("probe").alias("probe"))
        max_rows = flagged.totals["sparse"] * len(grid.steps) ** 2
        joined = skew_aware_join(
            targets, queries, ["cell"], max_rows, lambda: cells.hot
        ).withColumn("probe", F.explode("probe"))
        return joined.filter(
            grid.reaches(F.expr("lat - probe.lat"), F.expr("lon - probe.lon"))
        )

    by_probe = find_neighbours(flagged.table.filter("NOT is_core"), positions).groupBy(
        "probe"
    )
    sparse = save(
        by_probe.agg((F.sum("weight") >= min_points).alias("is_core")).select(
            "probe.*", "is_core"
        )
    ).table
    cores = flagged.table.unionByName(sparse).filter("is_core")
    boxes = save(_compute_bounding_boxes(cores, grid.side)).table
    self_loops = boxes.selectExpr("first_id AS src", "first_id AS dst")
    links = reduce(
        DataFrame.union, _link_neighbouring_cells(cores, boxes, grid), self_loops
    )
    hotspots = (
        weak_components(links)
        .toDF("first_id", "hotspot_id", "cells")
        .join(boxes, "first_id")
    )
    hotspots = hotspots.selectExpr("box.square AS cell", "hotspot_id")
    cores = skew_aware_join(
        cores, save(hotspots).table, ["cell"], cells.rows, lambda: cells.hot
    )
    borders = (
        find_neighbours(sparse.filter("NOT is_core"), cores)
        .groupBy("probe.lat", "probe.lon")
        .agg(F.min("hotspot_id"))
    )
    members = cores.selectExpr(*POSITION, "hotspot_id", "'core' AS role").union(
        borders.selectExpr("*", "'border'")
    )
    labelled = skew_aware_join(points, members, POSITION, flagged.rows, how="left")
    return labelled.selectExpr(
        *points.columns, "nvl(role, 'noise') AS role", "hotspot_id"
    )


def _link_neighbouring_cells(
    cores: DataFrame, boxes: DataFrame, grid: Grid
) -> Iterator[DataFrame]:
    """Yield ``src, dst`` links between cells with neighbouring core points, keyed by ``first_id``."""
    a, b = F.col("a"), F.col("b")
    src_boxes = boxes.toDF("src", "a").withColumn("near", grid.around(a.square))
    pairs = src_boxes.join(
        boxes.selectExpr("first_id AS dst", "box AS b", "box.square AS near"), "near"
    ).filter("src < dst")
    axes = ("south", "north"), ("west", "east")
    gaps = (
        F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0)) for low, high in axes
    )
    boxes_in_range = grid.reaches(*gaps)
    side = grid.side
    while True:
        points_in_range = grid.reaches(a.lat - b.lat, a.lon - b.lon).alias("touch")
        candidates = save(
            pairs.filter(boxes_in_range).select("src", "dst", a, b, points_in_range)
        ).table
        yield (links := candidates.filter("touch").select("src", "dst").distinct())
        unlinked = candidates.join(links, ["src", "dst"], "left_anti")
        unresolved = save(
            unlinked.withColumns({"a": a.square, "b": b.square}).drop("touch")
        )
        if not unresolved.rows:
            return
        squares = unresolved.table.selectExpr(
            "explode(array(a, b)) AS parent"
        ).distinct()
        members = skew_aware_join(
            cores.withColumn("parent", _cell_origin(side)),
            squares,
            ["parent"],
            2 * unresolved.rows,
        )
        side /= DIVISIONS
        child_boxes = save(_compute_bounding_boxes(members, side, "parent")).table
        pairs = unresolved.table
        for name in "ab":
            subdivided = pairs.join(
                child_boxes.selectExpr(f"parent AS {name}", "box"), name
            )
            pairs = subdivided.drop(name).withColumnRenamed("box", name)


def _compute_bounding_boxes(
    positions: DataFrame, side: float, *group_cols: str
) -> DataFrame:
    """Return each square's ``first_id`` and a ``box`` struct of its origin, point bounds and representative point."""
    bounds = (
        "min(lat) AS south",
        "max(lat) AS north",
        "min(lon) AS west",
        "max(lon) AS east",
    )
    representative = (f"min_by({name}, first_id) AS {name}" for name in POSITION)
    squares = positions.withColumn("square", _cell_origin(side)).groupBy(
        *group_cols, "square"
    )
    box = F.expr(f"struct(square, {', '.join([*bounds, *representative])}) AS box")
    return squares.agg(F.min("first_id").alias("first_id"), box).drop("square")


def _cell_origin(side: float) -> Column:
    """Return the south-west corner of a position's cell. Very large coordinates are already multiples of ``side``."""
    corner_sql = f"if(abs({{0}}) < {2**52 * side!r}D, floor({{0}} / {side!r}D) * {side!r}D, {{0}})"
    return _point_struct(*(F.expr(corner_sql.format(name)) for name in POSITION))


def _point_struct(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))
