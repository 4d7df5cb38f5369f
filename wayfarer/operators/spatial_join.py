"""Spatial joins stated as equi-joins on grid cells.

Catalyst cannot plan a bare spatial predicate as anything but a nested loop,
so the join builds its own equi-join key: each geometry is exploded to the grid
cells its bounding box covers, a point to the single cell it falls in. The two
sides are equi-joined on the cell (broadcast when one side is small and its
size has been checked, otherwise a shuffled join that AQE can split when a cell
is hot), filtered on bounding boxes natively, and only the surviving candidate
pairs reach the exact test, which runs as a NumPy kernel over Arrow batches.

A point lies in exactly one cell, so point joins never produce a pair twice.
When both sides span several cells a pair is kept only in the cell holding the
lower-left corner of the two boxes' overlap (the reference-point method), so
no ``distinct`` is needed and identical input rows keep their own pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as geo
from ..functions import topology
from .area_index import MAX_VERTICES, broadcast_areas, with_each_area
from .partitioning import spread

DEFAULT_CELL = 0.01  # degrees, about 1 km: an event area covers a handful of cells
BROADCAST_MAX_ROWS = 2_000_000
LEVEL_FACTOR = 8
LEVELS = 5  # from 0.01 degrees on, the widest cells span 41 degrees

_CELL_SHIFT = 4294967296  # 2^32: packs (cx, cy) into one bigint


def _cell_index(v: Column, cell: float | Column) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def cell_id(cx: Column, cy: Column) -> Column:
    return cx * F.lit(_CELL_SHIFT) + cy


def point_cell(x, y, cell: float | Column = DEFAULT_CELL) -> Column:
    """Grid cell of a position."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return cell_id(_cell_index(x, cell), _cell_index(y, cell))


def box_cells(g: Column, cell: float | Column = DEFAULT_CELL) -> Column:
    """Array of the grid cells a geometry's bounding box covers."""
    x0, x1 = _cell_index(g["xmin"], cell), _cell_index(g["xmax"], cell)
    y0, y1 = _cell_index(g["ymin"], cell), _cell_index(g["ymax"], cell)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda cx: F.transform(F.sequence(y0, y1), lambda cy: cell_id(cx, cy))))


def box_level(g: Column, cell: float, levels: int) -> Column:
    """The first of ``levels`` grids on which a box spans about LEVEL_FACTOR cells or fewer, or else the last."""
    extent = F.greatest(g["xmax"] - g["xmin"], g["ymax"] - g["ymin"])
    level = F.lit(0)
    for k in range(1, levels):
        level = level + (extent > cell * LEVEL_FACTOR**k).cast("int")
    return level


def level_cell(level: Column, cell: float, levels: int) -> Column:
    """Cell width of a grid level."""
    return F.get(F.array(*[F.lit(float(cell * LEVEL_FACTOR**k)) for k in range(levels)]), level)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast when a count shows it has at most ``max_rows`` rows.

    The count is the size check that keeps a broadcast from growing with the
    data; above the bound the planner is left to shuffle both sides.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def join_points(
    areas: DataFrame,
    geom_col: str,
    points: DataFrame,
    x_col: str,
    y_col: str,
    predicate: str = "covers",
    cell: float = DEFAULT_CELL,
    broadcast_points: bool | None = None,
    levels: int = 1,
    max_vertices: int = MAX_VERTICES,
) -> DataFrame:
    """Inner join of geometries with the points they cover or contain.

    ``predicate`` is ``covers`` (interior or boundary) or ``contains`` (interior
    only). Null or empty geometries and points with a null coordinate match
    nothing. ``broadcast_points``: True broadcasts the point side, None checks
    its size first, False leaves the choice to the planner. ``levels`` is the
    number of grids for areas that differ much in size, such as zones. These are looked
    up in an index where they fit one (see :mod:`.area_index`), and points are not joined by
    cell; else each point has a row for each grid that some area needs. Output: all
    columns of both sides.
    """
    g = F.col(geom_col)
    left = areas.filter(g.isNotNull() & (F.size(g["xs"]) > 0)).withColumn("_level", box_level(g, cell, levels))
    used = [0]
    if levels > 1:
        left, index = broadcast_areas(left.withColumn("_area", F.monotonically_increasing_id()), geom_col, "_area", max_vertices)
        if index is not None:
            found = with_each_area(points, x_col, y_col, index, predicate == "contains")
            return F.broadcast(left).join(found, "_area").drop("_area", "_level")
        left = left.drop("_area")
        used = [r[0] for r in left.select("_level").distinct().collect()]
    left = left.withColumn("_cell", F.explode(box_cells(g, level_cell(F.col("_level"), cell, levels))))
    right = points.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
    if broadcast_points is False:
        # the planner may broadcast the areas, and the exact tests then run where the points are
        right = spread(right)
    right = right.withColumn("_level", F.explode(F.array(*map(F.lit, used))) if len(used) > 1 else F.lit((used or [0])[0]))
    right = right.withColumn("_cell", point_cell(x_col, y_col, level_cell(F.col("_level"), cell, levels)))
    if broadcast_points is None:
        right, _ = broadcast_if_small(right)
    elif broadcast_points:
        right = F.broadcast(right)
    px, py = F.col(x_col), F.col(y_col)
    pairs = left.join(right, ["_level", "_cell"]).filter(
        (px >= g["xmin"]) & (px <= g["xmax"]) & (py >= g["ymin"]) & (py <= g["ymax"])
    )
    test = geo.covers_point if predicate == "covers" else geo.contains_point
    return pairs.filter(test(g, px, py)).drop("_level", "_cell")


def join_geometries(
    left: DataFrame,
    left_geom: str,
    right: DataFrame,
    right_geom: str,
    predicate: str | None = "intersects",
    cell: float = DEFAULT_CELL,
    levels: int = LEVELS,
) -> DataFrame:
    """Inner join of two geometry tables on a topological predicate.

    Two geometries meet on the grid of the larger one, in every cell both boxes
    cover. A pair is kept only in the cell of the lower-left corner of the boxes'
    overlap, then tested exactly; without a ``predicate`` all whose boxes overlap
    are kept. Two small geometries never meet on a coarse grid.
    """
    lg, rg = F.col(left_geom), F.col(right_geom)

    def placed(df: DataFrame, g: Column, own: bool, coarser: bool) -> DataFrame:
        level = box_level(g, cell, levels)
        on = F.sequence(level if own else level + 1, F.lit(levels - 1) if coarser else level)
        if not own:
            df = df.filter(level < levels - 1)
        df = df.filter(g.isNotNull() & (F.size(g["xs"]) > 0)).withColumn("_level", F.explode(on))
        return df.withColumn("_cell", F.explode(box_cells(g, level_cell(F.col("_level"), cell, levels))))

    overlap = (
        (lg["xmin"] <= rg["xmax"]) & (rg["xmin"] <= lg["xmax"]) & (lg["ymin"] <= rg["ymax"]) & (rg["ymin"] <= lg["ymax"])
    )
    width = level_cell(F.col("_level"), cell, levels)
    ref_cell = point_cell(F.greatest(lg["xmin"], rg["xmin"]), F.greatest(lg["ymin"], rg["ymin"]), width)

    def meet(lhs: DataFrame, rhs: DataFrame) -> DataFrame:
        return lhs.join(rhs, ["_level", "_cell"]).filter(overlap & (F.col("_cell") == ref_cell)).drop("_level", "_cell")

    # the left one is the larger or as large, or else the right one is larger
    pairs = meet(placed(left, lg, True, False), placed(right, rg, True, True))
    if levels > 1:
        pairs = pairs.unionByName(meet(placed(left, lg, False, True), placed(right, rg, True, False)))
    return pairs.filter(topology.relate_predicate(lg, rg, predicate)) if predicate else pairs
