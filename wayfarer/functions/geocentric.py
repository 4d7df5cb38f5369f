"""Positions as points in space, for neighbourhood searches in metres.

On the ground two positions a kilometre apart differ from their distance through the
earth by less than two micrometres. So points in space stand in for geodesic
distances of up to a few kilometres, and their cells are equally large everywhere: at the
poles and across longitude 180 too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geodesy import WGS84_A, WGS84_F

_E2 = WGS84_F * (2 - WGS84_F)


def in_space(lon: str | Column, lat: str | Column) -> Column:
    """struct<x, y, z> in metres from the earth's centre."""
    lon, lat = (F.radians(F.col(c) if isinstance(c, str) else c) for c in (lon, lat))
    normal = WGS84_A / F.sqrt(1 - _E2 * F.sin(lat) ** 2)
    return F.struct(
        (normal * F.cos(lat) * F.cos(lon)).alias("x"), (normal * F.cos(lat) * F.sin(lon)).alias("y"), (normal * (1 - _E2) * F.sin(lat)).alias("z")
    )


def space_cell(p: Column, width: float) -> Column:
    """The cube of ``width`` metres that a point lies in."""
    return F.struct(*[F.floor(p[axis] / width).cast("int").alias(axis) for axis in "xyz"])


def cells_in_reach(p: Column, metres: float, width: float) -> Column:
    """The cubes of ``width`` metres that a point within ``metres`` of ``p`` can lie in: eight at most if they are twice as wide."""
    reach = metres + 0.001  # more than rounding takes
    x, y, z = (F.sequence(*[F.floor((p[axis] + d) / width).cast("int") for d in (-reach, reach)]) for axis in "xyz")
    cube = lambda cx, cy, cz: F.struct(cx.alias("x"), cy.alias("y"), cz.alias("z"))
    return F.flatten(F.transform(x, lambda cx: F.flatten(F.transform(y, lambda cy: F.transform(z, lambda cz: cube(cx, cy, cz))))))


def cells_around(cell: Column, later_only: bool = False) -> Column:
    """A cube and its 26 neighbours; ``later_only`` leaves one of every two neighbours that face each other."""
    steps = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1) if not later_only or (dx, dy, dz) >= (0, 0, 0)]
    return F.array(*[_shifted(cell, s) for s in steps])


def _shifted(cell: Column, steps: tuple[int, int, int]) -> Column:
    return F.struct(*[(cell[axis] + step).alias(axis) for axis, step in zip("xyz", steps, strict=True)])


def metres_apart(a: Column, b: Column) -> Column:
    """The straight distance between two points in space."""
    return F.sqrt((a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2 + (a["z"] - b["z"]) ** 2)
