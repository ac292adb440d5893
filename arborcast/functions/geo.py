"""Geodesy and planar geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def metres_per_degree_lat(lat: Column) -> Column:
    """Length of one degree of latitude at ``lat`` (meridional radius of curvature)."""
    s = F.sin(F.radians(lat))
    m = WGS84_A * (1 - WGS84_E2) / F.pow(1 - WGS84_E2 * s * s, 1.5)
    return m * (math.pi / 180.0)


def metres_per_degree_lon(lat: Column) -> Column:
    """Length of one degree of longitude at ``lat`` (prime-vertical radius times cos)."""
    s = F.sin(F.radians(lat))
    n = WGS84_A / F.sqrt(1 - WGS84_E2 * s * s)
    return n * F.cos(F.radians(lat)) * (math.pi / 180.0)


def point_segment_distance_m(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column,
                             mx: Column, my: Column) -> Column:
    """Distance in metres from P to segment AB, scaling degrees by (mx, my) metres per degree."""
    ux = (bx - ax) * mx
    uy = (by - ay) * my
    wx = (px - ax) * mx
    wy = (py - ay) * my
    len2 = ux * ux + uy * uy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (wx * ux + wy * uy) / len2))).otherwise(0.0)
    dx = wx - t * ux
    dy = wy - t * uy
    return F.sqrt(dx * dx + dy * dy)
