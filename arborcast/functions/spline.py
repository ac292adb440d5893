"""Basis of the penalised three-knot cubic regression spline.

Knots sit at the minimum, median and maximum of the distinct x values. With
x rescaled to ``t = (x - lo) / (hi - lo)`` and the middle knot at ``m``, the
wiggly part of the spline is spanned by one function ``g(t)``; the fit is a
straight line in ``t`` plus a shrunken multiple of ``g`` orthogonalised
against the line. Past the end knots ``g`` is linear, so the curve is too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cube_pos(v: Column) -> Column:
    return F.pow(F.greatest(v, F.lit(0.0)), 3)


def cubic_basis(t: Column, m: Column) -> Column:
    """g(t) = P(t) - P(t-1) - (P(t-m) - P(t-1)) / (1-m), with P(v) = max(v, 0)^3."""
    p1 = _cube_pos(t - 1)
    return _cube_pos(t) - p1 - F.try_divide(_cube_pos(t - m) - p1, 1 - m)
