"""Weighted means and modes of raster values in discs round many points at once, as numpy arrays.

A cell's share of a disc follows in closed form from four signed corner areas.
"""

from __future__ import annotations

import numpy as np

from arborcast.functions.geo import WGS84_A, WGS84_E2
from arborcast.operators.grids import MIN_SHARE, Grid


def metres_per_degree(lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of a degree of longitude and of latitude at ``lat``."""
    bend = 1 - WGS84_E2 * np.sin(np.radians(lat)) ** 2
    return (np.radians(WGS84_A / np.sqrt(bend) * np.cos(np.radians(lat))), np.radians(WGS84_A * (1 - WGS84_E2) / bend ** 1.5))


def _corner(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Signed area of the unit disc between the origin and (x, y)."""
    def below(u: np.ndarray) -> np.ndarray:
        return (u * np.sqrt(np.maximum(0, 1 - u * u)) + np.arcsin(u)) / 2
    p, q = np.minimum(np.abs(x), 1), np.minimum(np.abs(y), 1)
    k = np.sqrt(np.maximum(0, 1 - q * q))
    return np.sign(x) * np.sign(y) * np.where(p * p + q * q <= 1, p * q, k * q + below(p) - below(k))


def disc_shares(px: np.ndarray, py: np.ndarray, grid: Grid, radius_m: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First column and row of the cells near each point, and the share of each cell (row, column) inside its disc."""
    edges, first = [], []
    for p, origin, per_degree in zip((px, py), (grid.x0, grid.y0), metres_per_degree(py)):
        reach = radius_m / per_degree
        low = np.floor((p - reach - origin) / grid.res).astype(np.int64)
        steps = int((np.floor((p + reach - origin) / grid.res) - low).max()) + 2
        first.append(low)
        edges.append((origin + (low[:, None] + np.arange(steps)) * grid.res - p[:, None]) * per_degree[:, None] / radius_m)
    x, y = edges
    corner = _corner(x[:, None, :], y[:, :, None])
    area = (corner[:, 1:, 1:] - corner[:, :-1, 1:] - corner[:, 1:, :-1] + corner[:, :-1, :-1])
    share = area / (np.diff(y)[:, :, None] * np.diff(x)[:, None, :])
    return first[0], first[1], np.where(share >= MIN_SHARE, share, 0.0)


def values_near(ix: np.ndarray, iy: np.ndarray, shape: tuple[int, int], cells: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Per point, row and column the values of the cells from (ix, iy) on; NaN where there is no cell."""
    cx, cy, values = cells
    west, south = cx.min(), cy.min()
    window = np.full((cy.max() - south + 2, cx.max() - west + 2, values.shape[1]), np.nan)  # the last row and column stay empty
    window[cy - south, cx - west] = values
    rows, columns = iy[:, None] + np.arange(shape[0]) - south, ix[:, None] + np.arange(shape[1]) - west
    rows = np.where((rows >= 0) & (rows < window.shape[0]), rows, -1)
    columns = np.where((columns >= 0) & (columns < window.shape[1]), columns, -1)
    return window[rows[:, :, None], columns[:, None, :]]


def disc_means(share: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Weighted mean of each band per point; NaN without data."""
    weight, values = share.reshape(len(share), 1, -1), values.reshape(len(share), -1, values.shape[-1])
    missing = np.isnan(values)
    if missing.any():
        total, values = weight @ ~missing, np.where(missing, 0.0, values)
    else:
        total = weight.sum(2, keepdims=True)
    with np.errstate(invalid="ignore"):
        return (weight @ values / total)[:, 0]


def disc_modes(share: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The code with the largest share per point, ties in 9 decimals to the larger code; NaN without data."""
    best, most = np.full(len(share), np.nan), np.full(len(share), -1.0)
    for code in np.unique(codes[~np.isnan(codes)]):
        own = np.where(codes[..., 0] == code, share, 0.0)
        total = np.where((own > 0).any((1, 2)), np.round(own.sum((1, 2)), 9), -2.0)
        best, most = np.where(total >= most, code, best), np.maximum(total, most)
    return best
