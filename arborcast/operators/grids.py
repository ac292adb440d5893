"""The grid that a raster's cells lie on."""

from __future__ import annotations

from dataclasses import dataclass

MIN_SHARE = 1e-12


@dataclass(frozen=True)
class Grid:
    """A regular lon/lat grid: south-west origin, square cells of ``res`` degrees."""

    x0: float
    y0: float
    res: float
    nx: int
    ny: int

    def extent(self) -> tuple[float, float, float, float]:
        return self.x0, self.x0 + self.nx * self.res, self.y0, self.y0 + self.ny * self.res
