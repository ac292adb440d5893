"""Means and modes of raster values in discs round many points, block by block.

The area is cut into square blocks. A block gets the cells of all layers that a
disc round one of its points can reach, and each point meets its own block
once, where all its values are summed up in arrays. Only points and blocks are
shuffled, not the cells that each disc covers, and blocks with many points are
split.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborcast.functions.geo import metres_per_degree_lat, metres_per_degree_lon
from arborcast.operators.discs import disc_means, disc_modes, disc_shares, values_near
from arborcast.operators.grids import Grid
from arborcast.session import join_group_table

BLOCK_DEG = 0.05
PART_POINTS = 20_000  # a block with more points is split


@dataclass
class DiscLayer:
    """A raster on its grid, the radius of the discs it is read over, and a column name per band."""

    grid: Grid
    radius_m: float
    kind: str  # numeric (weighted mean) or categorical (weighted mode)
    columns: tuple[str, ...]
    cells: DataFrame = field(repr=False)  # ix, iy, vals array<double>


def reaches_grid(x: str, y: str, grid: Grid, radius_m: float) -> Column:
    """Whether the disc round a point meets the rectangle of the grid."""
    def meets(p: str, per_degree: Column, origin: float, count: int) -> Column:
        reach = F.lit(radius_m) / per_degree
        low, high = F.floor((F.col(p) - reach - origin) / grid.res), F.floor((F.col(p) + reach - origin) / grid.res)
        return F.greatest(low, F.lit(0)) <= F.least(high, F.lit(count - 1))
    return meets(x, metres_per_degree_lon(F.col(y)), grid.x0, grid.nx) & meets(y, metres_per_degree_lat(F.col(y)), grid.y0, grid.ny)


def cells_by_block(layers: list[DiscLayer]) -> DataFrame:
    """The cells of all layers, each with every block that it lies in or within a disc's radius of."""
    parts = []
    for number, layer in enumerate(layers):
        grid, radius = layer.grid, layer.radius_m * 1.01
        left, bottom = grid.x0 + F.col("ix") * grid.res, grid.y0 + F.col("iy") * grid.res
        up = radius / metres_per_degree_lat(F.lit(0.0))
        farthest = F.least(F.greatest(F.abs(bottom - up), F.abs(bottom + grid.res + up)), F.lit(89.0))
        side = radius / metres_per_degree_lon(farthest)
        columns = F.sequence(F.floor((left - side) / BLOCK_DEG), F.floor((left + grid.res + side) / BLOCK_DEG))
        rows = F.sequence(F.floor((bottom - up) / BLOCK_DEG), F.floor((bottom + grid.res + up) / BLOCK_DEG))
        parts.append(layer.cells.withColumn("gkey", F.lit(number)).withColumn("bx", F.explode(columns)).withColumn("by", F.explode(rows)))
    return reduce(DataFrame.unionByName, parts)


def disc_values(points: DataFrame, layers: list[DiscLayer], key: str = "record_id") -> DataFrame:
    """One row per point (``key``, x, y) that has coordinates, with a column per layer band (null without data)."""
    known = [(layer.grid, layer.radius_m, layer.kind, len(layer.columns)) for layer in layers]
    names = [(c, "double" if layer.kind == "numeric" else "bigint") for layer in layers for c in layer.columns]

    def sum_up(part: pa.Table, block: pa.Table) -> pa.Table:
        x, y, out = np.asarray(part["x"]), np.asarray(part["y"]), []
        for number, (grid, radius, kind, bands) in enumerate(known):
            found = block.filter(pc.equal(block["gkey"], number)).combine_chunks()
            if not len(found):
                out += [np.full(len(x), np.nan)] * bands
                continue
            values = np.asarray(found["vals"].combine_chunks().flatten(), float).reshape(len(found), -1)
            placed = np.asarray(found["ix"]), np.asarray(found["iy"]), values
            sums = []
            for at in range(0, len(x), 2000):
                ix, iy, share = disc_shares(x[at:at + 2000], y[at:at + 2000], grid, radius)
                near = values_near(ix, iy, share.shape[1:], placed)
                sums.append(disc_means(share, near) if kind == "numeric" else disc_modes(share, near)[:, None])
            out += [*np.concatenate(sums).T]
        columns = [pa.array(v, from_pandas=True).cast(pa.float64() if kind == "double" else pa.int64()) for v, (_, kind) in zip(out, names)]
        return pa.table([part[key], *columns], [key, *[n for n, _ in names]])

    keys = ["bx", "by", "part"]
    placed = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        key, "x", "y", F.floor(F.col("x") / BLOCK_DEG).alias("bx"), F.floor(F.col("y") / BLOCK_DEG).alias("by"))
    sizes = placed.groupBy("bx", "by").agg(F.ceil(F.count(F.lit(1)) / PART_POINTS).alias("parts"))
    placed = join_group_table(placed, sizes, ["bx", "by"]).withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")))
    parts = sizes.select("bx", "by", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    blocks = join_group_table(cells_by_block(layers), parts, ["bx", "by"])
    kinds = ", ".join(f"{n} {kind}" for n, kind in names)
    return placed.select(key, "x", "y", *keys).groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        sum_up, f"{key} {points.schema[key].dataType.simpleString()}, {kinds}")
