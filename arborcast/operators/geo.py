"""Vector-spatial operators over lon/lat points and even-odd polygon rings.

Spark has no spatial predicates, so polygons are broken into edges and the
edges into equi-join buckets:

* point in polygon: edges are bucketed by horizontal bands; a point meets only
  the edges of its band, collected into one array per band. The band table
  is bounded by the polygon input, checked in size and broadcast, so points
  are never shuffled; the even-odd ray test runs on arrays of many points.
* distance to edges: edges are bucketed on a square grid padded by the search
  distance, so a point meets only edges that can lie within it.
* cell touch tests: each edge lists the grid cells its bounding box spans and
  keeps those the segment really meets (Liang-Barsky clipping).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborcast.functions.geo import metres_per_degree_lat, metres_per_degree_lon, point_segment_distance_m
from arborcast.session import join_group_table

BAND_DEG = 0.01  # height of the horizontal bands used by the point-in-polygon join


def polygon_edges(polys: DataFrame, id_col: str = "area_id", rings: str = "rings") -> DataFrame:
    """One row per ring edge: (id, ring, ax, ay, bx, by). Open rings are closed."""
    ring = polys.select(id_col, F.posexplode(rings).alias("ring", "_r"))
    closed = ring.withColumn("_r", F.when(
        (F.size("_r") > 0) & ((F.element_at("_r", 1)["x"] != F.element_at("_r", -1)["x"])
                              | (F.element_at("_r", 1)["y"] != F.element_at("_r", -1)["y"])),
        F.concat("_r", F.array(F.element_at("_r", 1)))).otherwise(F.col("_r")))
    idx = closed.select(id_col, "ring", "_r", F.explode(F.sequence(F.lit(1), F.greatest(F.size("_r") - 1, F.lit(1))))
                        .alias("_i")).where(F.size("_r") >= 2)
    a = F.element_at("_r", F.col("_i"))
    b = F.element_at("_r", F.col("_i") + 1)
    return idx.select(id_col, "ring", a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))


def band_edges(edges: DataFrame, id_col: str = "area_id", band: float = BAND_DEG) -> DataFrame:
    """Edges collected per horizontal band they overlap, for ray-crossing tests."""
    lo = F.floor(F.least("ay", "by") / band)
    hi = F.floor(F.greatest("ay", "by") / band)
    exploded = edges.where(F.col("ay") != F.col("by")).withColumn("_band", F.explode(F.sequence(lo, hi)))
    return exploded.groupBy("_band").agg(F.collect_list(F.struct(
        F.col(id_col).alias("id"), "ax", "ay", "bx", "by")).alias("_edges"))


def _inside(px: pa.Array, py: pa.Array, edges: pa.Array) -> pa.Array:
    """Per point the ids whose rings it lies inside by the even-odd rule, among its ``edges``."""
    counts = np.asarray(pc.fill_null(pc.list_value_length(edges), 0))
    point, flat = np.repeat(np.arange(len(edges)), counts), edges.flatten()
    x, y = (np.asarray(pc.fill_null(p.cast(pa.float64()), np.nan))[point] for p in (px, py))
    ax, ay, bx, by = (np.asarray(pc.struct_field(flat, name)) for name in ("ax", "ay", "bx", "by"))
    cross = ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
    ids = pc.struct_field(flat, "id").dictionary_encode()
    pairs, times = np.unique(point[cross] * max(len(ids.dictionary), 1) + np.asarray(ids.indices)[cross], return_counts=True)
    owner, code = np.divmod(pairs[times % 2 == 1], max(len(ids.dictionary), 1))
    ends = np.searchsorted(owner, np.arange(len(edges) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), ids.dictionary.take(pa.array(code)))


def _with_inside_ids(points: DataFrame, polys: DataFrame, x: str, y: str, id_col: str, band: float) -> DataFrame:
    """Add ``_ids``, every polygon that holds the point; empty for a null coordinate.

    The band table is joined with a size-checked broadcast, so the point table keeps its partitioning.
    """
    bands = band_edges(polygon_edges(polys.where(F.col(id_col).isNotNull()), id_col), id_col, band)
    joined = join_group_table(points.withColumn("_band", F.floor(F.col(y) / band)), bands, ["_band"], "left")
    inside = F.arrow_udf(_inside, f"array<{polys.schema[id_col].dataType.simpleString()}>")
    return joined.withColumn("_ids", inside(F.col(x), F.col(y), F.col("_edges"))).drop("_band", "_edges")


def containing_polygon(points: DataFrame, polys: DataFrame, x: str = "x", y: str = "y",
                       id_col: str = "area_id", out: str = "area_id", band: float = BAND_DEG) -> DataFrame:
    """Add ``out``: the smallest polygon id containing each point (even-odd), or null.

    Points with a null coordinate get null.
    """
    return _with_inside_ids(points, polys, x, y, id_col, band).withColumn(out, F.array_min("_ids")).drop("_ids")


def containing_all(points: DataFrame, polys: DataFrame, x: str = "x", y: str = "y",
                   id_col: str = "area_id", band: float = BAND_DEG) -> DataFrame:
    """Add ``inside_ids``: every polygon id containing the point (even-odd)."""
    return _with_inside_ids(points, polys, x, y, id_col, band).withColumnRenamed("_ids", "inside_ids")


# ---------------------------------------------------------------- clipping

def _x_at(y: Column) -> Column:
    """Where an edge that runs upwards from A to B is at height ``y``; exact at its ends."""
    ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
    return F.when(y == by, bx).otherwise(ax + (y - ay) * (bx - ax) / (by - ay))


def _in_bands(edges: DataFrame) -> DataFrame:
    return edges.withColumn("_band", F.explode(F.sequence(F.floor(F.col("ay") / BAND_DEG), F.floor(F.col("by") / BAND_DEG))))


def _crossings(edges: DataFrame, id_col: str) -> DataFrame:
    """Heights at which two edges of the same polygon cross."""
    numbered = _in_bands(edges.withColumn("_e", F.struct("ax", "ay", "bx", "by")))
    a, b = numbered.alias("a"), numbered.alias("b")
    lo = [F.least(F.col(f"{t}.ax"), F.col(f"{t}.bx")) for t in "ab"]
    hi = [F.greatest(F.col(f"{t}.ax"), F.col(f"{t}.bx")) for t in "ab"]
    near = (F.col("a._e") < F.col("b._e")) & (lo[0] <= hi[1]) & (lo[1] <= hi[0])
    pairs = a.join(b, (F.col(f"a.{id_col}") == F.col(f"b.{id_col}")) & (F.col("a._band") == F.col("b._band")) & near)
    dx, dy, ex, ey = (F.col(f"{t}.b{c}") - F.col(f"{t}.a{c}") for t in "ab" for c in "xy")
    gx, gy = F.col("b.ax") - F.col("a.ax"), F.col("b.ay") - F.col("a.ay")
    turn = dx * ey - dy * ex
    t, u = F.try_divide(gx * ey - gy * ex, turn), F.try_divide(gx * dy - gy * dx, turn)
    return pairs.filter(t.between(0, 1) & u.between(0, 1)).select(F.col(f"a.{id_col}"), (F.col("a.ay") + t * dy).alias("y"))


def clip_polygons(polys: DataFrame, box: tuple[float, float, float, float], id_col: str = "area_id") -> DataFrame:
    """The part of each polygon inside ``box`` (xmin, xmax, ymin, ymax), its rings filled by the even-odd rule.

    The polygon is cut into horizontal strips in which no edge begins, ends,
    crosses another or leaves the box. In a strip, every second gap between
    neighbouring edges is inside. So rings may overlap, nest or touch.

    Adds ``clipped``, the strips' quadrilaterals as closed rings that don't
    overlap, and their total ``area_deg2`` and extent. Polygons without area
    inside the box drop.
    """
    xmin, xmax, ymin, ymax = (float(v) for v in box)
    up = F.col("ay") < F.col("by")
    ends = [F.when(up, F.col(p)).otherwise(F.col(q)).alias(p) for p, q in (("ax", "bx"), ("ay", "by"), ("bx", "ax"), ("by", "ay"))]
    edges = polygon_edges(polys, id_col).filter("ay <> by").select(id_col, *ends).filter((F.col("by") > ymin) & (F.col("ay") < ymax))
    sides = [F.col("ay") + (x - F.col("ax")) * F.try_divide(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax")) for x in (xmin, xmax)]
    levels = edges.select(id_col, F.explode(F.array("ay", "by", *[F.when(y.between(F.col("ay"), F.col("by")), y) for y in sides],
                                                    F.lit(ymin), F.lit(ymax))).alias("y"))
    levels = levels.union(_crossings(edges, id_col)).filter(F.col("y").between(ymin, ymax)).distinct()
    strips = levels.withColumn("_top", F.lead("y").over(Window.partitionBy(id_col).orderBy("y"))).filter("_top IS NOT NULL")
    middle = (F.col("y") + F.col("_top")) / 2
    spans = strips.withColumn("_band", F.floor(middle / BAND_DEG)).join(_in_bands(edges), [id_col, "_band"]).filter(
        (F.col("ay") <= middle) & (F.col("by") > middle))

    def inside(x: Column) -> Column:
        return F.least(F.greatest(x, F.lit(xmin)), F.lit(xmax))
    sorted_edges = spans.groupBy(id_col, "y", "_top").agg(F.array_sort(F.collect_list(F.struct(
        _x_at(middle).alias("at"), inside(_x_at(F.col("y"))).alias("low"), inside(_x_at(F.col("_top"))).alias("high")))).alias("_edges"))
    gaps = sorted_edges.select(id_col, "y", "_top", "_edges", F.explode(F.sequence(F.lit(1), F.size("_edges") - 1, F.lit(2))).alias("_i"))
    left, right = F.element_at("_edges", F.col("_i")), F.element_at("_edges", F.col("_i") + 1)
    corners = [(left["low"], "y"), (right["low"], "y"), (right["high"], "_top"), (left["high"], "_top"), (left["low"], "y")]
    area = (right["low"] - left["low"] + right["high"] - left["high"]) / 2 * (F.col("_top") - F.col("y"))
    pieces = gaps.select(id_col, "y", "_top", area.alias("_area"), F.least(left["low"], left["high"]).alias("_west"),
                         F.greatest(right["low"], right["high"]).alias("_east"),
                         F.array(*[F.struct(x.alias("x"), F.col(y).alias("y")) for x, y in corners]).alias("_ring")).filter("_area > 1e-15")
    whole = pieces.groupBy(id_col).agg(
        F.sum("_area").alias("area_deg2"), F.min("_west").alias("xmin"), F.max("_east").alias("xmax"), F.min("y").alias("ymin"),
        F.max("_top").alias("ymax"), F.array_sort(F.collect_list("_ring")).alias("clipped"))
    return polys.drop("rings").join(whole, id_col)


# ---------------------------------------------------------------- distances

def edges_by_square(edges: DataFrame, size: float, d_m: float, pad_deg: float = 0.0) -> DataFrame:
    """Edges collected per square (``_gx``, ``_gy``) of ``size`` degrees that they come within
    ``d_m`` metres plus ``pad_deg`` degrees of, as array ``_near``."""
    lat_hi = F.greatest(F.abs(F.col("ay")), F.abs(F.col("by")))
    pad_x = F.lit(d_m) / metres_per_degree_lon(F.least(lat_hi + 1.0, F.lit(89.0))) + pad_deg
    pad_y = F.lit(d_m) / (metres_per_degree_lat(F.lit(0.0)) * 0.999) + pad_deg
    gx0 = F.floor((F.least("ax", "bx") - pad_x) / size)
    gx1 = F.floor((F.greatest("ax", "bx") + pad_x) / size)
    gy0 = F.floor((F.least("ay", "by") - pad_y) / size)
    gy1 = F.floor((F.greatest("ay", "by") + pad_y) / size)
    return (edges.withColumn("_gx", F.explode(F.sequence(gx0, gx1)))
            .withColumn("_gy", F.explode(F.sequence(gy0, gy1)))
            .groupBy("_gx", "_gy").agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("_near")))


def edges_within(points: DataFrame, edges: DataFrame, d_m: float, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``nearest_edge_m``: distance to the nearest edge, for points within ``d_m`` of one (else null)."""
    size = max(2.0 * d_m / 111000.0, 0.005)
    keyed = points.withColumn("_gx", F.floor(F.col(x) / size)).withColumn("_gy", F.floor(F.col(y) / size))
    joined = join_group_table(keyed, edges_by_square(edges, size, d_m), ["_gx", "_gy"], "left")
    mx = metres_per_degree_lon(F.col(y))
    my = metres_per_degree_lat(F.col(y))
    dists = F.transform(F.coalesce(F.col("_near"), F.array()), lambda e: point_segment_distance_m(
        F.col(x), F.col(y), e["ax"], e["ay"], e["bx"], e["by"], mx, my))
    nearest = F.array_min(dists)
    return joined.withColumn("nearest_edge_m", F.when(nearest <= d_m, nearest)).drop("_gx", "_gy", "_near")


def cells_near(cells: DataFrame, polys: DataFrame, d_m: float, max_res: float, id_col: str = "area_id") -> DataFrame:
    """Cells that hold a point of a polygon or lie within ``d_m`` metres of one.

    A cell spans ``left`` to ``left + res`` and ``bottom`` to ``bottom + res``,
    in degrees; ``max_res`` bounds ``res``. With ``d_m`` 0 a cell stays when its
    centre lies inside a polygon or an edge meets it.
    """
    size = max(2.0 * d_m / 111000.0, 2.0 * max_res)
    left, bottom, right, top = F.col("left"), F.col("bottom"), F.col("left") + F.col("res"), F.col("bottom") + F.col("res")
    placed = containing_polygon(cells.withColumn("_cx", left + F.col("res") / 2).withColumn("_cy", bottom + F.col("res") / 2),
                                polys, "_cx", "_cy", id_col, out="_in_id")
    keyed = placed.withColumn("_gx", F.floor(F.col("_cx") / size)).withColumn("_gy", F.floor(F.col("_cy") / size)) \
        .withColumn("_mx", metres_per_degree_lon(F.col("_cy"))).withColumn("_my", metres_per_degree_lat(F.col("_cy")))
    squares = edges_by_square(polygon_edges(polys, id_col), size, d_m, pad_deg=max_res)
    joined = join_group_table(keyed, squares, ["_gx", "_gy"], "left")
    mx, my = F.col("_mx"), F.col("_my")

    def reaches(e):
        ends = (e["ax"], e["ay"], e["bx"], e["by"])
        meets = segment_meets_box(*ends, left, right, bottom, top)
        if d_m == 0:
            return meets
        # Of two shapes that don't meet, the closest points include a corner or an end.
        corners = [point_segment_distance_m(x, y, *ends, mx, my) for x in (left, right) for y in (bottom, top)]
        tips = [F.hypot(F.greatest(left - x, x - right, F.lit(0.0)) * mx, F.greatest(bottom - y, y - top, F.lit(0.0)) * my)
                for x, y in (ends[:2], ends[2:])]
        return meets | (F.least(*corners, *tips) <= d_m)

    near = F.col("_in_id").isNotNull() | F.coalesce(F.exists("_near", reaches), F.lit(False))
    return joined.where(near).select(*cells.columns)


# ---------------------------------------------------------------- grids

def segment_meets_box(ax: Column, ay: Column, bx: Column, by: Column,
                      x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """True when segment AB meets the closed box [x0, x1] x [y0, y1] (Liang-Barsky)."""
    dx = bx - ax
    dy = by - ay
    t0 = F.lit(0.0)
    t1 = F.lit(1.0)
    ok = F.lit(True)
    for p, q in ((-dx, ax - x0), (dx, x1 - ax), (-dy, ay - y0), (dy, y1 - ay)):
        t = q / p
        ok = ok & ~((p == 0) & (q < 0))
        t0 = F.when(p < 0, F.greatest(t0, t)).otherwise(t0)
        t1 = F.when(p > 0, F.least(t1, t)).otherwise(t1)
    return ok & (t0 <= t1)


def cells_touched_by_edges(edges: DataFrame, grid: dict, id_col: str = "area_id") -> DataFrame:
    """(ix, iy, id) for every cell of ``grid`` that an edge meets.

    ``grid`` is grid metadata (x0, y0, res, nx, ny) as plain numbers.
    """
    x0, y0, res = float(grid["x0"]), float(grid["y0"]), float(grid["res"])
    nx, ny = int(grid["nx"]), int(grid["ny"])
    ix0 = F.greatest(F.floor((F.least("ax", "bx") - x0) / res), F.lit(0))
    ix1 = F.least(F.floor((F.greatest("ax", "bx") - x0) / res), F.lit(nx - 1))
    iy0 = F.greatest(F.floor((F.least("ay", "by") - y0) / res), F.lit(0))
    iy1 = F.least(F.floor((F.greatest("ay", "by") - y0) / res), F.lit(ny - 1))
    j = edges.withColumn("_ix0", ix0).withColumn("_ix1", ix1).withColumn("_iy0", iy0).withColumn("_iy1", iy1) \
        .where((F.col("_ix0") <= F.col("_ix1")) & (F.col("_iy0") <= F.col("_iy1")))
    j = j.withColumn("ix", F.explode(F.sequence("_ix0", "_ix1"))).withColumn("iy", F.explode(F.sequence("_iy0", "_iy1")))
    cx0 = F.lit(x0) + F.col("ix") * res
    cy0 = F.lit(y0) + F.col("iy") * res
    meets = segment_meets_box(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"),
                              cx0, cx0 + res, cy0, cy0 + res)
    return j.where(meets).select("ix", "iy", id_col).distinct()
