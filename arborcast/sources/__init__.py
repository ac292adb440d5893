"""Readers and writers for the inventory, readings, polygon and raster tables."""

from arborcast.sources.tables import (
    load_admin_areas,
    load_raster_cells,
    load_raster_grids,
    load_readings,
    load_trees,
    read_keyed,
    read_table,
    read_csv_table,
    write_features,
    write_keyed,
    write_raster,
    write_table,
)
