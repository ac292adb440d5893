"""Thresholds and constants of the growth pipeline, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Band k of a climate stack is bio_k, in the standard order of the bioclimatic variables.
BIO_COLUMNS = [f"bio_{k}" for k in range(1, 20)]

# Class codes and their labels (any other code has no label).
CLIMATE_LABELS = {9: "Csb", 15: "Cfb", 25: "Dfa", 26: "Dfb"}
SOIL_LABELS = {4: "ClLo", 6: "SaClLo", 7: "Lo", 9: "SaLo"}
URBAN_LABELS = {
    1: "Compact_highrise",
    2: "Compact_midrise",
    3: "Compact_lowrise",
    4: "Open_highrise",
    5: "Open_midrise",
    6: "Open_lowrise",
    8: "Large_lowrise",
    9: "Sparsely_built",
    10: "Heavy_industry",
    11: "Dense_trees",
    12: "Scattered_trees",
    14: "Low_plants",
}
# Water codes are labelled for training but left out of maps.
URBAN_WATER_CODES = (0, 17)

# Codes accepted when extracting class layers.
VALID_CLASS_CODES = {
    "clim_class": sorted(CLIMATE_LABELS),
    "soil_texture": sorted(SOIL_LABELS),
    "urban_zone": sorted(list(URBAN_LABELS) + list(URBAN_WATER_CODES)),
}

# Provinces of the study area reported in species counts.
STUDY_PROVINCES = ["Aubrecourt", "Lindqvale", "Oberlund"]


@dataclass(frozen=True)
class CleaningRules:
    """Plausibility and outlier rules applied to the inventory before modelling."""

    min_dbh: float = 3.0
    max_new_planting_dbh: float = 5.0
    nursery_days: float = 2920.0
    min_sd_dbh: float = 0.3
    min_sd_days: float = 400.0
    z_limit: float = 4.0
    residual_k: float = 3.0
    residual_min_rows: int = 50
    min_species_rows: int = 100
    min_name_words: int = 2


@dataclass(frozen=True)
class GateRules:
    """Accuracy, size, range and trend rules a species must pass to be forecast."""

    min_max_dbh: float = 20.0
    mae_low: float = 0.02
    mae_high: float = 8.0
    min_ccc: float = 0.8
    min_range_dbh: float = 8.0
    min_range_days: float = 4745.0


DEFAULT_SEED = 42
YEAR_DAYS = 365
HORIZON_YEARS = 20
MAP_RES = 0.00449
DEFAULT_AOI_COUNTRY = "Norvale"
DEFAULT_AOI_BOX = (-72.85, -72.60, 44.82, 45.02)  # xmin, xmax, ymin, ymax
