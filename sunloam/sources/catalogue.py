"""Crop catalogue column names, grouped by purpose."""

# Crop codes, taxonomic authorities and alternative names. These don't describe growing requirements.
METADATA_COLUMNS = ("ecoportcode", "auth", "famname", "syno", "comname")

# Life form, habit, life span, physiology, use, planting, photoperiod and climate zone.
CATEGORY_COLUMNS = ("lifo", "habi", "lispa", "phys", "cat", "plat", "photo", "cliz")

# Optimal and tolerated soil depth.
DEPTH_COLUMNS = ("dep", "depr")

# Soil, stress and farming traits that have no gridded data to compare against.
TRAIT_COLUMNS = (
    "text",
    "textr",
    "fer",
    "ferr",
    "tox",
    "toxr",
    "sal",
    "salr",
    "abitol",
    "abisus",
    "intri",
    "prosy",
)

# Each group of limits is ordered: optimal min, optimal max, absolute min, absolute max.
TEMPERATURE_COLUMNS = ("topmn", "topmx", "tmin", "tmax")
LIGHT_COLUMNS = ("liopmn", "liopmx", "limn", "limx")

# Temperature, rainfall, pH and latitude limits; then altitude, growing cycle and killing temperatures.
NUMERIC_COLUMNS = (
    *TEMPERATURE_COLUMNS,
    "ropmn",
    "ropmx",
    "rmin",
    "rmax",
    "phopmn",
    "phopmx",
    "phmin",
    "phmax",
    "latopmn",
    "latopmx",
    "latmn",
    "latmx",
    "altmx",
    "gmin",
    "gmax",
    "ktmp",
    "ktmpr",
)

UNUSED_COLUMNS = (*TRAIT_COLUMNS, "latopmn", "latopmx")

CATALOGUE_COLUMNS = (
    "ecoportcode",
    "scientificname",
    "auth",
    "famname",
    "syno",
    "comname",
    *CATEGORY_COLUMNS,
    *DEPTH_COLUMNS,
    *TRAIT_COLUMNS,
    *NUMERIC_COLUMNS,
    *LIGHT_COLUMNS,
)
