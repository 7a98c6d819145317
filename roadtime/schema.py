"""Column names and the feature order shared by features, models and reports.

Neighbour columns are named ``L{level}_{Stat}{Attribute}_{Direction}``. The
orders below are part of the stored layout: importances and coefficients
are matched to names by position.
"""

from __future__ import annotations

DEFAULT_LEVELS = 5

# Directions of neighbourhood: following the links, then against them.
DIRECTIONS = ("OutLinks", "InLinks")
# Link attributes summarised over neighbours, with the road_links column each comes from.
ATTRIBUTES = (
    ("Length", "length"),
    ("Capacity", "capacity"),
    ("FlowCapacity", "flow_capacity"),
    ("Lanes", "lanes"),
    ("FreeSpeed", "free_speed"),
)
# Statistics over a neighbour level, in this order.
STATS = ("Total", "Min", "Max", "Median", "Avg", "Std")
# Window statistics of each traffic measure, in this order (avg_ and mean_ are the same value).
WINDOW_PREFIXES = ("min_", "max_", "avg_", "mean_", "sum_")
LINK_ATTRIBUTE_COLUMNS = ("length", "capacity", "flow_capacity", "lanes", "free_speed")
DEGREE_COLUMNS = (
    "FromNode_InLinksSize", "FromNode_OutLinksSize", "FromNode_TotalLinksSize",
    "ToNode_InLinksSize", "ToNode_OutLinksSize", "ToNode_TotalLinksSize",
)


def neighbour_stat_names(levels: int = DEFAULT_LEVELS) -> list[str]:
    """Names of the neighbour attribute statistics: direction, attribute, level, statistic."""
    return [f"L{k}_{s}{a}_{d}" for d in DIRECTIONS for a, _ in ATTRIBUTES
            for k in range(1, levels + 1) for s in STATS]


def flow_ratio_names(levels: int = DEFAULT_LEVELS) -> list[str]:
    return [f"L{k}_flow_capacity_out_in_ratio" for k in range(1, levels + 1)]


def neighbour_vehicle_names(levels: int = DEFAULT_LEVELS) -> list[str]:
    """Names of the neighbour occupancy statistics: direction, level, statistic."""
    return [f"L{k}_{s}Veh_{d}" for d in DIRECTIONS for k in range(1, levels + 1) for s in STATS]


def traffic_measures(levels: int = DEFAULT_LEVELS) -> list[str]:
    """The measures aggregated per window: own occupancy, then total neighbour
    occupancy per level, outgoing then incoming."""
    return ["vehicles_on_road"] + [f"L{k}_TotalVeh_{d}" for d in DIRECTIONS for k in range(1, levels + 1)]


def window_stat_names(levels: int = DEFAULT_LEVELS) -> list[str]:
    """The window statistics, measure-major."""
    return [p + m for m in traffic_measures(levels) for p in WINDOW_PREFIXES]


def feature_names(levels: int = DEFAULT_LEVELS) -> list[str]:
    """The model features in order: window statistics, link attributes and
    degrees, then neighbour attribute statistics (16 + 70 * levels names)."""
    return (window_stat_names(levels) + list(LINK_ATTRIBUTE_COLUMNS) + list(DEGREE_COLUMNS)
            + neighbour_stat_names(levels))


def declared_metadata_columns(levels: int = DEFAULT_LEVELS, variant: str = "trainer") -> list[tuple[str, str]]:
    """(name, type) of the link metadata table as declared for storage.

    Per direction and level the Length, Capacity, Lanes and FreeSpeed
    statistics come first, then FlowCapacity: all six statistics for the
    'trainer' variant, only the Total for the 'declared' variant.
    """
    if variant not in ("trainer", "declared"):
        raise ValueError(f"unknown metadata variant: {variant!r}")
    cols = [("link_id", "bigint")] + [(c, "double") for c in LINK_ATTRIBUTE_COLUMNS]
    cols += [(c, "int") for c in DEGREE_COLUMNS]
    flow_stats = STATS if variant == "trainer" else ("Total",)
    for d in DIRECTIONS:
        for k in range(1, levels + 1):
            for a in ("Length", "Capacity", "Lanes", "FreeSpeed"):
                cols += [(f"L{k}_{s}{a}_{d}", "double") for s in STATS]
            cols += [(f"L{k}_{s}FlowCapacity_{d}", "double") for s in flow_stats]
    return cols


def declared_traversal_columns(levels: int = DEFAULT_LEVELS) -> list[tuple[str, str]]:
    """(name, type) of the traversal feature table as declared for storage."""
    cols = [("link_id", "bigint"), ("vehicle_id", "string"), ("travel_time", "double"),
            ("enter_time", "double"), ("leave_time", "double"), ("vehicles_on_road", "double")]
    return cols + [(n, "double") for n in neighbour_vehicle_names(levels)]
