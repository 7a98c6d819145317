"""Readers, writers and schema conformance for the road-traffic tables."""

from roadtime.sources.tables import (
    read_cohort_lines,
    read_hourly_stats,
    read_road_links,
    read_traversals,
    table_path,
)

__all__ = [
    "read_cohort_lines",
    "read_hourly_stats",
    "read_road_links",
    "read_traversals",
    "table_path",
]
