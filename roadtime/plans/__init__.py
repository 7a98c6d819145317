"""End-to-end jobs. Each takes a SparkSession and the folder holding the
tables (``road_links.parquet``, ``link_traversals.parquet``,
``hourly_link_stats.parquet``, ``cohort_lines.parquet``) and returns a
DataFrame; parameters have the documented defaults.

Deterministic jobs carry a DuckDB statement of the same result in a
``<job>.sql`` file beside this package's modules (see :func:`duckdb_statement`),
used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, over views
    named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def duckdb_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
