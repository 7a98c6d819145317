"""Data-quality, cohort, hourly-statistics and sketch jobs."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.functions.windows import duration_seconds
from roadtime.operators import cohort as co
from roadtime.operators import hourly as hr
from roadtime.operators import quality as qu
from roadtime.operators import sketches as sk
from roadtime.operators import traffic as tr
from roadtime.session import new_folder
from roadtime.sources.sinks import write_parquet
from roadtime.sources.tables import read_cohort_lines, read_hourly_stats, read_road_links, read_traversals

log = logging.getLogger(__name__)


def _stored_apart(validated: DataFrame, folder: str) -> DataFrame:
    """Write valid rows to ``folder/clean`` and the others, with their status, to
    ``folder/quarantine``; log the rows per status and return all of them."""
    spark = validated.sparkSession
    qu.write_validated(validated, f"{folder}/clean", f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/clean").withColumn("status", F.lit("ok"))
    stored = stored.unionByName(spark.read.parquet(f"{folder}/quarantine"))
    for row in qu.status_counts(stored).orderBy("status").collect():
        log.info("%s: %d rows", row.status, row.n_rows)
    return stored


def validate_traversals(spark: SparkSession, tables_dir: str, tolerance: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Every traversal row with a status. Clean and quarantined rows are stored
    apart under ``out_dir``, or else in a new scratch folder, and the rows per
    status are logged."""
    validated = qu.traversal_status(read_traversals(spark, tables_dir),
                                    read_road_links(spark, tables_dir, distinct=False), tolerance)
    return _stored_apart(validated, out_dir or new_folder(spark, "traversals"))


def validate_road_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every network row with a status: repeat, missing_attribute, bad_value or
    ok. Rows are stored and counted as by :func:`validate_traversals`."""
    return _stored_apart(qu.road_link_status(read_road_links(spark, tables_dir, distinct=False)),
                         out_dir or new_folder(spark, "road-links"))


def dedup_traversals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct traversal row (NULL equals NULL, NaN equals NaN),
    stored at ``out_dir``, or else in a new scratch folder.

    ``distinct`` is a hash aggregate on the whole row: copies collapse in the
    map-side partial aggregate before anything is shuffled.
    """
    return spark.read.parquet(write_parquet(read_traversals(spark, tables_dir).distinct(), out_dir or new_folder(spark, "distinct-traversals")))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traversal rows with a NULL field, naming the NULL columns."""
    return qu.null_audit(read_traversals(spark, tables_dir))


def parse_link_text(link_text: str) -> int:
    """A link id given as text: white space (carriage returns too) is trimmed and
    the rest must be a whole number."""
    text = link_text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(f"not a link id: {link_text!r}")
    return int(text)


def single_link_rows(spark: SparkSession, tables_dir: str, link_text: str | None = None) -> DataFrame:
    """All traversal rows of one link, the link given as text.

    Without ``link_text`` the link is the first line of the cohort list, the
    text source of link ids. The equality filter reaches the Parquet scan.
    """
    if link_text is None:
        first = read_cohort_lines(spark, tables_dir).where(co.clean_line() != "").first()
        if first is None:
            raise ValueError("the cohort list names no link")
        link_text = first["value"]
    link_id = parse_link_text(link_text)
    return read_traversals(spark, tables_dir).where(F.col("link_id") == F.lit(link_id))


def orphan_traversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic on links that the network does not know (an inner join drops it)."""
    return qu.orphan_links(read_traversals(spark, tables_dir), read_road_links(spark, tables_dir, distinct=False))


def busy_links(spark: SparkSession, tables_dir: str, min_rows: int = 1000) -> DataFrame:
    """Links with more than ``min_rows`` traversal rows: the source of a model cohort."""
    return co.busy_links(read_traversals(spark, tables_dir), min_rows)


def cohort_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct link ids of the cohort list."""
    return co.parse_link_ids(read_cohort_lines(spark, tables_dir))


def cohort_coverage(spark: SparkSession, tables_dir: str, window: int | str = 300) -> DataFrame:
    """For each cohort link: in the network or not, rows, windows and readiness."""
    return co.cohort_coverage(cohort_ids(spark, tables_dir), read_road_links(spark, tables_dir, distinct=False),
                              read_traversals(spark, tables_dir), duration_seconds(window))


def hourly_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly statistics exactly as stored, every field text."""
    return read_hourly_stats(spark, tables_dir)


def hourly_averages_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly average rows with their text turned into numbers."""
    return hr.hourly_averages_typed(read_hourly_stats(spark, tables_dir))


def hourly_calibration_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly average travel times of the statistics against those of traversals."""
    return hr.calibration_gap(hourly_averages_typed(spark, tables_dir),
                              tr.hourly_link_profile(read_traversals(spark, tables_dir)))


def approx_travel_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 95th percentile travel time per link."""
    return sk.travel_time_quantiles(read_traversals(spark, tables_dir))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per link and hour."""
    return sk.distinct_vehicles_per_hour(read_traversals(spark, tables_dir))
