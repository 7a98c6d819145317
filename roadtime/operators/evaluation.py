"""Scoring of predictions: per-row errors, accuracy metrics and error rankings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtime.functions.scalars import abs_error, percent_error
from roadtime.operators.traffic import freeflow_times, link_window_counts, ranked

SCORED_COLUMNS = ("link_id", "window_start", "window_end", "travel_time",
                  "Predictedtravel_time", "absErr", "percentErr")


def add_errors(df: DataFrame, label: str = "travel_time", prediction: str | None = None) -> DataFrame:
    """Append absErr and percentErr for ``label`` against ``Predicted<label>``."""
    pred = prediction or f"Predicted{label}"
    return df.withColumns({"absErr": abs_error(label, pred), "percentErr": percent_error(label, pred)})


def error_report(rankings: DataFrame, training: DataFrame) -> DataFrame:
    """Ranked predictions beside all that the model knew about them: the
    features and flow ratios of the training row of the same link and window."""
    known = training.select("link_id", "window_start", "features", "flow_capacity_out_in_ratio")
    return rankings.join(known, ["link_id", "window_start"]).select("ranking", "rank", *SCORED_COLUMNS, "features", "flow_capacity_out_in_ratio")


def score_freeflow(traversals: DataFrame, links: DataFrame, seconds: int | float = 300) -> DataFrame:
    """Free-flow prediction (length / free_speed) of every link window's mean travel time.

    Scored windows have a label that is neither NULL nor NaN and a link with a
    free-flow time. It is the exact baseline any learned model should beat.
    """
    windows = link_window_counts(traversals, seconds).where(
        F.col("travel_time").isNotNull() & ~F.isnan("travel_time"))
    scored = (windows.join(freeflow_times(links), "link_id", "inner")
              .withColumnRenamed("freeflow_time", "Predictedtravel_time"))
    return add_errors(scored).select(*SCORED_COLUMNS)


def regression_metrics(scored: DataFrame, label: str = "travel_time", prediction: str | None = None,
                       by: Sequence[str] = ()) -> DataFrame:
    """n, rmse, mse, mae and r2 in one aggregate pass, optionally per group.

    r2 = 1 - SSE / SST with SST the squared deviations of the labels from
    their (group) mean; it is NULL when SST is 0. With no rows every metric
    is NULL and n is 0.
    """
    pred = prediction or f"Predicted{label}"
    err = F.col(label) - F.col(pred)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.avg(err * err).alias("mse"),
            F.avg(F.abs(err)).alias("mae"),
            F.sum(err * err).alias("_sse"),
            F.when(F.min(label) < F.max(label), F.var_pop(label) * F.count(F.lit(1))).alias("_sst")]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return grouped.select(*by, "n", F.sqrt("mse").alias("rmse"), "mse", "mae", r2.alias("r2"))


def worst_predictions(scored: DataFrame, k: int = 10) -> DataFrame:
    """Largest absErr first; ties by link_id, then window_start."""
    return _ranked(scored, [F.col("absErr").desc()], k)


def best_predictions(scored: DataFrame, k: int = 10) -> DataFrame:
    """Smallest absErr first; ties by link_id, then window_start."""
    return _ranked(scored, [F.col("absErr").asc()], k)


def most_overpredicted(scored: DataFrame, k: int = 10) -> DataFrame:
    """Lowest percentErr first, NULL (zero labels) before all others."""
    return _ranked(scored, [F.col("percentErr").asc_nulls_first()], k)


def most_underpredicted(scored: DataFrame, k: int = 10) -> DataFrame:
    """Highest percentErr first, NULL after all others."""
    return _ranked(scored, [F.col("percentErr").desc_nulls_last()], k)


def _ranked(scored: DataFrame, primary: list[Column], k: int) -> DataFrame:
    order = [*primary, F.col("link_id").asc(), F.col("window_start").asc()]
    top = ranked(scored, order, k)
    return top.select("rank", *[c for c in scored.columns])


def error_rankings(scored: DataFrame, k: int = 10) -> DataFrame:
    """The four rankings of up to k rows each, in one table with a ``ranking`` column."""
    parts = {"worst": worst_predictions, "best": best_predictions, "overpredicted": most_overpredicted, "underpredicted": most_underpredicted}
    ranked_rows = [rank(scored, k).select(F.lit(name).alias("ranking"), "*") for name, rank in parts.items()]
    return reduce(DataFrame.unionByName, ranked_rows)


def preview(scored: DataFrame, n: int = 50) -> DataFrame:
    """Any n scored rows, in no defined order."""
    return scored.limit(n)
