"""Jobs that store their tables: what lies at the given path, and what is logged."""

import logging

import pytest

from roadtime.plans import features, quality
from roadtime.schema import declared_traversal_columns


def _columns(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def test_traversal_features_have_one_column_per_value(spark, sf_small, scratch_dir):
    features.conform_traversals(spark, sf_small, out_dir=f"{scratch_dir}/conformed")
    conformed = spark.read.parquet(f"{scratch_dir}/conformed")
    assert _columns(conformed) == declared_traversal_columns(5)
    assert conformed.count() == features.link_occupancy(spark, sf_small).count()


def test_window_aggregate_is_not_replaced_unasked(spark, sf_small, scratch_dir):
    rows = features.window_aggregate_job(spark, sf_small, base_dir=scratch_dir).count()
    with pytest.raises(FileExistsError):
        features.window_aggregate_job(spark, sf_small, base_dir=scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/link_stats_5_aggregated_300s").count() == rows > 0


def test_validation_stores_rows_apart_and_logs_counts(spark, odd_dir, scratch_dir, caplog):
    with caplog.at_level(logging.INFO, "roadtime"):
        rows = quality.validate_traversals(spark, odd_dir, out_dir=scratch_dir)
    clean, quarantine = (spark.read.parquet(f"{scratch_dir}/{name}").count() for name in ("clean", "quarantine"))
    assert clean + quarantine == rows.count() == spark.read.parquet(f"{odd_dir}/link_traversals.parquet").count()
    assert f"ok: {clean} rows" in caplog.messages
