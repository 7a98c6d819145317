"""Learner presets and fitting helpers for travel-time regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtime.session import cut_lineage


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees with squared loss."""
    rounds: int = 20
    depth: int = 5
    bins: int = 32
    step: float = 0.1
    min_rows_per_leaf: int = 1
    seed: int = 41

    def estimator(self, features: str, label: str, prediction: str) -> GBTRegressor:
        return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=prediction, lossType="squared",
                            maxIter=self.rounds, maxDepth=self.depth, maxBins=self.bins, stepSize=self.step,
                            minInstancesPerNode=self.min_rows_per_leaf, subsamplingRate=1.0, seed=self.seed)


# The network-wide model: 20 rounds of depth-5 trees on 32 bins, step 0.1.
NETWORK_BOOSTED = BoostedTrees()
# The finer preset: 100 rounds, 255 bins, at least 20 rows per leaf. MLlib grows
# trees level by level, so the size bound is a depth of 5 (at most 32 leaves).
FINE_BOOSTED = BoostedTrees(rounds=100, depth=5, bins=255, step=0.1, min_rows_per_leaf=20, seed=41)
# The hourly boosted model: 50 rounds.
HOURLY_BOOSTED = BoostedTrees(rounds=50, seed=11)


def linear_estimator(features: str, label: str, prediction: str, max_iter: int = 20_000) -> LinearRegression:
    """Unregularised least squares with an intercept.

    Up to 4096 features the iterations run on the summed normal equations, not
    on the data, so there can be as many as dependent features need."""
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol=prediction, maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, tol=1e-15)


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "features_vec") -> DataFrame:
    """Add an MLlib vector column from an array of doubles (JVM-side conversion)."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def fit_on_vectors(train: DataFrame, estimator) -> PipelineModel:
    """Fit ``estimator`` on a frame that already holds its feature vector."""
    return Pipeline(stages=[estimator]).fit(train)


def column_pipeline(columns: list[str], estimator, normalize: bool = False) -> Pipeline:
    """Assemble named numeric columns (optionally scaled to unit L2 norm) and fit."""
    stages = [VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="error")]
    if normalize:
        stages.append(Normalizer(inputCol="raw_features", outputCol="features_vec", p=2.0))
    else:
        stages[0].setOutputCol("features_vec")
    stages.append(estimator)
    return Pipeline(stages=stages)


def stable_layout(df: DataFrame, keys: list[str], partition_rows: int = 20_000) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` and sort within the partitions.

    The learners' seeded sampling (bin boundaries, for one) depends on the
    partitions. Their number follows from the rows alone, so the same data gives
    the same model on every run and cluster, and a partition stays small however
    many rows there are. ``df`` is stored first, since counting would compute it
    once more."""
    df = cut_lineage(df)
    return df.repartition(max(8, -(-df.count() // partition_rows)), *keys).sortWithinPartitions(*keys)


def last_stage(model: PipelineModel):
    return model.stages[-1]
