"""Session-level helpers: lineage cutting through the configured checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured.

    The cluster names it in ``spark.checkpoint.dir``; a folder set directly on
    the SparkContext also counts.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` so that later stages neither recompute its plan nor depend
    on the executors that computed it."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return df.checkpoint(eager=True)


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for intermediate tables and models: the checkpoint
    folder, else a ``_roadtime`` folder under the SQL warehouse."""
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roadtime"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the scratch folder that no other run uses."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str = "table") -> DataFrame:
    """``df``, written to a new scratch folder and read back.

    Unlike a checkpoint, the table brings along nothing that Spark has inferred
    about its columns. In loops, such knowledge can outgrow the data.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
