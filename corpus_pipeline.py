"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, documents, tables folder) and returns a DataFrame;
``run`` writes it as Parquet and hands the stored table to the next stage. All
stages but the last return the columns of the documents table, whatever their
names: those that a stage does not use come back as they were. Texts that are
null or empty are neither toxic nor contaminated; they are copies of each other,
of which the near-duplicate stage keeps one, as it does of repeated rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.contamination import find_contamination
from roadtime.llm.mixing import mix_sources, quality_weights
from roadtime.llm.passages import remove_repeated_passages
from roadtime.llm.repeats import numbered_rows
from roadtime.llm.simhash import simhash_groups
from roadtime.llm.toxicity import score_severity, toxicity_model
from roadtime.session import scratch_root
from roadtime.sources.tables import table_path


USED = ("doc_id", "text", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that stages use, and all others in one, out of reach of columns that stages add."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*(c for c in docs.columns if c in USED), F.struct(*others or [F.lit(None).alias("none")]).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before :func:`_apart`."""
    return docs.select(*(F.col(c) if c in USED else F.col(f"others.`{c}`").alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return _together(score_severity(_apart(docs), model).where("not toxic"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id.

    Rows without an id are grouped by their text like any other and stay only
    if no row of their group has an id. Of repeated rows, one stays.
    """
    rows = numbered_rows(_apart(docs), "row")
    groups = simhash_groups(rows, id_column="row", shingle=3, max_distance=3)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return _together(rows.join(kept, "row", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds. ``n_chars``,
    if there is such a column, counts what is left."""
    kept = _together(remove_repeated_passages(_apart(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no telling share of benchmark text."""
    found = find_contamination(_apart(docs), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _together(found.where("not contaminated"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, repeats included."""
    return mix_sources(docs, quality=quality_weights(spark.read.parquet(table_path(tables_dir, "labels"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table and return the mix.

    The stages' tables go to ``out_dir``, or else to a new folder in the
    session's shared scratch space.
    """
    folder = out_dir or f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
