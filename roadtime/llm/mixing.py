"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Every document gets an exponential key divided by its quality weight; within a
source, documents are taken in key order until the source's word budget is
spent. A budget above the source's own size first takes all of it, as often as
it fits (complete epochs), and only the rest is selected by key.

The running word counts never need a whole source in one task: keys fall into
fixed bins, the counts of the bins are summed first, and only the one bin in
which a source's budget ends is ordered document by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtime.session import cut_lineage
from roadtime.sources.tables import table_path

BINS = 1 << 16
#: Up to this many sources, tasks get all targets; beyond it, rows are shuffled to them.
MAX_BROADCAST_SOURCES = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Word budget of each source: rows (source, source_size, target).

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size. A target above ``max_epochs`` times the source's size
    stops there, and the excess goes to the others by weight. With sources
    ordered by size over weight, those that stop are a prefix. ``level`` is the
    words per unit of weight if exactly the sources before a row stop; it is
    largest where that is so.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = max_epochs * F.col("source_size")
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")).cast("double"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .select("source", "source_size", F.least(F.max("level").over(everything) * F.col("weight"), limit).alias("target")))


def mix_sources(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                quality: DataFrame | None = None, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 7) -> DataFrame:
    """Words that the mix takes of each document: (id, source, size, source_size, target, taken).

    ``quality`` has rows (id, weight); a document of twice the weight is twice
    as likely to come first. Documents without a positive weight count 1.
    ``taken`` counts repeats. The document in which a budget ends gives only
    the words still needed, so every source meets its target to the word. A
    document without words (null, empty or white space) has size 0 and gives
    nothing. Repeated rows count as often as they occur. The same rows and
    seed give the same mix, whatever their order or partitions.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        docs = docs.withColumn("weight", F.lit(1.0))
    else:
        docs = docs.join(quality.toDF("id", "weight").dropDuplicates(["id"]), "id", "left")
        docs = docs.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 11) + 0.5) / 2.0**53
    docs = cut_lineage(docs.withColumn("key", -F.log(uniform) / F.col("weight"))
                       .withColumn("bin", F.least(F.floor((1 - F.exp(-F.col("key"))) * BINS), F.lit(BINS - 1)))
                       .drop("weight"))

    bins = docs.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = (targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    last_bin = (bins.withColumn("before", running - F.col("words")).join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
                .select("of", F.col("bin").alias("last_bin"), (F.col("rest") - F.col("before")).alias("room")))
    plan = cut_lineage(targets.join(last_bin, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                       .withColumnRenamed("source", "of"))
    if plan.count() <= MAX_BROADCAST_SOURCES:
        plan = F.broadcast(plan)

    docs = docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    is_last = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    whole = docs.where(~is_last).withColumn("extra", F.when(F.col("bin") < F.col("last_bin"), F.col("size")).otherwise(0))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0))
    part = (docs.where(is_last).withColumn("so_far", so_far)
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("room") - F.col("so_far") + F.col("size"))))
            .drop("so_far"))
    return whole.unionByName(part).select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good documents come first three times as readily."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") > 0, 3.0).otherwise(1.0).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")),
                       quality=quality_weights(spark.read.parquet(table_path(tables_dir, "labels")))
                       ).select("doc_id", "size", "source_size", "target", "taken")
