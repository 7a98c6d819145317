"""Phrases whose words occur together far more often than apart.

Texts are split into pieces at punctuation and line ends, and pieces into words.
The words are numbered once and stored as numbers, language by language. Then
phrases grow by a word at a time, as only phrases made of frequent ones can be
frequent. Each round walks tries of the frequent phrases over all texts. It
counts them and picks out the next candidates: positions where two frequent
phrases overlap in all but their first and last word.

Nothing here is limited by the number of texts: numbering joins each block's
own dictionary to the table of words, and tries hold ranges of at most
``TRIE_PHRASES`` phrases, with one pass over the texts for each range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtime.llm.double_array import DoubleArrayTrie
from roadtime.llm.repeats import stored
from roadtime.llm.text import LOWER, text_blocks, word_spans
from roadtime.sources.tables import table_path

BLOCK_BYTES = 8_000_000
#: Most phrases in one trie, which every worker holds.
TRIE_PHRASES = 2_000_000
#: Counts that are added up together in one task, about.
SLICE_COUNTS = 1_000_000

PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAP = PIECE_END | np.isin(np.arange(256), [0x20, 0x09])


def _numbered(block: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Numbers of a block's words in order, -1 standing between pieces, and the words."""
    starts, stops, per_row = word_spans(block, ends, GAP)
    inside = LOWER[block[~GAP[block]]]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(inside)).dictionary_encode()
    piece = np.cumsum(PIECE_END[block])[starts] if len(starts) else np.zeros(0, np.int64)
    breaks = np.diff(piece, prepend=piece[:1]) > 0
    breaks[per_row[per_row < len(breaks)]] = True
    numbers = np.full(len(starts) + int(breaks.sum()), -1, np.int32)
    numbers[np.arange(len(starts)) + np.cumsum(breaks)] = words.indices.to_numpy()
    return numbers, words


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for _, ends, data in text_blocks(batch["text"].filter(pc.equal(batch["lang"], lang)), BLOCK_BYTES):
                numbers, words = _numbered(data, ends)
                if len(words):
                    count = np.bincount(words.indices.to_numpy())
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block], pa.int64()), "lang": pa.array([lang.as_py()]), "numbers": pa.array([numbers.tobytes()], pa.binary()),
                        "words": _one_list(words.dictionary.cast(pa.string())), "counts": _one_list(pa.array(count))})
                    block += 1


def _renumber(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """The blocks with word numbers that hold everywhere; words without one become -1."""
    numbers = np.frombuffer(blocks["numbers"][0].as_py(), np.int32) if len(blocks) else np.zeros(0, np.int32)
    everywhere = np.full(max(int(numbers.max(initial=0)) + 2, 2), -1, np.int32)
    everywhere[words["at"].to_numpy()] = words["word_id"].to_numpy()
    return pa.table({"text": pa.array([everywhere[numbers].tobytes()] * len(blocks), pa.binary())})


def with_dense_ids(rows: DataFrame, column: str) -> DataFrame:
    """The rows, stored with numbers from 0 without gaps."""
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    first, sizes = {}, rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    for size in sizes:
        first[size["part"]] = sum(s["count"] for s in sizes[:len(first)])
    offset = F.element_at(F.create_map(*(F.lit(x) for pair in first.items() for x in pair)), part) if first else F.lit(0)
    return rows.withColumn(column, (offset + F.col("place").bitwiseAND((1 << 33) - 1)).cast("long")).drop("place")


class _Counts:
    """Counts of a task by key, handed on in slices that many tasks fill."""

    def __init__(self, slices: int):
        self.slices, self.parts = slices, []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))

    def batches(self, kind: int, most: int | None = None) -> Iterator[pa.RecordBatch]:
        """One row per slice. Counts above ``most`` are written as that."""
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*self.parts))) if self.parts else (np.zeros(0, np.int64),) * 2
        kept = counts.astype(np.int64) if most is None else np.minimum(counts, most).astype(np.min_scalar_type(most))
        part = (keys * np.int64(-7046029254386353131) >> np.int64(33)) % self.slices
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(self.slices + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k]:cuts[k + 1]]
            yield pa.RecordBatch.from_pydict({"kind": pa.array([kind], pa.int32()), "slice": pa.array([k], pa.int32()), "keys": pa.array([keys[own].tobytes()], pa.binary()),
                                              "counts": pa.array([kept[own].tobytes()], pa.binary()), "width": pa.array([kept.itemsize], pa.int32())})


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _walk(trie, edges: tuple[int, int], slices: int, least: int, last: bool) -> Callable:
    """Count the trie's phrases, and the candidates that are one word longer.

    ``trie`` is None in the first round, when each word is its own phrase.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, longer = _Counts(slices), _Counts(slices)
        for batch in batches:
            for text in batch["text"]:
                text = np.frombuffer(text.as_buffer(), np.int32)
                phrase, size = (trie.value.match(text), trie.value.words) if trie else (text, 1)
                if trie:
                    found = np.bincount(phrase[phrase >= 0])
                    kept = np.flatnonzero(found)
                    counts.parts.append((kept, found[kept]))
                if last or len(text) <= size:
                    continue
                # Phrases that begin at or beyond the edges of this trie's range may stand in another one.
                rest = phrase[1:len(text) - size + 1] >= 0
                rest |= (text[1:len(text) - size + 1] <= edges[0]) | (text[1:len(text) - size + 1] >= edges[1])
                at = np.flatnonzero((phrase[:len(text) - size] >= 0) & rest & (text[size:] >= 0))
                longer.add(phrase[at].astype(np.int64) << 32 | text[at + size])
        yield from counts.batches(0)
        yield from longer.batches(1, least)
    return walk


def _add_up(least: int) -> Callable:
    def add_up(key: tuple, slices: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in slices["keys"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), f"u{w.as_py()}") for x, w in zip(slices["counts"], slices["width"])])
        keys, counts = _summed(keys, counts)
        kept = counts >= least
        return pa.table({"kind": pa.array(np.full(kept.sum(), key[0].as_py(), np.int32)), "phrase": keys[kept] >> (32 * key[0].as_py()),
                         "word_id": keys[kept] & 0xFFFFFFFF, "count": counts[kept]})
    return add_up


def _round(texts: DataFrame, phrases: DataFrame | None, total: int, slices: int, least: int, last: bool) -> DataFrame:
    """Counts of all phrases (kind 0) and frequent candidates (kind 1), one trie after another."""
    spark, parts = texts.sparkSession, []
    for first in range(0, total, TRIE_PHRASES) if phrases is not None else (0,):
        trie, edges = None, (-1, 2**31)
        if phrases is not None:
            own = phrases.where(F.col("phrase_id").between(first, first + TRIE_PHRASES - 1)).select("phrase_id", "words").toArrow().sort_by("phrase_id")
            words = own["words"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(own), -1)
            edges = (int(words[0, 0]) if first else -1, int(words[-1, 0]) if first + len(own) < total else 2**31)
            trie = spark.sparkContext.broadcast(DoubleArrayTrie.build(words))
        found = texts.mapInArrow(_walk(trie, edges, slices, least, last), "kind int, slice int, keys binary, counts binary, width int")
        found = found.groupBy("kind", "slice").applyInArrow(_add_up(least), "kind int, phrase long, word_id long, count long")
        parts.append(stored(found.withColumn("phrase", F.col("phrase") + first)))
        if trie:
            trie.unpersist()
    while len(parts) > 1:
        parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) & ~1:]
    return parts[0]


def _number(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def count_phrases(documents: DataFrame, *, longest: int = 4, min_count: int = 30, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent words and phrases, and the number of words, of every language.

    The first table has (lang, phrase, size, f): every run of up to ``longest``
    words of one piece that occurs ``min_count`` times or more, overlaps
    included. The second has (lang, n). A null language counts as ``und``.
    """
    texts = documents.select(F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(_number_words, "block long, lang string, numbers binary, words array<string>, counts array<long>"), "zstd")
    own = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    words = stored(own.groupBy("lang", F.col("word.words").alias("word")).agg(F.sum("word.counts").alias("f")))
    frequent = with_dense_ids(words.where(F.col("f") >= min_count).orderBy("lang", "word"), "word_id")
    numbers = own.select("block", "lang", "at", F.col("word.words").alias("word")).join(frequent.drop("f"), ["lang", "word"]).select(F.col("block").alias("of_block"), "at", "word_id")
    encoded = stored(blocks.select("block", "numbers").groupBy("block").cogroup(numbers.groupBy("of_block")).applyInArrow(_renumber, "text binary"), "zstd")

    slices = 1 + (words.agg(F.sum("f")).first()[0] or 0) // SLICE_COUNTS
    phrases, total, found = None, 1, [frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f")]
    for size in range(2, longest + 2):
        counted = _round(encoded, phrases, total, slices, min_count, size > longest)
        if phrases is not None:
            counts = counted.where("kind = 0").select(F.col("phrase").alias("phrase_id"), F.col("count").alias("f"))
            found.append(phrases.join(counts, "phrase_id").select("lang", "phrase", F.lit(size - 1).alias("size"), "f"))
        if size > longest:
            break
        shorter = phrases if phrases is not None else frequent.select("lang", F.col("word").alias("phrase"), F.col("word_id").alias("phrase_id"), F.array("word_id").alias("words"))
        longer = (counted.where("kind = 1").select(F.col("phrase").alias("phrase_id"), "word_id").join(shorter, "phrase_id")
                  .join(frequent.select("word_id", "word"), "word_id")
                  .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("words", F.array("word_id")).alias("words")))
        phrases = with_dense_ids(longer.orderBy("words"), "phrase_id")
        total = phrases.count()
        if not total:
            break
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return stored(phrases), words.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(documents: DataFrame, *, longest: int = 4, min_count: int = 30, top: int = 2000, covered: float = 0.8,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language.

    A phrase of count a scores floor(2000000 * a / (l + r)), l and r being the
    counts of its two parts; of all ways to cut it in two, the one with the
    lowest score counts (then the one with the shorter first part). Phrases that
    stand inside a longer one with at least ``covered`` of their count are left
    out. Best first: score, a, then the phrase in byte order. Null and empty
    texts hold no words; repeated rows count each.
    """
    phrases, totals = count_phrases(documents, longest=longest, min_count=min_count, text_column=text_column, lang_column=lang_column)
    several = phrases.where("size > 1")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", F.col("f").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = phrases.select("lang", F.col("phrase").alias("part"), "f")
    cuts = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")))
    scored = cuts.groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = inner.select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "f", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("f").alias("within"))
    share = round(covered * 100)
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * _number(F.col("within")) < share * _number(F.col("a"))))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    within_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(within_part)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of every language in the documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
