"""Find benchmark text inside training documents.

Wu-Manber search over words: the test strings are all windows of a benchmark
item (or the whole item, if it is shorter than a window). For every group of
test strings of one length a shift table over pairs of words says how far the
search may jump, a bucket per last word pair holds the strings that can end
there, and a word-by-word comparison confirms each occurrence.

Spark tasks cut the benchmark into test strings, merge equal ones and compile
them into search tables of bounded size. Documents are searched with one of these
at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.repeats import stored
from roadtime.llm.text import LOWER, NOT_ALPHANUMERIC, SpanHashes, packed, packed_schema, text_blocks, unpacked, word_spans
from roadtime.sources.tables import table_path

#: Words that one search position walks through; long texts are searched at
#: many positions at once.
LANE_WORDS = 256
#: Most bits of a word pair's place in a shift table (one byte each).
SHIFT_BITS = 22
#: Test strings that a task writes at once.
STRING_ROWS = 20_000


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hash of each word, words up to the end of each row)."""
    for first, ends, block in text_blocks(column):
        block = LOWER[block]
        starts, stops, row_ends = word_spans(block, ends, NOT_ALPHANUMERIC)
        yield first, SpanHashes.of_bytes(block)(starts, stops), row_ends


class TestStrings:
    """Search tables for test strings of one length, given as word numbers."""

    __test__ = False

    def __init__(self, strings: np.ndarray, items: list[list[str]]):
        self.length = strings.shape[1]
        self.block = min(2, self.length)
        self.mask = (1 << min(SHIFT_BITS, max(12, int(strings.size * 8).bit_length()))) - 1
        self.shifts = np.full(self.mask + 1, self.length - self.block + 1, np.min_scalar_type(self.length))
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shifts, self._slot(strings, np.full(len(strings), end)), self.length - end)
        last = self._slot(strings, np.full(len(strings), self.length))
        order = np.argsort(last, kind="stable")
        self.strings, self.items, self.buckets = strings[order], [items[i] for i in order], last[order]

    def _slot(self, strings: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rows = np.arange(len(strings))
        return self.slot(*(strings[rows, ends - back] for back in range(self.block, 0, -1)))

    def slot(self, *words: np.ndarray) -> np.ndarray:
        value = words[0].astype(np.int64)
        for word in words[1:]:
            value = value * 1_000_003 + word
        return (value ^ (value >> 15)) & self.mask

    def occurrences(self, words: np.ndarray, row_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence and the number of its test string."""
        row_starts = np.concatenate([[0], row_ends[:-1]])
        room = np.maximum(row_ends - row_starts - self.length + 1, 0)
        lanes = -(-room // LANE_WORDS)
        row = np.repeat(np.arange(len(room)), lanes)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = row_starts[row] + nth * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, row_starts[row] + room[row])
        hits, strings = [], []
        while len(at):
            slots = self.slot(*(words[at + self.length - back] for back in range(self.block, 0, -1)))
            shift = self.shifts[slots]
            found = np.flatnonzero(shift == 0)
            low = np.searchsorted(self.buckets, slots[found])
            size = np.searchsorted(self.buckets, slots[found], side="right") - low
            candidate = np.repeat(at[found], size)
            string = np.arange(len(candidate)) - np.repeat(np.cumsum(size) - size - low, size)
            for k in range(self.length):
                same = words[candidate + k] == self.strings[string, k]
                candidate, string = candidate[same], string[same]
            hits.append(candidate)
            strings.append(string)
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return (np.concatenate(hits), np.concatenate(strings)) if hits else (np.zeros(0, int), np.zeros(0, int))


def _test_strings(window: int) -> Callable:
    """The word hashes of every window of each item, or of a whole shorter item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, row_ends in _words(batch.column("text")):
                for k, (start, end) in enumerate(zip([0, *row_ends[:-1]], row_ends)):
                    length = min(window, int(end - start))
                    windows = np.lib.stride_tricks.sliding_window_view(hashes[start:end].view(np.int64), length) if length else np.zeros((0, 1))
                    for at in range(0, len(windows), STRING_ROWS):
                        some = windows[at:at + STRING_ROWS]
                        words = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * length), pa.array(some.ravel()))
                        item = pa.repeat(batch.column("item")[first + k], len(some))
                        yield pa.RecordBatch.from_arrays([item, words], ["item", "words"])
    return cut


def _compile(strings: pa.Table) -> pa.Table:
    """The vocabulary (sorted word hashes) and the search tables of a block of test strings."""
    words, items = strings["words"].combine_chunks(), strings["items"].to_pylist()
    length = words.value_lengths().to_numpy()
    vocabulary, numbers = np.unique(words.flatten().to_numpy().view(np.uint64), return_inverse=True)
    starts, groups = np.cumsum(length) - length, []
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        groups.append(TestStrings((numbers[starts[rows, None] + np.arange(size)] + 1).astype(np.int32), [items[i] for i in rows]))
    return pa.table({"block": strings["block"][:1], "tables": pa.array([pickle.dumps((vocabulary, groups))], pa.binary())})


def _search_tables(benchmark: DataFrame, item_column: str, text_column: str, window: int, block_bytes: int) -> Iterator[bytes]:
    """Stored search tables, one block of test strings after the other; at least one, maybe empty."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    strings = (items.mapInArrow(_test_strings(window), "item string, words array<long>").groupBy("words")
               .agg(F.collect_set("item").alias("items")).withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks))))
    tables = stored(strings.groupBy("block").applyInArrow(_compile, "block long, tables binary"))
    for block in range(blocks):
        found = tables.where(F.col("block") == block).first()
        yield bytes(found["tables"]) if found else pickle.dumps((np.zeros(0, np.uint64), []))


def _search(tables: bytes) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, groups = pickle.loads(tables)
        for batch in batches:
            hit_words, n_words, n_hit, items = [], [], [], []
            known_bits, known_items = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for first, hashes, row_ends in _words(batch.column("text")):
                words = np.zeros(len(hashes), np.int64)
                if len(vocabulary):
                    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    words = np.where(vocabulary[place] == hashes, place + 1, 0)
                edges, owners = np.zeros(len(words) + 1, np.int64), {}
                for group in groups:
                    at, string = group.occurrences(words, row_ends)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + group.length, -1)
                    for row, s in set(zip(np.searchsorted(row_ends, at, side="right").tolist(), string.tolist())):
                        owners.setdefault(row, set()).update(group.items[s])
                hit = np.cumsum(edges[:-1]) > 0
                for k, (start, end) in enumerate(zip([0, *row_ends[:-1]], row_ends)):
                    own = hit[start:end]
                    if known_bits[first + k]:
                        own = own | np.unpackbits(np.frombuffer(known_bits[first + k], np.uint8), count=end - start).astype(bool)
                    hit_words.append(np.packbits(own).tobytes())
                    n_words.append(int(end - start))
                    n_hit.append(int(own.sum()))
                    items.append(sorted({*(known_items[first + k] or ()), *owners.get(k, ())}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), batch.column("rest"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())), pa.array(hit_words, pa.binary())],
                ["id", "text", "rest", "n_words", "n_hit", "items", "hit_words"])
    return search


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
                       min_share: float = 0.05, block_bytes: int = 4_000_000) -> DataFrame:
    """Documents with their benchmark words: adds n_words, n_hit, items and contaminated.

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of an item, or of a whole item that is shorter. A document is contaminated
    if it has hit words and they are at least ``min_share`` of its words.

    Search tables are made for about ``block_bytes`` of benchmark text at a time. A
    larger benchmark takes several passes over the documents, which are stored
    with what was found in between. Null or empty texts have no words and no hits. An item without
    an id marks words but isn't listed. Repeated rows give repeated results, an
    empty benchmark gives clean documents, and the added columns replace columns
    of the same names.
    """
    added = ("n_words", "n_hit", "items", "contaminated")
    docs = packed(documents, id_column, text_column, added)
    found = docs.withColumns({"items": F.lit(None).cast("array<string>"), "hit_words": F.lit(None).cast("binary")})
    schema = packed_schema(docs, "n_words long, n_hit long, items array<string>, hit_words binary")
    for number, tables in enumerate(_search_tables(benchmark, item_column, item_text_column, window, block_bytes)):
        found = (stored(found, "zstd") if number else found).mapInArrow(_search(tables), schema)
    found = found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= min_share))
    return unpacked(found, documents, id_column, text_column, added)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(spark.read.parquet(table_path(tables_dir, "documents")),
                               spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")
