"""Near-duplicate documents by SimHash.

A document's fingerprint takes the majority of every bit over the hashes of
its word shingles. Distinct fingerprints are linked by a self-join of binary
tries: pairs of nodes are walked down together, each differing branch costs
one bit, and a pair is dropped once it exceeds the allowed distance.

To spread the join over tasks the 64 bits are cut into ``max_distance + 2``
parts. Two fingerprints within the distance agree fully in at least two
parts, so there is one trie for every two parts, with those bits on top, and
each subtree below them is joined on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadtime.llm.components import connected_components
from roadtime.llm.text import LOWER, WHITE_SPACE, text_blocks, word_spans
from roadtime.session import cut_lineage
from roadtime.sources.tables import table_path

HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def block_fingerprints(ends: np.ndarray, block: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprints of the rows of one text block."""
    gap = WHITE_SPACE[block]
    keep = ~gap
    keep[1:] |= gap[1:] & ~gap[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    block, ends = LOWER[np.where(gap, np.uint8(0x20), block)[keep]], kept[ends]
    starts, stops, row_ends = word_spans(block, ends, WHITE_SPACE)
    words = np.diff(row_ends, prepend=0)
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(words)), shingles)
    first = np.arange(len(row)) + (row_ends - words - np.cumsum(shingles) + shingles)[row]
    last = np.minimum(first + shingle, row_ends[row]) - 1
    text = block.tobytes()
    hashes = np.array([xxh64_intdigest(text[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), stops[last].tolist())], "<u8")
    set_bits = np.empty((len(words), 64), np.int64)
    for k, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(row * 256 + byte, minlength=len(words) * 256).reshape(-1, 256)
        set_bits[:, 8 * k:8 * k + 8] = counts @ _BITS_OF_BYTE
    return np.packbits(2 * set_bits > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprints(shingle: int) -> Callable:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_fingerprints(ends, block, shingle) for _, ends, block in text_blocks(batch.column("text"))]
            found = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])
    return compute


def trie_pairs(values: np.ndarray, depth: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct sorted 64-bit values that agree in
    their top ``depth`` bits and differ in at most ``max_distance`` others."""
    top = values >> np.uint64(64 - depth)
    low = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])) if len(values) else np.zeros(0, int)
    high = np.append(low[1:], len(values))[:len(low)]
    many = high - low > 1
    a0 = b0 = low[many]
    a1 = b1 = high[many]
    spent = np.zeros(len(a0), np.int64)
    left, right = [], []
    for bit in range(63 - depth, -1, -1):
        if not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        nodes = [np.concatenate(x) for x in zip(
            (a0, a_mid, b0, b_mid, spent), (a_mid, a1, b_mid, b1, spent), (a0, a_mid, b_mid, b1, spent + 1),
            (a_mid[other], a1[other], b0[other], b_mid[other], spent[other] + 1))]
        a0, a1, b0, b1, spent = nodes
        alive = (a1 > a0) & (b1 > b0) & (spent <= max_distance) & ~((a0 == b0) & (a1 - a0 == 1))
        single = alive & (a1 - a0 == 1) & (b1 - b0 == 1)
        near = single & (np.bitwise_count(values[np.where(single, a0, 0)] ^ values[np.where(single, b0, 0)]) <= max_distance)
        left.append(a0[near])
        right.append(b0[near])
        a0, a1, b0, b1, spent = (x[alive & ~single] for x in nodes)
    return np.concatenate([np.zeros(0, int), *left]), np.concatenate([np.zeros(0, int), *right])


def _join_tries(depth: int, max_distance: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, values, nodes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                trie = np.concatenate([trie, batch.column("trie").to_numpy()])
                values = np.concatenate([values, batch.column("value").to_numpy()])
                nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
                subtree = values >> (64 - depth)
                whole = int(np.flatnonzero(np.append(True, (subtree[1:] != subtree[:-1]) | (trie[1:] != trie[:-1])))[-1]) if len(trie) else 0
            else:
                whole = len(trie)
            for k in np.unique(trie[:whole]):
                own = np.flatnonzero(trie[:whole] == k)
                own = own[np.argsort(values[own].view(np.uint64))]
                a, b = trie_pairs(values[own].view(np.uint64), depth, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[own[a]]), pa.array(nodes[own[b]])], ["a", "b"])
            trie, values, nodes = trie[whole:], values[whole:], nodes[whole:]
    return join


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``fingerprints`` has rows (node, fingerprint) with distinct fingerprints.
    A pair may come more than once.
    """
    parts = max_distance + 2
    cuts = [64 * k // parts for k in range(parts + 1)]
    depth = min(a[1] - a[0] + b[1] - b[0] for a, b in combinations(list(zip(cuts, cuts[1:])), 2))

    def with_parts_on_top(first: int, second: int):
        order = [first, second, *(k for k in range(parts) if k not in (first, second))]
        value = F.lit(0).cast("long")
        for k in order:
            width = cuts[k + 1] - cuts[k]
            bits = F.shiftrightunsigned("fingerprint", cuts[k]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            value = F.shiftleft(value, width).bitwiseOR(bits)
        return value

    tries = F.array(*(F.struct(F.lit(k).alias("trie"), with_parts_on_top(*pair).alias("value"))
                      for k, pair in enumerate(combinations(range(parts), 2))))
    rows = fingerprints.select("node", F.explode(tries).alias("t")).select("t.trie", "t.value", "node")
    return (rows.repartition("trie", F.shiftright("value", 64 - depth)).sortWithinPartitions("trie", "value")
            .mapInArrow(_join_tries(depth, max_distance), "a long, b long"))


def simhash_groups(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                   max_distance: int = 3) -> DataFrame:
    """Fingerprint and group of each document: (id, fingerprint, component_id).

    Words are separated by white space and compared without regard to ASCII
    case. Documents with fewer words than a shingle hash their whole word
    sequence. Texts without words (null, empty, white space) have fingerprint
    0 and are linked like any other. Groups are connected by links of at most
    ``max_distance`` bits; ``component_id`` is the smallest id in the group.
    Ids are integers; repeated rows give repeated results.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs = cut_lineage(docs.mapInArrow(_fingerprints(shingle), "id long, fingerprint long"))
    nodes = docs.groupBy("fingerprint").agg(F.min("id").alias("node"))
    components = connected_components(hamming_links(nodes.where("node is not null"), max_distance))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return docs.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = simhash_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
