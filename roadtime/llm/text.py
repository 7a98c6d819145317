"""Words and bytes of Arrow text columns as NumPy arrays, block by block.

Operators that work inside Arrow batches share these helpers. A null text
counts as empty. Offsets are bytes within a block; documents never touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1_000_000

#: Bytes that separate words: white space only, or everything but ASCII
#: letters, digits and the bytes of non-ASCII characters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, end of each row, bytes) for runs of rows of about
    ``block_bytes``; a longer text forms a block of its own."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first + 1:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_spans(block: np.ndarray, ends: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop byte of every word, and the number of words up to the
    end of each row. ``gap`` says which bytes separate words."""
    inside = ~gap[block]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[ends[ends < len(block)]] = False
    after[ends[ends > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class SpanHashes:
    """64-bit hashes of any span of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray):
        if len(_powers[0]) <= len(values):
            size = 2 * len(values) + 1
            for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[0][:len(values)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, block: np.ndarray) -> SpanHashes:
        return cls(_BYTE_VALUES[block])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stops] - self._sums[starts]) * _powers[1][starts])

    def fixed(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        count = max(len(self._sums) - length, 0)
        return mixed((self._sums[length:] - self._sums[:count]) * _powers[1][:count])


def packed(documents: DataFrame, id_column: str, text_column: str, added: tuple[str, ...]) -> DataFrame:
    """Rows (id, text, rest), ``rest`` holding the other columns as they are.

    Columns with the names in ``added``, in upper or lower case, are left out:
    results replace them. A filler that no column is named like keeps ``rest``
    from being empty.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (id_column, text_column) and c.lower() not in added]
    filler = "_" * (1 + max(map(len, documents.columns)))
    return documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"),
                            F.struct(F.lit(0).alias(filler), *others).alias("rest"))


def packed_schema(rows: DataFrame, added: str) -> StructType:
    """The schema of packed rows followed by the columns of a DDL string."""
    return StructType([*rows.schema.fields[:3], *StructType.fromDDL(added).fields])


def unpacked(rows: DataFrame, documents: DataFrame, id_column: str, text_column: str, added: tuple[str, ...]) -> DataFrame:
    """The columns of ``documents`` in their order, then the added ones."""
    own = {id_column: "id", text_column: "text"}
    return rows.select(*(F.col(own[c]).alias(c) if c in own else F.col(f"rest.`{c}`") for c in documents.columns if c.lower() not in added), *added)
