"""Vectorised word handling for Arrow string columns.

Texts arrive in Arrow batches. The functions here work on their UTF-8 bytes with numpy, for many
documents at once, so that no per-word Python code runs. A word is a maximal run of bytes other
than space and the control characters 0x09..0x0D; all of these are single bytes in UTF-8, so
cutting bytes cuts the same words as cutting code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from maskframe.session import ship_package

SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 64), _STEP, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges [starts, ends); ranges are ascending and not empty.

    With ``lower`` the letters A-Z hash like a-z.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data[inside + np.repeat(starts, lengths)]]
    values *= _power_table(int(lengths.max()))[inside]
    return mix(np.add.reduceat(values, first))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes, and where text ``i`` lies (``bounds[i]:bounds[i + 1]``)."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of all words, in order. ``separators`` flags the byte values between words."""
        inside = ~separators[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def text_of(self, offsets: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte offset."""
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole texts of about ``slice_bytes``; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, side="right")) - 1)
        bounds = ends[row : stop + 1]
        yield TextSlice(row, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        row = stop


def map_slices(
    df: DataFrame, columns: list[str], compute: Callable[[TextSlice], dict[str, np.ndarray | list]], schema: str, text_column: str = "text"
) -> DataFrame:
    """Apply ``compute`` to the texts of a table, slice by slice, keeping ``columns`` beside its results.

    ``schema`` names the new columns. Rows stay in their partitions: nothing is shuffled.
    """
    ship_package(df.sparkSession)
    source = df.select(*columns, df[text_column].alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    out_fields = [part.split() for part in schema.split(",")]
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("__text")):
                rows = batch.slice(part.first_row, part.n_texts)
                found = compute(part)
                arrays = [rows.column(c) for c in columns]
                arrays += [found[name] if isinstance(found[name], pa.Array) else pa.array(found[name], type=types[kind]) for name, kind in out_fields]
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *(name for name, _ in out_fields)])

    return source.mapInArrow(run, f"{kept}, {schema}" if kept else schema)
