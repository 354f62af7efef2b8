"""Masks as runs (intervals of flat positions): decode, merge, expand, re-encode.

Flat positions are 1-based and column-major: ``p = x * height + y + 1``. A run may
continue from the bottom of one column into the top of the next.

Current labels arrive hash-partitioned by (image_id, class_id); exploding runs keeps that
partitioning, so the per-mask windows and aggregates below add no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskframe.constants import HEIGHT, N_PIXELS, WIDTH
from maskframe.functions.rle import decoded_runs, runs_to_string
from maskframe.operators.geometry import runs_to_segments
from maskframe.session import ship_package

MASK_KEY = ["image_id", "class_id"]

#: So many masks are merged in one pass.
MASKS_AT_ONCE = 1000


def text_runs(rle: pa.StringArray, n_pixels: int = N_PIXELS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``flat_runs`` of a batch of valid RLE strings; runs are clipped at the raster end, as ``decoded_runs`` does."""
    words = pc.split_pattern(rle, " ")
    tokens = words.flatten()
    try:
        numbers = tokens.cast(pa.int64())
    except pa.ArrowInvalid:  # a length too large for a long
        numbers = pc.if_else(pc.greater(pc.utf8_length(pc.utf8_ltrim(tokens, "0")), 18), str(n_pixels), tokens).cast(pa.int64())
    start, length = numbers.to_numpy().reshape(-1, 2).T
    mask = np.repeat(np.arange(len(rle)), pc.list_value_length(words).fill_null(0).to_numpy() // 2)
    return mask, start, np.minimum(length, n_pixels - start + 1)


def flat_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch of masks: the number of their mask in the batch, start and length."""
    mask = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy(zero_copy_only=False))
    flat = runs.flatten()
    return mask, *(flat.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "len"))


def union_of_runs(n_masks: int, mask: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Merge the runs of many masks; ``mask`` is the number of each run's mask."""
    # The masks are laid end to end, with a gap between, so that one pass merges all of them.
    shift = mask * int((start + length).max(initial=0) + 1)
    order = np.argsort(start + shift, kind="stable")
    start, end = (start + shift)[order], (start + shift + length)[order]
    furthest = np.maximum.accumulate(end)
    mask, shift = mask[order], shift[order]
    first = np.flatnonzero(np.append(True, start[1:] > furthest[:-1])[: len(start)])
    last = np.append(first[1:], len(start))[: len(first)] - 1
    offsets = np.append(0, np.cumsum(np.bincount(mask[first], minlength=n_masks)))
    merged = [pa.array(v.astype(np.int32)) for v in (start[first] - shift[first], furthest[last] - start[first])]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(merged, ["start", "len"]))


def in_parts(merge: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``merge`` over a batch, ``MASKS_AT_ONCE`` masks at a time, as it needs many times the memory of their runs."""
    starts = range(0, max(len(columns[0]), 1), MASKS_AT_ONCE)
    return pa.concat_arrays([merge(*(c.slice(at, MASKS_AT_ONCE) for c in columns)) for at in starts])


def runs_udf(merge: Callable[..., pa.Array]) -> Callable[..., Column]:
    """An Arrow function that gives sorted runs, marked so that Spark computes it once, however many columns are made from it."""

    @wraps(merge)
    def merged(*columns: pa.Array) -> pa.Array:
        return in_parts(merge, *columns)

    return F.arrow_udf(merged, "array<struct<start:int,len:int>>").asNondeterministic()


def merged_runs(runs: Column) -> Column:
    """The union of each mask's runs (array of structs with ``start`` and ``len``) as sorted runs that neither overlap nor touch.

    A task holds a batch of masks at a time, however many runs its partition has. Null gives an empty array.
    """

    def merge(runs: pa.Array) -> pa.Array:
        return union_of_runs(len(runs), *flat_runs(runs))

    return runs_udf(merge)(runs)


def mirrored_runs(runs: Column, height: int, width: int) -> Column:
    """Canonical runs of each mask mirrored left to right: split at column borders, columns moved, merged again."""

    def mirror(runs: pa.Array) -> pa.Array:
        mask, start, length = flat_runs(runs)
        x, y0, y1 = runs_to_segments(start + mask * width * height, length, height)  # masks side by side
        mask, x = x // width, width - 1 - x % width
        return union_of_runs(len(runs), mask, x * height + y0 + 1, y1 - y0 + 1)

    return runs_udf(mirror)(runs)


def sampled_runs(runs: Column, grid_height: Column, grid_width: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Canonical runs of each mask on a grid of its own size; a cell is on if the pixel under its centre is."""

    def sample(runs: pa.Array, grid_height: pa.Array, grid_width: pa.Array) -> pa.Array:
        mask, start, length = flat_runs(runs)
        x, y0, y1 = runs_to_segments(start + mask * width * height, length, height)  # masks side by side
        mask, x = x // width, x % width
        own_height, own_width = (size.to_numpy().astype(np.int64)[mask] for size in (grid_height, grid_width))
        cell = lambda pixel, own, whole: np.ceil(pixel * own / whole - 0.5).astype(np.int64)
        column, first, stop = cell(x, own_width, width), cell(y0, own_height, height), cell(y1 + 1, own_height, height)
        hit = (np.floor((column + 0.5) * width / own_width) == x) & (first < stop)
        return union_of_runs(len(runs), mask[hit], (column * own_height + first + 1)[hit], (stop - first)[hit])

    return runs_udf(sample)(runs, grid_height, grid_width)


def total_length(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, r: total + r["len"])


def canonical_masks(masks: DataFrame, key=MASK_KEY, rle_col: str = "encoded_pixels") -> DataFrame:
    """``runs`` of each mask in canonical form; the keys of ``masks`` do not repeat, and masks without runs are left out."""
    ship_package(masks.sparkSession)

    def merge(rle: pa.Array) -> pa.Array:
        return union_of_runs(len(rle), *text_runs(rle))

    return masks.where(F.col(rle_col) != "").select(*key, runs_udf(merge)(F.col(rle_col)).alias("runs"))


def canonical_intervals(masks: DataFrame, key=MASK_KEY) -> DataFrame:
    """``canonical_masks`` with a row for each run, as ``merge_intervals`` gives them."""
    rows = canonical_masks(masks, key).select(*key, F.posexplode("runs").alias("place", "run"))
    return rows.select(*key, (F.col("place") + 1).alias("ordinal"), "run.start", "run.len", (F.col("run.start") + F.col("run.len") - 1).alias("end"))


def described(masks: DataFrame, key=MASK_KEY) -> DataFrame:
    """Masks of canonical ``runs`` with their RLE, run count and area."""
    return masks.select(*key, "runs", runs_to_string(F.col("runs")).alias("encoded_pixels"), F.size("runs").alias("n_runs"), total_length(F.col("runs")).alias("area"))


def explode_runs(masks: DataFrame, key=MASK_KEY, rle_col: str = "encoded_pixels", n_pixels: int = N_PIXELS) -> DataFrame:
    """One row per run as written: key, run_no, start, len, end (clipped at the raster end)."""
    return masks.where(F.col(rle_col).isNotNull()).select(
        *key, F.inline(decoded_runs(F.col(rle_col), n_pixels))
    )


def merge_intervals(runs: DataFrame, key=MASK_KEY) -> DataFrame:
    """Union of each mask's runs as maximal intervals: key, ordinal, start, len, end.

    Overlapping runs and runs that touch (one ends right before the next starts) merge.
    A new interval starts where a run begins after the furthest end seen so far plus one;
    the running count of such starts is the interval's ordinal.
    """
    w = Window.partitionBy(*key).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = runs.select(
        *key,
        "start",
        "end",
        F.when(prev_end.isNull() | (F.col("start") > prev_end + 1), 1).otherwise(0).alias("_new"),
    )
    grouped = flagged.select(*key, "start", "end", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ordinal"))
    merged = grouped.groupBy(*key, "ordinal").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.select(
        *key,
        F.col("ordinal").cast("int").alias("ordinal"),
        "start",
        (F.col("end") - F.col("start") + 1).alias("len"),
        "end",
    )


def collect_mask(intervals: DataFrame, key=MASK_KEY) -> DataFrame:
    """Per mask: sorted canonical runs as an array, canonical RLE, run count and area.

    The group is one mask, bounded by the raster size.
    """
    agg = intervals.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("start", "len"))).alias("runs"),
        F.sum("len").alias("area"),
    )
    return agg.select(
        *key,
        "runs",
        runs_to_string(F.col("runs")).alias("encoded_pixels"),
        F.size("runs").alias("n_runs"),
        F.col("area").cast("bigint").alias("area"),
    )


def expand_pixels(intervals: DataFrame, key=MASK_KEY, height: int = HEIGHT) -> DataFrame:
    """One row per on pixel: key, x (column) and y (row)."""
    pixels = intervals.where(F.col("len") > 0).select(*key, F.explode(F.sequence(F.col("start") - 1, F.col("end") - 1)).alias("pixel"))
    return pixels.select(*key, F.expr(f"int(pixel div {height})").alias("x"), (F.col("pixel") % height).alias("y"))


def column_segments(intervals: DataFrame, key=MASK_KEY, height: int = HEIGHT) -> DataFrame:
    """Split intervals at column borders: key, x, y0, y1 (inclusive rows of one column)."""
    x0 = ((F.col("start") - 1) / height).cast("int")
    x1 = ((F.col("end") - 1) / height).cast("int")
    exploded = intervals.select(*key, "start", "end", F.explode(F.sequence(x0, x1)).alias("x"))
    return exploded.select(
        *key,
        "x",
        F.greatest(F.col("start") - 1 - F.col("x") * height, F.lit(0)).alias("y0"),
        F.least(F.col("end") - 1 - F.col("x") * height, F.lit(height - 1)).alias("y1"),
    )


def segments_to_runs(segments: DataFrame, key=MASK_KEY, height: int = HEIGHT) -> DataFrame:
    """Column segments back to flat runs (start, end), not yet merged across columns."""
    return segments.where(F.col("y1") >= F.col("y0")).select(
        *key,
        (F.col("x") * height + F.col("y0") + 1).alias("start"),
        (F.col("x") * height + F.col("y1") + 1).alias("end"),
    )
