"""Numpy helpers used inside Arrow tasks: segments, 8-connected components, runs.

Each helper handles one raster at a time; Spark distributes the rasters. Segments are
vertical pieces of a mask inside one column: (x, y0, y1) with inclusive rows, sorted by
(x, y0) and disjoint within a column.
"""

from __future__ import annotations

import numpy as np

_ROW_STRIDE = 1 << 20  # larger than any raster height, so x * stride + y orders by (x, y)


def runs_to_segments(starts: np.ndarray, lens: np.ndarray, height: int):
    """Split sorted, disjoint flat runs (1-based, column-major) at column borders."""
    starts = np.asarray(starts, dtype=np.int64)
    lens = np.asarray(lens, dtype=np.int64)
    if starts.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    first = starts - 1
    last = first + lens - 1
    x0 = first // height
    x1 = last // height
    n_cols = x1 - x0 + 1
    run_idx = np.repeat(np.arange(starts.size), n_cols)
    offsets = np.arange(n_cols.sum()) - np.repeat(np.cumsum(n_cols) - n_cols, n_cols)
    x = x0[run_idx] + offsets
    y0 = np.maximum(first[run_idx] - x * height, 0)
    y1 = np.minimum(last[run_idx] - x * height, height - 1)
    return x, y0, y1


def mask_to_segments(mask: np.ndarray):
    """Segments of a boolean raster of shape (height, width), sorted by (x, y0)."""
    return column_mask_to_segments(mask.T)


def column_mask_to_segments(columns: np.ndarray):
    """Segments of a boolean raster given column by column, shape (width, height).

    The columns are copied into a contiguous array padded with an off pixel at both ends of
    every column, so one scan of the row-to-row changes finds every segment start (+1) and end
    (-1) in column, then row order; within a column they alternate. Empty columns are left out first.
    """
    busy = np.flatnonzero(columns.any(axis=1))
    columns = columns[busy]
    h = columns.shape[1]
    cols = np.zeros((columns.shape[0], h + 2), dtype=np.int8)
    cols[:, 1:-1] = columns
    step = np.diff(cols, axis=1)
    changes = np.flatnonzero(step)
    kind = step.ravel()[changes]
    starts = changes[kind == 1]
    ends = changes[kind == -1]
    return busy[starts // (h + 1)], (starts % (h + 1)).astype(np.int64), (ends % (h + 1) - 1).astype(np.int64)


def component_roots(x: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
    """Label 8-connected components of segments; each label is the index of the first segment.

    Segments in neighbouring columns touch when their row ranges, widened by one row, meet.
    There is no wrap between the bottom of one column and the top of the next.
    """
    n = x.size
    parent = np.arange(n)
    if n < 2:
        return parent
    lo_key = x * _ROW_STRIDE + y0
    hi_key = x * _ROW_STRIDE + y1
    left = (x - 1) * _ROW_STRIDE
    first = np.searchsorted(hi_key, left + y0 - 1, side="left")
    stop = np.searchsorted(lo_key, left + y1 + 1, side="right")
    counts = np.maximum(stop - first, 0)
    if counts.sum() == 0:
        return parent
    a = np.repeat(np.arange(n), counts)
    b = np.repeat(first, counts) + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    while True:
        ra, rb = parent[a], parent[b]
        differ = ra != rb
        if not differ.any():
            return parent
        ra, rb = ra[differ], rb[differ]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped


def component_table(x, y0, y1, height: int):
    """Per component: id (smallest flat position), size and bounding box, in id order."""
    roots = component_roots(x, y0, y1)
    uniq, inverse = np.unique(roots, return_inverse=True)
    k = uniq.size
    size = np.bincount(inverse, weights=(y1 - y0 + 1), minlength=k).astype(np.int64)
    x_max = np.full(k, -1, dtype=np.int64)
    np.maximum.at(x_max, inverse, x)
    y_min = np.full(k, np.iinfo(np.int64).max, dtype=np.int64)
    np.minimum.at(y_min, inverse, y0)
    y_max = np.full(k, -1, dtype=np.int64)
    np.maximum.at(y_max, inverse, y1)
    return {
        "component_id": (x[uniq] * height + y0[uniq] + 1),
        "size": size,
        "x_min": x[uniq],
        "x_max": x_max,
        "y_min": y_min,
        "y_max": y_max,
        "inverse": inverse,
    }


def segments_to_runs(x, y0, y1, height: int):
    """Sorted segments to canonical flat runs (start, len), joining runs across columns."""
    if x.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    start = x * height + y0 + 1
    end = x * height + y1 + 1
    joins = start[1:] == end[:-1] + 1
    new_run = np.concatenate([[True], ~joins])
    run_id = np.cumsum(new_run) - 1
    run_start = start[new_run]
    run_end = np.zeros(run_start.size, dtype=np.int64)
    np.maximum.at(run_end, run_id, end)
    return run_start, run_end - run_start + 1


def runs_text(starts, lens) -> str:
    return " ".join(f"{s} {n}" for s, n in zip(starts.tolist(), lens.tolist()))


def binary_to_runs(flat_on: np.ndarray):
    """Runs (1-based start, len) of a boolean vector already in flat position order."""
    padded = np.concatenate([[False], flat_on, [False]]).astype(np.int8)
    step = np.diff(padded)
    starts = np.nonzero(step == 1)[0] + 1
    ends = np.nonzero(step == -1)[0]
    return starts.astype(np.int64), (ends - starts + 1).astype(np.int64)
