"""Predicted logit maps: bilinear upsampling, thresholds and component filtering.

A map is ``height * width`` float logits in row-major order (index ``y * width + x``).
Each map is handled whole inside one Arrow task with numpy; Spark spreads maps over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.constants import HEIGHT, WIDTH
from maskframe.operators.geometry import (
    column_mask_to_segments,
    component_table,
    runs_text,
    segments_to_runs,
)
from maskframe.session import ship_package, spread_for_python


@lru_cache(maxsize=64)
def _axis_weights(n_src: int, n_dst: int):
    """Source cells and weights for one axis, half-pixel centres, clamped at the edges."""
    u = (np.arange(n_dst, dtype=np.float64) + 0.5) * n_src / n_dst - 0.5
    u = np.clip(u, 0.0, n_src - 1)
    i0 = np.floor(u).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_src - 1)
    f = u - i0
    return i0, i1, f


@lru_cache(maxsize=16)
def _plan(height: int, width: int, out_h: int, out_w: int):
    """Flat gather indices of the four neighbours and their weights, per map shape."""
    y0, y1, fy = _axis_weights(height, out_h)
    x0, x1, fx = _axis_weights(width, out_w)
    fy = fy[:, None]
    fx = fx[None, :]
    corners = (
        (y0[:, None] * width + x0[None, :], (1 - fx) * (1 - fy)),
        (y0[:, None] * width + x1[None, :], fx * (1 - fy)),
        (y1[:, None] * width + x0[None, :], (1 - fx) * fy),
        (y1[:, None] * width + x1[None, :], fx * fy),
    )
    return tuple((idx.ravel(), wt.ravel()) for idx, wt in corners)


def _upsample_columns(grid: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Separable bilinear upsampling of a NaN-free (height, width) grid, returned column by
    column as an (out_w, out_h) array: rows first (two source rows per output row), then two
    gathered columns per output column, about four operations per output value."""
    height, width = grid.shape
    y0, y1, fy = _axis_weights(height, out_h)
    x0, x1, fx = _axis_weights(width, out_w)
    rows_t = np.ascontiguousarray((grid[y0] * (1 - fy)[:, None] + grid[y1] * fy[:, None]).T)
    out = rows_t[x0]
    out *= (1 - fx)[:, None]
    right = rows_t[x1]
    right *= fx[:, None]
    out += right
    return out


def _upsample_with_nan(src: np.ndarray, nan: np.ndarray, height: int, width: int, out_h: int, out_w: int) -> np.ndarray:
    clean = np.where(nan, 0.0, src)
    (i00, w00), (i10, w10), (i01, w01), (i11, w11) = _plan(height, width, out_h, out_w)
    out = w00 * clean[i00]
    out += w10 * clean[i10]
    out += w01 * clean[i01]
    out += w11 * clean[i11]
    bad = (nan[i00] & (w00 != 0)) | (nan[i10] & (w10 != 0)) | (nan[i01] & (w01 != 0)) | (nan[i11] & (w11 != 0))
    out[bad] = np.nan
    return out.reshape(out_h, out_w)


def bilinear(values: np.ndarray, height: int, width: int, out_h: int = HEIGHT, out_w: int = WIDTH) -> np.ndarray:
    """Upsample a (height, width) map to (out_h, out_w) in double precision.

    The value is w00*a + w10*b + w01*c + w11*d over the four neighbours. Maps without NaN
    are interpolated separably; maps with NaN use explicit gathers so that any NaN among the
    four source cells with non-zero weight makes the output NaN.
    """
    return bilinear_columns(values, height, width, out_h, out_w).T


def bilinear_columns(values: np.ndarray, height: int, width: int, out_h: int = HEIGHT, out_w: int = WIDTH) -> np.ndarray:
    """Same values as ``bilinear``, laid out column by column: shape (out_w, out_h)."""
    src = np.asarray(values, dtype=np.float64).reshape(-1)
    nan = np.isnan(src)
    if not nan.any():
        return _upsample_columns(src.reshape(height, width), out_h, out_w)
    return np.ascontiguousarray(_upsample_with_nan(src, nan, height, width, out_h, out_w).T)


def _sigmoid(v):
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-v))


@lru_cache(maxsize=64)
def _passing_logit(threshold: float) -> float:
    """Smallest double v with ``1 / (1 + exp(-v)) > threshold`` in float arithmetic.

    Rounded sigmoid is monotone in v, so the cells that pass are exactly those >= this value;
    it is found by bisection down to adjacent doubles.
    """
    if _sigmoid(-np.inf) > threshold:
        return -np.inf
    if not _sigmoid(np.inf) > threshold:
        return np.nan  # no cell passes, not even an infinite one
    lo, hi = -1e308, 1e308
    while True:
        mid = lo / 2 + hi / 2
        if mid <= lo or mid >= hi:
            return hi
        if _sigmoid(mid) > threshold:
            hi = mid
        else:
            lo = mid


def probability_on(values: np.ndarray, threshold: float) -> np.ndarray:
    """Strict ``sigmoid(v) > threshold``; NaN cells are off."""
    return values >= _passing_logit(float(threshold))


@lru_cache(maxsize=64)
def _spans(n_src: int, n_dst: int) -> tuple[np.ndarray, np.ndarray]:
    """First output index of each source cell on one axis, and how many there are."""
    edges = np.searchsorted(_axis_weights(n_src, n_dst)[0], np.arange(n_src + 1))
    return edges[:-1], np.diff(edges)


def on_columns(values: np.ndarray, height: int, width: int, threshold: float, out_h: int = HEIGHT, out_w: int = WIDTH) -> np.ndarray:
    """``probability_on`` of ``bilinear_columns``, without upsampling what the threshold does not cut.

    An interpolated value lies between the four corners of its cell. Only cells with corners on both sides of the threshold,
    or so near it that rounding could matter, need their values; in most maps these are few.
    """
    src = np.asarray(values, dtype=np.float64).reshape(-1)
    if np.isnan(src).any():
        return probability_on(bilinear_columns(src, height, width, out_h, out_w), threshold)
    grid, least = src.reshape(height, width), _passing_logit(float(threshold))
    below, beside = np.minimum(np.arange(height) + 1, height - 1), np.minimum(np.arange(width) + 1, width - 1)
    corners = np.stack([grid, grid[below], grid[:, beside], grid[below][:, beside]])
    low, high = corners.min(0), corners.max(0)
    rounding = 1e-12 * np.maximum(np.abs(low), np.abs(high))
    on = low - rounding >= least
    cut = ~on & ~(high + rounding < least)

    (y0, _, fy), (x0, _, fx) = _axis_weights(height, out_h), _axis_weights(width, out_w)
    (top, tall), (left, wide) = _spans(height, out_h), _spans(width, out_w)
    i, j = np.nonzero(cut)
    sizes = tall[i] * wide[j]
    if 4 * sizes.sum() > out_h * out_w:
        return probability_on(bilinear_columns(src, height, width, out_h, out_w), threshold)
    columns = on.T[x0][:, y0]
    cell = np.repeat(np.arange(len(i)), sizes)
    inside = np.arange(len(cell)) - (np.cumsum(sizes) - sizes)[cell]
    x, y = left[j][cell] + inside // tall[i][cell], top[i][cell] + inside % tall[i][cell]
    first, second, third, fourth = (corner[i, j][cell] for corner in corners)
    near, far = first * (1 - fy)[y] + second * fy[y], third * (1 - fy)[y] + fourth * fy[y]
    columns[x, y] = near * (1 - fx)[x] + far * fx[x] >= least
    return columns


def post_process(values: np.ndarray, threshold: float, min_size: int):
    """Threshold a full-size (height, width) map, keep 8-connected components larger than
    ``min_size``. Returns the canonical RLE of kept pixels and the counts of the filter."""
    return post_process_columns(np.ascontiguousarray(values.T), threshold, min_size)


def post_process_columns(columns: np.ndarray, threshold: float, min_size: int):
    """``post_process`` of a map given column by column, shape (width, height)."""
    return kept_components(probability_on(columns, threshold), min_size)


def kept_components(on: np.ndarray, min_size: int):
    """The second part of ``post_process``, for on pixels given column by column."""
    height = on.shape[1]
    x, y0, y1 = column_mask_to_segments(on)
    on_area = int((y1 - y0 + 1).sum()) if x.size else 0
    if x.size == 0:
        return "", 0, 0, 0, 0
    table = component_table(x, y0, y1, height)
    keep_comp = table["size"] > min_size
    n_components = int(table["size"].size)
    n_kept = int(keep_comp.sum())
    kept_area = int(table["size"][keep_comp].sum())
    if n_kept == 0:
        return "", n_components, 0, on_area, 0
    keep = keep_comp[table["inverse"]]
    starts, lens = segments_to_runs(x[keep], y0[keep], y1[keep], height)
    return runs_text(starts, lens), n_components, n_kept, on_area, kept_area


PREDICTED_MASK_SCHEMA = (
    "image_id string, class_idx int, encoded_pixels string, n_components int, "
    "n_kept int, on_area bigint, kept_area bigint"
)


def _predict(batches: Iterator[pd.DataFrame], out_h: int, out_w: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            on = on_columns(rec.logits, rec.height, rec.width, rec.threshold, out_h, out_w)
            rle, n_comp, n_kept, on_area, kept_area = kept_components(on, rec.min_size)
            rows.append((rec.image_id, rec.class_idx, rle, n_comp, n_kept, on_area, kept_area))
        yield pd.DataFrame(
            rows, columns=["image_id", "class_idx", "encoded_pixels", "n_components", "n_kept", "on_area", "kept_area"]
        ).astype({"class_idx": "int32", "n_components": "int32", "n_kept": "int32", "on_area": "int64", "kept_area": "int64"})


def predict_masks(maps: DataFrame, out_h: int = HEIGHT, out_w: int = WIDTH) -> DataFrame:
    """Maps with their class ``threshold`` and ``min_size`` to kept masks and filter counts."""
    ship_package(maps.sparkSession)
    cols = maps.select("image_id", "class_idx", "height", "width", "logits", "threshold", "min_size")
    cols = spread_for_python(cols, ["image_id", "class_idx"])
    return cols.mapInPandas(lambda it: _predict(it, out_h, out_w), PREDICTED_MASK_SCHEMA)


@F.pandas_udf(T.LongType())
def kept_area(logits: pd.Series, height: pd.Series, width: pd.Series, threshold: pd.Series, min_size: pd.Series) -> pd.Series:
    """Pixels of the components that ``predict_masks`` keeps of a map; 0 for a blank mask."""
    maps = zip(logits, height, width, threshold, min_size)
    return pd.Series([kept_components(on_columns(own, h, w, t), least)[4] for own, h, w, t, least in maps], dtype="int64")


RESIZED_SCHEMA = "image_id string, class_idx int, values array<double>"


def _resize(batches: Iterator[pd.DataFrame], out_h: int, out_w: int, rows_per_batch: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for lo in range(0, len(pdf), rows_per_batch):
            part = pdf.iloc[lo : lo + rows_per_batch]
            values = [
                bilinear(r.logits, r.height, r.width, out_h, out_w).ravel()
                for r in part.itertuples(index=False)
            ]
            yield pd.DataFrame(
                {"image_id": part["image_id"].to_numpy(), "class_idx": part["class_idx"].astype("int32").to_numpy(), "values": values}
            )


def resize_maps(maps: DataFrame, out_h: int = HEIGHT, out_w: int = WIDTH, rows_per_batch: int = 8) -> DataFrame:
    """Bilinear upsampling of every map to (out_h, out_w); values row-major ``Y * out_w + X``.

    Output rows are large (out_h * out_w doubles), so they leave the task in small batches.
    """
    ship_package(maps.sparkSession)
    cols = spread_for_python(maps.select("image_id", "class_idx", "height", "width", "logits"), ["image_id", "class_idx"])
    return cols.mapInPandas(lambda it: _resize(it, out_h, out_w, rows_per_batch), RESIZED_SCHEMA)


def sigmoid(x: Column) -> Column:
    """``1 / (1 + exp(-x))`` in double precision."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x.cast("double")))


def cells_on(logits: Column, threshold: Column) -> Column:
    """Number of cells with ``sigmoid(v) > threshold``; NaN cells are never on."""
    return F.size(F.filter(logits, lambda v: ~F.isnan(v) & (sigmoid(v) > threshold)))


def cells_nan(logits: Column) -> Column:
    return F.size(F.filter(logits, lambda v: F.isnan(v)))
