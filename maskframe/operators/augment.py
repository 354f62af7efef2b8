"""Images and their masks moved together: mirrored, then shifted and scaled, by one draw per image.

Rows and columns move independently, so a move is two lists of source lines. An image gathers its bytes by them; a mask
stays a list of runs. Both use the same whole-number arithmetic, so they cannot drift apart by rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.constants import HEIGHT, SPLIT_SEED, WIDTH
from maskframe.functions.draws import image_draw, seeded_md5
from maskframe.operators.geometry import runs_text, runs_to_segments, segments_to_runs
from maskframe.operators.images import Encoder, pieces

MOVED_TYPE = T.StructType([T.StructField("pixels", T.ArrayType(T.FloatType())), T.StructField("masks", T.ArrayType(T.StringType()))])


def move_draw(image_id: Column, seed: int = SPLIT_SEED) -> Column:
    """How an image moves: ``flipped``, ``shifted``, and in thousandths ``scale`` and the shifts ``right`` and ``down``."""
    h = image_draw(image_id, seed)
    digit = F.conv(F.substring(seeded_md5(image_id, seed), 9, 1), 16, 10).cast("int")

    def part(divisor: int, modulus: int) -> Column:
        return F.pmod(F.floor(h / divisor), F.lit(modulus)).cast("int")

    return F.struct(
        (digit % 2 == 1).alias("flipped"),
        (h % 2 == 0).alias("shifted"),
        (part(2, 1001) + 500).alias("scale"),
        (part(7, 201) - 100).alias("right"),
        (part(11, 201) - 100).alias("down"),
    )


def source_lines(size: int, shift: int, scale: int) -> np.ndarray:
    """The source line of each output line, or -1 where it lies outside; ``shift`` (of ``size``) and ``scale`` in thousandths.

    Line v comes from floor((v + 1/2 - size/2 - moved) / (scale/1000) + size/2).
    """
    moved = size * shift // 1000
    lines = ((2 * np.arange(size, dtype=np.int64) + 1 - size - 2 * moved) * 1000 + size * scale) // (2 * scale)
    return np.where((lines >= 0) & (lines < size), lines, -1)


def source_grid(height: int, width: int, flipped: bool, shifted: bool, scale: int, right: int, down: int) -> tuple[np.ndarray, np.ndarray]:
    """Source rows and columns of a raster under one draw."""
    rows, columns = (source_lines(height, down, scale), source_lines(width, right, scale)) if shifted else (np.arange(height), np.arange(width))
    return rows, np.where(columns < 0, -1, width - 1 - columns) if flipped else columns


def moved_pixels(pixels: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Pixels of shape (height, width, channels) after the move, 0 where nothing comes from."""
    out = pixels[rows[:, None], columns[None, :]]
    out[rows < 0] = 0
    out[:, columns < 0] = 0
    return out


def moved_runs(starts: np.ndarray, lens: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Canonical runs of a mask after the move; the given runs are sorted and disjoint."""
    height = len(rows)
    x, y0, y1 = runs_to_segments(starts, lens, height)
    first = np.searchsorted(x, columns, side="left")
    counts = np.searchsorted(x, columns, side="right") - first
    at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    inside = np.flatnonzero(rows >= 0)  # one stretch, in which the source rows never fall
    top = inside[0] if len(inside) else 0
    low = top + np.searchsorted(rows[inside], y0[at], side="left")
    high = top + np.searchsorted(rows[inside], y1[at], side="right") - 1
    left = low <= high
    return segments_to_runs(np.repeat(np.arange(len(columns)), counts)[left], low[left], high[left], height)


def moved_example(data: Column, channels: Column, height: Column, width: Column, draw: Column, masks: Column, encoder: Encoder = Encoder()) -> Column:
    """Model input of the moved image, and its moved masks (canonical RLE on the full raster, '' if nothing is on)."""

    @F.pandas_udf(MOVED_TYPE)
    def move(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        for data, channels, height, width, draw, masks in pieces(batches):
            pixels, moved = [], []
            for raw, c, h, w, drawn, own in zip(data, channels, height, width, draw.itertuples(index=False), masks):
                image = np.frombuffer(raw, np.uint8).reshape(h, w, c)
                pixels.append(encoder.planes(moved_pixels(image, *source_grid(h, w, *drawn)).tobytes(), c))
                grid = source_grid(HEIGHT, WIDTH, *drawn)
                runs = [np.array((rle or "").split(), np.int64).reshape(-1, 2).T for rle in own]
                moved.append([runs_text(*moved_runs(*r, *grid)) for r in runs])
            yield pd.DataFrame({"pixels": pixels, "masks": moved})

    return move(data, channels, height, width, draw, masks)
