"""Dice of submitted masks and per-pixel binary cross-entropy of logit maps.

Both compare a prediction with the current label mask of the same image and class. Dice is
computed on runs by a sweep (no pixels); BCE needs every pixel of the upsampled map, so it
runs per map inside an Arrow task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskframe.constants import CLASSES, DICE_SMOOTH, HEIGHT, WIDTH
from maskframe.functions.keys import key_class_id, key_image_id
from maskframe.functions.rle import blank_to_null
from maskframe.operators.overlap import dice, overlap_by_sets
from maskframe.operators.raster import bilinear, bilinear_columns
from maskframe.operators.runs import explode_runs, merge_intervals
from maskframe.session import ship_package, spread_for_python

KEY = ["image_id", "class_id"]


def dice_per_key(submission: DataFrame, truth: DataFrame, smooth: float = DICE_SMOOTH) -> DataFrame:
    """Per submitted key: Dice of the submitted mask against the label mask.

    ``submission`` has image_class_id and encoded_pixels ('' = blank); ``truth`` has
    image_id, class_id and encoded_pixels (null = no defect). Keys without a truth row are
    kept with ``scored`` false and a null Dice. Two empty masks score 1.
    """
    k = F.col("image_class_id")
    sub = submission.select(
        key_image_id(k).alias("image_id"), key_class_id(k).alias("class_id"), blank_to_null(F.col("encoded_pixels")).alias("pred")
    ).where(F.col("image_id").isNotNull())
    return dice_of_masks(sub, truth, smooth)


def dice_of_masks(sub: DataFrame, truth: DataFrame, smooth: float = DICE_SMOOTH) -> DataFrame:
    """``dice_per_key`` for predictions given as image_id, class_id and ``pred`` (RLE, null = blank)."""
    tru = truth.select(*KEY, F.col("encoded_pixels").alias("truth"), F.lit(True).alias("scored"))
    pairs = sub.join(tru, KEY, "left")
    sides = pairs.select(
        *KEY,
        F.inline(
            F.array(
                F.struct(F.lit("pred").alias("side"), F.col("pred").alias("encoded_pixels")),
                F.struct(F.lit("truth").alias("side"), F.col("truth").alias("encoded_pixels")),
            )
        ),
    )
    merged = merge_intervals(explode_runs(sides, KEY + ["side"]), KEY + ["side"])
    ov = overlap_by_sets(merged, KEY, "side", ["pred", "truth"], [("pred", "truth")])
    out = pairs.join(ov, KEY, "left")
    a = F.coalesce("area_pred", F.lit(0))
    b = F.coalesce("area_truth", F.lit(0))
    o = F.coalesce("overlap_pred_truth", F.lit(0))
    scored = F.coalesce("scored", F.lit(False))
    return out.select(
        *KEY,
        scored.alias("scored"),
        a.cast("bigint").alias("pred_area"),
        b.cast("bigint").alias("truth_area"),
        o.cast("bigint").alias("overlap"),
        F.when(scored, dice(o, a, b, smooth)).alias("dice"),
    )


def dice_summary(per_key: DataFrame) -> DataFrame:
    """Mean Dice per class and over all keys (class_id null), with key counts."""
    return (
        per_key.rollup("class_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
            F.sum(F.col("scored").cast("int")).cast("bigint").alias("n_scored"),
            F.avg("dice").alias("mean_dice"),
        )
        .orderBy(F.col("class_id").asc_nulls_last())
    )


def _bce(batches: Iterator[pd.DataFrame], out_h: int, out_w: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sums, counts = [], []
        for r in pdf.itertuples(index=False):
            x = bilinear(r.logits, r.height, r.width, out_h, out_w).T.ravel()  # column-major
            edges = np.zeros(out_h * out_w + 1)
            if r.starts is not None and len(r.starts):
                starts = np.asarray(r.starts, dtype=np.int64) - 1
                np.add.at(edges, starts, 1.0)
                np.add.at(edges, starts + np.asarray(r.lens, dtype=np.int64), -1.0)
            y = (np.cumsum(edges[:-1]) > 0).astype(np.float64)
            ok = ~np.isnan(x)
            x, y = x[ok], y[ok]
            loss = np.maximum(x, 0) - x * y + np.log1p(np.exp(-np.abs(x)))
            sums.append(float(loss.sum()))
            counts.append(int(x.size))
        yield pd.DataFrame({"image_id": pdf["image_id"], "class_id": pdf["class_id"].astype("int32"), "bce_sum": sums, "n_pixels": counts})


def _labelled_maps(maps: DataFrame, truth: DataFrame) -> DataFrame:
    """Maps that have a label, with the canonical runs of its mask, spread for a stage in Python."""
    ship_package(maps.sparkSession)
    canon = merge_intervals(explode_runs(truth.where(F.col("encoded_pixels").isNotNull())))
    runs = canon.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("start", "len"))).alias("runs"))
    labelled = truth.select(*KEY).join(runs, KEY, "left")
    paired = maps.select("image_id", (F.col("class_idx") + 1).alias("class_id"), "height", "width", "logits").join(labelled, KEY)
    return spread_for_python(paired.select(*KEY, "height", "width", "logits", F.col("runs.start").alias("starts"), F.col("runs.len").alias("lens")), KEY)


def loss_sums(x: np.ndarray, on: np.ndarray) -> tuple[float, float, float, int, int]:
    """Sums over the finite logits ``x``: cross-entropy, probability, probability on the mask, mask, and their number."""
    finite = np.isfinite(x)
    if not finite.all():
        x, on = x[finite], on[finite]
    small = np.exp(-np.abs(x))
    p = np.where(x >= 0, 1.0, small) / (1.0 + small)
    wrong = np.where(on, -x, x)  # the loss of a pixel is log(1 + exp(wrong)), which this form never overflows
    return float((np.maximum(wrong, 0) + np.log1p(small)).sum()), float(p.sum()), float(p[on].sum()), int(on.sum()), len(x)


def _map_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        sums = []
        for r in frame.itertuples(index=False):
            logits = np.where(np.isfinite(r.logits), r.logits, np.nan)
            edges = np.zeros(HEIGHT * WIDTH + 1, np.int8)
            if r.starts is not None:
                edges[np.asarray(r.starts) - 1] = 1
                edges[np.asarray(r.starts) - 1 + np.asarray(r.lens)] = -1
            on = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            sums.append((r.image_id, *loss_sums(bilinear_columns(logits, r.height, r.width).ravel(), on)))
        yield pd.DataFrame(sums, columns=["image_id", "bce", "p", "both", "t", "n"])


def image_losses(maps: DataFrame, truth: DataFrame, smooth: float = DICE_SMOOTH) -> DataFrame:
    """The training loss of each image over the pixels of all its labelled maps: cross-entropy plus Dice on probabilities.

    ``maps`` and ``truth`` are as in ``pixel_bce``. Pixels without a finite logit count nowhere; an image with none has null losses.
    """
    sums = _labelled_maps(maps, truth).mapInPandas(_map_losses, "image_id string, bce double, p double, both double, t bigint, n bigint")
    total = sums.groupBy("image_id").agg(F.count("*").cast("int").alias("n_keys"), *[F.sum(c).alias(c) for c in ("bce", "p", "both", "t", "n")])
    some = F.col("n") > 0
    bce = F.when(some, F.col("bce") / F.col("n"))
    overlap = F.when(some, 1 - (2 * F.col("both") + smooth) / (F.col("p") + F.col("t") + smooth))
    return total.select("image_id", "n_keys", bce.alias("bce"), overlap.alias("dice_loss"), (bce + overlap).alias("loss"))


def pixel_bce(maps: DataFrame, truth: DataFrame, out_h: int = HEIGHT, out_w: int = WIDTH) -> DataFrame:
    """Mean binary cross-entropy per class of upsampled logits against label masks.

    ``maps``: image_id, class_idx, height, width, logits; ``truth``: image_id, class_id,
    encoded_pixels. Only pairs present on both sides count; NaN cells are left out. The loss
    is the stable form max(x, 0) - x*y + log(1 + exp(-|x|)).
    """
    per_map = _labelled_maps(maps, truth).mapInPandas(
        lambda it: _bce(it, out_h, out_w), "image_id string, class_id int, bce_sum double, n_pixels bigint"
    )
    per_class = per_map.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_maps"), F.sum("n_pixels").alias("n_pixels"), F.sum("bce_sum").alias("s")
    )
    domain = maps.sparkSession.createDataFrame([(c,) for c in CLASSES], "class_id int")
    out = domain.join(per_class, "class_id", "left")
    return out.select(
        "class_id",
        F.coalesce("n_maps", F.lit(0)).cast("bigint").alias("n_maps"),
        F.coalesce("n_pixels", F.lit(0)).cast("bigint").alias("n_pixels"),
        (F.col("s") / F.col("n_pixels")).alias("mean_bce"),
    ).orderBy("class_id")
