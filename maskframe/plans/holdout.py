"""Segmentation of held-out labelled images: Dice, contradicted labels, parameter search, size statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.constants import CLASSES, DEFAULT_MIN_SIZES, DEFAULT_SEG_THRESHOLD, DICE_SMOOTH, HEIGHT, N_PIXELS, WIDTH
from maskframe.functions.rle import blank_to_null
from maskframe.operators.geometry import column_mask_to_segments, component_table, runs_to_segments
from maskframe.operators.ranking import with_global_row_number
from maskframe.operators.raster import bilinear_columns, predict_masks, probability_on
from maskframe.plans.labels import current
from maskframe.plans.masks import canonical_of, connected_components, defect_labels
from maskframe.plans.prediction import class_params, maps_with_params, segmentation_table
from maskframe.scoring.metrics import KEY, dice_of_masks, dice_per_key, dice_summary, image_losses, pixel_bce
from maskframe.session import fresh_folder, ship_package, spread_for_python
from maskframe.sources.logits import newest_valid_maps
from maskframe.sources.tables import read_table

THRESHOLDS = tuple(k / 10 for k in range(1, 10))
MIN_SIZES = (0, 600, 1000, 2000)
BIN_PIXELS = 100


def holdout_maps(spark: SparkSession, root: str) -> DataFrame:
    return newest_valid_maps(read_table(spark, root, "holdout_logits"))


def holdout_dice(spark: SparkSession, root: str) -> DataFrame:
    """Areas, overlap and Dice of every held-out map against the current label of its image and class."""
    maps = holdout_maps(spark, root).join(F.broadcast(class_params(spark, root)), "class_idx")
    pred = predict_masks(maps).select("image_id", (F.col("class_idx") + 1).alias("class_id"), blank_to_null(F.col("encoded_pixels")).alias("pred"))
    return dice_of_masks(pred, current(spark, root))


def submission_dice_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Mean Dice per class over the held-out maps that have a current label."""
    defect = F.col("scored") & (F.col("truth_area") > 0)
    per_class = holdout_dice(spark, root).groupBy("class_id").agg(
        F.count_if("scored").alias("n_keys"),
        F.count_if(defect).alias("n_defect"),
        F.count_if(~F.col("scored")).alias("n_unlabelled"),
        F.avg("dice").alias("mean_dice"),
        F.avg(F.when(defect, F.col("dice"))).alias("mean_dice_defect"),
    )
    domain = spark.createDataFrame([(c,) for c in CLASSES], "class_id int")
    return domain.join(per_class, "class_id", "left").fillna(0, ["n_keys", "n_defect", "n_unlabelled"]).orderBy("class_id")


def _pixels_before(runs: np.ndarray) -> np.ndarray:
    """Number of on pixels before each flat position, from canonical runs (columns start and length)."""
    edges = np.zeros(N_PIXELS + 1, np.int8)
    edges[runs[:, 0] - 1] = 1
    edges[runs[:, 0] - 1 + runs[:, 1]] = -1
    return np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1], dtype=np.int8), dtype=np.int64)])


def _matched_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of each labelled and each predicted mask, and whether they share a pixel with the other mask."""
    for frame in batches:
        for r in frame.itertuples(index=False):
            sides = {side: np.array((rle or "").split(), np.int64).reshape(-1, 2) for side, rle in (("label", r.truth), ("predicted", r.predicted))}
            for side, other in (("label", "predicted"), ("predicted", "label")):
                if len(sides[side]):
                    x, y0, y1 = runs_to_segments(*sides[side].T, HEIGHT)
                    parts, before = component_table(x, y0, y1, HEIGHT), _pixels_before(sides[other])
                    shared = np.bincount(parts["inverse"], weights=before[x * HEIGHT + y1 + 1] - before[x * HEIGHT + y0])
                    found = {"image_id": r.image_id, "class_id": np.int32(r.class_id), "side": side, "matched": shared > 0}
                    yield pd.DataFrame(found | {name: parts[name] for name in ("size", "x_min", "x_max", "y_min", "y_max")})


def matched_components(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled defect (``side`` label) and detection (predicted) of the held-out keys, with its bounding box.

    ``matched`` tells whether it shares a pixel with the other mask of its image and class.
    """
    maps = holdout_maps(spark, root).join(F.broadcast(class_params(spark, root)), "class_idx")
    predicted = predict_masks(maps).select("image_id", (F.col("class_idx") + 1).alias("class_id"), F.col("encoded_pixels").alias("predicted"))
    labels = current(spark, root)
    truth = labels.select(*KEY).join(canonical_of(labels.where("has_defect")).select(*KEY, F.col("encoded_pixels").alias("truth")), KEY, "left")
    schema = "image_id string, class_id int, side string, matched boolean, size bigint, x_min bigint, x_max bigint, y_min bigint, y_max bigint"
    return predicted.join(truth, KEY).mapInPandas(_matched_components, schema)


def defect_detection_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per class the labelled defects that the segmentation finds, and its false alarms; both lists of errors go to ``folder``."""
    folder = folder or fresh_folder(spark, "detections")
    found = matched_components(spark, root)
    found.write.parquet(f"{folder}/components")
    parts = spark.read.schema(found.schema).parquet(f"{folder}/components")
    for side, name in (("label", "missed_defects"), ("predicted", "false_alarms")):
        parts.where((F.col("side") == side) & ~F.col("matched")).drop("side", "matched").write.parquet(f"{folder}/{name}")
    label, wrong = F.col("side") == "label", ~F.col("matched")
    counts = parts.groupBy("class_id").agg(
        F.count_if(label).alias("n_defects"),
        F.count_if(label & ~wrong).alias("n_found"),
        F.count_if(~label).alias("n_detections"),
        F.count_if(~label & wrong).alias("n_false_alarms"),
        F.sum(F.when(label & wrong, F.col("size"))).alias("missed_area"),
        F.sum(F.when(~label & wrong, F.col("size"))).alias("false_area"),
    )
    domain = spark.createDataFrame([(c,) for c in CLASSES], "class_id int")
    table = domain.join(counts, "class_id", "left").fillna(0)
    recall = F.try_divide(F.col("n_found"), F.col("n_defects")).alias("recall")
    precision = (1 - F.try_divide(F.col("n_false_alarms"), F.col("n_detections"))).alias("precision")
    return table.select("*", recall, precision).orderBy("class_id")


def holdout_loss(spark: SparkSession, root: str) -> DataFrame:
    """The training loss of every held-out image with a current label, to find those that the model handles badly."""
    return image_losses(holdout_maps(spark, root), current(spark, root).select(*KEY, "encoded_pixels"))


def relabel_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Held-out labels that share no pixel with the predicted mask, largest first."""
    rows = holdout_dice(spark, root).where("scored and overlap = 0 and truth_area + pred_area > 0")
    problem = F.when(F.col("pred_area") == 0, "not_predicted").when(F.col("truth_area") == 0, "not_labelled").otherwise("elsewhere")
    rows = rows.join(current(spark, root).select(*KEY, "batch", "labelled_at"), KEY)
    rows = rows.select(*KEY, problem.alias("problem"), F.col("truth_area").alias("label_area"), F.col("pred_area").alias("predicted_area"), "batch", "labelled_at")
    ranked = with_global_row_number(rows.withColumn("smaller", -(F.col("label_area") + F.col("predicted_area"))), ["smaller", *KEY], "position")
    return ranked.select(*rows.columns, F.col("position").cast("bigint").alias("position"))


def _candidate_dice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Dice of every threshold and minimum size; a map is upsampled once, and split into components once per threshold."""
    for frame in batches:
        rows = []
        for r in frame.itertuples(index=False):
            columns = bilinear_columns(r.logits, r.height, r.width, HEIGHT, WIDTH)
            edges = np.zeros(N_PIXELS + 1, np.int64)
            if r.starts is not None:
                starts = np.asarray(r.starts, np.int64) - 1
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + np.asarray(r.lens, np.int64), -1)
            before = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]))])  # labelled pixels before each position
            for threshold in THRESHOLDS:
                x, y0, y1 = column_mask_to_segments(probability_on(columns, threshold))
                size = shared = np.zeros(0, np.int64)
                if x.size:
                    parts = component_table(x, y0, y1, HEIGHT)
                    inside = before[x.astype(np.int64) * HEIGHT + y1 + 1] - before[x.astype(np.int64) * HEIGHT + y0]
                    size, shared = parts["size"], np.bincount(parts["inverse"], weights=inside, minlength=len(parts["size"]))
                for least in MIN_SIZES:
                    kept = size > least
                    score = (2 * shared[kept].sum() + DICE_SMOOTH) / (before[-1] + size[kept].sum() + DICE_SMOOTH)
                    rows.append((r.class_idx, threshold, least, float(score)))
        yield pd.DataFrame(rows, columns=["class_idx", "threshold", "min_size", "dice"]).astype({"class_idx": "int32", "min_size": "int32"})


def class_params_search(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Mean Dice of every candidate parameter pair per class; the chosen ones are also written as a parameter table."""
    ship_package(spark)
    labels = current(spark, root)
    runs = canonical_of(labels.where("has_defect")).select(*KEY, F.col("runs.start").alias("starts"), F.col("runs.len").alias("lens"))
    truth = labels.select(*KEY).join(runs, KEY, "left").withColumn("class_idx", F.col("class_id") - 1)
    maps = holdout_maps(spark, root).select("image_id", "class_idx", "height", "width", "logits").join(truth, ["image_id", "class_idx"])
    scores = spread_for_python(maps, ["image_id", "class_idx"]).mapInPandas(_candidate_dice, "class_idx int, threshold double, min_size int, dice double")
    found = scores.groupBy("class_idx", "threshold", "min_size").agg(F.count("*").alias("n_keys"), F.avg("dice").alias("mean_dice"))
    grid = spark.createDataFrame([(c - 1, t, m, DEFAULT_MIN_SIZES[c - 1]) for c in CLASSES for t in THRESHOLDS for m in MIN_SIZES], "class_idx int, threshold double, min_size int, usual int")
    table = grid.join(found, ["class_idx", "threshold", "min_size"], "left").fillna(0, ["n_keys"])
    own = Window.partitionBy("class_idx")
    best = F.max("mean_dice").over(own)
    good = F.when(best.isNull(), (F.col("threshold") == DEFAULT_SEG_THRESHOLD) & (F.col("min_size") == F.col("usual"))).otherwise(F.col("mean_dice") >= best - 1e-9)
    first = F.min(F.when(F.col("good"), F.struct("threshold", "min_size"))).over(own)
    chosen = F.struct("threshold", "min_size") == first
    out = table.withColumn("good", good).select("class_idx", "threshold", "min_size", "n_keys", "mean_dice", chosen.alias("chosen"))
    folder = folder or fresh_folder(spark, "class-params")
    out.write.parquet(f"{folder}/search")
    out = spark.read.schema(out.schema).parquet(f"{folder}/search")
    out.where("chosen").select("class_idx", "threshold", "min_size").write.parquet(f"{folder}/seg_params.parquet")
    return out


def runs_per_mask(spark: SparkSession, root: str) -> DataFrame:
    """How many canonical runs the current masks have, per class, with the images of each count."""
    masks = canonical_of(defect_labels(spark, root))
    counts = masks.groupBy("class_id", F.col("n_runs").cast("int").alias("n_runs")).agg(
        F.count("*").alias("n_masks"), F.sum("area").cast("bigint").alias("total_area"), F.array_sort(F.collect_list("image_id")).alias("image_ids")
    )
    return counts.select("class_id", "n_runs", "n_masks", "total_area", _share_up_to("n_masks", ["class_id"], "n_runs"), "image_ids")


def _share_up_to(count: str, group: list[str], order: str):
    own = Window.partitionBy(*group)
    return (F.sum(count).over(own.orderBy(order)) / F.sum(count).over(own)).alias("share_up_to")


def _predicted_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        for r in frame.itertuples(index=False):
            x, y0, y1 = column_mask_to_segments(probability_on(bilinear_columns(r.logits, r.height, r.width, HEIGHT, WIDTH), r.threshold))
            if x.size:
                yield pd.DataFrame({"class_id": np.int32(r.class_idx + 1), "size": component_table(x, y0, y1, HEIGHT)["size"].astype("int64")})


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of connected components in labels and in predictions before their size filter, in bins of 100 pixels."""
    ship_package(spark)
    maps = maps_with_params(spark, root).select("image_id", "class_idx", "height", "width", "logits", "threshold")
    predicted = spread_for_python(maps, ["image_id", "class_idx"]).mapInPandas(_predicted_sizes, "class_id int, size bigint")
    labels = connected_components(spark, root).select(F.lit("label").alias("source"), "class_id", "size")
    sizes = labels.unionByName(predicted.withColumn("source", F.lit("predicted")))
    top = (F.ceil(F.col("size") / BIN_PIXELS) * BIN_PIXELS).cast("bigint")
    bins = sizes.groupBy("source", "class_id", top.alias("max_size")).agg(F.count("*").alias("n_components"))
    return bins.select("source", "class_id", "max_size", "n_components", _share_up_to("n_components", ["source", "class_id"], "max_size"))


def submission_dice_score(spark: SparkSession, root: str) -> DataFrame:
    """Dice of the segmentation submission over the keys whose images have current labels; others count as not scored."""
    return dice_summary(dice_per_key(segmentation_table(spark, root), current(spark, root)))


def submission_pixel_bce(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy per pixel of the submission's logit maps against current labels of the same images."""
    return pixel_bce(newest_valid_maps(read_table(spark, root, "seg_logits")), current(spark, root).select(*KEY, "encoded_pixels"))
