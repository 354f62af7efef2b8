"""Streams over table folders, broken model output, and scores worked out by hand. All rows are made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from maskframe.operators.pooling import linear_scores, usable_head
from maskframe.operators.raster import probability_on
from maskframe.plans import files, holdout, prediction
from maskframe.scoring.metrics import dice_per_key, dice_summary, pixel_bce
from maskframe.sources.logits import with_map_reason
from maskframe.sources.tables import SCHEMAS
from maskframe.streaming.labels import daily_label_counts_stream, label_upsert_stream
from maskframe.streaming.predictions import prediction_stream_upsert

AT = dt.datetime(2026, 3, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables as folders of part files; the parameter tables are empty unless given."""

    def write(**rows):
        for name in ("seg_params", "cls_params", *rows):
            spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).repartition(3).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.mark.parametrize("job, table", [(label_upsert_stream, "defect_annotations"), (daily_label_counts_stream, "defect_annotations"), (prediction_stream_upsert, "seg_logits")])
def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, sf0001, tmp_path, job, table):
    spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    one, parts = job(spark, sf0001), job(spark, str(tmp_path))
    assert one.count() == parts.count() > 0
    assert one.select("image_id" if "image_id" in one.columns else "day").exceptAll(parts.select("image_id" if "image_id" in one.columns else "day")).isEmpty()


def test_huge_map_size_is_quarantined(spark):
    rows = [("a.jpg", 0, 100_000, 100_000, [1.0], "run", AT), ("b.jpg", 0, 1, 1, [1.0], "run", AT)]
    assert {r.image_id: r.reason for r in with_map_reason(spark.createDataFrame(rows, SCHEMAS["seg_logits"])).collect()} == {"a.jpg": "bad_length", "b.jpg": None}


def test_huge_file_size_is_quarantined(spark, tables):
    root = tables(mask_files=[("/masks/1a.png", 100_000, 100_000, 1, 0, b"x")], image_files=[("/train_images/a.jpg", 100_000, 100_000, 3, 16, b"x")])
    assert files.mask_file_quarantine(spark, root).first().reason == "bad_size"
    assert files.image_file_quality(spark, root).first().n_bad_size == 1


def test_no_cell_passes_threshold_one():
    assert not probability_on(np.array([np.inf, 1e300, 0.0, np.nan]), 1.0).any()


def test_every_class_of_head_and_thresholds_counts(spark, tables):
    pooled = spark.createDataFrame([("a.jpg", [1.0] * 64)], "image_id string, pooled array<double>")
    head = spark.createDataFrame([(0, 0.5, [0.0] * 64), (7, 1.0, [1.0] * 64), (8, 0.0, [1.0])], SCHEMAS["head_weights"])
    assert {r.class_idx: r.score for r in linear_scores(pooled, usable_head(head)).collect()} == {0: 0.5, 7: 65.0}
    root = tables(cls_logits=[("a.jpg", 7, 0.0, AT), ("a.jpg", 1, 0.1, AT)], cls_params=[(7, 0.4)])
    assert {r.class_idx: r.flag for r in prediction.classify_logits(spark, root).collect()} == {7: 1, 1: 1}


def test_nan_score_gives_no_flag(spark, tables):
    tiles = [("a.jpg", 0, [float("nan")] * 32)]
    root = tables(submission_keys=[(0, "a.jpg_1", "1 1")], feature_tiles=tiles, head_weights=[(0, 0.0, [1.0] * 64)])
    assert prediction.classification_submission(spark, root).first().encoded_pixels == ""


def test_dice_and_cross_entropy_by_hand(spark):
    truth = spark.createDataFrame([("a.jpg", 1, "1 10"), ("b.jpg", 1, None)], "image_id string, class_id int, encoded_pixels string")
    sent = spark.createDataFrame([("a.jpg_1", "6 10"), ("b.jpg_1", ""), ("c.jpg_1", "1 1")], "image_class_id string, encoded_pixels string")
    total = dice_summary(dice_per_key(sent, truth)).where("class_id is null").first()
    assert (total.n_keys, total.n_scored) == (3, 2) and total.mean_dice == pytest.approx((11 / 21 + 1) / 2)
    maps = spark.createDataFrame([("a.jpg", 0, 1, 1, [2.0])], "image_id string, class_idx int, height int, width int, logits array<float>")
    loss = pixel_bce(maps, truth).where("class_id = 1").first()
    off, on = math.log1p(math.exp(2)), math.log1p(math.exp(-2))
    assert loss.mean_bce == pytest.approx((10 * on + (409_600 - 10) * off) / 409_600)


def test_held_out_maps_against_labels(spark, tables):
    """An all-on map, an all-off map and an unlabelled one."""
    maps = [("a.jpg", 0, 1, 1, [5.0], "run", AT), ("b.jpg", 0, 1, 1, [-5.0], "run", AT), ("c.jpg", 0, 1, 1, [5.0], "run", AT)]
    labels = [("a.jpg_1", "1 409600", "x", AT), ("b.jpg_1", "1 99", "x", AT)]
    root = tables(holdout_logits=maps, defect_annotations=labels)
    first, second, *_ = holdout.submission_dice_by_class(spark, root).collect()
    assert (first.n_keys, first.n_defect, first.n_unlabelled, second.n_keys, second.mean_dice) == (2, 2, 1, 0, None)
    assert first.mean_dice == first.mean_dice_defect == pytest.approx((1 + 1 / 100) / 2)
    assert [(r.image_id, r.problem, r.label_area, r.position) for r in holdout.relabel_candidates(spark, root).collect()] == [("b.jpg", "not_predicted", 99, 1)]
    found = holdout.class_params_search(spark, root, f"{root}/out").collect()
    chosen = {r.class_idx: (r.threshold, r.min_size) for r in found if r.chosen}
    assert len(found) == 144 and chosen == {0: (0.1, 0), 1: (0.5, 600), 2: (0.5, 1000), 3: (0.5, 2000)}
    assert spark.read.parquet(f"{root}/out/seg_params.parquet").count() == 4


def test_size_statistics(spark, tables):
    labels = [("a.jpg_1", "1 100 200 5", "x", AT), ("b.jpg_1", "1 5 6 5", "x", AT)]
    root = tables(defect_annotations=labels, seg_logits=[("t.jpg", 1, 1, 1, [5.0], "run", AT)])
    assert [(r.n_runs, r.n_masks, r.total_area, r.share_up_to, r.image_ids) for r in holdout.runs_per_mask(spark, root).orderBy("n_runs").collect()] == [(1, 1, 10, 0.5, ["b.jpg"]), (2, 1, 105, 1.0, ["a.jpg"])]
    bins = {(r.source, r.class_id, r.max_size): (r.n_components, r.share_up_to) for r in holdout.component_size_histogram(spark, root).collect()}
    assert bins == {("label", 1, 100): (3, 1.0), ("predicted", 2, 409_600): (1, 1.0)}


def test_submission_problems(spark):
    keys = spark.createDataFrame([(f"{c}.jpg_1",) for c in "abcdef"], "image_class_id string")
    sent = [("b.jpg_1", "1 2 3"), ("c.jpg_1", "5 2 1 2"), ("d.jpg_1", ""), ("d.jpg_1", ""), ("e.jpg_1", "1 2"), ("f.jpg_1", ""), ("z.jpg_1", "")]
    found = prediction.check_submission(spark.createDataFrame(sent, "image_class_id string, encoded_pixels string"), keys).collect()
    assert {(r.image_class_id[0], r.problem) for r in found} == {("a", "missing_key"), ("b", "bad_rle"), ("c", "not_canonical"), ("d", "repeated_key"), ("z", "extra_key")}


def test_labels_without_a_mask_file_are_reported(spark, tables):
    root = tables(mask_files=[("/masks/1a.png", 2, 2, 1, 0, bytes([255, 0, 0, 0]))], defect_annotations=[("b.jpg_2", "1 7", "x", AT)])
    found = {r.image_id: (r.in_files, r.in_labels, r.file_area, r.label_area, r.same_runs) for r in files.mask_source_parity(spark, root).collect()}
    assert found == {"a.jpg": (True, False, 1, 0, False), "b.jpg": (False, True, 0, 7, False)}
