"""Submission runs write the CSV and the reports that the batch jobs compute one by one."""

import csv
import os

from pyspark.sql import functions as F

from maskframe.__main__ import main
from maskframe.plans import prediction
from maskframe.plans.submit import run_cascaded_submission, run_segmentation_submission
from maskframe.sources.submission import write_submission


def _csv_rows(path):
    with open(path) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "ImageId_ClassId,EncodedPixels"
    return [tuple(line.split(",", 1)) for line in lines[1:]]


def _expected(df):
    return [(r.image_class_id, r.encoded_pixels) for r in sorted(df.collect(), key=lambda r: r.line_no)]


def test_segmentation_run(spark, sf0001, tmp_path):
    report = run_segmentation_submission(spark, sf0001, str(tmp_path))
    expected = _expected(prediction.segmentation_submission(spark, sf0001))
    assert _csv_rows(report.csv_path) == expected
    assert report.n_rows == len(expected)
    assert report.n_masks == sum(1 for _, rle in expected if rle)
    assert report.n_keys_without_map == prediction.keys_without_map(spark, sf0001).count()
    assert spark.read.parquet(os.path.join(str(tmp_path), "keys_without_map")).count() == report.n_keys_without_map


def test_cascade_run(spark, sf0001, tmp_path):
    report = run_cascaded_submission(spark, sf0001, str(tmp_path))
    expected = _expected(prediction.cascaded_submission(spark, sf0001))
    assert _csv_rows(report.csv_path) == expected
    removed = prediction.cascade_removed(spark, sf0001).agg(F.sum("removed")).first()[0]
    assert report.n_removed == removed
    assert report.n_key_mismatch == spark.read.parquet(os.path.join(str(tmp_path), "key_mismatch")).count()
    key = ["image_id", "class_idx"]
    maps = {tuple(r) for r in prediction.seg_logits_ingest(spark, sf0001).select(*key).collect()}
    scores = {tuple(r) for r in prediction.linear_score(spark, sf0001).select(*key).collect()}
    keys = prediction.parsed_keys(spark, sf0001).select(*key).collect()
    assert report.n_key_mismatch == sum((tuple(k) in maps) != (tuple(k) in scores) for k in keys)


def test_keys_with_only_one_prediction_are_reported(spark):
    keys = spark.createDataFrame([(n, f"{i}.jpg_1", f"{i}.jpg", 0) for n, i in enumerate("abc", 1)], "line_no long, image_class_id string, image_id string, class_idx int")
    seg = spark.createDataFrame([("a.jpg", 0, "1 2"), ("b.jpg", 0, "")], "image_id string, class_idx int, encoded_pixels string")
    cls = spark.createDataFrame([("a.jpg", 0, "1")], seg.schema)
    table = prediction.cascade(keys, seg, cls, on=("image_id", "class_idx"))
    assert [tuple(r) for r in prediction.half_predicted_keys(table).collect()] == [(2, "b.jpg_1", True, False)]


def test_classification_run(spark, sf0001, tmp_path):
    report = main(["classification", "--tables", sf0001, "--out", str(tmp_path)])
    assert _csv_rows(report["csv_path"]) == _expected(prediction.classification_submission(spark, sf0001))


def test_csv_keeps_order_and_odd_texts(spark, tmp_path):
    # Made up for the test: keys with a comma, quotes and outer spaces.
    keys = ['a,"b".jpg_1', " c.jpg_2 ", "d.jpg_3"]
    rows = [(n, k, None if n == 2 else f"{n} 1") for n, k in enumerate(keys * 100, 1)]
    table = spark.createDataFrame(rows, "line_no long, image_class_id string, encoded_pixels string").repartition(7)
    with open(write_submission(table, str(tmp_path)), newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines == [["ImageId_ClassId", "EncodedPixels"], *([k, rle or ""] for _, k, rle in rows)]


def test_command_line_reuses_the_session(spark, sf0001, tmp_path):
    report = main(["segmentation", "--tables", sf0001, "--out", str(tmp_path), "--shuffle-partitions", "8"])
    assert os.path.exists(report["csv_path"].replace("file:", ""))
    assert report["n_rows"] == prediction.segmentation_submission(spark, sf0001).count()
