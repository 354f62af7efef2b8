"""CSV files read in ranges, submissions with odd keys, runs without settings, and mask files that share an image."""

import os
import random
import subprocess
import sys

from pyspark.sql import functions as F

from maskframe.plans import files
from maskframe.sources.submission import read_submission_lines, write_submission


def test_odd_keys_come_back_from_a_submission(spark, tmp_path):
    rows = [(3, "a,b.jpg_1", "1 5"), (1, 'say "x".jpg_2', ""), (2, " spaced .jpg_3", None), (4, "plain.jpg_4", "7 1 9 2")]
    path = write_submission(spark.createDataFrame(rows, "line_no long, image_class_id string, encoded_pixels string"), str(tmp_path))
    got = [tuple(r) for r in read_submission_lines(spark, path).orderBy("position").collect()]
    assert got == [(n, key, rle or "") for n, key, rle in sorted(rows)]


def test_a_submission_without_any_spark_settings(sf0001, tmp_path):
    """Stock Spark has no checkpoint folder, and does not let a running session name one."""
    (tmp_path / "conf").mkdir()
    command = [sys.executable, "-m", "maskframe", "segmentation", "--tables", sf0001, "--out", str(tmp_path / "out"), "--master", "local[2]"]
    package = os.path.dirname(os.path.dirname(os.path.abspath(files.__file__)))
    ran = subprocess.run(command, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf")}, cwd=os.path.dirname(package), capture_output=True, text=True, timeout=600)
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert (tmp_path / "out" / "submission.csv").exists()


def test_two_mask_files_of_one_image_are_compared_apart(spark, tmp_path):
    data = {"/m/1a.png": bytes([255, 0, 0, 0]), "/n/1a.png": bytes([255, 255, 255, 0])}
    rows = [(origin, 2, 2, 1, 0, bytearray(own)) for origin, own in data.items()]
    spark.createDataFrame(rows, "origin string, height int, width int, n_channels int, mode int, data binary").write.parquet(str(tmp_path / "mask_files.parquet"))
    labels = spark.createDataFrame([("a.jpg_1", "1 409600", "b"), ("c.jpg_2", "1 3", "b")], "image_class_id string, encoded_pixels string, batch string")
    labels.withColumn("labelled_at", F.current_timestamp()).write.parquet(str(tmp_path / "defect_annotations.parquet"))
    got = {(r.image_id, r.origin): r for r in files.mask_source_parity(spark, str(tmp_path)).collect()}
    assert {k: (r.file_area, r.label_area, r.overlap, r.in_files) for k, r in got.items()} == {
        ("a.jpg", "/m/1a.png"): (1, 4, 1, True), ("a.jpg", "/n/1a.png"): (3, 4, 3, True), ("c.jpg", None): (0, 3, 0, False),
    }
