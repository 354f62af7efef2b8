"""Masks written as image files: content, names, and reruns after labels have changed."""

import os

from pyspark.sql import functions as F

from maskframe.plans import files, masks
from maskframe.sources.mask_folder import current_run, keys_without_file, read_mask_files, write_mask_files

LABELS = "image_id string, class_id int, encoded_pixels string"


def test_files_hold_the_canonical_masks(spark, sf0001, odd, tmp_path):
    for name, root in (("small", sf0001), ("odd", odd)):
        folder = str(tmp_path / name)
        got = files.mask_files_write(spark, root, folder)
        assert {(r.height, r.width) for r in got.select("height", "width").distinct().collect()} == {(256, 1600)}
        key = ["image_id", "class_id", "encoded_pixels", "area"]
        expected = masks.canonical_rle(spark, root).where(~F.col("image_id").rlike("[/:]")).select(*key)
        rows = {tuple(r) for r in got.select(*key).collect()}
        assert rows == {tuple(r) for r in expected.collect()}
        assert len(os.listdir(current_run(spark, folder) + "/masks")) == len(rows)


def test_names_and_reruns(spark, tmp_path):
    folder = str(tmp_path / "masks")
    long = "x" * 260
    first = [("a.jpg", 1, "1 3 3 2 409600 9"), ("a.jpg", 2, "257 1"), ("b c%20ü?.jpg", 4, "5 1"), ("no/file.jpg", 1, "1 1"), ("c:1", 3, "1 1"), ("t\tb", 3, "1 1"), (long, 1, "1 1"), ("d.jpg", 1, None)]
    write_mask_files(spark.createDataFrame(first, LABELS), folder)
    got = {r.file_name: (r.encoded_pixels, r.area) for r in read_mask_files(spark, folder).collect()}
    assert got == {"1a.jpg": ("1 4 409600 1", 5), "2a.jpg": ("257 1", 1), "4b c%20ü?.jpg": ("5 1", 1)}
    assert {r.image_id for r in keys_without_file(spark, folder).collect()} == {"no/file.jpg", "c:1", "t\tb", long}

    # One mask has changed, one is withdrawn.
    write_mask_files(spark.createDataFrame([("a.jpg", 1, "2 2"), ("a.jpg", 2, None)], LABELS), folder)
    assert [(r.file_name, r.encoded_pixels) for r in read_mask_files(spark, folder).collect()] == [("1a.jpg", "2 2")]
    assert os.listdir(current_run(spark, folder) + "/masks") == ["1a.jpg"]
    write_mask_files(spark.createDataFrame([], LABELS), folder)
    assert read_mask_files(spark, folder).count() == 0
