"""Small hand-worked cases for the codec, geometry, thresholds, cascade and pooling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskframe.functions.keys import key_class_id, key_image_id, key_reason
from maskframe.functions.rle import decoded_runs, mask_reason
from maskframe.operators.components import mask_components
from maskframe.operators.geometry import binary_to_runs, mask_to_segments, component_table
from maskframe.operators.overlap import dice, overlap_by_sets
from maskframe.operators.pooling import concat_pool
from maskframe.operators.raster import bilinear, post_process, probability_on
from maskframe.operators.runs import collect_mask, explode_runs, merge_intervals
from maskframe.plans.masks import flipped_masks
from maskframe.plans.prediction import cascade


def masks_df(spark, rows):
    return spark.createDataFrame(rows, "image_id string, class_id int, encoded_pixels string")


def canonical(spark, rows, n_pixels=409600, height=256):
    df = masks_df(spark, rows)
    out = collect_mask(merge_intervals(explode_runs(df, n_pixels=n_pixels)))
    return {(r.image_id, r.class_id): r.encoded_pixels for r in out.collect()}


def test_encode_crosses_column_border(spark):
    # H=3: pixels (0,0) (0,2) (1,0) (1,1) (3,2) are flat positions 1, 3, 4, 5, 12.
    got = canonical(spark, [("a", 1, "1 1 3 1 4 1 5 1 12 1")], n_pixels=12)
    assert got[("a", 1)] == "1 1 3 3 12 1"


def test_full_mask_is_one_run(spark):
    assert canonical(spark, [("a", 1, "1 6 7 6")], n_pixels=12)[("a", 1)] == "1 12"


def test_merge_overlapping_and_touching(spark):
    assert canonical(spark, [("a", 1, "1 5 4 3 10 2 12 1")])[("a", 1)] == "1 6 10 3"


def test_unsorted_runs_merge_the_same(spark):
    assert canonical(spark, [("a", 1, "12 1 10 2 4 3 1 5")])[("a", 1)] == "1 6 10 3"


def test_run_past_the_end_is_clipped(spark):
    df = spark.createDataFrame([("11 5",)], "r string")
    run = df.select(F.inline(decoded_runs(F.col("r"), 12))).collect()[0]
    assert (run.start, run.len, run.end) == (11, 2, 12)


def test_huge_length_is_clipped(spark):
    df = spark.createDataFrame([("409599 99999999999999999999999",)], "r string")
    run = df.select(F.inline(decoded_runs(F.col("r")))).collect()[0]
    assert (run.start, run.len, run.end) == (409599, 2, 409600)


@pytest.mark.parametrize(
    "rle,reason",
    [
        ("1 2 3", "odd_tokens"),
        ("1  2 3", "bad_token"),
        ("a 1", "bad_token"),
        ("-4 1", "bad_token"),
        ("1.0 2", "bad_token"),
        (" 1 2 3", "bad_token"),
        ("0 2", "start_out_of_range"),
        ("409601 1", "start_out_of_range"),
        ("3 0", "zero_length"),
        ("3 00", "zero_length"),
        ("1 2", None),
        ("409600 5", None),
        ("0001 2", None),
    ],
)
def test_mask_rules(spark, rle, reason):
    df = spark.createDataFrame([(rle,)], "r string")
    assert df.select(mask_reason(F.col("r")).alias("x")).collect()[0].x == reason


@pytest.mark.parametrize(
    "key,image,cls,reason",
    [
        ("a.jpg_3", "a.jpg", 3, None),
        ("a.jpg", None, None, "no_underscore"),
        ("a_b.jpg_3", None, None, "extra_underscore"),
        ("_3", None, None, "empty_image"),
        ("a.jpg_5", None, None, "bad_class"),
        ("a.jpg_0", None, None, "bad_class"),
        ("a.jpg_3 ", None, None, "bad_class"),
        ("A.JPG_1", "A.JPG", 1, None),
    ],
)
def test_key_rules(spark, key, image, cls, reason):
    k = F.col("k")
    row = spark.createDataFrame([(key,)], "k string").select(
        key_image_id(k).alias("i"), key_class_id(k).alias("c"), key_reason(k).alias("r")
    ).collect()[0]
    assert (row.i, row.c, row.r) == (image, cls, reason)


def test_diagonal_pixels_are_one_component(spark):
    # (0,0) and (1,1) with H=256: positions 1 and 258.
    df = masks_df(spark, [("a", 1, "1 1 258 1")])
    comps = mask_components(collect_mask(merge_intervals(explode_runs(df)))).collect()
    assert [(c.component_id, c.size) for c in comps] == [(1, 2)]


def test_no_wrap_between_columns(spark):
    # A run from the last row of column 0 into the first row of column 1 is two components.
    df = masks_df(spark, [("a", 1, "256 2")])
    comps = sorted((c.component_id, c.size) for c in mask_components(collect_mask(merge_intervals(explode_runs(df)))).collect())
    assert comps == [(256, 1), (257, 1)]


def test_size_filter_is_strict():
    mask = np.zeros((4, 4), dtype=np.float64) - 10.0
    mask[0, 0] = mask[1, 1] = 10.0
    assert post_process(mask, 0.5, 2)[2] == 0
    rle, n_comp, n_kept, on_area, kept_area = post_process(mask, 0.5, 1)
    assert (n_comp, n_kept, on_area, kept_area) == (1, 1, 2, 2)
    assert rle == "1 1 6 1"


def test_threshold_is_strict_and_nan_safe():
    on = probability_on(np.array([0.0, float("nan"), 0.01, -1000.0, 1000.0]), 0.5)
    assert on.tolist() == [False, False, True, False, True]


def test_flip_left_to_right(spark):
    df = masks_df(spark, [("a", 1, "1 1 3 3 12 1")])
    out = flipped_masks(df, height=3, width=4).collect()[0]
    assert out.encoded_pixels == "3 1 7 2 10 1 12 1"
    assert out.area == 5


def test_bilinear_half_pixel_centres():
    out = bilinear(np.array([0.0, 1.0, 2.0, 3.0]), 2, 2, 4, 4)
    assert out[0].tolist() == [0.0, 0.25, 0.75, 1.0]
    assert out[:, 0].tolist() == [0.0, 0.5, 1.5, 2.0]


def test_bilinear_nan_only_where_weighted():
    out = bilinear(np.array([0.0, 1.0, 2.0, float("nan")]), 2, 2, 4, 4)
    assert not math.isnan(out[0, 0])
    assert math.isnan(out[3, 3])
    assert math.isnan(out[1, 1])


def test_mask_file_bytes_only_255_is_on():
    on = np.array([0, 1, 254, 255], dtype=np.uint8) == 255
    assert binary_to_runs(on)[0].tolist() == [4]


def test_cascade_blanks_where_class_is_absent(spark):
    keys = spark.createDataFrame([(1, "a_1", 0), (2, "a_2", 1), (3, "a_3", 2)], "line_no long, image_class_id string, class_idx int")
    seg = spark.createDataFrame([(1, "1 3"), (2, "2 2"), (3, "")], "line_no long, encoded_pixels string")
    cls = spark.createDataFrame([(1, ""), (2, "1"), (3, "")], "line_no long, encoded_pixels string")
    out = {r.line_no: r for r in cascade(keys, seg, cls).collect()}
    assert [out[i].encoded_pixels for i in (1, 2, 3)] == ["", "2 2", ""]
    removed = sum(1 for r in out.values() if r.seg != "" and r.cls == "")
    assert removed == 1


def test_concat_pool_max_then_mean(spark):
    tiles = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("a", 1, [3.0, 0.0]), ("a", 1, [3.0, 0.0])], "image_id string, tile int, features array<float>")
    row = concat_pool(tiles, n_features=2).collect()[0]
    assert row.pooled == [3.0, 2.0, 2.0, 1.0]
    assert row.n_tiles == 2


def test_concat_pool_drops_short_vectors(spark):
    tiles = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("a", 1, [3.0])], "image_id string, tile int, features array<float>")
    assert concat_pool(tiles, n_features=2).count() == 0


def test_dice_with_smoothing(spark):
    runs = spark.createDataFrame([("k", "a", 1, 4), ("k", "b", 3, 6)], "key string, side string, start int, end int")
    row = overlap_by_sets(runs, ["key"], "side", ["a", "b"], [("a", "b")]).select(
        dice(F.col("overlap_a_b"), F.col("area_a"), F.col("area_b")).alias("d")
    ).collect()[0]
    assert abs(row.d - 5 / 9) < 1e-12


def test_segments_and_components_of_raster():
    mask = np.zeros((3, 4), dtype=bool)
    for x, y in [(0, 0), (0, 2), (1, 0), (1, 1), (3, 2)]:
        mask[y, x] = True
    x, y0, y1 = mask_to_segments(mask)
    table = component_table(x, y0, y1, 3)
    assert sorted(zip(table["component_id"].tolist(), table["size"].tolist())) == [(1, 4), (12, 1)]


def test_mask_with_many_runs_validates_and_encodes(spark):
    # A made-up mask of 150,000 one-pixel runs (every second pixel, about 1.7 MB of text):
    # validation must not recurse per token, and the canonical form keeps every run.
    text = " ".join(f"{p} 1" for p in range(1, 300001, 2))
    df = masks_df(spark, [("a", 1, text)])
    assert df.select(mask_reason(F.col("encoded_pixels")).alias("r")).first().r is None
    out = collect_mask(merge_intervals(explode_runs(df))).select("n_runs", "area", "encoded_pixels").first()
    assert (out.n_runs, out.area) == (150000, 150000)
    assert out.encoded_pixels == text


@pytest.mark.parametrize(
    "text,reason",
    [
        ("1 2 3", "odd_tokens"),
        ("1  2 3", "bad_token"),
        ("1 2 3 4 ", "odd_tokens"),
        (" 1 2 3", "bad_token"),
        ("1 2  3 4 5", "bad_token"),
        ("1 2 3 x", "bad_token"),
        ("1 2\t3 4 5", "bad_token"),
        ("0 2", "start_out_of_range"),
        ("409601 1", "start_out_of_range"),
        ("1 1 99999999999999999999999 1", "start_out_of_range"),
        ("5 0", "zero_length"),
        ("007 3 409600 99999999999999999999999", None),
    ],
)
def test_mask_rules_in_order(spark, text, reason):
    df = masks_df(spark, [("a", 1, text)])
    assert df.select(mask_reason(F.col("encoded_pixels")).alias("r")).first().r == reason
