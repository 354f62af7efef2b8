"""Runs of many masks at once: reading their texts, merging them and expanding them to pixels."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from maskframe.operators.runs import canonical_masks, expand_pixels, in_parts, text_runs, union_of_runs


def test_a_full_batch_is_merged_in_little_memory():
    text = " ".join(f"{start} 2" for start in range(1, 601, 3))
    batch = pa.array([text] * 10_000)

    def merge(rle):
        return union_of_runs(len(rle), *text_runs(rle))

    tracemalloc.start()
    merged = in_parts(merge, batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(merged) == 10_000 and len(merged[9_999]) == 200
    assert peak < 64e6  # in one pass, each of its dozen columns of 2 million runs takes 16 MB


def test_texts_are_read_with_leading_zeros_and_lengths_of_any_size(spark):
    rows = [("a", 1, "0003 2 5 1"), ("b", 1, "409600 99999999999999999999"), ("c", 1, "2 0000000000000000000000001 409599 7"), ("d", 1, ""), ("e", 1, None)]
    masks = canonical_masks(spark.createDataFrame(rows, "image_id string, class_id int, encoded_pixels string"))
    found = {r.image_id: [tuple(run) for run in r.runs] for r in masks.collect()}
    assert found == {"a": [(3, 3)], "b": [(409600, 1)], "c": [(2, 1), (409599, 2)]}


def test_pixels_are_expanded_in_one_step(spark):
    runs = spark.createDataFrame([("a", 1, 255, 259, 5), ("a", 1, 600, 600, 1)], "image_id string, class_id int, start int, end int, len int")
    pixels = expand_pixels(runs)
    assert sorted((r.x, r.y) for r in pixels.collect()) == [(0, 254), (0, 255), (1, 0), (1, 1), (1, 2), (2, 87)]
    assert dict(pixels.dtypes) == {"image_id": "string", "class_id": "int", "x": "int", "y": "int"}
    assert pixels._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
