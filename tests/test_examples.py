"""Augmented examples, model input and image losses against plain versions, and changes of the split."""

import datetime as dt
import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from maskframe.operators.augment import moved_pixels, moved_runs, source_grid
from maskframe.operators.geometry import binary_to_runs, runs_text
from maskframe.operators.raster import bilinear, bilinear_columns, on_columns, predict_masks, probability_on
from maskframe.plans import holdout, labels, prediction, training
from maskframe.scoring.metrics import image_losses, loss_sums


def test_an_image_equal_to_its_mask_stays_equal():
    rng = np.random.default_rng(2)
    for _ in range(200):
        h, w = rng.integers(1, 40, 2)
        on = rng.random((h, w)) < rng.choice([0.1, 0.5, 0.95])
        grid = source_grid(h, w, bool(rng.integers(2)), bool(rng.integers(4)), *(int(rng.integers(a, b)) for a, b in ((500, 1501), (-100, 101), (-100, 101))))
        image = moved_pixels((on * 255).astype(np.uint8)[:, :, None], *grid)[:, :, 0]
        assert runs_text(*moved_runs(*binary_to_runs(on.T.ravel()), *grid)) == runs_text(*binary_to_runs(image.T.ravel() == 255))


def lines_by_hand(size, permille, h):
    """Source line of each output line, in exact fractions."""
    scale, moved = Fraction(1, 2) + Fraction(h // 2 % 1001, 1000), math.floor(Fraction(permille * size, 1000))
    found = [math.floor((v + Fraction(1, 2) - Fraction(size, 2) - moved) / scale + Fraction(size, 2)) for v in range(size)]
    return [v if 0 <= v < size else None for v in found]


def moved_by_hand(raster, image_id):
    """A raster of shape (height, width, channels), mirrored and moved as the draw of its image says."""
    digest = hashlib.md5(f"42:{image_id}".encode()).hexdigest()
    h, (height, width) = int(digest[:8], 16) % 1000003, raster.shape[:2]
    if int(digest[8], 16) % 2:
        raster = raster[:, ::-1]
    if h % 2:
        return raster
    out = np.zeros_like(raster)
    columns = lines_by_hand(width, h // 7 % 201 - 100, h)
    for y, source in enumerate(lines_by_hand(height, h // 11 % 201 - 100, h)):
        for x, column in enumerate(columns):
            if source is not None and column is not None:
                out[y, x] = raster[source, column]
    return out


def test_loss_of_extreme_logits():
    x = np.array([1e30, -1e30, 1e30, 0.0, 2.0, np.nan, np.inf])
    on = np.array([True, False, False, True, True, True, True])
    bce, p, both, t, n = loss_sums(x, on)
    assert (t, n, p) == (3, 5, 2.5 + 1 / (1 + math.exp(-2))) and math.isclose(bce, 1e30)
    assert math.isclose(loss_sums(x[[0, 1, 3, 4]], on[[0, 1, 3, 4]])[0], math.log(2) + math.log(1 + math.exp(-2)))


def test_image_losses_equal_a_plain_version(spark, sf0001):
    truth = {(r.image_id, r.class_id): r.encoded_pixels for r in labels.current_labels(spark, sf0001).collect()}
    some = holdout.holdout_maps(spark, sf0001).limit(12).cache()
    per_image = {}
    for r in some.collect():
        if (r.image_id, r.class_idx + 1) in truth:
            on = np.zeros(256 * 1600, bool)
            runs = [int(v) for v in (truth[r.image_id, r.class_idx + 1] or "").split()]
            for start, length in zip(runs[::2], runs[1::2]):
                on[start - 1 : start - 1 + length] = True
            x = bilinear(np.array(r.logits), r.height, r.width).T.ravel()
            per_image.setdefault(r.image_id, []).append((x[~np.isnan(x)], on[~np.isnan(x)]))
    got = {r.image_id: r for r in image_losses(some, labels.current(spark, sf0001)).collect()}
    assert set(got) == set(per_image)
    for image, maps in per_image.items():
        x, on = (np.concatenate(side) for side in zip(*maps))
        p = 1 / (1 + np.exp(-x))
        bce, overlap = -np.log(np.where(on, p, 1 - p)).mean(), 1 - (2 * p[on].sum() + 1) / (p.sum() + on.sum() + 1)
        assert np.allclose([got[image].bce, got[image].dice_loss, got[image].loss], [bce, overlap, bce + overlap])
        assert got[image].n_keys == len(maps)


def test_images_that_changed_sides(spark, sf001):
    moved = training.resume_split_check(spark, sf001).collect()
    assert moved and all(r.old_split != r.new_split for r in moved)
    assert all(r.leaked == (r.old_split == "train" and r.new_split == "valid") for r in moved)
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert training.resume_split_check(spark, sf001, late).count() == 0


@pytest.mark.parametrize("digits", [0, 1])
def test_the_split_does_not_depend_on_how_hashes_are_counted(spark, sf001, monkeypatch, digits):
    usual = sorted(training.stratified_split(spark, sf001).collect())
    monkeypatch.setattr(training, "PREFIX_DIGITS", digits)
    assert sorted(training.stratified_split(spark, sf001).collect()) == usual


def test_pixels_on_are_those_of_the_whole_upsampled_map():
    """Also where corners equal the threshold, and for maps of one row, with infinite values, or cut everywhere."""
    rng = np.random.default_rng(4)
    for _ in range(400):
        h, w = rng.integers(1, 9, 2)
        values = np.round(rng.normal(rng.choice([-3, 0, 3]), rng.choice([0.1, 1, 5]), h * w), int(rng.integers(0, 3))).astype(np.float32)
        if rng.random() < 0.2:
            values[rng.integers(h * w)] = rng.choice([np.nan, np.inf, -np.inf, 0, 1e30])
        threshold = float(rng.choice([0.5, 0.3, 0.0, 1.0, 0.95]))
        with np.errstate(invalid="ignore"):
            expected = probability_on(bilinear_columns(values, h, w, 37, 53), threshold)
            assert (on_columns(values, h, w, threshold, 37, 53) == expected).all()


def test_found_defects_and_false_alarms(spark, sf0001):
    """Components by flood fill over whole rasters, compared pixel by pixel with the other mask."""
    truth = {(r.image_id, r.class_id): r.encoded_pixels for r in labels.current_labels(spark, sf0001).collect()}
    maps = holdout.holdout_maps(spark, sf0001).join(prediction.class_params(spark, sf0001), "class_idx")
    expected = {c: [0] * 6 for c in range(1, 5)}
    for r in predict_masks(maps).collect():
        key = (r.image_id, r.class_idx + 1)
        if key not in truth:
            continue
        sides = []
        for rle in (truth[key], r.encoded_pixels):
            runs = [int(v) for v in (rle or "").split()]
            sides.append({p for start, length in zip(runs[::2], runs[1::2]) for p in range(start - 1, min(start - 1 + length, 409600))})
        for side, other, at in ((sides[0], sides[1], 0), (sides[1], sides[0], 2)):
            left = set(side)
            while left:
                part, todo = set(), [left.pop()]
                while todo:
                    p = todo.pop()
                    part.add(p)
                    x, y = divmod(p, 256)
                    near = {(x + dx) * 256 + y + dy for dx in (-1, 0, 1) for dy in (-1, 0, 1) if 0 <= y + dy < 256} & left
                    left -= near
                    todo += near
                hit, counts = bool(part & other), expected[key[1]]
                counts[at] += 1
                counts[at + 1] += hit if at == 0 else not hit
                counts[4 + at // 2] += 0 if hit else len(part)
    got = holdout.defect_detection_report(spark, sf0001).collect()
    assert {r.class_id: list(r)[1:7] for r in got} == expected
    for r in got:
        assert r.recall == (r.n_found / r.n_defects if r.n_defects else None)
        assert r.precision == (1 - r.n_false_alarms / r.n_detections if r.n_detections else None)
