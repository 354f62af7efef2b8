"""Operators against slow, obvious implementations on inputs the tests build."""

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from maskframe.operators.components import _side_by_side, mask_components, tiled_components
from maskframe.operators.geometry import binary_to_runs, runs_text
from maskframe.operators.raster import predict_masks
from maskframe.operators.ranking import with_global_row_number
from maskframe.operators.runs import collect_mask, explode_runs, flat_runs, merge_intervals, union_of_runs
from maskframe.plans import masks as plans

H, W = 256, 1600
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("len", pa.int32())]))


def flood_components(mask):
    """Plain BFS over on pixels with 8 neighbours; returns {min flat position: size}."""
    h, w = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    out = {}
    for x in range(w):
        for y in range(h):
            if mask[y, x] and not seen[y, x]:
                q = deque([(y, x)])
                seen[y, x] = True
                members = []
                while q:
                    cy, cx = q.popleft()
                    members.append(cx * h + cy + 1)
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                q.append((ny, nx))
                out[min(members)] = len(members)
    return out


def random_mask(rng, density):
    small = rng.random((H // 8, W // 8)) < density
    mask = np.kron(small, np.ones((8, 8), dtype=bool))
    noise = rng.random((H, W)) < 0.002
    return (mask ^ noise) & (rng.random((H, W)) < 0.97)


def rle_of(mask):
    starts, lens = binary_to_runs(mask.T.ravel())
    return runs_text(starts, lens)


def test_components_match_flood_fill(spark):
    rng = np.random.default_rng(7)
    masks = [random_mask(rng, d) for d in (0.02, 0.05, 0.1)]
    edge = np.zeros((H, W), dtype=bool)
    edge[255, 0] = edge[0, 1] = True  # bottom of column 0 and top of column 1: not neighbours
    edge[10, 1599] = edge[11, 1598] = True  # diagonal at the right border
    masks.append(edge)
    rows = [("img%d" % i, 1, rle_of(m)) for i, m in enumerate(masks)]
    df = spark.createDataFrame(rows, "image_id string, class_id int, encoded_pixels string")
    comps = mask_components(collect_mask(merge_intervals(explode_runs(df)))).collect()
    for i, m in enumerate(masks):
        got = {c.component_id: c.size for c in comps if c.image_id == "img%d" % i}
        assert got == flood_components(m)


def test_components_across_tiles_match_flood_fill(spark):
    """A spiral, a comb, a line through all tiles, diagonal contacts at borders, and noise."""
    rng = np.random.default_rng(11)
    spiral = np.zeros((16, 40), dtype=bool)
    spiral[0, :] = spiral[:, 39] = spiral[15, 2:] = spiral[4:, 2] = spiral[4, 2:36] = True
    comb = np.zeros((16, 40), dtype=bool)
    comb[::2, 1:] = comb[:, 39] = True
    corners = np.zeros((16, 40), dtype=bool)
    corners[3, 6] = corners[4, 7] = corners[9, 6] = corners[11, 7] = corners[15, 13] = corners[0, 14] = True
    masks = [spiral, comb, corners, np.ones((16, 40), dtype=bool), *(rng.random((16, 40)) < d for d in (0.2, 0.35, 0.5))]
    rows = []
    for i, mask in enumerate(masks):
        starts, lens = binary_to_runs(mask.T.ravel())
        rows += [(f"img{i // 2}", i % 2, int(s), int(s + n - 1)) for s, n in zip(starts, lens)]
    found = tiled_components(spark.createDataFrame(rows, "image_id string, class_id int, start long, end long"), 16, 7).toPandas()
    for i, mask in enumerate(masks):
        own = found[(found["image_id"] == f"img{i // 2}") & (found["class_id"] == i % 2)]
        assert dict(zip(own["component_id"], own["size"])) == flood_components(mask)
        assert own["x_max"].max() == np.flatnonzero(mask.any(axis=0)).max()


def test_many_masks_are_labelled_in_one_pass():
    rng = np.random.default_rng(5)
    masks = [rng.random((16, 12)) < 0.4 for _ in range(30)] + [np.zeros((16, 12), dtype=bool)]
    runs = [[{"start": int(s), "len": int(n)} for s, n in zip(*binary_to_runs(m.T.ravel()))] for m in masks]
    table, _ = _side_by_side(pa.array(runs, RUNS), np.zeros(len(masks), np.int64), 16)
    for i, mask in enumerate(masks):
        own = table["row"] == i
        assert dict(zip(table["component_id"][own], table["size"][own])) == flood_components(mask)


def test_masks_are_merged_without_sorting_the_runs_of_a_partition(spark, sf0001):
    for job in (plans.merge_runs, plans.canonical_rle, plans.flip_masks, plans.class_overlap):
        assert "Window" not in job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    rng = np.random.default_rng(3)
    runs = [[{"start": int(s), "len": int(n)} for s, n in zip(rng.integers(1, 200, k), rng.integers(1, 9, k))] for k in (0, 1, 7, 40)]
    found = union_of_runs(len(runs), *flat_runs(pa.array(runs, RUNS))).to_pylist()
    for own, merged in zip(runs, found):
        pixels = {p for r in own for p in range(r["start"], r["start"] + r["len"])}
        assert [p for r in merged for p in range(r["start"], r["start"] + r["len"])] == sorted(pixels)
        assert all(a["start"] + a["len"] < b["start"] for a, b in zip(merged, merged[1:]))


def naive_upsample(src, h, w):
    out = np.empty((H, W))
    for Y in range(H):
        v = min(max((Y + 0.5) * h / H - 0.5, 0), h - 1)
        y0 = int(np.floor(v)); y1 = min(y0 + 1, h - 1); fy = v - y0
        for X in range(W):
            u = min(max((X + 0.5) * w / W - 0.5, 0), w - 1)
            x0 = int(np.floor(u)); x1 = min(x0 + 1, w - 1); fx = u - x0
            out[Y, X] = ((1 - fx) * (1 - fy) * src[y0, x0] + fx * (1 - fy) * src[y0, x1]
                         + (1 - fx) * fy * src[y1, x0] + fx * fy * src[y1, x1])
    return out


def test_predicted_masks_match_naive_pipeline(spark):
    rng = np.random.default_rng(3)
    h, w = 8, 50
    maps = []
    for i in range(3):
        logits = rng.normal(-1.0, 2.0, size=(h, w)).astype(np.float32)
        maps.append(("img%d" % i, i, h, w, logits.ravel().tolist(), 0.5, 300))
    df = spark.createDataFrame(maps, "image_id string, class_idx int, height int, width int, logits array<float>, threshold double, min_size int")
    got = {r.image_id: r for r in predict_masks(df).collect()}
    for image_id, _, hh, ww, logits, t, min_size in maps:
        full = naive_upsample(np.array(logits, dtype=np.float64).reshape(hh, ww), hh, ww)
        on = 1.0 / (1.0 + np.exp(-full)) > t
        comps = flood_components(on)
        keep = np.zeros(H * W, dtype=bool)
        flat_on = on.T.ravel()
        # Rebuild kept pixels: label every on pixel by BFS again through the component ids.
        labels = np.zeros((H, W), dtype=np.int64)
        seen = np.zeros((H, W), dtype=bool)
        for x in range(W):
            for y in range(H):
                if on[y, x] and not seen[y, x]:
                    root = x * H + y + 1
                    q = deque([(y, x)]); seen[y, x] = True
                    while q:
                        cy, cx = q.popleft(); labels[cy, cx] = root
                        for dy in (-1, 0, 1):
                            for dx in (-1, 0, 1):
                                ny, nx = cy + dy, cx + dx
                                if 0 <= ny < H and 0 <= nx < W and on[ny, nx] and not seen[ny, nx]:
                                    seen[ny, nx] = True; q.append((ny, nx))
        kept_roots = {r for r, s in comps.items() if s > min_size}
        keep = np.isin(labels.T.ravel(), list(kept_roots)) & flat_on
        expected = rle_of(keep.reshape(W, H).T) if kept_roots else ""
        r = got[image_id]
        assert r.n_components == len(comps)
        assert r.n_kept == len(kept_roots)
        assert r.encoded_pixels == expected


def test_global_row_number_matches_sorted_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id")).repartition(13)
    ranked = with_global_row_number(df, [F.col("k").desc(), "id"], "rn").collect()
    expected = sorted(((r.k, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r.rn)
    assert [(r.k, r.id) for r in got] == expected
    assert [r.rn for r in got] == list(range(1, 5001))
