"""Mask geometry over current labels: runs, pixels, canonical RLE, components, augmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import CLASSES, HEIGHT, N_PIXELS, WIDTH
from maskframe.functions.draws import image_draw
from maskframe.functions.rle import decoded_runs, tokens
from maskframe.operators.components import mask_components, tiled_components
from maskframe.operators.overlap import dice, overlap_by_sets
from maskframe.operators.runs import (
    MASK_KEY,
    canonical_intervals,
    canonical_masks,
    collect_mask,
    column_segments,
    described,
    expand_pixels,
    explode_runs,
    merge_intervals,
    merged_runs,
    mirrored_runs,
    segments_to_runs,
    total_length,
)
from maskframe.plans.labels import (
    CURRENT_LABELS_CTE,
    LABEL_INGEST_CTE,
    current,
    raw_labels,
    versions_with_first_and_current,
)


def defect_labels(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).where(F.col("has_defect"))


def canonical_of(masks: DataFrame, key=MASK_KEY) -> DataFrame:
    """Canonical runs, RLE, run count and area of each mask (``encoded_pixels`` not null)."""
    return described(canonical_masks(masks, key), key)


def rle_to_runs(spark: SparkSession, root: str) -> DataFrame:
    return explode_runs(defect_labels(spark, root)).select(*MASK_KEY, "run_no", "start", "len", "end")


def merge_runs(spark: SparkSession, root: str) -> DataFrame:
    return canonical_intervals(defect_labels(spark, root)).select(*MASK_KEY, "ordinal", "start", "len")


def runs_to_pixels(spark: SparkSession, root: str) -> DataFrame:
    return expand_pixels(canonical_intervals(defect_labels(spark, root)))


def canonical_rle(spark: SparkSession, root: str) -> DataFrame:
    masks = canonical_of(defect_labels(spark, root))
    return masks.select(*MASK_KEY, "encoded_pixels", F.col("n_runs").cast("int"), "area")


def rle_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored strings against their canonical form; decode then encode keeps the pixels."""
    stored = defect_labels(spark, root).select(
        *MASK_KEY,
        F.col("encoded_pixels").alias("stored"),
        (F.size(tokens(F.col("encoded_pixels"))) / 2).cast("int").alias("raw_runs"),
        F.aggregate(decoded_runs(F.col("encoded_pixels")), F.lit(0).cast("bigint"), lambda acc, r: acc + r["len"]).alias(
            "raw_length"
        ),
    )
    canon = canonical_of(stored.withColumnRenamed("stored", "encoded_pixels").select(*MASK_KEY, "encoded_pixels"))
    joined = stored.join(canon.select(*MASK_KEY, "encoded_pixels", "area"), MASK_KEY)
    return joined.select(
        *MASK_KEY,
        (F.col("stored") == F.col("encoded_pixels")).alias("is_canonical"),
        "raw_runs",
        "raw_length",
        "area",
    )


def mask_area(spark: SparkSession, root: str) -> DataFrame:
    cur = current(spark, root)
    areas = canonical_of(cur.where(F.col("has_defect"))).select(*MASK_KEY, "area")
    out = cur.select(*MASK_KEY).join(areas, MASK_KEY, "left")
    area = F.coalesce("area", F.lit(0)).cast("bigint")
    return out.select(*MASK_KEY, area.alias("area"), (area / F.lit(N_PIXELS)).alias("share"))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return mask_components(canonical_of(defect_labels(spark, root)))


def wide_mask_components(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``connected_components`` found tile by tile: no task needs a whole mask."""
    return tiled_components(canonical_intervals(defect_labels(spark, root)), HEIGHT, WIDTH // 4)


def flipped_masks(masks: DataFrame, key=MASK_KEY, height: int = HEIGHT, width: int = WIDTH) -> DataFrame:
    """Mirror masks left to right on runs: split at column borders, move columns, re-merge."""
    return described(canonical_masks(masks, key).select(*key, mirrored_runs(F.col("runs"), height, width).alias("runs")), key)


def flip_masks(spark: SparkSession, root: str) -> DataFrame:
    flipped = flipped_masks(defect_labels(spark, root))
    return flipped.select(*MASK_KEY, "encoded_pixels", "area")


def _source_coord(out: Column, half: float, shift: Column, scale: Column) -> Column:
    # Nearest source coordinate of an output coordinate: floor((v + 0.5 - half - shift) / s + half).
    return F.floor((out + F.lit(0.5) - F.lit(half) - shift) / scale + F.lit(half))


def _first_at_least(est: Column, target: Column, fn) -> Column:
    """Least integer v with fn(v) >= target, for non-decreasing fn and an estimate within one
    of it (null if neither est - 1, est nor est + 1 qualifies)."""
    return (
        F.when(fn(est - 1) >= target, est - 1)
        .when(fn(est) >= target, est)
        .when(fn(est + 1) >= target, est + 1)
    )


def _last_at_most(est: Column, target: Column, fn) -> Column:
    """Greatest integer v with fn(v) <= target, for non-decreasing fn, est within one of it."""
    return (
        F.when(fn(est + 1) <= target, est + 1)
        .when(fn(est) <= target, est)
        .when(fn(est - 1) <= target, est - 1)
    )


def shift_scaled_masks(masks: DataFrame, seed: int = 42, height: int = HEIGHT, width: int = WIDTH) -> DataFrame:
    """Shift and scale every mask by a draw fixed per image (nearest neighbour, empty border).

    The output-to-source map is separable and monotone, so each source column segment maps
    to a rectangle of output pixels whose corners are found exactly from a few candidates
    around the analytic inverse; no pixel is exploded.
    """
    # The draw is computed once per interval and materialised before the explode below, so
    # md5 is never re-evaluated inside the candidate searches.
    intervals = canonical_intervals(masks)
    with_h = intervals.select(*MASK_KEY, "start", "end", image_draw(F.col("image_id"), seed).alias("h"))
    h = F.col("h")
    changed_h = F.pmod(h, F.lit(2)) == 0
    drawn = with_h.select(
        *MASK_KEY,
        "start",
        "end",
        F.when(changed_h, F.lit(0.5) + F.pmod(F.floor(h / 2), F.lit(1001)) / F.lit(1000.0)).otherwise(F.lit(1.0)).alias("s"),
        F.when(changed_h, F.floor((F.pmod(F.floor(h / 7), F.lit(201)) - 100) / F.lit(1000.0) * width)).otherwise(F.lit(0)).alias("dx"),
        F.when(changed_h, F.floor((F.pmod(F.floor(h / 11), F.lit(201)) - 100) / F.lit(1000.0) * height)).otherwise(F.lit(0)).alias("dy"),
    )
    draw_key = MASK_KEY + ["s", "dx", "dy"]
    segs = column_segments(drawn, draw_key, height)
    s, dxc, dyc = F.col("s"), F.col("dx"), F.col("dy")
    hw, hh = width / 2, height / 2

    def fx(v):
        return _source_coord(v, hw, dxc, s)

    def fy(v):
        return _source_coord(v, hh, dyc, s)

    def est(c: Column, half: float, shift: Column) -> Column:
        return F.ceil((c - F.lit(half)) * s + F.lit(half) + shift - F.lit(0.5)).cast("int")

    cx, y0, y1 = F.col("x"), F.col("y0"), F.col("y1")
    # Analytic estimates first, then exact corners from a few evaluations of the forward map
    # around them; corners are clipped to the raster afterwards.
    estimated = segs.select(
        *MASK_KEY, "x", "y0", "y1", "s", "dx", "dy",
        est(cx, hw, dxc).alias("ex0"),
        (est(cx + 1, hw, dxc) - 1).alias("ex1"),
        est(y0, hh, dyc).alias("ey0"),
        (est(y1 + 1, hh, dyc) - 1).alias("ey1"),
    )
    rect = estimated.select(
        *MASK_KEY,
        F.greatest(_first_at_least(F.col("ex0"), cx, fx), F.lit(0)).alias("X0"),
        F.least(_last_at_most(F.col("ex1"), cx, fx), F.lit(width - 1)).alias("X1"),
        F.greatest(_first_at_least(F.col("ey0"), y0, fy), F.lit(0)).alias("Y0"),
        F.least(_last_at_most(F.col("ey1"), y1, fy), F.lit(height - 1)).alias("Y1"),
    )
    nonempty = (F.col("X0") <= F.col("X1")) & (F.col("Y0") <= F.col("Y1"))
    columns = F.when(nonempty, F.sequence("X0", "X1")).otherwise(F.array().cast("array<int>"))
    out_segs = rect.select(*MASK_KEY, F.explode(columns).alias("x"), F.col("Y0").alias("y0"), F.col("Y1").alias("y1"))
    moved = collect_mask(merge_intervals(segments_to_runs(out_segs, MASK_KEY, height)))
    keys = masks.select(*MASK_KEY, (F.pmod(image_draw(F.col("image_id"), seed), F.lit(2)) == 0).alias("changed"))
    joined = keys.join(moved.select(*MASK_KEY, "encoded_pixels", "area"), MASK_KEY, "left")
    return joined.select(
        *MASK_KEY,
        "changed",
        F.coalesce("encoded_pixels", F.lit("")).alias("encoded_pixels"),
        F.coalesce("area", F.lit(0)).cast("bigint").alias("area"),
    )


def shift_scale_masks(spark: SparkSession, root: str) -> DataFrame:
    return shift_scaled_masks(defect_labels(spark, root))


CLASS_PAIRS = [(a, b) for a in CLASSES for b in CLASSES if a < b]


def class_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pixels labelled with two classes in one image: what both masks have beyond their union."""
    masks = canonical_of(defect_labels(spark, root)).select("image_id", "class_id", "encoded_pixels", "area")
    a, b = (masks.select("image_id", *(F.col(c).alias(f"{c}_{side}") for c in masks.columns[1:])) for side in "ab")
    pairs = a.join(b, "image_id").where("class_id_a < class_id_b")
    union = merged_runs(F.concat(*(decoded_runs(F.col(f"encoded_pixels_{side}")) for side in "ab")))
    areas = pairs.select("image_id", F.col("class_id_a").alias("class_a"), F.col("class_id_b").alias("class_b"), "area_a", "area_b", total_length(union).alias("both"))
    found = areas.withColumn("overlap", F.col("area_a") + F.col("area_b") - F.col("both"))
    rows = found.select("image_id", "class_a", "class_b", "overlap", dice(F.col("overlap"), F.col("area_a"), F.col("area_b")).alias("dice"))
    return rows.where(F.col("overlap") > 0)


def class_area_summary(spark: SparkSession, root: str) -> DataFrame:
    masks = canonical_of(defect_labels(spark, root))
    comps = mask_components(masks).groupBy(*MASK_KEY).agg(F.count(F.lit(1)).alias("n_comp"))
    per_mask = masks.select(*MASK_KEY, "area").join(comps, MASK_KEY, "left")
    per_class = per_mask.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_masks"),
        F.sum("area").alias("total_area"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
        F.avg("area").alias("mean_area"),
        F.sum(F.coalesce("n_comp", F.lit(0))).alias("n_components"),
    )
    domain = spark.createDataFrame([(c,) for c in CLASSES], "class_id int")
    out = domain.join(per_class, "class_id", "left")
    return out.select(
        "class_id",
        F.coalesce("n_masks", F.lit(0)).cast("bigint").alias("n_masks"),
        F.coalesce("total_area", F.lit(0)).cast("bigint").alias("total_area"),
        F.col("min_area").cast("bigint"),
        F.col("max_area").cast("bigint"),
        F.col("mean_area").cast("double"),
        F.coalesce("n_components", F.lit(0)).cast("bigint").alias("n_components"),
    ).orderBy("class_id")


def _first_and_current_overlap(raw: DataFrame) -> DataFrame:
    """Per relabelled key: version summary plus areas and overlap of first and current masks."""
    pairs = versions_with_first_and_current(raw)
    sides = pairs.select(
        *MASK_KEY,
        F.inline(
            F.array(
                F.struct(F.lit("first").alias("side"), F.col("first.encoded_pixels").alias("encoded_pixels")),
                F.struct(F.lit("current").alias("side"), F.col("current.encoded_pixels").alias("encoded_pixels")),
            )
        ),
    )
    key = MASK_KEY + ["side"]
    merged = merge_intervals(explode_runs(sides, key), key)
    ov = overlap_by_sets(merged, MASK_KEY, "side", ["first", "current"], [("first", "current")])
    return pairs.join(ov, MASK_KEY, "left")


def label_versions(spark: SparkSession, root: str) -> DataFrame:
    joined = _first_and_current_overlap(raw_labels(spark, root))
    first_null = F.col("first.encoded_pixels").isNull()
    current_null = F.col("current.encoded_pixels").isNull()
    return joined.select(
        *MASK_KEY,
        F.col("n_versions").cast("bigint"),
        F.col("first.labelled_at").alias("first_at"),
        F.col("current.labelled_at").alias("current_at"),
        F.coalesce("area_first", F.lit(0)).cast("bigint").alias("first_area"),
        F.coalesce("area_current", F.lit(0)).cast("bigint").alias("current_area"),
        (first_null != current_null).alias("defect_changed"),
    )


def relabel_dice(spark: SparkSession, root: str) -> DataFrame:
    joined = _first_and_current_overlap(raw_labels(spark, root))
    overlap = F.coalesce("overlap_first_current", F.lit(0)).cast("bigint")
    a = F.coalesce("area_first", F.lit(0))
    b = F.coalesce("area_current", F.lit(0))
    return joined.select(*MASK_KEY, overlap.alias("overlap"), dice(overlap, a, b).alias("dice"))


# ---- reference SQL (DuckDB): computed from distinct pixels, not from merged runs -------


CANONICAL_MASKS_CTE = CURRENT_LABELS_CTE + """,
pairs AS (
    SELECT image_id, class_id,
           regexp_extract_all(encoded_pixels, '([0-9]+) ([0-9]+)', 1) AS ss,
           regexp_extract_all(encoded_pixels, '([0-9]+) ([0-9]+)', 2) AS ls
    FROM cur WHERE has_defect
),
pair_idx AS (SELECT image_id, class_id, ss, ls, unnest(generate_series(1, len(ss))) AS i FROM pairs),
raw_runs AS (
    SELECT image_id, class_id, CAST(i AS INTEGER) AS run_no, CAST(ss[i] AS BIGINT) AS s,
           least(CAST(ss[i] AS BIGINT) + least(coalesce(try_cast(ls[i] AS BIGINT), 409600), 409600) - 1, 409600) AS e
    FROM pair_idx
),
pix AS (SELECT DISTINCT image_id, class_id, unnest(generate_series(s, e)) AS p FROM raw_runs),
islands AS (
    SELECT image_id, class_id, min(p) AS start, count(*) AS len
    FROM (SELECT *, p - row_number() OVER (PARTITION BY image_id, class_id ORDER BY p) AS g FROM pix)
    GROUP BY image_id, class_id, g
),
canon AS (
    SELECT image_id, class_id,
           string_agg(CAST(start AS VARCHAR) || ' ' || CAST(len AS VARCHAR), ' ' ORDER BY start) AS encoded_pixels,
           CAST(count(*) AS INTEGER) AS n_runs, CAST(sum(len) AS BIGINT) AS area
    FROM islands GROUP BY image_id, class_id
)"""

RLE_TO_RUNS_SQL = "WITH " + CANONICAL_MASKS_CTE + """
SELECT image_id, class_id, run_no, CAST(s AS INTEGER) AS start, CAST(e - s + 1 AS INTEGER) AS len,
       CAST(e AS INTEGER) AS "end"
FROM raw_runs"""

MERGE_RUNS_SQL = "WITH " + CANONICAL_MASKS_CTE + """
SELECT image_id, class_id, CAST(row_number() OVER (PARTITION BY image_id, class_id ORDER BY start) AS INTEGER) AS ordinal,
       CAST(start AS INTEGER) AS start, CAST(len AS INTEGER) AS len
FROM islands"""

RUNS_TO_PIXELS_SQL = "WITH " + CANONICAL_MASKS_CTE + """
SELECT image_id, class_id, CAST((p - 1) // 256 AS INTEGER) AS x, CAST((p - 1) % 256 AS INTEGER) AS y FROM pix"""

CANONICAL_RLE_SQL = "WITH " + CANONICAL_MASKS_CTE + "\nSELECT * FROM canon"

MASK_AREA_SQL = "WITH " + CANONICAL_MASKS_CTE + """
SELECT cur.image_id, cur.class_id, CAST(coalesce(canon.area, 0) AS BIGINT) AS area,
       coalesce(canon.area, 0) / 409600.0 AS share
FROM cur LEFT JOIN canon ON cur.image_id = canon.image_id AND cur.class_id = canon.class_id"""

RLE_ROUNDTRIP_CHECK_SQL = "WITH " + CANONICAL_MASKS_CTE + """,
raw_len AS (SELECT image_id, class_id, CAST(count(*) AS INTEGER) AS raw_runs, CAST(sum(e - s + 1) AS BIGINT) AS raw_length
            FROM raw_runs GROUP BY image_id, class_id)
SELECT cur.image_id, cur.class_id, cur.encoded_pixels = canon.encoded_pixels AS is_canonical,
       raw_len.raw_runs, raw_len.raw_length, canon.area
FROM cur JOIN canon USING (image_id, class_id) JOIN raw_len USING (image_id, class_id)"""

FLIP_MASKS_SQL = "WITH " + CANONICAL_MASKS_CTE + """,
flipped AS (SELECT image_id, class_id, (1599 - (p - 1) // 256) * 256 + (p - 1) % 256 + 1 AS p FROM pix),
f_islands AS (
    SELECT image_id, class_id, min(p) AS start, count(*) AS len
    FROM (SELECT *, p - row_number() OVER (PARTITION BY image_id, class_id ORDER BY p) AS g FROM flipped)
    GROUP BY image_id, class_id, g
)
SELECT image_id, class_id,
       string_agg(CAST(start AS VARCHAR) || ' ' || CAST(len AS VARCHAR), ' ' ORDER BY start) AS encoded_pixels,
       CAST(sum(len) AS BIGINT) AS area
FROM f_islands GROUP BY image_id, class_id"""

SHIFT_SCALE_MASKS_SQL = "WITH " + CANONICAL_MASKS_CTE + """,
draw AS (
    SELECT DISTINCT image_id,
           CAST(('0x' || substr(md5('42:' || image_id), 1, 8))::UBIGINT % 1000003 AS BIGINT) AS h
    FROM cur WHERE has_defect
),
params AS (
    SELECT image_id, h % 2 = 0 AS changed,
           CASE WHEN h % 2 = 0 THEN 0.5 + ((h // 2) % 1001) / 1000.0 ELSE 1.0 END::DOUBLE AS s,
           CASE WHEN h % 2 = 0 THEN floor(((h // 7) % 201 - 100) / 1000.0 * 1600) ELSE 0 END::DOUBLE AS dx,
           CASE WHEN h % 2 = 0 THEN floor(((h // 11) % 201 - 100) / 1000.0 * 256) ELSE 0 END::DOUBLE AS dy
    FROM draw
),
xs AS (SELECT image_id, x, floor((x + 0.5 - 800 - dx) / s + 800) AS sx FROM params, range(1600) r(x)),
ys AS (SELECT image_id, y, floor((y + 0.5 - 128 - dy) / s + 128) AS sy FROM params, range(256) r(y)),
src AS (SELECT image_id, class_id, (p - 1) // 256 AS sx, (p - 1) % 256 AS sy FROM pix),
moved AS (
    SELECT src.image_id, src.class_id, xs.x * 256 + ys.y + 1 AS p
    FROM src JOIN xs ON src.image_id = xs.image_id AND src.sx = xs.sx
             JOIN ys ON src.image_id = ys.image_id AND src.sy = ys.sy
),
m_islands AS (
    SELECT image_id, class_id, min(p) AS start, count(*) AS len
    FROM (SELECT *, p - row_number() OVER (PARTITION BY image_id, class_id ORDER BY p) AS g FROM moved)
    GROUP BY image_id, class_id, g
),
m_canon AS (
    SELECT image_id, class_id,
           string_agg(CAST(start AS VARCHAR) || ' ' || CAST(len AS VARCHAR), ' ' ORDER BY start) AS encoded_pixels,
           CAST(sum(len) AS BIGINT) AS area
    FROM m_islands GROUP BY image_id, class_id
)
SELECT cur.image_id, cur.class_id, params.changed, coalesce(m.encoded_pixels, '') AS encoded_pixels,
       CAST(coalesce(m.area, 0) AS BIGINT) AS area
FROM cur JOIN params ON cur.image_id = params.image_id
LEFT JOIN m_canon m ON cur.image_id = m.image_id AND cur.class_id = m.class_id
WHERE cur.has_defect"""

CLASS_OVERLAP_SQL = "WITH " + CANONICAL_MASKS_CTE + """,
shared AS (
    SELECT a.image_id, a.class_id AS class_a, b.class_id AS class_b, count(*) AS overlap
    FROM pix a JOIN pix b ON a.image_id = b.image_id AND a.p = b.p AND a.class_id < b.class_id
    GROUP BY ALL
)
SELECT s.image_id, s.class_a, s.class_b, CAST(s.overlap AS BIGINT) AS overlap,
       (2.0 * s.overlap + 1) / (ca.area + cb.area + 1) AS dice
FROM shared s JOIN canon ca ON s.image_id = ca.image_id AND s.class_a = ca.class_id
              JOIN canon cb ON s.image_id = cb.image_id AND s.class_b = cb.class_id"""

_VERSION_PIXELS_CTE = LABEL_INGEST_CTE + """,
ok_versions AS (
    SELECT DISTINCT image_id, class_id, encoded_pixels, batch, labelled_at FROM ing WHERE status = 'ok'
),
ordered_versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY image_id, class_id ORDER BY labelled_at, batch, encoded_pixels NULLS FIRST) AS rf,
           row_number() OVER (PARTITION BY image_id, class_id
                              ORDER BY labelled_at DESC, batch DESC, encoded_pixels DESC NULLS LAST) AS rc,
           count(*) OVER (PARTITION BY image_id, class_id) AS n_versions
    FROM ok_versions
),
ends AS (
    SELECT image_id, class_id, n_versions,
           max(labelled_at) FILTER (WHERE rf = 1) AS first_at, max(labelled_at) FILTER (WHERE rc = 1) AS current_at,
           max(encoded_pixels) FILTER (WHERE rf = 1) AS first_ep, max(encoded_pixels) FILTER (WHERE rc = 1) AS current_ep
    FROM ordered_versions WHERE n_versions >= 2 GROUP BY image_id, class_id, n_versions
),
sides AS (
    SELECT image_id, class_id, 'first' AS side, first_ep AS ep FROM ends WHERE first_ep IS NOT NULL
    UNION ALL
    SELECT image_id, class_id, 'current' AS side, current_ep AS ep FROM ends WHERE current_ep IS NOT NULL
),
side_pairs AS (
    SELECT image_id, class_id, side,
           regexp_extract_all(ep, '([0-9]+) ([0-9]+)', 1) AS ss, regexp_extract_all(ep, '([0-9]+) ([0-9]+)', 2) AS ls
    FROM sides
),
side_idx AS (SELECT *, unnest(generate_series(1, len(ss))) AS i FROM side_pairs),
side_runs AS (
    SELECT image_id, class_id, side, CAST(ss[i] AS BIGINT) AS s,
           least(CAST(ss[i] AS BIGINT) + least(coalesce(try_cast(ls[i] AS BIGINT), 409600), 409600) - 1, 409600) AS e
    FROM side_idx
),
side_pix AS (SELECT DISTINCT image_id, class_id, side, unnest(generate_series(s, e)) AS p FROM side_runs),
areas AS (
    SELECT image_id, class_id, count(*) FILTER (WHERE side = 'first') AS a_first,
           count(*) FILTER (WHERE side = 'current') AS a_current
    FROM side_pix GROUP BY image_id, class_id
),
shared AS (
    SELECT f.image_id, f.class_id, count(*) AS overlap
    FROM side_pix f JOIN side_pix c ON f.image_id = c.image_id AND f.class_id = c.class_id AND f.p = c.p
    WHERE f.side = 'first' AND c.side = 'current' GROUP BY f.image_id, f.class_id
)"""

LABEL_VERSIONS_SQL = "WITH " + _VERSION_PIXELS_CTE + """
SELECT e.image_id, e.class_id, CAST(e.n_versions AS BIGINT) AS n_versions, e.first_at, e.current_at,
       CAST(coalesce(a.a_first, 0) AS BIGINT) AS first_area, CAST(coalesce(a.a_current, 0) AS BIGINT) AS current_area,
       (e.first_ep IS NULL) <> (e.current_ep IS NULL) AS defect_changed
FROM ends e LEFT JOIN areas a ON e.image_id = a.image_id AND e.class_id = a.class_id"""

RELABEL_DICE_SQL = "WITH " + _VERSION_PIXELS_CTE + """
SELECT e.image_id, e.class_id, CAST(coalesce(s.overlap, 0) AS BIGINT) AS overlap,
       (2.0 * coalesce(s.overlap, 0) + 1) / (coalesce(a.a_first, 0) + coalesce(a.a_current, 0) + 1) AS dice
FROM ends e LEFT JOIN areas a ON e.image_id = a.image_id AND e.class_id = a.class_id
LEFT JOIN shared s ON e.image_id = s.image_id AND e.class_id = s.class_id"""
