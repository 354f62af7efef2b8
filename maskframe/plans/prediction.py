"""Prediction tables: logit maps to masks, class flags, cascade and submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import CLASS_INDICES, CLASSES, N_PIXELS
from maskframe.functions.keys import compose_key, key_class_id, key_image_id
from maskframe.functions.rle import blank_to_null, mask_reason
from maskframe.operators.pooling import concat_pool, linear_scores, usable_head
from maskframe.operators.raster import cells_nan, cells_on, predict_masks, resize_maps, sigmoid
from maskframe.operators.ranking import with_global_row_number
from maskframe.session import fresh_folder
from maskframe.sources.logits import KEPT_MAP_COLUMNS, newest_class_logits, newest_valid_maps, quarantined_maps
from maskframe.sources.params import load_class_params
from maskframe.sources.submission import read_submission_lines, write_submission
from maskframe.sources.tables import read_table

SUBMISSION_OUT = ["line_no", "image_class_id", "encoded_pixels"]


# ---- inputs -------------------------------------------------------------------------


def parsed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sample-submission keys with image_id and class_idx (null for keys that do not parse)."""
    keys = read_table(spark, root, "submission_keys")
    k = F.col("image_class_id")
    return keys.select("line_no", "image_class_id", key_image_id(k).alias("image_id"), (key_class_id(k) - 1).alias("class_idx"))


def class_params(spark: SparkSession, root: str) -> DataFrame:
    """Exactly four rows (class_idx 0..3): safe to broadcast."""
    return load_class_params(spark, read_table(spark, root, "seg_params"), read_table(spark, root, "cls_params"))


def kept_maps(spark: SparkSession, root: str) -> DataFrame:
    return newest_valid_maps(read_table(spark, root, "seg_logits"))


def maps_with_params(spark: SparkSession, root: str) -> DataFrame:
    return kept_maps(spark, root).join(F.broadcast(class_params(spark, root)), "class_idx")


def predicted_masks(spark: SparkSession, root: str) -> DataFrame:
    """Per kept map: canonical RLE of kept components and the counts of the size filter."""
    return predict_masks(maps_with_params(spark, root))


# ---- jobs ---------------------------------------------------------------------------


def class_params_load(spark: SparkSession, root: str) -> DataFrame:
    return class_params(spark, root).orderBy("class_idx")


def seg_logits_ingest(spark: SparkSession, root: str) -> DataFrame:
    return kept_maps(spark, root).select(*KEPT_MAP_COLUMNS)


def seg_logits_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid maps with the reason they were set aside."""
    return quarantined_maps(read_table(spark, root, "seg_logits"))


def threshold_cells(spark: SparkSession, root: str) -> DataFrame:
    maps = maps_with_params(spark, root)
    return maps.select(
        "image_id",
        "class_idx",
        (F.col("height") * F.col("width")).cast("int").alias("n_cells"),
        cells_nan(F.col("logits")).cast("int").alias("n_nan"),
        cells_on(F.col("logits"), F.col("threshold")).cast("int").alias("n_on"),
    )


def resize_bilinear(spark: SparkSession, root: str) -> DataFrame:
    return resize_maps(kept_maps(spark, root))


def component_counts(spark: SparkSession, root: str) -> DataFrame:
    pred = predicted_masks(spark, root)
    return pred.select(
        "image_id", "class_idx", "n_components", "n_kept", "on_area", "kept_area", (F.col("n_kept") == 0).alias("blank")
    )


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    pred = predicted_masks(spark, root)
    per_class = pred.groupBy("class_idx").agg(
        F.count(F.lit(1)).alias("n_maps"),
        F.sum((F.col("n_kept") == 0).cast("int")).alias("n_blank"),
        F.avg(F.when(F.col("n_kept") > 0, F.col("kept_area"))).alias("mean_kept_area"),
    )
    domain = spark.createDataFrame([(c,) for c in CLASS_INDICES], "class_idx int")
    out = domain.join(per_class, "class_idx", "left")
    n_maps = F.coalesce("n_maps", F.lit(0)).cast("bigint")
    n_blank = F.coalesce("n_blank", F.lit(0)).cast("bigint")
    return out.select(
        "class_idx",
        n_maps.alias("n_maps"),
        n_blank.alias("n_blank"),
        (n_maps - n_blank).alias("n_masked"),
        F.col("mean_kept_area").cast("double"),
    ).orderBy("class_idx")


def segmentation_table(spark: SparkSession, root: str) -> DataFrame:
    keys = parsed_keys(spark, root)
    pred = predicted_masks(spark, root).select("image_id", "class_idx", F.col("encoded_pixels").alias("rle"))
    joined = keys.join(pred, ["image_id", "class_idx"], "left")
    return joined.select("line_no", "image_class_id", F.coalesce("rle", F.lit("")).alias("encoded_pixels"))


def segmentation_submission(spark: SparkSession, root: str) -> DataFrame:
    return segmentation_table(spark, root)


def keys_without_map(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys for which no valid segmentation map was kept."""
    keys = parsed_keys(spark, root)
    maps = kept_maps(spark, root).select("image_id", "class_idx")
    return keys.join(maps, ["image_id", "class_idx"], "left_anti").select("line_no", "image_class_id")


def pooled_features(spark: SparkSession, root: str) -> DataFrame:
    return concat_pool(read_table(spark, root, "feature_tiles"))


def linear_score(spark: SparkSession, root: str) -> DataFrame:
    pooled = concat_pool(read_table(spark, root, "feature_tiles"))
    return linear_scores(pooled, usable_head(read_table(spark, root, "head_weights")))


def class_flags(spark: SparkSession, root: str) -> DataFrame:
    """'1' or '' per scored image and class, in the column ``encoded_pixels``."""
    scores = linear_score(spark, root).select("image_id", "class_idx", "probability")
    thresholds = class_params(spark, root).select("class_idx", "cls_threshold")
    joined = scores.join(F.broadcast(thresholds), "class_idx", "left")
    threshold = F.coalesce("cls_threshold", F.lit(0.5))
    flag = F.when(~F.isnan("probability") & (F.col("probability") > threshold), F.lit("1")).otherwise(F.lit(""))
    return joined.select("image_id", "class_idx", flag.alias("encoded_pixels"))


def classification_table(spark: SparkSession, root: str) -> DataFrame:
    joined = parsed_keys(spark, root).join(class_flags(spark, root), ["image_id", "class_idx"], "left")
    return joined.select("line_no", "image_class_id", F.coalesce("encoded_pixels", F.lit("")).alias("encoded_pixels"))


def classification_submission(spark: SparkSession, root: str) -> DataFrame:
    return classification_table(spark, root)


def classify_logits(spark: SparkSession, root: str) -> DataFrame:
    newest = newest_class_logits(read_table(spark, root, "cls_logits"))
    # Every class of the parameter table counts here, also one that has no segmentation parameters.
    params = read_table(spark, root, "cls_params")
    thresholds = params.groupBy("class_idx").agg(F.first("threshold", ignorenulls=True).alias("cls_threshold"))
    joined = newest.join(thresholds, "class_idx", "left")
    prob = F.when(F.col("logit").isNotNull(), sigmoid(F.col("logit")))
    flag = F.when(prob > F.coalesce("cls_threshold", F.lit(0.5)), 1).otherwise(0)
    return joined.select(
        "image_id",
        "class_idx",
        compose_key(F.col("image_id"), F.col("class_idx")).alias("image_class_id"),
        prob.alias("probability"),
        flag.cast("int").alias("flag"),
    )


def model_output_keys(spark: SparkSession, root: str) -> DataFrame:
    seg = read_table(spark, root, "seg_logits").select("image_id", "class_idx")
    cls = read_table(spark, root, "cls_logits").select("image_id", "class_idx")
    keys = seg.unionByName(cls).where(F.col("class_idx").between(0, 3) & F.col("image_id").isNotNull()).distinct()
    return keys.select("image_id", "class_idx", compose_key(F.col("image_id"), F.col("class_idx")).alias("image_class_id"))


def cascade(keys: DataFrame, seg: DataFrame, cls: DataFrame, on: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Blank a segmentation mask wherever the class flag is not '1'; never adds a mask.

    ``seg`` and ``cls`` hold ``encoded_pixels`` by the columns ``on``; ``in_seg`` and ``in_cls`` tell which have the key.
    """
    s = seg.select(*on, F.col("encoded_pixels").alias("seg"))
    c = cls.select(*on, F.col("encoded_pixels").alias("cls"))
    joined = keys.join(s, list(on), "left").join(c, list(on), "left")
    keep = F.coalesce(F.col("cls"), F.lit("")) == "1"
    return joined.select(
        "line_no",
        "image_class_id",
        "class_idx",
        F.coalesce("seg", F.lit("")).alias("seg"),
        F.coalesce("cls", F.lit("")).alias("cls"),
        F.when(keep, F.coalesce("seg", F.lit(""))).otherwise(F.lit("")).alias("encoded_pixels"),
        F.col("seg").isNotNull().alias("in_seg"),
        F.col("cls").isNotNull().alias("in_cls"),
    )


def cascade_table(spark: SparkSession, root: str) -> DataFrame:
    return cascade(parsed_keys(spark, root), predicted_masks(spark, root), class_flags(spark, root), on=("image_id", "class_idx"))


def cascaded_submission(spark: SparkSession, root: str) -> DataFrame:
    return cascade_table(spark, root).select(*SUBMISSION_OUT)


def half_predicted_keys(table: DataFrame) -> DataFrame:
    """Keys of a cascade table that have a segmentation map or a class score, but not both."""
    return table.where(F.col("in_seg") != F.col("in_cls")).select("line_no", "image_class_id", "in_seg", "in_cls")


def removed_per_class(table: DataFrame) -> DataFrame:
    """Per class 1..4 of a cascade table: masks the classifier blanks and masks it keeps."""
    spark = table.sparkSession
    rows = table.where(F.col("class_idx").isNotNull())
    per_class = rows.groupBy((F.col("class_idx") + 1).alias("class_id")).agg(
        F.sum(((F.col("seg") != "") & (F.col("cls") == "")).cast("int")).alias("removed"),
        F.sum(((F.col("seg") != "") & (F.col("cls") != "")).cast("int")).alias("kept"),
    )
    domain = spark.createDataFrame([(c,) for c in CLASSES], "class_id int")
    return domain.join(per_class, "class_id", "left").select(
        "class_id",
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
    ).orderBy("class_id")


def cascade_removed(spark: SparkSession, root: str) -> DataFrame:
    return removed_per_class(cascade_table(spark, root))


def cascade_confusion(spark: SparkSession, root: str) -> DataFrame:
    table = cascade_table(spark, root).where(F.col("class_idx").isNotNull())
    cells = table.groupBy(
        (F.col("class_idx") + 1).alias("class_id"),
        (F.col("seg") != "").alias("seg_mask"),
        (F.col("cls") == "1").alias("cls_flag"),
    ).agg(F.count(F.lit(1)).alias("n"))
    domain = spark.createDataFrame(
        [(c, s, f) for c in CLASSES for s in (False, True) for f in (False, True)],
        "class_id int, seg_mask boolean, cls_flag boolean",
    )
    return domain.join(cells, ["class_id", "seg_mask", "cls_flag"], "left").select(
        "class_id", "seg_mask", "cls_flag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_keys")
    ).orderBy("class_id", "seg_mask", "cls_flag")


def test_ids(spark: SparkSession, root: str) -> DataFrame:
    keys = parsed_keys(spark, root).where(F.col("image_id").isNotNull())
    first = keys.groupBy("image_id").agg(F.min("line_no").alias("first_line"))
    return with_global_row_number(first, ["first_line", "image_id"], "position")


def prediction_key_alignment(spark: SparkSession, root: str) -> DataFrame:
    keys = parsed_keys(spark, root).where(F.col("image_id").isNotNull()).select("image_id", "class_idx").distinct()
    seg = read_table(spark, root, "seg_logits").select("image_id", "class_idx").distinct()
    cls = read_table(spark, root, "cls_logits").select("image_id", "class_idx").distinct()
    k = ["image_id", "class_idx"]
    joined = (
        keys.withColumn("in_keys", F.lit(True))
        .join(seg.withColumn("in_seg", F.lit(True)), k, "full_outer")
        .join(cls.withColumn("in_cls", F.lit(True)), k, "full_outer")
    )
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("in_keys", "in_seg", "in_cls")]
    out = joined.select(*k, *flags)
    return out.where(~(F.col("in_keys") & F.col("in_seg") & F.col("in_cls")))


def _not_canonical(rle: Column) -> Column:
    """A decodable RLE whose runs are unsorted, overlap, touch or pass the raster end."""
    starts = F.transform(F.regexp_extract_all(rle, F.lit(r"([0-9]+) ([0-9]+)"), 1), lambda t: t.try_cast("decimal(38,0)"))
    lens = F.transform(F.regexp_extract_all(rle, F.lit(r"([0-9]+) ([0-9]+)"), 2), lambda t: t.try_cast("decimal(38,0)"))
    ends = F.zip_with(starts, lens, lambda s, n: s + n - 1)
    n = F.size(starts)
    past_end = F.exists(ends, lambda e: e.isNull() | (e > N_PIXELS))
    touching = F.exists(
        F.zip_with(F.slice(starts, 2, F.greatest(n - 1, F.lit(1))), F.slice(ends, 1, F.greatest(n - 1, F.lit(1))), lambda s, e: s <= e + 1),
        lambda b: F.coalesce(b, F.lit(False)),
    )
    return past_end | ((n > 1) & touching)


def check_submission(submission: DataFrame, keys: DataFrame) -> DataFrame:
    """Problems of a submission (image_class_id, encoded_pixels) against the sample keys."""
    rle = blank_to_null(F.col("encoded_pixels"))
    bad = rle.isNotNull() & mask_reason(rle).isNotNull()
    sent = submission.select(
        "image_class_id",
        F.lit(1).alias("n"),
        bad.alias("bad"),
        F.coalesce(F.when(rle.isNotNull() & ~bad, _not_canonical(rle)), F.lit(False)).alias("loose"),
        F.lit(False).alias("expected"),
    )
    no = F.lit(False)
    wanted = keys.select("image_class_id", F.lit(0).alias("n"), no.alias("bad"), no.alias("loose"), F.lit(True).alias("expected"))
    per_key = sent.unionByName(wanted).groupBy("image_class_id").agg(
        F.sum("n").alias("n"), F.max("bad").alias("bad"), F.max("loose").alias("loose"), F.max("expected").alias("expected")
    )
    problems = F.array(
        F.when(F.col("n") == 0, "missing_key"),
        F.when(~F.col("expected"), "extra_key"),
        F.when(F.col("n") > 1, "repeated_key"),
        F.when(F.col("bad"), "bad_rle"),
        F.when(F.col("loose"), "not_canonical"),
    )
    return per_key.select("image_class_id", F.explode(F.array_compact(problems)).alias("problem"))


def submission_check(spark: SparkSession, root: str) -> DataFrame:
    return check_submission(cascaded_submission(spark, root), read_table(spark, root, "submission_keys"))


def submission_write(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the segmentation submission as CSV and return the file read back line by line."""
    folder = folder or fresh_folder(spark, "submission")
    path = write_submission(segmentation_table(spark, root), folder)
    return read_submission_lines(spark, path)


# ---- reference SQL (DuckDB) -------------------------------------------------------------

_PARAMS_CTE = """
params AS (
    SELECT d.class_idx, CAST(coalesce(s.threshold, 0.5) AS DOUBLE) AS threshold,
           CAST(coalesce(s.min_size, d.dm) AS INTEGER) AS min_size,
           CAST(coalesce(c.threshold, 0.5) AS DOUBLE) AS cls_threshold
    FROM (VALUES (0, 600), (1, 600), (2, 1000), (3, 2000)) d(class_idx, dm)
    LEFT JOIN seg_params s ON s.class_idx = d.class_idx
    LEFT JOIN cls_params c ON c.class_idx = d.class_idx
)"""

_KEYS_CTE = """
keys AS (
    SELECT line_no, image_class_id,
           CASE WHEN len(pcs) = 2 AND pcs[1] <> '' AND pcs[2] IN ('1', '2', '3', '4') THEN pcs[1] END AS image_id,
           CASE WHEN len(pcs) = 2 AND pcs[1] <> '' AND pcs[2] IN ('1', '2', '3', '4') THEN CAST(pcs[2] AS INTEGER) - 1 END AS class_idx
    FROM (SELECT *, string_split(image_class_id, '_') AS pcs FROM submission_keys)
)"""

_KEPT_CTE = """
valid_maps AS (
    SELECT * FROM seg_logits
    WHERE class_idx BETWEEN 0 AND 3 AND height >= 1 AND width >= 1 AND len(logits) = height * width
),
ranked_maps AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, class_idx ORDER BY produced_at DESC, run_id DESC, logits DESC) AS rn,
           count(*) OVER (PARTITION BY image_id, class_idx) AS n_rows
    FROM valid_maps
),
kept AS (
    SELECT image_id, class_idx, height, width, logits, run_id, produced_at,
           CAST(len(list_filter(logits, lambda v: isnan(v))) AS INTEGER) AS n_nan, n_rows
    FROM ranked_maps WHERE rn = 1
)"""

_POOL_CTE = """
tiles AS (SELECT DISTINCT image_id, tile, features FROM feature_tiles),
bad_images AS (SELECT image_id FROM tiles GROUP BY image_id HAVING bool_or(features IS NULL OR len(features) <> 32)),
elems AS (
    SELECT image_id, tile, features, unnest(generate_series(1, 32)) AS i
    FROM tiles WHERE image_id NOT IN (SELECT image_id FROM bad_images)
),
per_elem AS (SELECT image_id, i, max(features[i]) AS mx, avg(features[i]) AS av FROM elems GROUP BY image_id, i),
n_tiles AS (SELECT image_id, count(*) AS n FROM tiles GROUP BY image_id),
pooled AS (
    SELECT p.image_id, CAST(n.n AS INTEGER) AS n_tiles,
           list(CAST(mx AS DOUBLE) ORDER BY i) || list(CAST(av AS DOUBLE) ORDER BY i) AS pooled
    FROM per_elem p JOIN n_tiles n ON p.image_id = n.image_id GROUP BY p.image_id, n.n
),
head AS (SELECT class_idx, bias, weights FROM head_weights WHERE len(weights) = 64),
scores AS (
    SELECT p.image_id, h.class_idx,
           h.bias + list_sum(list_transform(generate_series(1, 64), lambda i: h.weights[i] * p.pooled[i])) AS score
    FROM pooled p, head h
)"""

CLASS_PARAMS_LOAD_SQL = "WITH " + _PARAMS_CTE + "\nSELECT * FROM params ORDER BY class_idx"

SEG_LOGITS_INGEST_SQL = "WITH " + _KEPT_CTE + "\nSELECT * FROM kept"

THRESHOLD_CELLS_SQL = "WITH " + _PARAMS_CTE + "," + _KEPT_CTE + """
SELECT k.image_id, k.class_idx, CAST(k.height * k.width AS INTEGER) AS n_cells, k.n_nan,
       CAST(len(list_filter(k.logits, lambda v: NOT isnan(v) AND 1.0 / (1.0 + exp(-CAST(v AS DOUBLE))) > p.threshold)) AS INTEGER) AS n_on
FROM kept k JOIN params p ON k.class_idx = p.class_idx"""

CLASSIFY_LOGITS_SQL = "WITH " + """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, class_idx
                                 ORDER BY produced_at DESC, (logit IS NOT NULL AND NOT isnan(logit)) DESC, logit DESC) AS rn
    FROM cls_logits
),
newest AS (SELECT image_id, class_idx, CASE WHEN NOT isnan(logit) THEN logit END AS logit FROM ranked WHERE rn = 1)
SELECT n.image_id, n.class_idx, n.image_id || '_' || CAST(n.class_idx + 1 AS VARCHAR) AS image_class_id,
       1.0 / (1.0 + exp(-CAST(n.logit AS DOUBLE))) AS probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-CAST(n.logit AS DOUBLE))) > coalesce(p.threshold, 0.5) THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM newest n LEFT JOIN cls_params p ON n.class_idx = p.class_idx"""

COMPOSE_KEY_SQL = """
SELECT DISTINCT image_id, class_idx, image_id || '_' || CAST(class_idx + 1 AS VARCHAR) AS image_class_id
FROM (SELECT image_id, class_idx FROM seg_logits UNION ALL SELECT image_id, class_idx FROM cls_logits)
WHERE class_idx BETWEEN 0 AND 3 AND image_id IS NOT NULL"""

TEST_IDS_SQL = "WITH " + _KEYS_CTE + """
SELECT image_id, min(line_no) AS first_line, row_number() OVER (ORDER BY min(line_no), image_id) AS position
FROM keys WHERE image_id IS NOT NULL GROUP BY image_id"""

PREDICTION_KEY_ALIGNMENT_SQL = "WITH " + _KEYS_CTE + """,
k AS (SELECT DISTINCT image_id, class_idx FROM keys WHERE image_id IS NOT NULL),
s AS (SELECT DISTINCT image_id, class_idx FROM seg_logits),
c AS (SELECT DISTINCT image_id, class_idx FROM cls_logits),
u AS (SELECT * FROM k UNION SELECT * FROM s UNION SELECT * FROM c)
SELECT u.image_id, u.class_idx,
       EXISTS (SELECT 1 FROM k WHERE k.image_id = u.image_id AND k.class_idx = u.class_idx) AS in_keys,
       EXISTS (SELECT 1 FROM s WHERE s.image_id = u.image_id AND s.class_idx = u.class_idx) AS in_seg,
       EXISTS (SELECT 1 FROM c WHERE c.image_id = u.image_id AND c.class_idx = u.class_idx) AS in_cls
FROM u
WHERE NOT (in_keys AND in_seg AND in_cls)"""

CONCAT_POOL_SQL = "WITH " + _POOL_CTE + "\nSELECT * FROM pooled"

LINEAR_SCORE_SQL = "WITH " + _POOL_CTE + """
SELECT image_id, class_idx, score, 1.0 / (1.0 + exp(-score)) AS probability FROM scores"""

CLASSIFICATION_SUBMISSION_SQL = "WITH " + _PARAMS_CTE + "," + _KEYS_CTE + "," + _POOL_CTE + """
SELECT k.line_no, k.image_class_id,
       CASE WHEN 1.0 / (1.0 + exp(-s.score)) > coalesce(p.cls_threshold, 0.5) THEN '1' ELSE '' END AS encoded_pixels
FROM keys k
LEFT JOIN scores s ON k.image_id = s.image_id AND k.class_idx = s.class_idx
LEFT JOIN params p ON k.class_idx = p.class_idx"""
