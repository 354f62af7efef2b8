"""Label tables: ingest with quarantine, current version per key, history and quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import CLASSES
from maskframe.functions.keys import key_class_id, key_image_id, key_is_valid, key_reason
from maskframe.functions.rle import blank_to_null, tokens
from maskframe.operators.labels import (
    CURRENT_COLUMNS,
    clean_labels,
    current_labels_from_raw,
    first_and_current_versions,
    ingest_labels,
    label_status,
    label_versions_of,
    pick_current,
)
from maskframe.sources.tables import read_table

# Instant at which labels_as_of reproduces the current-label table.
AS_OF_DEFAULT = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

MASK_REASONS = ["odd_tokens", "bad_token", "start_out_of_range", "zero_length"]


def raw_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "defect_annotations")


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current-label table (newest valid version per image and class)."""
    return current_labels_from_raw(raw_labels(spark, root))


def label_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every raw label row with its parsed key, normalised mask and status."""
    return ingest_labels(raw_labels(spark, root))


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).select(*CURRENT_COLUMNS)


def labels_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The current-label table as it stood at ``as_of`` (rows labelled strictly before it)."""
    return current_labels_from_raw(raw_labels(spark, root), before=as_of).select(*CURRENT_COLUMNS)


def split_key(spark: SparkSession, root: str) -> DataFrame:
    keys = raw_labels(spark, root).select("image_class_id").distinct()
    k = F.col("image_class_id")
    return keys.select(
        "image_class_id",
        key_image_id(k).alias("image_id"),
        key_class_id(k).alias("class_id"),
        key_is_valid(k).alias("valid"),
    )


def rle_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a valid key whose mask string does not decode, with the first failing rule."""
    ing = label_ingest(spark, root)
    bad = ing.where(F.col("status").isin(MASK_REASONS))
    return bad.select(
        "image_id",
        "class_id",
        "encoded_pixels",
        "batch",
        "labelled_at",
        F.col("status").alias("reason"),
        F.size(tokens(F.col("encoded_pixels"))).alias("n_tokens"),
    )


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys with a bad shape or class, and valid keys whose newest (labelled_at, batch) holds
    two different masks. Two partial aggregations: per (key, labelled_at, batch), then per key.
    """
    ing = label_ingest(spark, root)
    ok = F.col("status") == "ok"
    ep = F.col("encoded_pixels")
    per_version = ing.groupBy("image_class_id", "labelled_at", "batch").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(ok.cast("int")).alias("any_ok"),
        F.min(F.when(ok, ep)).alias("ep_min"),
        F.max(F.when(ok, ep)).alias("ep_max"),
        F.max((ok & ep.isNull()).cast("int")).alias("has_null"),
        F.max((ok & ep.isNotNull()).cast("int")).alias("has_value"),
    )
    conflict = (F.col("ep_min") != F.col("ep_max")) | ((F.col("has_null") == 1) & (F.col("has_value") == 1))
    per_key = per_version.groupBy("image_class_id").agg(
        F.sum("n").alias("n_rows"),
        F.max(F.when(F.col("any_ok") == 1, F.struct("labelled_at", "batch", F.coalesce(conflict, F.lit(False)).alias("conflict")))).alias("top"),
    )
    reason = F.coalesce(
        key_reason(F.col("image_class_id")),
        F.when(F.col("top.conflict"), F.lit("conflicting_versions")),
    )
    return per_key.select("image_class_id", reason.alias("reason"), F.col("n_rows").cast("bigint")).where(
        F.col("reason").isNotNull()
    )


def label_quality_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery: rows by status, exact repeats, current labels supplied, time span.

    Exact repeats collapse in a first partial aggregation over the four raw columns; the
    per-batch aggregation then sums, so the large bulk delivery is combined map-side.
    """
    raw = raw_labels(spark, root)
    per_row = raw.groupBy("batch", "image_class_id", "encoded_pixels", "labelled_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_row = per_row.withColumn("status", label_status(F.col("image_class_id"), F.col("encoded_pixels")))

    def n_with(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    per_batch = per_row.groupBy("batch").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        n_with(F.col("status") == "ok").alias("n_ok"),
        n_with(F.col("status") == "bad_key").alias("n_bad_key"),
        n_with(F.col("status").isin(MASK_REASONS)).alias("n_bad_mask"),
        F.min("labelled_at").alias("first_at"),
        F.max("labelled_at").alias("last_at"),
    )
    supplied = current_labels_from_raw(raw).groupBy("batch").agg(F.count(F.lit(1)).alias("n_current"))
    return per_batch.join(supplied, "batch", "left").select(
        "batch",
        F.col("n_rows").cast("bigint"),
        F.col("n_ok").cast("bigint"),
        F.col("n_bad_key").cast("bigint"),
        F.col("n_bad_mask").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeats"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
        "first_at",
        "last_at",
    )


def has_mask(spark: SparkSession, root: str) -> DataFrame:
    cur = current(spark, root)
    ep = blank_to_null(F.col("encoded_pixels"))
    return cur.select("image_id", "class_id", ep.isNotNull().alias("has_mask"))


def train_image_ids(raw: DataFrame) -> DataFrame:
    """Distinct image ids of rows with a valid key, whatever their mask status."""
    k = F.col("image_class_id")
    return raw.where(key_is_valid(k)).select(key_image_id(k).alias("image_id")).distinct()


def with_all_classes(images: DataFrame) -> DataFrame:
    """Each image once per class 1..4 (a generator, not a join)."""
    return images.select("image_id", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class_id"))


def label_grid(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_labels(spark, root)
    grid = with_all_classes(train_image_ids(raw))
    cur = current_labels_from_raw(raw).select("image_id", "class_id", "encoded_pixels", F.lit(True).alias("labelled"))
    joined = grid.join(cur, ["image_id", "class_id"], "left")
    return joined.select(
        "image_id", "class_id", "encoded_pixels", F.coalesce("labelled", F.lit(False)).alias("labelled")
    )


def defect_free_images(spark: SparkSession, root: str) -> DataFrame:
    per_image = current(spark, root).groupBy("image_id").agg(
        F.max(F.col("has_defect").cast("int")).alias("any_defect"),
        F.count(F.lit(1)).alias("n_classes"),
    )
    return per_image.where(F.col("any_defect") == 0).select(
        "image_id",
        F.col("n_classes").cast("int").alias("n_classes"),
        (F.col("n_classes") == 4).alias("complete"),
    )


def versions_with_first_and_current(raw: DataFrame) -> DataFrame:
    return first_and_current_versions(label_versions_of(clean_labels(ingest_labels(raw))))


__all__ = [
    "label_ingest",
    "current_labels",
    "labels_as_of",
    "split_key",
    "rle_rejects",
    "key_violations",
    "label_quality_by_batch",
    "has_mask",
    "label_grid",
    "defect_free_images",
    "pick_current",
]


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------

LABEL_INGEST_CTE = """
label_parts AS (
    SELECT image_class_id, batch, labelled_at,
           string_split(image_class_id, '_') AS pcs,
           nullif(encoded_pixels, '') AS ep
    FROM defect_annotations
),
label_keyed AS (
    SELECT *, coalesce(len(pcs) = 2 AND pcs[1] <> '' AND pcs[2] IN ('1', '2', '3', '4'), false) AS key_ok,
           string_split(ep, ' ') AS toks
    FROM label_parts
),
ing AS (
    SELECT image_class_id,
           CASE WHEN key_ok THEN pcs[1] END AS image_id,
           CASE WHEN key_ok THEN CAST(pcs[2] AS INTEGER) END AS class_id,
           ep AS encoded_pixels, batch, labelled_at,
           CASE WHEN NOT key_ok THEN 'bad_key'
                WHEN ep IS NULL THEN 'ok'
                WHEN len(toks) % 2 = 1 THEN 'odd_tokens'
                WHEN NOT regexp_full_match(ep, '[0-9]+( [0-9]+)*') THEN 'bad_token'
                WHEN len(list_filter(toks, lambda t, i: i % 2 = 1 AND coalesce(try_cast(t AS HUGEINT) NOT BETWEEN 1 AND 409600, true))) > 0
                     THEN 'start_out_of_range'
                WHEN len(list_filter(toks, lambda t, i: i % 2 = 0 AND try_cast(t AS HUGEINT) = 0)) > 0 THEN 'zero_length'
                ELSE 'ok' END AS status
    FROM label_keyed
)"""

CURRENT_LABELS_CTE = LABEL_INGEST_CTE + """,
ok_versions AS (
    SELECT DISTINCT image_id, class_id, encoded_pixels, batch, labelled_at FROM ing WHERE status = 'ok'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, class_id
                                 ORDER BY labelled_at DESC, batch DESC, encoded_pixels DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY image_id, class_id) AS n_versions
    FROM ok_versions
),
cur AS (
    SELECT image_id, class_id, encoded_pixels, batch, labelled_at,
           encoded_pixels IS NOT NULL AS has_defect, n_versions
    FROM ranked WHERE rn = 1
)"""

LABEL_INGEST_SQL = "WITH " + LABEL_INGEST_CTE + "\nSELECT * FROM ing"

CURRENT_LABELS_SQL = "WITH " + CURRENT_LABELS_CTE + "\nSELECT * FROM cur"

LABELS_AS_OF_SQL = "WITH " + CURRENT_LABELS_CTE.replace(
    "FROM ing WHERE status = 'ok'", "FROM ing WHERE status = 'ok' AND labelled_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
) + "\nSELECT * FROM cur"

SPLIT_KEY_SQL = "WITH " + LABEL_INGEST_CTE + """
SELECT DISTINCT image_class_id, image_id, class_id, status <> 'bad_key' AS valid FROM ing"""

RLE_REJECTS_SQL = "WITH " + LABEL_INGEST_CTE + """
SELECT image_id, class_id, encoded_pixels, batch, labelled_at, status AS reason,
       CAST(len(string_split(encoded_pixels, ' ')) AS INTEGER) AS n_tokens
FROM ing WHERE status IN ('odd_tokens', 'bad_token', 'start_out_of_range', 'zero_length')"""

HAS_MASK_SQL = "WITH " + CURRENT_LABELS_CTE + """
SELECT image_id, class_id, coalesce(encoded_pixels, '') <> '' AS has_mask FROM cur"""

DEFECT_FREE_IMAGES_SQL = "WITH " + CURRENT_LABELS_CTE + """
SELECT image_id, CAST(count(*) AS INTEGER) AS n_classes, count(*) = 4 AS complete
FROM cur GROUP BY image_id HAVING NOT bool_or(has_defect)"""

LABEL_GRID_SQL = "WITH " + CURRENT_LABELS_CTE + """,
images AS (SELECT DISTINCT image_id FROM ing WHERE status <> 'bad_key'),
grid AS (SELECT image_id, c AS class_id FROM images, (VALUES (1), (2), (3), (4)) v(c))
SELECT g.image_id, g.class_id, cur.encoded_pixels, cur.image_id IS NOT NULL AS labelled
FROM grid g LEFT JOIN cur ON g.image_id = cur.image_id AND g.class_id = cur.class_id"""

KEY_VIOLATIONS_SQL = "WITH " + LABEL_INGEST_CTE + """,
shape AS (
    SELECT image_class_id, count(*) AS n_rows,
           CASE WHEN len(any_value(pcs)) = 1 THEN 'no_underscore'
                WHEN len(any_value(pcs)) > 2 THEN 'extra_underscore'
                WHEN any_value(pcs)[1] = '' THEN 'empty_image'
                WHEN any_value(pcs)[2] NOT IN ('1', '2', '3', '4') THEN 'bad_class' END AS shape_reason
    FROM label_keyed GROUP BY image_class_id
),
top AS (
    SELECT image_class_id, labelled_at, batch, count(DISTINCT coalesce(encoded_pixels, chr(0))) AS n_values,
           row_number() OVER (PARTITION BY image_class_id ORDER BY labelled_at DESC, batch DESC) AS rn
    FROM ing WHERE status = 'ok' GROUP BY image_class_id, labelled_at, batch
)
SELECT s.image_class_id,
       coalesce(s.shape_reason, CASE WHEN t.n_values > 1 THEN 'conflicting_versions' END) AS reason,
       s.n_rows
FROM shape s LEFT JOIN top t ON s.image_class_id = t.image_class_id AND t.rn = 1
WHERE coalesce(s.shape_reason, CASE WHEN t.n_values > 1 THEN 'conflicting_versions' END) IS NOT NULL"""

LABEL_QUALITY_BY_BATCH_SQL = "WITH " + CURRENT_LABELS_CTE + """,
raw AS (
    SELECT a.batch, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT image_class_id, encoded_pixels, batch, labelled_at
                                             FROM defect_annotations d WHERE d.batch = a.batch)) AS n_repeats,
           min(labelled_at) AS first_at, max(labelled_at) AS last_at
    FROM defect_annotations a GROUP BY a.batch
),
st AS (
    SELECT batch, count(*) FILTER (WHERE status = 'ok') AS n_ok,
           count(*) FILTER (WHERE status = 'bad_key') AS n_bad_key,
           count(*) FILTER (WHERE status NOT IN ('ok', 'bad_key')) AS n_bad_mask
    FROM ing GROUP BY batch
),
supplied AS (SELECT batch, count(*) AS n_current FROM cur GROUP BY batch)
SELECT r.batch, r.n_rows, st.n_ok, st.n_bad_key, st.n_bad_mask, r.n_repeats,
       coalesce(s.n_current, 0) AS n_current, r.first_at, r.last_at
FROM raw r JOIN st ON r.batch = st.batch LEFT JOIN supplied s ON r.batch = s.batch"""
