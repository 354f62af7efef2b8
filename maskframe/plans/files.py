"""Image and mask file scans: quality, ingest with quarantine, label lookups, model layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import CLASSES, HEIGHT, WIDTH
from maskframe.functions.rle import decoded_runs, runs_to_string
from maskframe.operators.images import channel_first, mask_file_rle, model_input, rgb_and_means
from maskframe.operators.overlap import dice
from maskframe.operators.runs import merged_runs, sampled_runs, total_length
from maskframe.plans.labels import CURRENT_LABELS_CTE, current
from maskframe.session import fresh_folder, ship_package
from maskframe.sources.mask_folder import read_mask_files, write_mask_files
from maskframe.sources.tables import read_table


def split_of(origin: Column) -> Column:
    return (
        F.when(origin.contains("/train_images/"), F.lit("train"))
        .when(origin.contains("/test_images/"), F.lit("test"))
        .otherwise(F.lit("other"))
    )


def file_name(origin: Column) -> Column:
    return F.regexp_extract(origin, r"([^/]*)$", 1)


def _size_ok(n_channels_ok: Column) -> Column:
    return n_channels_ok & (F.octet_length("data") == F.col("height").cast("decimal(10,0)") * F.col("width") * F.col("n_channels"))


def image_file_quality(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "image_files").select(
        split_of(F.col("origin")).alias("split"), "mode", "n_channels", "height", "width", "data"
    )
    unreadable = F.col("mode") == -1
    sized = _size_ok(F.col("n_channels").isin(1, 3))
    classified = files.select(
        "split",
        unreadable.alias("u"),
        (~unreadable & ~F.coalesce(sized, F.lit(False))).alias("b"),
        (~unreadable & F.coalesce(sized, F.lit(False)) & (F.col("n_channels") == 1)).alias("g"),
        (~unreadable & F.coalesce(sized, F.lit(False)) & (F.col("n_channels") == 3)).alias("c"),
    )
    return classified.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.col("u").cast("int")).cast("bigint").alias("n_unreadable"),
        F.sum(F.col("b").cast("int")).cast("bigint").alias("n_bad_size"),
        F.sum(F.col("g").cast("int")).cast("bigint").alias("n_grey"),
        F.sum(F.col("c").cast("int")).cast("bigint").alias("n_colour"),
    )


def _image_reason() -> Column:
    return (
        F.when(split_of(F.col("origin")) == "other", F.lit("unknown_folder"))
        .when(F.col("mode") == -1, F.lit("unreadable"))
        .when(~F.col("n_channels").isin(1, 3), F.lit("bad_channels"))
        .when(~_size_ok(F.lit(True)), F.lit("bad_size"))
    )


def unusable_members(images: DataFrame, masks: DataFrame) -> DataFrame:
    """Members of image and mask archives that are set aside: ``archive``, ``origin`` (the member's name) and ``reason``."""
    unreadable = F.when(F.col("mode") == -1, F.lit("unreadable"))
    found = [files.select("archive", "origin", unreadable.otherwise(reason).alias("reason")) for files, reason in ((images, _image_reason()), (masks, _mask_reason()))]
    return found[0].unionByName(found[1]).where(F.col("reason").isNotNull())


def image_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Image files set aside, with their origin and the reason."""
    files = read_table(spark, root, "image_files")
    return files.select("origin", _image_reason().alias("reason")).where(F.col("reason").isNotNull())


def usable_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Image files that pass all checks, with their bytes as stored."""
    return usable_images(read_table(spark, root, "image_files"))


def usable_images(files: DataFrame) -> DataFrame:
    ship_package(files.sparkSession)
    files = files.where(_image_reason().isNull())
    image = file_name(F.col("origin")).alias("image_id")
    return files.select("origin", image, split_of(F.col("origin")).alias("split"), "height", "width", "n_channels", "data")


def image_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    converted = usable_image_files(spark, root).withColumn("c", rgb_and_means(F.col("data"), F.col("n_channels")))
    return converted.select(
        "image_id", "split", "height", "width", "n_channels", "c.data_rgb", "c.mean_r", "c.mean_g", "c.mean_b"
    )


def layout_transpose(spark: SparkSession, root: str) -> DataFrame:
    colour = usable_image_files(spark, root).where(F.col("n_channels") == 3)
    return colour.select(
        "image_id", "split", "height", "width", channel_first(F.col("data"), F.col("height"), F.col("width")).alias("values")
    )


def normalize_channels(spark: SparkSession, root: str) -> DataFrame:
    colour = usable_image_files(spark, root).where(F.col("n_channels") == 3)
    return colour.select("image_id", "split", "height", "width", model_input(F.col("data"), F.col("n_channels")).alias("values"))


def image_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    train = usable_image_files(spark, root).where(F.col("split") == "train").select("image_id").distinct()
    cur = current(spark, root)
    labelled = cur.select("image_id").distinct().withColumn("has_file_labels", F.lit(True))
    grid = train.select("image_id", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class_id"))
    joined = grid.join(cur.select("image_id", "class_id", "encoded_pixels"), ["image_id", "class_id"], "left").join(
        labelled, "image_id", "left"
    )
    return joined.select(
        "image_id", "class_id", "encoded_pixels", F.coalesce("has_file_labels", F.lit(False)).alias("has_file_labels")
    )


_MASK_NAME = r"^([1-4])(.+)\.png$"


def _mask_reason() -> Column:
    name = file_name(F.col("origin"))
    return (
        F.when(~name.rlike(_MASK_NAME), F.lit("bad_name"))
        .when(F.col("n_channels") != 1, F.lit("bad_channels"))
        .when(F.octet_length("data") != F.col("height").cast("bigint") * F.col("width"), F.lit("bad_size"))
    )


def mask_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "mask_files")
    return files.select("origin", _mask_reason().alias("reason")).where(F.col("reason").isNotNull())


def mask_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_mask_files(read_table(spark, root, "mask_files"))


def ingest_mask_files(files: DataFrame) -> DataFrame:
    """Usable mask files as canonical RLE at their own size; only bytes of 255 are on."""
    ship_package(files.sparkSession)
    files = files.where(_mask_reason().isNull())
    name = file_name(F.col("origin"))
    out = files.select(
        "origin",
        F.concat(F.regexp_extract(name, _MASK_NAME, 2), F.lit(".jpg")).alias("image_id"),
        F.regexp_extract(name, _MASK_NAME, 1).cast("int").alias("class_id"),
        "height",
        "width",
        mask_file_rle(F.col("data"), F.col("height"), F.col("width")).alias("m"),
    )
    return out.select("origin", "image_id", "class_id", "height", "width", "m.encoded_pixels", "m.area")


def mask_file_orphans(spark: SparkSession, root: str) -> DataFrame:
    files = mask_file_ingest(spark, root).select("origin", "image_id", "class_id", "area")
    cur = current(spark, root).select("image_id", "class_id", "has_defect")
    joined = files.join(cur, ["image_id", "class_id"], "left")
    problem = (
        F.when(F.col("has_defect").isNull(), F.lit("no_label"))
        .when(~F.col("has_defect"), F.lit("label_empty"))
        .when(F.col("area") == 0, F.lit("file_empty"))
    )
    return joined.select("origin", "image_id", "class_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def mask_files_write(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current masks written as greyscale image files, so that training need not decode label strings, and read back."""
    folder = folder or fresh_folder(spark, "mask-files")
    write_mask_files(current(spark, root), folder)
    return read_mask_files(spark, folder)


def mask_source_parity(spark: SparkSession, root: str) -> DataFrame:
    """Stored mask files against label masks sampled down to each file's grid.

    Per usable file, and per current defect without one; the side that is missing is an
    empty mask, and ``in_files`` / ``in_labels`` tell which are there. Labels without a file are
    measured on the full raster. Given are: areas at file scale,
    shared pixels, mismatched pixels, Dice, and whether the two canonical RLE strings are
    equal. Masks stay as runs, and a pair is compared within its row: what both areas have beyond the union is shared.
    """
    labels = current(spark, root).where(F.col("has_defect")).select("image_id", "class_id", F.col("encoded_pixels").alias("label"))
    pairs = mask_file_ingest(spark, root).join(labels, ["image_id", "class_id"], "full_outer")
    own = ["image_id", "class_id", "origin", F.coalesce("encoded_pixels", F.lit("")).alias("file_rle"), F.col("label").isNotNull().alias("in_labels")]
    size = [F.coalesce("height", F.lit(HEIGHT)).alias("fh"), F.coalesce("width", F.lit(WIDTH)).alias("fw")]
    runs = [merged_runs(decoded_runs(F.nullif(c, F.lit("")))).alias(name) for c, name in ((F.col("encoded_pixels"), "file_runs"), (F.col("label"), "label_runs"))]
    sampled = pairs.select(*own, *size, *runs).withColumn("label_runs", sampled_runs(F.col("label_runs"), F.col("fh"), F.col("fw")))
    both = sampled.withColumn("both", merged_runs(F.concat("file_runs", "label_runs")))
    areas = both.select("*", *(total_length(F.col(c)).alias(name) for c, name in (("file_runs", "file_area"), ("label_runs", "label_area"), ("both", "union"))))
    a, b, o = F.col("file_area"), F.col("label_area"), F.col("file_area") + F.col("label_area") - F.col("union")
    return areas.select(
        "image_id",
        "class_id",
        "origin",
        "file_area",
        "label_area",
        o.alias("overlap"),
        (a + b - 2 * o).alias("mismatched"),
        dice(o, a, b).alias("dice"),
        (F.col("file_rle") == runs_to_string(F.col("label_runs"))).alias("same_runs"),
        F.col("origin").isNotNull().alias("in_files"),
        "in_labels",
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------

IMAGE_FILE_QUALITY_SQL = """
WITH f AS (
    SELECT CASE WHEN contains(origin, '/train_images/') THEN 'train'
                WHEN contains(origin, '/test_images/') THEN 'test' ELSE 'other' END AS split,
           mode = -1 AS unreadable,
           n_channels IN (1, 3) AND octet_length(data) = height * width * n_channels AS sized,
           n_channels
    FROM image_files
)
SELECT split, count(*) AS n_files,
       count(*) FILTER (WHERE unreadable) AS n_unreadable,
       count(*) FILTER (WHERE NOT unreadable AND NOT coalesce(sized, false)) AS n_bad_size,
       count(*) FILTER (WHERE NOT unreadable AND coalesce(sized, false) AND n_channels = 1) AS n_grey,
       count(*) FILTER (WHERE NOT unreadable AND coalesce(sized, false) AND n_channels = 3) AS n_colour
FROM f GROUP BY split"""

# Usable image files as in image_file_ingest, with the stored bytes as upper-case hex digits.
_USABLE_IMAGES_CTE = """
usable AS (
    SELECT regexp_extract(origin, '([^/]*)$', 1) AS image_id,
           CASE WHEN contains(origin, '/train_images/') THEN 'train' ELSE 'test' END AS split,
           height, width, n_channels, hex(data) AS hx
    FROM image_files
    WHERE (contains(origin, '/train_images/') OR contains(origin, '/test_images/'))
      AND mode <> -1 AND n_channels IN (1, 3) AND octet_length(data) = height * width * n_channels
)"""

# Byte k (0-based) of the hex string h as an integer.
_BYTE = "CAST('0x' || substr({h}, 2 * ({k}) + 1, 2) AS INTEGER)"

IMAGE_FILE_INGEST_SQL = "WITH " + _USABLE_IMAGES_CTE + """
SELECT image_id, split, height, width, n_channels,
       CASE WHEN n_channels = 3
            THEN unhex(array_to_string(list_transform(range(height * width),
                     lambda i: substr(hx, 6 * i + 5, 2) || substr(hx, 6 * i + 3, 2) || substr(hx, 6 * i + 1, 2)), ''))
            ELSE unhex(hx) END AS data_rgb,
       CASE WHEN n_channels = 3 THEN list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="3 * i + 2") + """))
            ELSE list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="i") + """)) END AS mean_r,
       CASE WHEN n_channels = 3 THEN list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="3 * i + 1") + """))
            ELSE list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="i") + """)) END AS mean_g,
       CASE WHEN n_channels = 3 THEN list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="3 * i") + """))
            ELSE list_avg(list_transform(range(height * width), lambda i: """ + _BYTE.format(h="hx", k="i") + """)) END AS mean_b
FROM usable"""

# Channel-first floats: element k is channel c = k // (H*W) (0 red, 1 green, 2 blue) of pixel
# k % (H*W); the stored order is blue, green, red, so red is stored byte 2 of a pixel.
_CHANNEL_FIRST = "list_transform(range(3 * height * width), lambda k: CAST(" + _BYTE.format(
    h="hx", k="3 * (k % (height * width)) + 2 - k // (height * width)"
) + " AS FLOAT))"

LAYOUT_TRANSPOSE_SQL = "WITH " + _USABLE_IMAGES_CTE + """
SELECT image_id, split, height, width, """ + _CHANNEL_FIRST + """ AS values
FROM usable WHERE n_channels = 3"""

NORMALIZE_CHANNELS_SQL = "WITH " + _USABLE_IMAGES_CTE + """,
chw AS (SELECT image_id, split, height, width, """ + _CHANNEL_FIRST + """ AS v FROM usable WHERE n_channels = 3)
SELECT image_id, split, height, width,
       list_transform(v, lambda x, k: CAST((CAST(x AS DOUBLE) / 255.0 - [0.485, 0.456, 0.406][(k - 1) // (height * width) + 1])
                                           / [0.229, 0.224, 0.225][(k - 1) // (height * width) + 1] AS FLOAT)) AS values
FROM chw"""

IMAGE_LABEL_LOOKUP_SQL = "WITH " + CURRENT_LABELS_CTE + "," + _USABLE_IMAGES_CTE + """,
train AS (SELECT DISTINCT image_id FROM usable WHERE split = 'train'),
grid AS (SELECT image_id, c AS class_id FROM train, (VALUES (1), (2), (3), (4)) v(c)),
labelled AS (SELECT DISTINCT image_id FROM cur)
SELECT g.image_id, g.class_id, cur.encoded_pixels, g.image_id IN (SELECT image_id FROM labelled) AS has_file_labels
FROM grid g LEFT JOIN cur ON g.image_id = cur.image_id AND g.class_id = cur.class_id"""

# Usable mask files, their on pixels (byte 255) as column-major positions, and their runs.
MASK_FILES_CTE = """
named AS (SELECT *, regexp_extract(origin, '([^/]*)$', 1) AS fname FROM mask_files),
usable_masks AS (
    SELECT origin, regexp_extract(fname, '^([1-4])(.+)\\.png$', 2) || '.jpg' AS image_id,
           CAST(regexp_extract(fname, '^([1-4])(.+)\\.png$', 1) AS INTEGER) AS class_id,
           height, width, hex(data) AS hx
    FROM named
    WHERE regexp_matches(fname, '^([1-4])(.+)\\.png$') AND n_channels = 1 AND octet_length(data) = height * width
),
mask_px AS (SELECT origin, height, width, hx, unnest(range(height * width)) AS i FROM usable_masks),
mask_on AS (
    SELECT origin, (i % width) * height + i // width + 1 AS p FROM mask_px WHERE substr(hx, 2 * i + 1, 2) = 'FF'
),
mask_islands AS (SELECT origin, p, p - row_number() OVER (PARTITION BY origin ORDER BY p) AS g FROM mask_on),
mask_runs AS (SELECT origin, min(p) AS s, count(*) AS n FROM mask_islands GROUP BY origin, g),
mask_rle AS (
    SELECT origin, string_agg(CAST(s AS VARCHAR) || ' ' || CAST(n AS VARCHAR), ' ' ORDER BY s) AS rle, sum(n) AS area
    FROM mask_runs GROUP BY origin
),
ingested_masks AS (
    SELECT m.origin, m.image_id, m.class_id, m.height, m.width, coalesce(r.rle, '') AS encoded_pixels,
           CAST(coalesce(r.area, 0) AS BIGINT) AS area
    FROM usable_masks m LEFT JOIN mask_rle r ON m.origin = r.origin
)"""

MASK_FILE_INGEST_SQL = "WITH " + MASK_FILES_CTE + "\nSELECT * FROM ingested_masks"

MASK_FILE_ORPHANS_SQL = "WITH " + CURRENT_LABELS_CTE + "," + MASK_FILES_CTE + """
SELECT m.origin, m.image_id, m.class_id,
       CASE WHEN cur.image_id IS NULL THEN 'no_label'
            WHEN NOT cur.has_defect THEN 'label_empty'
            WHEN m.area = 0 THEN 'file_empty' END AS problem
FROM ingested_masks m LEFT JOIN cur ON m.image_id = cur.image_id AND m.class_id = cur.class_id
WHERE cur.image_id IS NULL OR NOT cur.has_defect OR m.area = 0"""
