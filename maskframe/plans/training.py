"""Training-table preparation: defect counts, exact stratified split, labels and masks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskframe.constants import CLASSES, SPLIT_FRACTION, SPLIT_SEED
from maskframe.functions.draws import seeded_md5
from maskframe.operators.labels import ingest_labels
from maskframe.operators.ranking import with_global_row_number
from maskframe.plans.labels import AS_OF_DEFAULT, CURRENT_LABELS_CTE, current, labels_as_of, raw_labels
from maskframe.plans.masks import CANONICAL_MASKS_CTE, CLASS_PAIRS, canonical_of

COUNTS = [1, 2, 3, 4]

#: Hash digits by which images are counted to find the end of a split: at most 4,096 counts per stratum.
PREFIX_DIGITS = 3


def defect_counts(cur: DataFrame) -> DataFrame:
    """image_id and count (1..4) of classes with a current defect; defect-free images absent."""
    per_image = cur.groupBy("image_id").agg(F.sum(F.col("has_defect").cast("int")).alias("count"))
    return per_image.where(F.col("count") > 0).select("image_id", F.col("count").cast("int").alias("count"))


def defect_count(spark: SparkSession, root: str) -> DataFrame:
    counts = defect_counts(current(spark, root))
    return with_global_row_number(counts, [F.col("count").desc(), F.col("image_id").asc()], "rank")


def _domain(spark: SparkSession, name: str, values) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def defect_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    counts = defect_counts(current(spark, root))
    per_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n_images"))
    out = _domain(spark, "count", COUNTS).join(per_count, "count", "left").select(
        "count", F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images")
    )
    total = F.sum("n_images").over(Window.partitionBy())  # four rows
    return out.select(
        "count",
        "n_images",
        F.when(total > 0, F.col("n_images") / total).otherwise(F.lit(0.0)).alias("share"),
    ).orderBy("count")


def stratum_quotas(counts: DataFrame, fraction: float = SPLIT_FRACTION) -> DataFrame:
    """Validation seats per stratum: floor shares, then largest remainders (ties to the
    smaller stratum) until ``ceil(fraction * N)`` seats are filled.

    Works on one row per stratum (at most four), so the un-partitioned windows are tiny.
    The seat count uses exact decimal arithmetic (0.1 * 300 is 30, not 30.000000000000004),
    and remainders are compared as integers ``(n_test * n_i) mod N`` to avoid float ties.
    """
    strata = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n_i"))
    whole = Window.partitionBy()
    n_total = F.sum("n_i").over(whole)
    with_n = strata.select("count", "n_i", n_total.alias("N")).select(
        "count", "n_i", "N", F.ceil(F.lit(str(fraction)).cast("decimal(20,10)") * F.col("N")).cast("bigint").alias("n_test")
    )
    base = with_n.select(
        "*",
        F.floor(F.col("n_test") * F.col("n_i") / F.col("N")).cast("bigint").alias("base"),
        F.pmod(F.col("n_test") * F.col("n_i"), F.col("N")).alias("rem"),
    )
    missing = F.col("n_test") - F.sum("base").over(whole)
    order = F.row_number().over(Window.partitionBy().orderBy(F.col("rem").desc(), F.col("count").asc()))
    ranked = base.select("*", missing.alias("missing"), order.alias("rem_rank"))
    quota = F.col("base") + F.when(F.col("rem_rank") <= F.col("missing"), 1).otherwise(0)
    offset = F.coalesce(
        F.sum("n_i").over(Window.partitionBy().orderBy("count").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return ranked.select("count", "n_i", quota.cast("bigint").alias("quota"), offset.cast("bigint").alias("offset"))


def split_images(counts: DataFrame, fraction: float = SPLIT_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """image_id, defect_count, split ('valid' or 'train'), exact per stratum; other columns of
    ``counts`` are carried along.

    In each stratum the images with the smallest md5('<seed>:' || image_id) are for validation. To find where they end, images
    are counted by the first digits of the hash, and only those of the one prefix in which the quota ends are
    sorted. The last validation image of each stratum is then known, and every row decides for itself.
    """
    extra = [c for c in counts.columns if c not in ("image_id", "count")]
    place = F.struct(seeded_md5(F.col("image_id"), seed).alias("hash"), "image_id")
    keyed = counts.select("image_id", "count", place.alias("place"))
    sizes = keyed.groupBy("count", F.substring("place.hash", 1, PREFIX_DIGITS).alias("prefix")).agg(F.count("*").alias("n"))
    seats = sizes.join(F.broadcast(stratum_quotas(counts, fraction).select("count", "quota")), "count")
    upto = F.sum("n").over(Window.partitionBy("count").orderBy("prefix"))
    ends = seats.withColumn("before", upto - F.col("n")).where((F.col("before") < F.col("quota")) & (F.col("before") + F.col("n") >= F.col("quota")))
    ends = ends.select("count", "prefix", (F.col("quota") - F.col("before")).alias("rest"))
    border = keyed.join(F.broadcast(ends), "count").where(F.col("place.hash").startswith(F.col("prefix")))
    rank = F.row_number().over(Window.partitionBy("count").orderBy("place"))
    last = border.withColumn("rank", rank).where("rank = rest").select("count", F.col("place").alias("last"))
    return counts.join(F.broadcast(last), "count", "left").select(
        "image_id",
        F.col("count").alias("defect_count"),
        F.when(place <= F.col("last"), F.lit("valid")).otherwise(F.lit("train")).alias("split"),
        *extra,
    )


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split_images(defect_counts(current(spark, root)))


def split_partition_check(spark: SparkSession, root: str) -> DataFrame:
    counts = defect_counts(current(spark, root))
    split = split_images(counts)
    per_image = split.groupBy("image_id", "defect_count").agg(
        F.max((F.col("split") == "valid").cast("int")).alias("v"),
        F.max((F.col("split") == "train").cast("int")).alias("t"),
    )
    per_count = per_image.groupBy(F.col("defect_count").alias("count")).agg(
        F.sum("v").alias("n_valid"), F.sum("t").alias("n_train"), F.sum(F.col("v") * F.col("t")).alias("n_both")
    )
    quotas = stratum_quotas(counts).select("count", F.col("n_i").alias("n_images"), "quota")
    out = _domain(spark, "count", COUNTS).join(quotas, "count", "left").join(per_count, "count", "left")
    n_images = F.coalesce("n_images", F.lit(0)).cast("bigint")
    n_valid = F.coalesce("n_valid", F.lit(0)).cast("bigint")
    n_train = F.coalesce("n_train", F.lit(0)).cast("bigint")
    quota = F.coalesce("quota", F.lit(0)).cast("bigint")
    ok = (n_valid == quota) & (n_valid + n_train == n_images) & (F.coalesce("n_both", F.lit(0)) == 0)
    return out.select(
        "count",
        n_images.alias("n_images"),
        n_valid.alias("n_valid"),
        n_train.alias("n_train"),
        quota.alias("quota"),
        ok.alias("ok"),
    ).orderBy("count")


def class_flag_columns() -> list:
    return [F.max(F.when((F.col("class_id") == c) & F.col("has_defect"), 1).otherwise(0)).alias(f"d{c}") for c in CLASSES]


def multi_hot_of(cur: DataFrame) -> DataFrame:
    flags = cur.groupBy("image_id").agg(*class_flag_columns())
    return flags.select("image_id", F.array(*[F.col(f"d{c}").cast("float") for c in CLASSES]).alias("label"))


def multi_hot(spark: SparkSession, root: str) -> DataFrame:
    return multi_hot_of(current(spark, root))


def _masks_by_class(cur: DataFrame) -> DataFrame:
    """Per image: canonical RLE and area of each class, null/0 where the class has no defect."""
    canon = canonical_of(cur.where(F.col("has_defect"))).select("image_id", "class_id", "encoded_pixels", "area")
    joined = cur.select("image_id", "class_id").join(canon, ["image_id", "class_id"], "left")
    aggs = []
    for c in CLASSES:
        aggs.append(F.max(F.when(F.col("class_id") == c, F.col("encoded_pixels"))).alias(f"rle_{c}"))
        aggs.append(F.max(F.when(F.col("class_id") == c, F.col("area"))).alias(f"area_{c}"))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return joined.groupBy("image_id").agg(*aggs)


def stack_masks(spark: SparkSession, root: str) -> DataFrame:
    per_image = _masks_by_class(current(spark, root))
    return per_image.select(
        "image_id",
        F.array(*[F.col(f"rle_{c}") for c in CLASSES]).alias("masks"),
        F.array(*[F.coalesce(F.col(f"area_{c}"), F.lit(0)).cast("bigint") for c in CLASSES]).alias("area"),
    )


def defect_masks(cur: DataFrame) -> DataFrame:
    """Per image with a defect the canonical RLE of each class, null where the class has none."""
    canon = canonical_of(cur.where(F.col("has_defect")))
    return canon.groupBy("image_id").agg(*[F.max(F.when(F.col("class_id") == c, F.col("encoded_pixels"))).alias(f"rle_{c}") for c in CLASSES])


def training_table(cur: DataFrame) -> DataFrame:
    """One row per defective image: count, split, multi-hot label and the four class masks.

    The split is made from the counts alone; the masks join it afterwards.
    """
    split = split_images(defect_counts(cur)).join(defect_masks(cur), "image_id")
    return split.select(
        "image_id",
        F.col("defect_count").cast("int").alias("defect_count"),
        "split",
        F.array(*[F.col(f"rle_{c}").isNotNull().cast("float") for c in CLASSES]).alias("label"),
        *[F.col(f"rle_{c}") for c in CLASSES],
    )


def training_table_build(spark: SparkSession, root: str) -> DataFrame:
    return training_table(current(spark, root))


def write_training_table(table: DataFrame, path: str) -> None:
    """Write the training table to a new folder, as Parquet partitioned by split (a reader picks one part)."""
    table.write.partitionBy("split").parquet(path)


def resume_split_check(spark: SparkSession, root: str, trained_as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Images whose side of the split has changed since a checkpoint was trained on the labels of ``trained_as_of``.

    ``leaked`` marks validation images that the model has trained on. A split is null if the image was not in it.
    """
    old, new = (split_images(defect_counts(cur)).select("image_id", F.col("split").alias(name)) for cur, name in ((labels_as_of(spark, root, trained_as_of), "old_split"), (current(spark, root), "new_split")))
    moved = old.join(new, "image_id", "full_outer").where(~F.col("old_split").eqNullSafe(F.col("new_split")))
    leaked = F.coalesce((F.col("old_split") == "train") & (F.col("new_split") == "valid"), F.lit(False))
    return moved.select("image_id", "old_split", "new_split", leaked.alias("leaked"))


def annotations_of_split(spark: SparkSession, root: str, split_name: str = "valid") -> DataFrame:
    cur = current(spark, root)
    chosen = split_images(defect_counts(cur)).where(F.col("split") == split_name).select("image_id")
    return cur.join(chosen, "image_id", "left_semi").select(
        "image_id", "class_id", "encoded_pixels", "batch", "labelled_at", "has_defect"
    )


def class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    cur = current(spark, root)
    flags = cur.groupBy("image_id").agg(*class_flag_columns())
    totals = flags.agg(*[F.sum(F.col(f"d{a}") * F.col(f"d{b}")).alias(f"p{a}{b}") for a, b in CLASS_PAIRS])
    pairs = F.array(
        *[F.struct(F.lit(a).alias("class_a"), F.lit(b).alias("class_b"), F.col(f"p{a}{b}").alias("n")) for a, b in CLASS_PAIRS]
    )
    return totals.select(F.inline(pairs)).select(
        "class_a", "class_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_images")
    )


def approx_area_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of mask area per class (Greenwald-Khanna sketch;
    rank error at most n / accuracy); n_masks exact."""
    areas = canonical_of(current(spark, root).where(F.col("has_defect"))).select("class_id", "area")
    per_class = areas.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_masks"),
        F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    out = _domain(spark, "class_id", CLASSES).join(per_class, "class_id", "left")
    return out.select(
        "class_id",
        F.coalesce("n_masks", F.lit(0)).cast("bigint").alias("n_masks"),
        F.get("q", 0).cast("bigint").alias("p50"),
        F.get("q", 1).cast("bigint").alias("p90"),
        F.get("q", 2).cast("bigint").alias("p99"),
    ).orderBy("class_id")


def approx_images_per_batch(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct images per delivery by HyperLogLog++ (relative standard deviation ``rsd``)."""
    ok = ingest_labels(raw_labels(spark, root)).where(F.col("status") == "ok")
    return ok.groupBy("batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("image_id", rsd).cast("bigint").alias("approx_images"),
    )


def channel_position_check(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose position among their image's rows (in class order) is not class - 1.

    A reader that fills mask channels by row position would put these masks in the wrong
    channel; images with all four classes present never appear.
    """
    cur = current(spark, root)
    w = Window.partitionBy("image_id").orderBy("class_id")
    pos = (F.row_number().over(w) - 1).cast("int")
    n_rows = F.count(F.lit(1)).over(Window.partitionBy("image_id"))
    placed = cur.select("image_id", "class_id", "has_defect", pos.alias("position"), n_rows.alias("n_rows"))
    return placed.where(F.col("position") != F.col("class_id") - 1).select(
        "image_id",
        "class_id",
        "position",
        (F.col("class_id") - 1).alias("expected_channel"),
        "has_defect",
        F.col("n_rows").cast("int").alias("n_rows"),
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------------


_DC_SUFFIX = """,
dc AS (
    SELECT image_id, CAST(count(*) FILTER (WHERE has_defect) AS INTEGER) AS count
    FROM cur GROUP BY image_id HAVING count(*) FILTER (WHERE has_defect) > 0
)"""

_COUNTS_CTE = CURRENT_LABELS_CTE + _DC_SUFFIX

_SPLIT_SUFFIX = """,
strata AS (SELECT count AS c, count(*) AS n_i FROM dc GROUP BY count),
tot AS (SELECT sum(n_i) AS n_all, CAST(ceil(0.1 * sum(n_i)) AS BIGINT) AS n_test FROM strata),
base AS (SELECT c, n_i, n_all, n_test, (n_test * n_i) // n_all AS b, (n_test * n_i) % n_all AS rem FROM strata, tot),
quota AS (
    SELECT c, n_i, b + CASE WHEN row_number() OVER (ORDER BY rem DESC, c) <= n_test - sum(b) OVER () THEN 1 ELSE 0 END AS quota
    FROM base
),
ordered AS (
    SELECT image_id, count, row_number() OVER (PARTITION BY count ORDER BY md5('42:' || image_id), image_id) AS rn FROM dc
),
split AS (
    SELECT o.image_id, o.count AS defect_count, CASE WHEN o.rn <= q.quota THEN 'valid' ELSE 'train' END AS split
    FROM ordered o JOIN quota q ON o.count = q.c
)"""

SPLIT_CTE = _COUNTS_CTE + _SPLIT_SUFFIX

DEFECT_COUNT_SQL = "WITH " + _COUNTS_CTE + """
SELECT image_id, count, row_number() OVER (ORDER BY count DESC, image_id) AS rank FROM dc"""

DEFECT_COUNT_DISTRIBUTION_SQL = "WITH " + _COUNTS_CTE + """,
per AS (SELECT count, count(*) AS n FROM dc GROUP BY count)
SELECT v.c AS count, CAST(coalesce(per.n, 0) AS BIGINT) AS n_images,
       CASE WHEN (SELECT count(*) FROM dc) > 0 THEN coalesce(per.n, 0) / (SELECT count(*) FROM dc)::DOUBLE ELSE 0.0 END AS share
FROM (VALUES (1), (2), (3), (4)) v(c) LEFT JOIN per ON per.count = v.c ORDER BY 1"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT * FROM split"

SPLIT_PARTITION_CHECK_SQL = "WITH " + SPLIT_CTE + """,
per AS (
    SELECT defect_count AS c, count(*) FILTER (WHERE split = 'valid') AS n_valid,
           count(*) FILTER (WHERE split = 'train') AS n_train
    FROM split GROUP BY defect_count
)
SELECT v.c AS count, CAST(coalesce(q.n_i, 0) AS BIGINT) AS n_images, CAST(coalesce(per.n_valid, 0) AS BIGINT) AS n_valid,
       CAST(coalesce(per.n_train, 0) AS BIGINT) AS n_train, CAST(coalesce(q.quota, 0) AS BIGINT) AS quota,
       coalesce(per.n_valid, 0) = coalesce(q.quota, 0) AND coalesce(per.n_valid, 0) + coalesce(per.n_train, 0) = coalesce(q.n_i, 0) AS ok
FROM (VALUES (1), (2), (3), (4)) v(c) LEFT JOIN quota q ON q.c = v.c LEFT JOIN per ON per.c = v.c ORDER BY 1"""

MULTI_HOT_SQL = "WITH " + CURRENT_LABELS_CTE + """
SELECT image_id,
       [CAST(bool_or(class_id = 1 AND has_defect) AS FLOAT), CAST(bool_or(class_id = 2 AND has_defect) AS FLOAT),
        CAST(bool_or(class_id = 3 AND has_defect) AS FLOAT), CAST(bool_or(class_id = 4 AND has_defect) AS FLOAT)] AS label
FROM cur GROUP BY image_id"""

CLASS_COOCCURRENCE_SQL = "WITH " + CURRENT_LABELS_CTE + """,
d AS (SELECT image_id, class_id FROM cur WHERE has_defect),
pairs AS (
    SELECT a.class_id AS class_a, b.class_id AS class_b, count(*) AS n
    FROM d a JOIN d b ON a.image_id = b.image_id AND a.class_id < b.class_id GROUP BY ALL
)
SELECT x.a AS class_a, x.b AS class_b, CAST(coalesce(pairs.n, 0) AS BIGINT) AS n_images
FROM (VALUES (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)) x(a, b)
LEFT JOIN pairs ON pairs.class_a = x.a AND pairs.class_b = x.b"""

ANNOTATIONS_OF_SPLIT_SQL = "WITH " + SPLIT_CTE + """
SELECT cur.image_id, cur.class_id, cur.encoded_pixels, cur.batch, cur.labelled_at, cur.has_defect
FROM cur WHERE cur.image_id IN (SELECT image_id FROM split WHERE split = 'valid')"""

STACK_MASKS_SQL = "WITH " + CANONICAL_MASKS_CTE + """
SELECT cur.image_id,
       [max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 1), max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 2),
        max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 3), max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 4)] AS masks,
       [CAST(coalesce(max(canon.area) FILTER (WHERE cur.class_id = 1), 0) AS BIGINT),
        CAST(coalesce(max(canon.area) FILTER (WHERE cur.class_id = 2), 0) AS BIGINT),
        CAST(coalesce(max(canon.area) FILTER (WHERE cur.class_id = 3), 0) AS BIGINT),
        CAST(coalesce(max(canon.area) FILTER (WHERE cur.class_id = 4), 0) AS BIGINT)] AS area
FROM cur LEFT JOIN canon ON cur.image_id = canon.image_id AND cur.class_id = canon.class_id
GROUP BY cur.image_id"""

TRAINING_TABLE_BUILD_SQL = "WITH " + CANONICAL_MASKS_CTE + _DC_SUFFIX + _SPLIT_SUFFIX + """
SELECT split.image_id, split.defect_count, split.split,
       [CAST(bool_or(cur.class_id = 1 AND cur.has_defect) AS FLOAT), CAST(bool_or(cur.class_id = 2 AND cur.has_defect) AS FLOAT),
        CAST(bool_or(cur.class_id = 3 AND cur.has_defect) AS FLOAT), CAST(bool_or(cur.class_id = 4 AND cur.has_defect) AS FLOAT)] AS label,
       max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 1) AS rle_1,
       max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 2) AS rle_2,
       max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 3) AS rle_3,
       max(canon.encoded_pixels) FILTER (WHERE cur.class_id = 4) AS rle_4
FROM split JOIN cur ON split.image_id = cur.image_id
LEFT JOIN canon ON cur.image_id = canon.image_id AND cur.class_id = canon.class_id
GROUP BY split.image_id, split.defect_count, split.split"""

CHANNEL_POSITION_CHECK_SQL = "WITH " + CURRENT_LABELS_CTE + """,
placed AS (
    SELECT image_id, class_id, has_defect,
           CAST(row_number() OVER (PARTITION BY image_id ORDER BY class_id) - 1 AS INTEGER) AS position,
           CAST(count(*) OVER (PARTITION BY image_id) AS INTEGER) AS n_rows
    FROM cur
)
SELECT image_id, class_id, position, class_id - 1 AS expected_channel, has_defect, n_rows
FROM placed WHERE position <> class_id - 1"""
