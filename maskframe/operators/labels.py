"""Label rows: validation, quarantine and the current version per (image, class)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskframe.functions.keys import key_class_id, key_image_id, key_reason
from maskframe.functions.rle import blank_to_null, mask_reason

LABEL_COLUMNS = ["image_id", "class_id", "encoded_pixels", "batch", "labelled_at"]
CURRENT_COLUMNS = ["image_id", "class_id", "encoded_pixels", "batch", "labelled_at", "has_defect", "n_versions"]


def label_status(key: Column, rle: Column) -> Column:
    """'ok' or the first failing rule: bad_key, odd_tokens, bad_token, start_out_of_range, zero_length."""
    return F.when(key_reason(key).isNotNull(), F.lit("bad_key")).otherwise(
        F.coalesce(mask_reason(blank_to_null(rle)), F.lit("ok"))
    )


def ingest_labels(raw: DataFrame) -> DataFrame:
    """Parse keys and validate masks of raw label rows; one output row per input row.

    Blank masks ('' or null) become null. Invalid keys get null image_id and class_id.
    """
    key = F.col("image_class_id")
    return raw.select(
        "image_class_id",
        key_image_id(key).alias("image_id"),
        key_class_id(key).alias("class_id"),
        blank_to_null(F.col("encoded_pixels")).alias("encoded_pixels"),
        "batch",
        "labelled_at",
        label_status(key, F.col("encoded_pixels")).alias("status"),
    )


def clean_labels(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("status") == "ok").select(*LABEL_COLUMNS)


def quarantined_labels(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("status") != "ok")


def label_versions_of(clean: DataFrame) -> DataFrame:
    """Distinct (batch, labelled_at, encoded_pixels) versions of each key; null equals null.

    The map-side partial aggregation removes exact repeats before the shuffle, and the
    shuffle is on all five columns, so a key with very many versions is spread over tasks.
    """
    return clean.select(*LABEL_COLUMNS).distinct()


def _version_order() -> Column:
    # Newest labelled_at, then greatest batch, then greatest mask (null lowest).
    return F.struct("labelled_at", "batch", "encoded_pixels")


def pick_current(versions: DataFrame) -> DataFrame:
    """One current row per key from its distinct versions; output hash-partitioned by key."""
    agg = versions.groupBy("image_id", "class_id").agg(
        F.max(_version_order()).alias("v"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.select(
        "image_id",
        "class_id",
        F.col("v.encoded_pixels").alias("encoded_pixels"),
        F.col("v.batch").alias("batch"),
        F.col("v.labelled_at").alias("labelled_at"),
        F.col("v.encoded_pixels").isNotNull().alias("has_defect"),
        "n_versions",
    )


def utc_instant(moment) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime, independent of time zones."""
    import datetime as dt

    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(round(moment.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def current_labels_from_raw(raw: DataFrame, before=None) -> DataFrame:
    """Current label per key from raw label rows; only rows labelled before ``before`` if given."""
    clean = clean_labels(ingest_labels(raw))
    if before is not None:
        clean = clean.where(F.col("labelled_at") < utc_instant(before))
    return pick_current(label_versions_of(clean))


def first_and_current_versions(versions: DataFrame) -> DataFrame:
    """Per key with at least two versions: the first and the current version side by side."""
    agg = versions.groupBy("image_id", "class_id").agg(
        F.min(_version_order()).alias("first"),
        F.max(_version_order()).alias("current"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return agg.where(F.col("n_versions") >= 2)


def write_label_tables(ingested: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write 'ok' rows to the clean label table and every other row, with its status, to the
    quarantine table (both Parquet, in new folders)."""
    clean_labels(ingested).write.parquet(clean_path)
    quarantined_labels(ingested).write.parquet(quarantine_path)
