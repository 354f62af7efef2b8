"""Submission runs: every step between the model outputs and the file that is sent.

A run writes into one output folder:

* ``submission.csv``: the two-column file with header, rows in ``line_no`` order, replaced in
  one rename so a reader never sees half a file;
* ``keys_without_map/``: sample keys that had no valid segmentation map (Parquet);
* for the cascade, ``key_mismatch/`` (keys with a map but no class score, or the reverse) and ``cascade_removed/`` (masks removed and kept per class), both Parquet;

and returns a small report with the counts, for logs and alerts. The segmentation table (the
costly part: one Python pass per logit map) is computed once and staged as Parquet under the
shared checkpoint folder; every output is read from that copy, so no map is processed twice and
lineage is cut before the writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.plans.prediction import (
    cascade_table,
    classification_table,
    half_predicted_keys,
    keys_without_map,
    removed_per_class,
    segmentation_table,
)
from maskframe.session import fresh_folder
from maskframe.sources.storage import delete_own_folder
from maskframe.sources.submission import write_submission


@dataclass(frozen=True)
class SubmissionReport:
    csv_path: str
    n_rows: int
    n_masks: int
    n_keys_without_map: int | None = None
    n_key_mismatch: int | None = None
    n_removed: int | None = None


def _staged(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _counts(table: DataFrame) -> tuple[int, int]:
    row = table.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("encoded_pixels") != "", 1)).alias("m")).first()
    return int(row["n"]), int(row["m"])


def _write_keys_without_map(spark: SparkSession, root: str, out_folder: str) -> int:
    missing = keys_without_map(spark, root)
    missing.write.parquet(f"{out_folder}/keys_without_map")
    return spark.read.parquet(f"{out_folder}/keys_without_map").count()


def run_segmentation_submission(spark: SparkSession, root: str, out_folder: str) -> SubmissionReport:
    """Class parameters (defaults where missing) → masks per key → CSV, plus keys without a map."""
    out_folder = out_folder.rstrip("/")
    stage = fresh_folder(spark, "segmentation-table")
    seg = _staged(segmentation_table(spark, root), stage)
    path = write_submission(seg, out_folder)
    n_rows, n_masks = _counts(seg)
    n_missing = _write_keys_without_map(spark, root, out_folder)
    delete_own_folder(spark, stage)
    return SubmissionReport(path, n_rows, n_masks, n_missing)


def run_classification_submission(spark: SparkSession, root: str, out_folder: str) -> SubmissionReport:
    """Class scores → '1' or blank per key → CSV."""
    stage = fresh_folder(spark, "classification-table")
    table = _staged(classification_table(spark, root), stage)
    path = write_submission(table, out_folder)
    n_rows, n_flags = _counts(table)
    delete_own_folder(spark, stage)
    return SubmissionReport(path, n_rows, n_flags)


def run_cascaded_submission(spark: SparkSession, root: str, out_folder: str) -> SubmissionReport:
    """Masks and class flags per key → key check → cascade → CSV, with the number of masks the classifier removed."""
    out_folder = out_folder.rstrip("/")
    stage = fresh_folder(spark, "cascade-table")
    table = _staged(cascade_table(spark, root), stage)
    half_predicted_keys(table).write.parquet(f"{out_folder}/key_mismatch")
    n_mismatch = spark.read.parquet(f"{out_folder}/key_mismatch").count()
    removed = removed_per_class(table)
    removed.write.parquet(f"{out_folder}/cascade_removed")
    n_removed = spark.read.parquet(f"{out_folder}/cascade_removed").agg(F.sum("removed")).first()[0] or 0
    final = table.select("line_no", "image_class_id", "encoded_pixels")
    path = write_submission(final, out_folder)
    n_rows, n_masks = _counts(final)
    n_missing = _write_keys_without_map(spark, root, out_folder)
    delete_own_folder(spark, stage)
    return SubmissionReport(path, n_rows, n_masks, n_missing, n_mismatch, int(n_removed))
