"""Submission CSV: one file with header ``ImageId_ClassId,EncodedPixels``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.constants import SUBMISSION_COLUMNS
from maskframe.operators.ranking import with_global_row_number
from maskframe.sources.readers import CSV_OPTIONS, read_csv_rows
from maskframe.sources.storage import delete_own_folder, file_system, hadoop_path, replace_file


def write_submission(submission: DataFrame, folder: str, file_name: str = "submission.csv") -> str:
    """Write (line_no, image_class_id, encoded_pixels) as one CSV in line_no order.

    Lines are formatted in parallel; one task merges them in order into a staging folder of this run,
    whose file is then moved over ``folder/file_name`` in one rename.
    """
    spark = submission.sparkSession
    name_col, rle_col = SUBMISSION_COLUMNS
    row = F.struct(F.col("image_class_id").alias(name_col), F.coalesce("encoded_pixels", F.lit("")).alias(rle_col))
    as_written = CSV_OPTIONS | {"emptyValue": "", "nullValue": ""}
    lines = submission.select("line_no", F.to_csv(row, as_written).alias("line"))
    header = spark.range(1).select(F.lit(None).cast("bigint").alias("line_no"), F.lit(f"{name_col},{rle_col}").alias("line"))
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    merged = header.unionByName(lines).repartition(1).sortWithinPartitions(F.col("line_no").asc_nulls_first())
    merged.select("line").write.text(staging)
    listing = file_system(spark, staging).listStatus(hadoop_path(spark, staging))
    parts = [s.getPath().toString() for s in listing if s.getPath().getName().startswith("part-")]
    target = f"{folder.rstrip('/')}/{file_name}"
    replace_file(spark, parts[0], target)
    delete_own_folder(spark, staging)
    return target


def read_submission_lines(spark: SparkSession, path: str) -> DataFrame:
    """The file's data rows in file order: position, ImageId_ClassId, EncodedPixels ('' if blank)."""
    rows = with_global_row_number(read_csv_rows(spark, path), ["block", "line"], "position")
    return rows.select("position", *[F.coalesce(c, F.lit("")).alias(c) for c in SUBMISSION_COLUMNS])
