"""Explicit schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from maskframe.session import table_path

DEFECT_ANNOTATIONS = T.StructType(
    [
        T.StructField("image_class_id", T.StringType()),
        T.StructField("encoded_pixels", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

SUBMISSION_KEYS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("image_class_id", T.StringType()),
        T.StructField("encoded_pixels", T.StringType()),
    ]
)

SEG_LOGITS = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
        T.StructField("run_id", T.StringType()),
        T.StructField("produced_at", T.TimestampType()),
    ]
)

CLS_LOGITS = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("logit", T.FloatType()),
        T.StructField("produced_at", T.TimestampType()),
    ]
)

FEATURE_TILES = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("tile", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

FILE_SCAN = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

SEG_PARAMS = T.StructType(
    [
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("min_size", T.IntegerType()),
    ]
)

CLS_PARAMS = T.StructType(
    [
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

HEAD_WEIGHTS = T.StructType(
    [
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "defect_annotations": DEFECT_ANNOTATIONS,
    "submission_keys": SUBMISSION_KEYS,
    "seg_logits": SEG_LOGITS,
    "holdout_logits": SEG_LOGITS,
    "cls_logits": CLS_LOGITS,
    "feature_tiles": FEATURE_TILES,
    "image_files": FILE_SCAN,
    "mask_files": FILE_SCAN,
    "seg_params": SEG_PARAMS,
    "cls_params": CLS_PARAMS,
    "head_weights": HEAD_WEIGHTS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
