"""Label feeds as streams: the current-label table and daily counts, kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskframe.operators.labels import CURRENT_COLUMNS, ingest_labels, utc_day
from maskframe.plans.labels import CURRENT_LABELS_SQL, LABEL_INGEST_CTE
from maskframe.session import fresh_folder
from maskframe.sources.tables import DEFECT_ANNOTATIONS
from maskframe.streaming.snapshots import SnapshotTable

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("encoded_pixels", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
        T.StructField("has_defect", T.BooleanType()),
        T.StructField("n_versions", T.LongType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_defect", T.LongType()),
    ]
)


def label_feed(spark: SparkSession, folder: str, glob: str = "defect_annotations.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Raw label rows read as a stream from what matches ``glob`` in ``folder``: files, or table folders of part files."""
    reader = spark.readStream.schema(DEFECT_ANNOTATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{glob}}}")


def _quarantine_query(ingested: DataFrame, out: str, checkpoint: str):
    bad = ingested.where(F.col("status") != "ok")
    return (
        bad.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_label_upsert(feed: DataFrame, folder: str) -> SnapshotTable:
    """Keep ``folder/current`` equal to the current-label table of all rows seen so far.

    The streaming state holds a digest of each distinct version (deduplication without a
    watermark, since a late row may still win) and the mask of the current one; the per-key aggregate emits only keys that
    changed in a micro-batch, and those are merged into the snapshot table. Invalid rows go
    to ``folder/quarantine`` through an exactly-once file sink.
    """
    spark = feed.sparkSession
    ingested = ingest_labels(feed)
    quarantine = _quarantine_query(ingested, f"{folder}/quarantine", f"{folder}/_checkpoints/quarantine")
    versions = ingested.where(F.col("status") == "ok").withColumn("digest", F.sha2("encoded_pixels", 256))
    versions = versions.dropDuplicates(["image_id", "class_id", "batch", "labelled_at", "digest"])
    current = versions.groupBy("image_id", "class_id").agg(
        F.max(F.struct("labelled_at", "batch", "encoded_pixels")).alias("v"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select(
        "image_id",
        "class_id",
        F.col("v.encoded_pixels").alias("encoded_pixels"),
        F.col("v.batch").alias("batch"),
        F.col("v.labelled_at").alias("labelled_at"),
        F.col("v.encoded_pixels").isNotNull().alias("has_defect"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )
    table = SnapshotTable(spark, f"{folder}/current", ["image_id", "class_id"], CURRENT_SCHEMA)
    query = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoints/current")
        .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quarantine.awaitTermination()
    return table


def label_upsert_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "label-upsert")
    table = run_label_upsert(label_feed(spark, root), folder)
    return table.read().select(*CURRENT_COLUMNS)


def run_daily_label_counts(feed: DataFrame, folder: str) -> SnapshotTable:
    """Running counts of valid label rows and defect rows per UTC day of labelled_at and class.

    No watermark: a late row is counted in its own day however old it is. The state is one
    row per (day, class), so it stays small.
    """
    spark = feed.sparkSession
    ingested = ingest_labels(feed)
    quarantine = _quarantine_query(ingested, f"{folder}/quarantine", f"{folder}/_checkpoints/quarantine")
    ok = ingested.where(F.col("status") == "ok")
    counts = ok.groupBy(utc_day(F.col("labelled_at")).alias("day"), "class_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.col("encoded_pixels").isNotNull().cast("long")).cast("bigint").alias("n_defect"),
    )
    table = SnapshotTable(spark, f"{folder}/daily", ["day", "class_id"], DAILY_SCHEMA)
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoints/daily")
        .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quarantine.awaitTermination()
    return table


def daily_label_counts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "daily-label-counts")
    return run_daily_label_counts(label_feed(spark, root), folder).read()


# ---- reference SQL (DuckDB) -------------------------------------------------------------
# Once the whole feed has been processed, the streamed tables equal these batch results.

LABEL_UPSERT_STREAM_SQL = CURRENT_LABELS_SQL

DAILY_LABEL_COUNTS_SQL = "WITH " + LABEL_INGEST_CTE + """
SELECT CAST(timezone('UTC', labelled_at) AS DATE) AS day, class_id,
       count(*) AS n_rows, count(encoded_pixels) AS n_defect
FROM ing WHERE status = 'ok'
GROUP BY ALL"""
