"""Streaming jobs: any grouping into micro-batches, restarts and late deliveries."""

from pyspark.sql import functions as F

from maskframe.operators.labels import current_labels_from_raw
from maskframe.plans import labels, prediction
from maskframe.sources.tables import read_table
from maskframe.streaming.labels import label_feed, run_daily_label_counts, run_label_upsert
from maskframe.streaming.predictions import map_feed, run_map_upsert
from maskframe.streaming.verdicts import run_image_verdicts, score_feed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def write_in_pieces(df, folder, n, seed=11):
    # Random assignment to files, so newer and older rows arrive in any order.
    df.withColumn("_piece", (F.rand(seed) * n).cast("int")).repartition(n, "_piece").drop("_piece").write.parquet(folder)


def test_label_upsert_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "defect_annotations")
    first, late = raw.randomSplit([0.8, 0.2], seed=5)
    feed_dir = str(tmp_path / "feed")
    write_in_pieces(first, feed_dir + "/a", 4)
    out = str(tmp_path / "out")
    run_label_upsert(label_feed(spark, feed_dir + "/*", glob="*.parquet", files_per_batch=1), out)
    table = run_label_upsert(label_feed(spark, feed_dir + "/*", glob="*.parquet", files_per_batch=1), out)
    assert rows(table.read()) == rows(current_labels_from_raw(first))
    write_in_pieces(late, feed_dir + "/b", 2)
    table = run_label_upsert(label_feed(spark, feed_dir + "/*", glob="*.parquet", files_per_batch=1), out)
    assert rows(table.read()) == rows(labels.current_labels(spark, sf001))
    quarantined = spark.read.parquet(out + "/quarantine")
    assert quarantined.count() == labels.label_ingest(spark, sf001).where(F.col("status") != "ok").count()


def test_daily_counts_equal_batch_counts(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "defect_annotations")
    feed_dir = str(tmp_path / "feed")
    write_in_pieces(raw, feed_dir, 3)
    out = str(tmp_path / "out")
    table = run_daily_label_counts(label_feed(spark, feed_dir, glob="*.parquet", files_per_batch=1), out)
    ok = labels.label_ingest(spark, sf001).where(F.col("status") == "ok")
    expected = ok.groupBy(F.to_date("labelled_at").alias("day"), "class_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("encoded_pixels").isNotNull().cast("long")).alias("n_defect")
    )
    assert rows(table.read()) == rows(expected)


def test_map_upsert_equals_batch(spark, sf001, tmp_path):
    maps = read_table(spark, sf001, "seg_logits")
    feed_dir = str(tmp_path / "feed")
    write_in_pieces(maps, feed_dir, 3)
    out = str(tmp_path / "out")
    table = run_map_upsert(map_feed(spark, feed_dir, glob="*.parquet", files_per_batch=1), out)
    got = table.read().select("image_id", "class_idx", "run_id", "produced_at", "n_nan", "n_rows")
    expected = prediction.seg_logits_ingest(spark, sf001).select("image_id", "class_idx", "run_id", "produced_at", "n_nan", "n_rows")
    assert rows(got) == rows(expected)


def test_snapshot_merge_skips_a_replayed_batch(spark, tmp_path):
    from pyspark.sql import types as T

    from maskframe.streaming.snapshots import SnapshotTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = SnapshotTable(spark, str(tmp_path / "t"), ["k"], schema)
    table.merge(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    # A batch replayed after a failure arrives with the same id: it must not be applied twice.
    table.merge(spark.createDataFrame([("a", 99)], schema), 0)
    assert rows(table.read()) == [("a", 1), ("b", 1)]
    table.merge(spark.createDataFrame([("b", 2), ("c", 2)], schema), 1)
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert table.committed_batch() == 1
    # Only the committed snapshot and the one before it stay.
    table.merge(spark.createDataFrame([("a", 3)], schema), 2)
    assert rows(table.read()) == [("a", 3), ("b", 2), ("c", 2)]
    assert sorted(p.name[-1] for p in (tmp_path / "t").glob("snapshot-*")) == ["1", "2"]


def test_image_verdicts_equal_the_batch_tables(spark, sf0001, odd, tmp_path):
    for name, root in (("small", sf0001), ("odd", odd)):
        feeds = {}
        for table in ("seg_logits", "cls_logits"):
            feeds[table] = str(tmp_path / name / table)
            write_in_pieces(read_table(spark, root, table), feeds[table], 3)
        out, params = str(tmp_path / name / "out"), prediction.class_params(spark, root)

        def run(scores):
            maps = map_feed(spark, feeds["seg_logits"], glob="*.parquet", files_per_batch=2)
            return run_image_verdicts(maps, score_feed(spark, scores, glob="*.parquet", files_per_batch=1), params, out)

        table = run(feeds["cls_logits"])
        expected = {}
        for r in prediction.component_counts(spark, root).collect():
            expected.setdefault(r.image_id, {}).setdefault(r.class_idx, {})["area"] = r.kept_area
        for r in prediction.classify_logits(spark, root).where("class_idx between 0 and 3").collect():
            expected.setdefault(r.image_id, {}).setdefault(r.class_idx, {})["flag"] = r.flag
        ready = {image: {c: v for c, v in own.items() if len(v) == 2} for image, own in expected.items()}
        confirmed = {image: {c: v["area"] for c, v in own.items() if v["flag"] and v["area"]} for image, own in ready.items()}
        assert any(confirmed.values())
        assert rows(table.read()) == sorted((i, len(ready[i]), [c + 1 for c in sorted(d)], sum(d.values())) for i, d in confirmed.items())

        # A later logit far below the threshold withdraws a defect, after a restart.
        image, defects = next((i, d) for i, d in sorted(confirmed.items()) if d)
        late = spark.createDataFrame([(image, min(defects))], "image_id string, class_idx int")
        late = late.withColumn("logit", F.lit(-50.0)).withColumn("produced_at", F.timestamp_seconds(F.lit(4_000_000_000)))
        schema = read_table(spark, root, "cls_logits").schema
        late.select(*(F.col(f.name).cast(f.dataType) if f.name in late.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema)).write.mode("append").parquet(feeds["cls_logits"])
        after = {r.image_id: r.defects for r in run(feeds["cls_logits"]).read().collect()}
        assert after[image] == [c + 1 for c in sorted(defects)][1:] and len(after) == len(expected)
