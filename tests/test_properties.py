"""Laws the jobs must keep on the given tables."""

import math

from pyspark.sql import functions as F

from maskframe.plans import labels, masks, prediction, training
from maskframe.sources.submission import read_submission_lines, write_submission


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partition_count_does_not_change_results(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows(labels.current_labels(spark, sf001)), rows(training.stratified_split(spark, sf001))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_components_add_up_to_area(spark, sf001):
    comps = masks.connected_components(spark, sf001).groupBy("image_id", "class_id").agg(F.sum("size").alias("s"))
    canon = masks.canonical_rle(spark, sf001).select("image_id", "class_id", "area")
    bad = comps.join(canon, ["image_id", "class_id"], "full_outer").where(
        F.coalesce(F.col("s"), F.lit(-1)) != F.coalesce(F.col("area"), F.lit(-2))
    )
    assert bad.count() == 0


def test_flip_twice_is_identity(spark, sf001):
    once = masks.flipped_masks(masks.defect_labels(spark, sf001))
    twice = masks.flipped_masks(once.select("image_id", "class_id", "encoded_pixels"))
    canon = masks.canonical_rle(spark, sf001)
    assert rows(twice.select("image_id", "class_id", "encoded_pixels")) == rows(canon.select("image_id", "class_id", "encoded_pixels"))


def test_merge_is_idempotent(spark, sf001):
    canon = masks.canonical_rle(spark, sf001)
    again = masks.canonical_of(canon.select("image_id", "class_id", "encoded_pixels"))
    assert rows(again.select("image_id", "class_id", "encoded_pixels")) == rows(canon.select("image_id", "class_id", "encoded_pixels"))


def test_cascade_never_adds_a_mask(spark, sf001):
    seg = {r.line_no: r.encoded_pixels for r in prediction.segmentation_submission(spark, sf001).collect()}
    out = prediction.cascaded_submission(spark, sf001).collect()
    assert len(out) == len(seg)
    assert all(r.encoded_pixels in ("", seg[r.line_no]) for r in out)


def test_blank_components_agree_with_submission(spark, sf001):
    counts = {(r.image_id, r.class_idx): r.blank for r in prediction.component_counts(spark, sf001).collect()}
    sub = prediction.segmentation_table(spark, sf001)
    keys = prediction.parsed_keys(spark, sf001)
    joined = sub.join(keys.select("line_no", "image_id", "class_idx"), "line_no").collect()
    for r in joined:
        if (r.image_id, r.class_idx) in counts:
            assert counts[(r.image_id, r.class_idx)] == (r.encoded_pixels == "")


def test_split_is_disjoint_complete_and_exact(spark, sf001):
    check = training.split_partition_check(spark, sf001).collect()
    assert all(r.ok for r in check)
    counts = training.defect_count(spark, sf001).count()
    assert training.stratified_split(spark, sf001).select("image_id").distinct().count() == counts
    n_valid = sum(r.n_valid for r in check)
    assert n_valid == math.ceil(counts / 10)


def test_approx_quantiles_are_close_in_rank(spark, sf001):
    areas = masks.canonical_rle(spark, sf001).select("class_id", "area").collect()
    by_class = {}
    for r in areas:
        by_class.setdefault(r.class_id, []).append(r.area)
    for r in training.approx_area_quantiles(spark, sf001).collect():
        values = sorted(by_class.get(r.class_id, []))
        assert r.n_masks == len(values)
        if not values:
            assert r.p50 is None
            continue
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, a in enumerate(values) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_approx_images_within_five_percent(spark, sf001):
    ok = labels.label_ingest(spark, sf001).where(F.col("status") == "ok")
    exact = {r.batch: r.n for r in ok.groupBy("batch").agg(F.countDistinct("image_id").alias("n")).collect()}
    for r in training.approx_images_per_batch(spark, sf001).collect():
        assert abs(r.approx_images - exact[r.batch]) <= 0.05 * exact[r.batch]


def test_submission_csv_round_trip(spark, sf001, tmp_path):
    sub = prediction.segmentation_table(spark, sf001)
    path = write_submission(sub, str(tmp_path))
    again = write_submission(sub, str(tmp_path))
    assert path == again
    lines = open(path).read().splitlines()
    assert lines[0] == "ImageId_ClassId,EncodedPixels"
    back = read_submission_lines(spark, path).collect()
    expected = sorted(sub.collect(), key=lambda r: r.line_no)
    assert [(r.ImageId_ClassId, r.EncodedPixels) for r in sorted(back, key=lambda r: r.position)] == [
        (r.image_class_id, r.encoded_pixels) for r in expected
    ]
    assert [r.position for r in sorted(back, key=lambda r: r.position)] == list(range(1, len(expected) + 1))


def test_labels_as_of_far_future_equals_current(spark, sf001):
    import datetime as dt

    late = labels.labels_as_of(spark, sf001, dt.datetime(2100, 1, 1))
    assert rows(late) == rows(labels.current_labels(spark, sf001))


def test_label_and_map_tables_are_written(spark, sf001, tmp_path):
    from maskframe.operators.labels import ingest_labels, write_label_tables
    from maskframe.sources.logits import write_map_tables
    from maskframe.sources.tables import read_table

    ing = ingest_labels(read_table(spark, sf001, "defect_annotations"))
    write_label_tables(ing, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    total = spark.read.parquet(str(tmp_path / "clean")).count() + spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert total == ing.count()
    write_map_tables(read_table(spark, sf001, "seg_logits"), str(tmp_path / "maps"), str(tmp_path / "bad_maps"))
    assert spark.read.parquet(str(tmp_path / "maps")).count() == prediction.seg_logits_ingest(spark, sf001).count()


def test_training_table_written_by_split(spark, sf001, tmp_path):
    table = training.training_table_build(spark, sf001)
    training.write_training_table(table, str(tmp_path / "train"))
    back = spark.read.parquet(str(tmp_path / "train"))
    assert back.where(F.col("split") == "valid").count() == table.where(F.col("split") == "valid").count()
    assert back.count() == table.count()


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from maskframe.operators.labels import utc_day
    from maskframe.sources.tables import read_table

    def snapshot():
        as_of = rows(labels.labels_as_of(spark, sf001).select("image_id", "class_id", "batch"))
        days = rows(read_table(spark, sf001, "defect_annotations").select("image_class_id", utc_day(F.col("labelled_at")).alias("d")))
        return as_of, days

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo


def test_tiled_components_equal_whole_masks(spark, sf0001):
    columns = ["image_id", "class_id", "component_id", "size", "x_min", "x_max", "y_min", "y_max"]
    rows = lambda df: sorted(map(tuple, df.select(*columns).collect()))
    assert rows(masks.wide_mask_components(spark, sf0001)) == rows(masks.connected_components(spark, sf0001))
