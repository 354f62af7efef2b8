"""Each job against its reference SQL in DuckDB over the same tables."""

import pytest

from maskframe.plans import files, labels, masks, prediction, training
from tests.compare import assert_same

CASES = [
    (labels.label_ingest, labels.LABEL_INGEST_SQL),
    (labels.current_labels, labels.CURRENT_LABELS_SQL),
    (labels.labels_as_of, labels.LABELS_AS_OF_SQL),
    (labels.split_key, labels.SPLIT_KEY_SQL),
    (labels.rle_rejects, labels.RLE_REJECTS_SQL),
    (labels.has_mask, labels.HAS_MASK_SQL),
    (labels.defect_free_images, labels.DEFECT_FREE_IMAGES_SQL),
    (labels.label_grid, labels.LABEL_GRID_SQL),
    (labels.key_violations, labels.KEY_VIOLATIONS_SQL),
    (labels.label_quality_by_batch, labels.LABEL_QUALITY_BY_BATCH_SQL),
    (masks.rle_to_runs, masks.RLE_TO_RUNS_SQL),
    (masks.merge_runs, masks.MERGE_RUNS_SQL),
    (masks.canonical_rle, masks.CANONICAL_RLE_SQL),
    (masks.mask_area, masks.MASK_AREA_SQL),
    (masks.rle_roundtrip_check, masks.RLE_ROUNDTRIP_CHECK_SQL),
    (masks.flip_masks, masks.FLIP_MASKS_SQL),
    (masks.shift_scale_masks, masks.SHIFT_SCALE_MASKS_SQL),
    (masks.class_overlap, masks.CLASS_OVERLAP_SQL),
    (masks.label_versions, masks.LABEL_VERSIONS_SQL),
    (masks.relabel_dice, masks.RELABEL_DICE_SQL),
    (training.defect_count, training.DEFECT_COUNT_SQL),
    (training.defect_count_distribution, training.DEFECT_COUNT_DISTRIBUTION_SQL),
    (training.stratified_split, training.STRATIFIED_SPLIT_SQL),
    (training.split_partition_check, training.SPLIT_PARTITION_CHECK_SQL),
    (training.multi_hot, training.MULTI_HOT_SQL),
    (training.class_cooccurrence, training.CLASS_COOCCURRENCE_SQL),
    (training.annotations_of_split, training.ANNOTATIONS_OF_SPLIT_SQL),
    (training.stack_masks, training.STACK_MASKS_SQL),
    (training.training_table_build, training.TRAINING_TABLE_BUILD_SQL),
    (training.channel_position_check, training.CHANNEL_POSITION_CHECK_SQL),
    (prediction.class_params_load, prediction.CLASS_PARAMS_LOAD_SQL),
    (prediction.seg_logits_ingest, prediction.SEG_LOGITS_INGEST_SQL),
    (prediction.threshold_cells, prediction.THRESHOLD_CELLS_SQL),
    (prediction.classify_logits, prediction.CLASSIFY_LOGITS_SQL),
    (prediction.model_output_keys, prediction.COMPOSE_KEY_SQL),
    (prediction.test_ids, prediction.TEST_IDS_SQL),
    (prediction.prediction_key_alignment, prediction.PREDICTION_KEY_ALIGNMENT_SQL),
    (prediction.pooled_features, prediction.CONCAT_POOL_SQL),
    (prediction.linear_score, prediction.LINEAR_SCORE_SQL),
    (prediction.classification_submission, prediction.CLASSIFICATION_SUBMISSION_SQL),
    (files.image_file_quality, files.IMAGE_FILE_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


SLOW_PIXEL_CASES = [(masks.runs_to_pixels, masks.RUNS_TO_PIXELS_SQL)]


@pytest.mark.parametrize("job,sql", SLOW_PIXEL_CASES, ids=[c[0].__name__ for c in SLOW_PIXEL_CASES])
def test_pixels_match_reference_sql_small(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_odd_tables_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
