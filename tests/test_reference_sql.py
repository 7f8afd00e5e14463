"""Each job with reference SQL returns exactly what DuckDB computes from the same tables.

The SQL states each result another way than the job (self-joins, correlated
counts and plain windows over whole tables instead of running totals), on
the regular tables and on the copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from convspark.plans import audits, datasets, embeddings, evaluation, features, histories, model, preparation, streams
from tests.conftest import duck, rows_of, sql_rows

# (job, its reference SQL, whether it needs at least two 1000-row blocks)
CASES = [
    (features.derive_label, features.DERIVE_LABEL_SQL, False),
    (features.derive_click_label, features.DERIVE_CLICK_LABEL_SQL, False),
    (features.clean_ids, features.CLEAN_IDS_SQL, False),
    (features.mask_high_cardinality, features.MASK_HIGH_CARDINALITY_SQL, False),
    (features.pad_multi_hot, features.PAD_MULTI_HOT_SQL, False),
    (features.event_age, features.EVENT_AGE_SQL, False),
    (features.time_bucket, features.TIME_BUCKET_SQL, False),
    (features.cyclical_time, features.CYCLICAL_TIME_SQL, False),
    (features.log_time_delta, features.LOG_TIME_DELTA_SQL, False),
    (features.clip_vocab, features.CLIP_VOCAB_SQL, False),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL, False),
    (features.group_features, features.GROUP_FEATURES_SQL, False),
    (features.featurize, features.FEATURIZE_SQL, False),
    (features.recent_k_events, features.RECENT_K_EVENTS_SQL, False),
    (features.pad_dense, features.PAD_DENSE_SQL, False),
    (features.truncate_sequence, features.TRUNCATE_SEQUENCE_SQL, False),
    (features.padding_mask, features.PADDING_MASK_SQL, False),
    (features.stack_sequence_domain, features.STACK_SEQUENCE_DOMAIN_SQL, False),
    (audits.label_distribution, audits.LABEL_DISTRIBUTION_SQL, False),
    (audits.label_rate_check, audits.LABEL_RATE_CHECK_SQL, False),
    (audits.infer_truncation_policy, audits.INFER_TRUNCATION_POLICY_SQL, False),
    (audits.sequence_order_report, audits.SEQUENCE_ORDER_REPORT_SQL, False),
    (audits.id_format_check, audits.ID_FORMAT_CHECK_SQL, False),
    (audits.oob_stats, audits.OOB_STATS_SQL, False),
    (audits.oob_drift_check, audits.OOB_DRIFT_CHECK_SQL, False),
    (audits.feature_shift_report, audits.FEATURE_SHIFT_REPORT_SQL, False),
    (preparation.enrich_samples, preparation.ENRICH_SAMPLES_SQL, False),
    (preparation.repair_training_data, preparation.REPAIR_TRAINING_DATA_SQL, False),
    (evaluation.choose_score_aggregation, evaluation.CHOOSE_SCORE_AGGREGATION_SQL, False),
    (audits.time_split_check, audits.TIME_SPLIT_CHECK_SQL, True),
    (audits.history_leak_probe, audits.HISTORY_LEAK_PROBE_SQL, True),
    (audits.audit_training_data, audits.AUDIT_TRAINING_DATA_SQL, True),
    (histories.build_histories, histories.BUILD_HISTORIES_SQL, False),
    (histories.drop_future_events, histories.DROP_FUTURE_EVENTS_SQL, False),
    (histories.entity_rate_features, histories.ENTITY_RATE_FEATURES_SQL, False),
    (histories.user_history_features, histories.USER_HISTORY_FEATURES_SQL, False),
    (datasets.head_sample, datasets.HEAD_SAMPLE_SQL, False),
    (datasets.scan_samples, datasets.SCAN_SAMPLES_SQL, False),
    (datasets.infer_feature_schema, datasets.INFER_FEATURE_SCHEMA_SQL, False),
    (datasets.detect_time_feature, datasets.DETECT_TIME_FEATURE_SQL, False),
    (datasets.rechunk_parquet, datasets.RECHUNK_PARQUET_SQL, False),
    (datasets.prepare_dataset, datasets.PREPARE_DATASET_SQL, False),
    (model.featurize_training_split, model.FEATURIZE_TRAINING_SPLIT_SQL, True),
    (embeddings.normalize_dense, embeddings.NORMALIZE_DENSE_SQL, True),
    (datasets.block_time_stats, datasets.BLOCK_TIME_STATS_SQL, False),
    (datasets.split_by_position, datasets.SPLIT_BY_POSITION_SQL, True),
    (datasets.split_by_time, datasets.SPLIT_BY_TIME_SQL, True),
    (datasets.limit_train_fraction, datasets.LIMIT_TRAIN_FRACTION_SQL, True),
    (datasets.carve_holdout, datasets.CARVE_HOLDOUT_SQL, True),
    (embeddings.prune_vocab, embeddings.PRUNE_VOCAB_SQL, True),
    (embeddings.lookup_embeddings, embeddings.LOOKUP_EMBEDDINGS_SQL, False),
    (embeddings.pool_multi_hot, embeddings.POOL_MULTI_HOT_SQL, False),
    (embeddings.cross_features, embeddings.CROSS_FEATURES_SQL, False),
    (embeddings.embed_sequence, embeddings.EMBED_SEQUENCE_SQL, False),
    (embeddings.pool_sequence, embeddings.POOL_SEQUENCE_SQL, False),
    (embeddings.target_attention_pool, embeddings.TARGET_ATTENTION_POOL_SQL, False),
    (embeddings.embedding_drift_check, embeddings.EMBEDDING_DRIFT_CHECK_SQL, False),
    (streams.stream_entity_rates, streams.STREAM_ENTITY_RATES_SQL, False),
    (streams.stream_user_histories, streams.STREAM_USER_HISTORIES_SQL, False),
    (streams.stream_featurize_requests, streams.STREAM_FEATURIZE_REQUESTS_SQL, False),
    (evaluation.filter_finite_scores, evaluation.FILTER_FINITE_SCORES_SQL, False),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL, False),
    (evaluation.logit_to_probability, evaluation.LOGIT_TO_PROBABILITY_SQL, False),
    (evaluation.sanitize_scores, evaluation.SANITIZE_SCORES_SQL, False),
    (evaluation.evaluate_runs, evaluation.EVALUATE_RUNS_SQL, False),
    (evaluation.select_best_step, evaluation.SELECT_BEST_STEP_SQL, False),
    (evaluation.compare_runs, evaluation.COMPARE_RUNS_SQL, False),
    (evaluation.write_row_predictions, evaluation.WRITE_ROW_PREDICTIONS_SQL, False),
    (evaluation.write_user_predictions, evaluation.WRITE_USER_PREDICTIONS_SQL, False),
    (evaluation.log_loss, evaluation.LOG_LOSS_SQL, False),
    (evaluation.bce_loss, evaluation.BCE_LOSS_SQL, False),
    (evaluation.focal_loss, evaluation.FOCAL_LOSS_SQL, False),
    (evaluation.aggregate_user_scores, evaluation.AGGREGATE_USER_SCORES_SQL, False),
    (evaluation.aggregate_user_scores_by, evaluation.AGGREGATE_USER_SCORES_BY_SQL, False),
]


@pytest.mark.parametrize("job, sql, needs_blocks", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_regular_tables(spark, sf001, sf01, job, sql, needs_blocks):
    folder = sf01 if needs_blocks else sf001
    assert rows_of(job(spark, folder)) == sql_rows(duck(folder), sql)


@pytest.mark.parametrize("job, sql, needs_blocks", [c for c in CASES if not c[2]], ids=[c[0].__name__ for c in CASES if not c[2]])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql, needs_blocks):
    assert rows_of(job(spark, odd)) == sql_rows(duck(odd), sql)
