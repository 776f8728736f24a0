"""Check each job that can be expressed in SQL against its reference query."""

import pytest

from clickrank.jobs import (
    conversion,
    conversion_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    preparation,
    preparation_sql,
    releases,
    releases_sql,
    vectors,
    vectors_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    conversion.export_text_dataset: conversion_sql.QUOTED_TEXT_LINES,
    deliveries.convert_checked_delivery: deliveries_sql.LINE_VERDICTS,
    deliveries.upsert_catalogue: deliveries_sql.MERGED_CATALOGUE,
    preparation.normalize_id_lists: preparation_sql.NORMALIZED_LISTS,
    preparation.parse_shown_items: preparation_sql.SHOWN_ITEMS,
    preparation.rejected_shown_items: preparation_sql.REJECTED_ITEMS,
    preparation.tokenize_titles: preparation_sql.TITLE_WORDS,
    preparation.fit_vocabulary: preparation_sql.VOCABULARY,
    preparation.fit_id_dictionaries: preparation_sql.ID_DICTIONARIES,
    preparation.encode_titles: preparation_sql.ENCODED_TITLES,
    preparation.build_interactions: preparation_sql.TRAIN_INTERACTIONS,
    preparation.encode_with_saved_dictionaries: preparation_sql.DEV_INTERACTIONS,
    preparation.extend_dictionaries: preparation_sql.EXTENDED_DICTIONARIES,
    vectors.lookup_word_vectors: vectors_sql.TITLE_WORD_VECTORS,
    vectors.cosine_pair_scores: vectors_sql.PAIR_COSINES,
    vectors.quantize_id_vectors: vectors_sql.QUANTIZED_ID_VECTORS,
    vectors.article_entity_vectors: vectors_sql.ARTICLE_ENTITY_VECTORS,
    evaluation.batch_log_loss: evaluation_sql.BATCH_LOSSES,
    evaluation.epoch_log_loss: evaluation_sql.EPOCH_LOSSES,
    evaluation.exact_auroc: evaluation_sql.EPOCH_AUROCS,
    experiments.summarize_runs: experiments_sql.RUN_SUMMARIES,
    experiments.learning_curves: experiments_sql.LEARNING_CURVES,
    experiments.trial_outcomes: experiments_sql.TRIAL_OUTCOMES,
    experiments.best_trials: experiments_sql.BEST_TRIALS,
    releases.register_models: releases_sql.REGISTERED_ROWS,
    releases.release_quantized_model: releases_sql.QUANTIZED_WEIGHTS,
}
JOBS_WITH_LOOKUPS = [
    preparation.encode_with_saved_dictionaries,
    vectors.lookup_word_vectors,
    vectors.cosine_pair_scores,
    vectors.quantize_id_vectors,
    vectors.article_entity_vectors,
    experiments.trial_outcomes,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, without_broadcasts, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, SQL_BY_JOB[job])
