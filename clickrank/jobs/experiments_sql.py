"""DuckDB SQL reference queries for :mod:`clickrank.jobs.experiments`."""

METRIC_ENTRIES_CTE = """
entries AS (
    SELECT DISTINCT *, if(isnan(metric_value), NULL, metric_value) AS reading FROM run_metrics)"""

_OUTCOME_CTES = f"""
{METRIC_ENTRIES_CTE},
objectives AS (
    SELECT run_id, last(reading ORDER BY log_no) AS objective
    FROM entries WHERE metric = 'val_auc' GROUP BY run_id),
outcomes AS (
    SELECT *,
        CASE WHEN embed_dim > 0 AND heads > 0 AND embed_dim % nullif(heads, 0) <> 0 THEN 'pruned'
            WHEN exit_code IS NULL THEN 'unfinished'
            WHEN exit_code <> 0 THEN 'pruned'
            WHEN objective IS NULL THEN 'failed'
            ELSE 'complete' END AS outcome,
        if(outcome = 'complete', objective, NULL) AS val_auc
    FROM trials LEFT JOIN objectives USING (run_id))"""

RUN_SUMMARIES = f"""
WITH {METRIC_ENTRIES_CTE}
SELECT run_id, metric, count(*) AS entries, min(reading) AS min_value, max(reading) AS max_value,
    last(step ORDER BY log_no) AS last_step, last(reading ORDER BY log_no) AS last_value
FROM entries GROUP BY ALL"""

LEARNING_CURVES = f"""
WITH {METRIC_ENTRIES_CTE},
epochs AS (
    SELECT run_id, step AS epoch,
        first(reading ORDER BY log_no) FILTER (metric = 'train_loss') AS train_loss,
        first(reading ORDER BY log_no) FILTER (metric = 'train_auc') AS train_auc,
        first(reading ORDER BY log_no) FILTER (metric = 'val_loss') AS val_loss,
        first(reading ORDER BY log_no) FILTER (metric = 'val_auc') AS val_auc
    FROM entries
    WHERE step IS NOT NULL AND metric IN ('train_loss', 'train_auc', 'val_loss', 'val_auc')
    GROUP BY ALL)
SELECT *, greatest(0, max(val_auc) OVER (PARTITION BY run_id ORDER BY epoch)) AS best_val_auc
FROM epochs"""

TRIAL_OUTCOMES = f"""
WITH {_OUTCOME_CTES} SELECT trial_id, study, trial_no, outcome, val_auc FROM outcomes"""

BEST_TRIALS = f"""
WITH {_OUTCOME_CTES},
studies AS (
    SELECT study, count(*) AS trial_count, count(val_auc) AS complete_count
    FROM outcomes GROUP BY study),
best AS (
    SELECT study, trial_no AS best_trial_no, embed_dim, heads, lr, batch_size,
        val_auc AS best_val_auc
    FROM outcomes WHERE outcome = 'complete'
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY val_auc DESC, trial_no) = 1)
SELECT * FROM studies LEFT JOIN best USING (study)"""

PARAMETER_SHARES = f"""
WITH {_OUTCOME_CTES},
evidence AS (
    SELECT study, embed_dim, heads, batch_size,
        least(floor(ln(lr / 1e-4) / (ln(100) / 16)), 15) AS rate_cell,
        10 * (row_number() OVER (
            PARTITION BY study ORDER BY val_auc DESC, trial_no, embed_dim, heads, lr, batch_size
        ) - 1) < count(*) OVER (PARTITION BY study) AS is_good
    FROM outcomes
    WHERE outcome = 'complete' AND embed_dim IN (128, 256, 384) AND heads IN (4, 8, 12)
        AND batch_size IN (64, 128, 256) AND lr BETWEEN 1e-4 AND 1e-2),
parts AS (
    SELECT study, is_good, 'lr' AS parameter, cell, 1e-4 * pow(100, cell / 16) AS value,
        exp(-pow(cell - rate_cell, 2) / 2)
            / list_sum([exp(-pow(other - rate_cell, 2) / 2) FOR other IN range(16)]) AS weight,
        1 / 16 AS prior
    FROM evidence, range(16) cells(cell)
    UNION ALL
    SELECT study, is_good, parameter, cell, options[cell + 1], (own = options[cell + 1])::int, 1 / 3
    FROM (
        SELECT *, 'embed_dim' AS parameter, embed_dim AS own, [128, 256, 384] AS options
        FROM evidence
        UNION ALL SELECT *, 'heads', heads, [4, 8, 12] FROM evidence
        UNION ALL SELECT *, 'batch_size', batch_size, [64, 128, 256] FROM evidence
    ), range(3) cells(cell))
SELECT study, parameter, cell::int AS cell, value, count(*) AS trials,
    (sum(if(is_good, weight, 0)) + max(prior)) / (count_if(is_good) + 1) AS good_share,
    (sum(if(is_good, 0, weight)) + max(prior)) / (count_if(NOT is_good) + 1) AS other_share
FROM parts GROUP BY ALL"""
