"""DuckDB reference queries for the :mod:`clickrank.jobs.evaluation` jobs expressible in SQL."""

from clickrank.jobs.common_sql import loss

_LOSS_CTES = f"""
losses AS (
    SELECT *, CASE WHEN isfinite(logit) AND label IN (0, 1) THEN {loss("logit")} END AS loss
    FROM batch_outputs)"""

BATCH_LOSSES = f"""
WITH {_LOSS_CTES}
SELECT run_id, phase, epoch, worker, batch_no, count(loss) AS samples,
    count(*) - count(loss) AS skipped, avg(loss) AS log_loss
FROM losses GROUP BY ALL"""

EPOCH_LOSSES = f"""
WITH {_LOSS_CTES},
epochs AS (
    SELECT run_id, phase, epoch, count(*) AS samples,
        count(DISTINCT (worker, batch_no)) AS batches, avg(loss) AS log_loss
    FROM losses WHERE loss IS NOT NULL GROUP BY ALL),
first_worker AS (
    SELECT run_id, phase, epoch, batch_no, avg(loss) AS loss
    FROM losses WHERE worker = 0 GROUP BY ALL)
SELECT epochs.*, avg(loss) AS reported_loss
FROM epochs LEFT JOIN first_worker USING (run_id, phase, epoch) GROUP BY ALL"""

EPOCH_AUROCS = f"""
WITH {_LOSS_CTES},
ranked AS (
    SELECT *, (rank() OVER by_logit + count(*) OVER by_logit) / 2 AS mid_rank
    FROM losses WHERE loss IS NOT NULL
    WINDOW by_logit AS (PARTITION BY run_id, phase, epoch ORDER BY logit + 0))
SELECT run_id, phase, epoch,
    count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auroc
FROM ranked GROUP BY run_id, phase, epoch"""
