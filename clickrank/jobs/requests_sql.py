"""DuckDB SQL reference queries for :mod:`clickrank.jobs.requests`, where expressible in SQL."""

from clickrank.jobs.common_sql import pad_list_sql

_VALIDATED_REQUEST_CTES = """
requests AS (
    SELECT request_id, count(*) AS deliveries, first(candidate_tokens) AS candidate,
        first(history_tokens) AS history
    FROM score_requests GROUP BY request_id),
checked AS (
    SELECT *, [candidate] || history AS titles,
        CASE WHEN history IS NULL
                OR list_bool_or([t IS NULL OR list_count(t) < len(t) for t in titles])
                THEN 'missing'
            WHEN len(history) = 0 OR list_bool_or([len(t) = 0 for t in titles]) THEN 'empty'
            WHEN list_unique([len(t) for t in history]) > 1 THEN 'ragged'
            WHEN list_bool_or([x < 0 OR x >= 16000 for x in flatten([t[:30] for t in titles])])
                THEN 'unknown_token'
            ELSE 'ok' END AS status
    FROM requests)"""

REQUEST_STATUSES = (
    f"WITH {_VALIDATED_REQUEST_CTES} SELECT request_id, status, deliveries FROM checked"
)

PADDED_REQUESTS = f"""
WITH {_VALIDATED_REQUEST_CTES},
measured AS (
    SELECT *, [least(len([x for x in t if x <> 0]), 30)::INT for t in titles] AS lengths
    FROM checked WHERE status = 'ok')
SELECT request_id, {pad_list_sql("candidate")} AS cand,
    [{pad_list_sql("history[slot]")} for slot in range(1, 51)] AS hist,
    lengths[1] AS cand_len, {pad_list_sql("lengths[2:]", 50)} AS hist_lens
FROM measured"""
