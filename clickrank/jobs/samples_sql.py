"""DuckDB SQL reference queries for :mod:`clickrank.jobs.samples`."""

from clickrank.jobs.common_sql import CATALOGUE_CTES, LOG_CTES, pad_list_sql

_KNOWN_CLICK_CTES = f"""
{LOG_CTES}, {CATALOGUE_CTES},
known AS (
    SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY place) AS slot,
        row_number() OVER (PARTITION BY line_no ORDER BY place DESC) AS age
    FROM clicks JOIN encoded USING (split, id))"""

_SAMPLE_CTES = f"""
{_KNOWN_CLICK_CTES},
digests AS (
    SELECT line_no, count(*) AS hist_len,
        sum(slot * list_sum([token_ids[i] * i for i in range(1, 31)])) AS hist_sum
    FROM known WHERE slot <= 50 GROUP BY line_no),
samples AS (
    SELECT line_no, pos, split, label, token_ids AS cand,
        coalesce(hist_len, 0)::INT AS hist_len, coalesce(hist_sum, 0)::BIGINT AS hist_sum
    FROM candidates JOIN encoded USING (split) LEFT JOIN digests USING (line_no)
    WHERE id = item_id)"""

HISTORY_BLOCKS = f"""
WITH {_KNOWN_CLICK_CTES},
kept AS (
    SELECT line_no, list(id ORDER BY slot) AS ids, list(token_ids ORDER BY slot) AS titles
    FROM known WHERE slot <= 50 GROUP BY line_no)
SELECT line_no, coalesce(ids, []) AS history_ids,
    {pad_list_sql("titles", 50, "[0 for place in range(30)]")} AS hist
FROM behaviors LEFT JOIN kept USING (line_no)"""

RECENT_HISTORIES = f"""
WITH {_KNOWN_CLICK_CTES}
SELECT line_no, coalesce(list(id ORDER BY slot) FILTER (age <= 50), []) AS history_ids,
    (any_value(len(history)) - count(id))::INT AS dropped_unknown,
    count(*) FILTER (age > 50)::INT AS dropped_old
FROM lines LEFT JOIN known USING (line_no) GROUP BY line_no"""

TRAIN_SAMPLES = f"""
WITH {_SAMPLE_CTES} SELECT * EXCLUDE (split) FROM samples WHERE split = 'train' AND label IS NOT NULL"""

HELDOUT_SAMPLES = f"WITH {_SAMPLE_CTES} SELECT * FROM samples WHERE split <> 'train'"

TRAIN_LABEL_COUNTS = f"""
WITH {_SAMPLE_CTES}
SELECT split, label, count(*) AS samples
FROM samples WHERE split = 'train' AND label IS NOT NULL GROUP BY ALL"""

SAMPLE_TOTALS = f"""
WITH {_KNOWN_CLICK_CTES},
totals AS (
    SELECT split, id, coalesce(sum(token_id), 0) AS total
    FROM articles LEFT JOIN tokens USING (split, line_no)
    LEFT JOIN own_vocabularies USING (split, token) GROUP BY split, id),
histories AS (
    SELECT line_no, sum(total) AS history_total
    FROM known JOIN totals USING (split, id) WHERE slot <= 50 GROUP BY line_no),
sizes AS (SELECT split, count(*) AS words FROM own_vocabularies GROUP BY split)
SELECT split, count(*) AS samples, count(*) FILTER (label = 1) AS positives,
    30 AS title_len, 50 AS hist_slots, coalesce(any_value(words), 0) + 1 AS vocab_size,
    sum(total)::BIGINT AS cand_total, coalesce(sum(history_total), 0)::BIGINT AS hist_total
FROM shown JOIN totals USING (split) LEFT JOIN histories USING (line_no)
LEFT JOIN sizes USING (split)
WHERE id = item_id AND split <> 'test' GROUP BY split"""
