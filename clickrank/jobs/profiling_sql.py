"""DuckDB SQL reference queries for :mod:`clickrank.jobs.profiling`."""

from clickrank.jobs.common_sql import CATALOGUE_CTES, LOG_CTES

_USAGE_CTES = f"""
{LOG_CTES}, {CATALOGUE_CTES},
uses AS (
    SELECT split, 'user' AS kind, user_id AS entry FROM behaviors
    UNION ALL SELECT split, 'item', item_id FROM candidates
    UNION ALL SELECT split, 'word', token FROM tokens
    UNION ALL SELECT split, unnest(['user', 'item', 'word']), NULL
        FROM unnest(['train', 'dev', 'test']) splits(split))"""

SPLIT_SIZES = f"""
WITH {LOG_CTES}, {CATALOGUE_CTES},
listed AS (SELECT split, label FROM shown JOIN articles USING (split) WHERE id = item_id)
SELECT split,
    (SELECT count(*) FROM behaviors WHERE split = s.split) AS log_lines,
    (SELECT count(DISTINCT impression_id) FROM behaviors WHERE split = s.split) AS impression_ids,
    (SELECT count(*) FROM shown WHERE split = s.split) AS shown,
    (SELECT count(DISTINCT user_id) FROM shown WHERE split = s.split) AS users,
    (SELECT count(DISTINCT item_id) FROM shown WHERE split = s.split) AS items,
    (SELECT count(*) FROM articles WHERE split = s.split) AS articles,
    (SELECT count(*) FROM listed WHERE split = s.split) AS samples,
    (SELECT count(*) FROM listed WHERE split = s.split AND label = 1) AS positives,
    (SELECT count(DISTINCT token) FROM tokens WHERE split = s.split) + 1 AS vocab_size
FROM (SELECT split FROM news UNION SELECT split FROM behaviors) s"""

MISSING_ARTICLES = f"""
WITH {LOG_CTES},
used AS (
    SELECT split, id, true AS in_history FROM clicks
    UNION ALL SELECT split, item_id, false FROM candidates)
SELECT split, id AS item_id, count(*) FILTER (in_history) AS history_refs,
    count(*) FILTER (NOT in_history) AS shown_refs,
    id IN (SELECT id FROM news WHERE id IS NOT NULL) AS in_other_split
FROM used ANTI JOIN news USING (split, id) GROUP BY split, id"""

HELDOUT_COVERAGE = f"""
WITH {_USAGE_CTES},
known AS (SELECT * FROM id_numbers UNION ALL SELECT 'word', token, token_id FROM vocabulary)
SELECT split, kind, count(entry) AS uses, count(DISTINCT entry) AS entries,
    count(entry) FILTER (idx IS NULL) AS unseen_uses,
    count(DISTINCT entry) FILTER (idx IS NULL) AS unseen_entries
FROM uses LEFT JOIN known USING (kind, entry) WHERE split <> 'train' GROUP BY split, kind"""

# The exact counts that approx_dictionary_sizes estimates.
EXACT_DICTIONARY_SIZES = f"""
WITH {_USAGE_CTES}
SELECT coalesce(split, 'all') AS scope, kind, count(entry) AS uses, count(DISTINCT entry) AS entries
FROM uses GROUP BY kind, ROLLUP (split)"""
