"""DuckDB SQL reference queries for :mod:`clickrank.jobs.preparation`."""

from clickrank.jobs.common_sql import CATALOGUE_CTES, LOG_CTES

NORMALIZED_LISTS = f"WITH {LOG_CTES} SELECT line_no, history, impressions FROM lines"

SHOWN_ITEMS = (
    f"WITH {LOG_CTES} SELECT line_no, pos, split, user_id, item_id, label FROM shown"
)

REJECTED_ITEMS = f"""
WITH {LOG_CTES}
SELECT line_no, pos, split, element,
    CASE len(string_split(element, '-'))
        WHEN 1 THEN 'no_label' WHEN 2 THEN 'bad_label' ELSE 'extra_hyphen' END AS reason
FROM elements ANTI JOIN shown USING (line_no, pos)
WHERE split <> 'test' OR contains(element, '-')"""

TITLE_WORDS = f"""
WITH {CATALOGUE_CTES} SELECT line_no, words, len(all_words)::INT AS word_count FROM titles"""

VOCABULARY = f"WITH {CATALOGUE_CTES} SELECT * FROM vocabulary"

ID_DICTIONARIES = f"WITH {LOG_CTES} SELECT * FROM id_numbers"

ENCODED_TITLES = f"WITH {CATALOGUE_CTES} SELECT * FROM encoded"

_INDEXED_ITEMS_QUERY = f"""
WITH {LOG_CTES}
SELECT line_no, pos, users.idx AS user_idx, items.idx AS item_idx, label
FROM shown
LEFT JOIN (FROM id_numbers WHERE kind = 'user') users ON users.entry = user_id
LEFT JOIN (FROM id_numbers WHERE kind = 'item') items ON items.entry = item_id"""

TRAIN_INTERACTIONS = (
    f"{_INDEXED_ITEMS_QUERY} WHERE split = 'train' AND user_id IS NOT NULL"
)

DEV_INTERACTIONS = f"{_INDEXED_ITEMS_QUERY} WHERE split = 'dev'"

EXTENDED_DICTIONARIES = f"""
WITH {LOG_CTES}, {CATALOGUE_CTES},
entries AS (
    SELECT split, kind, entry, 0 AS token_id FROM ids
    UNION ALL SELECT split, 'word', token, token_id FROM own_vocabularies),
firsts AS (
    SELECT *, split = 'dev' AS is_new FROM entries WHERE split <> 'test'
    QUALIFY row_number() OVER (PARTITION BY kind, entry ORDER BY split = 'dev') = 1)
SELECT kind, entry,
    row_number() OVER (PARTITION BY kind ORDER BY is_new, token_id, entry)
        - if(kind = 'word', 0, 1) AS idx,
    is_new
FROM firsts"""
