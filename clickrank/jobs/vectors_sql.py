"""DuckDB SQL reference queries for :mod:`clickrank.jobs.vectors`."""

from clickrank.jobs.common_sql import (
    CATALOGUE_CTES,
    ENTITY_CTES,
    LOG_CTES,
    TWO_TOWER_CTES,
    pad_list_sql,
)

TITLE_WORD_VECTORS = f"""
WITH {CATALOGUE_CTES},
numbered AS (
    SELECT id, {pad_list_sql("list(row_no ORDER BY place) FILTER (row_no IS NOT NULL)")} AS row_nos
    FROM articles LEFT JOIN tokens USING (split, line_no) LEFT JOIN model_words USING (token)
    WHERE split = 'train' GROUP BY id)
SELECT id, list(row_no ORDER BY place) AS row_nos, list(vec ORDER BY place) AS vectors
FROM (SELECT id, unnest(row_nos) AS row_no, generate_subscripts(row_nos, 1) AS place FROM numbered)
JOIN model_weights USING (row_no)
WHERE model_name = 'attention' AND model_version = 2 AND tensor = 'word' GROUP BY id"""

PAIR_COSINES = f"""
WITH {LOG_CTES}, {TWO_TOWER_CTES}
SELECT user_id, item_id, times_shown,
    list_inner_product(u, v) / (sqrt(list_inner_product(u, u)) + 1e-8)
        / (sqrt(list_inner_product(v, v)) + 1e-8) AS score
FROM pairs"""

QUANTIZED_ID_VECTORS = """
WITH numbers AS (
    SELECT kind, owner_id, unnest(vec)::DOUBLE AS x, generate_subscripts(vec, 1) AS place
    FROM id_vectors),
scaled AS (
    SELECT *, coalesce(nullif(max(abs(x)) OVER (PARTITION BY kind), 0) / 127, 1) AS scale
    FROM numbers)
SELECT kind, owner_id, scale, list(round_even(x / scale, 0)::TINYINT ORDER BY place) AS codes,
    max(abs(x - round_even(x / scale, 0) * scale)) AS max_error
FROM scaled GROUP BY kind, owner_id, scale"""

ARTICLE_ENTITY_VECTORS = f"""
WITH {CATALOGUE_CTES}, {ENTITY_CTES},
texts AS (SELECT split, id, unnest([title_entities, abstract_entities]) AS text FROM articles),
arrays AS (
    SELECT split, id, json_extract(if(json_valid(text), text, '[]'), '$[*]') AS items FROM texts),
objects AS (
    SELECT split, id, unnest(items) AS item FROM arrays
    WHERE list_bool_and([json_type(item) = 'OBJECT' for item in items])),
named AS (
    SELECT DISTINCT split, id, item ->> 'EntityId' AS entity_id FROM objects
    WHERE json_type(item, '$.EntityId') = 'VARCHAR'),
found AS (
    SELECT split, id, count(entity_id)::INT AS entities, count(vec)::INT AS matched,
        list(vec) AS vectors
    FROM articles LEFT JOIN named USING (split, id)
    LEFT JOIN (FROM entity_vectors WHERE len(vec) = 100) USING (entity_id) GROUP BY split, id)
SELECT split, id, entities, matched,
    if(matched > 0, [list_avg([v[i] for v in vectors]) for i in range(1, 101)], NULL) AS vec
FROM found"""
