"""DuckDB reference queries for :mod:`clickrank.jobs.deliveries`."""

from clickrank.jobs.common_sql import CATALOGUE_CTES, DELIVERY_CTES

LINE_VERDICTS = f"""
WITH {DELIVERY_CTES}
SELECT line_no, split, file_name, len(fields)::INT AS field_count,
    CASE WHEN blank THEN 'blank'
        WHEN len(fields) <> if(file_name = 'news.tsv', 8, 5) THEN 'field_count'
        WHEN fields[1] IS NULL THEN 'no_id'
        ELSE 'ok' END AS verdict
FROM delivery"""

MERGED_CATALOGUE = f"""
WITH {CATALOGUE_CTES}, {DELIVERY_CTES},
kept AS (
    SELECT split, id,
        [id, category, subcategory, title, abstract, url, title_entities, abstract_entities] AS was
    FROM articles),
merged AS (
    SELECT *, coalesce(fields, was) AS now FROM kept FULL JOIN delivered_articles USING (split, id))
SELECT split, id, now[2] AS category, now[4] AS title, now[5] AS abstract,
    CASE WHEN was IS NULL THEN 'inserted'
        WHEN now IS DISTINCT FROM was THEN 'updated'
        ELSE 'unchanged' END AS change
FROM merged"""
