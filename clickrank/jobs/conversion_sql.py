"""DuckDB reference queries for :mod:`clickrank.jobs.conversion`."""

QUOTED_TEXT_LINES = r"""
WITH originals AS (
    SELECT split, line_no, 'news' AS table_name,
        [id, category, subcategory, title, abstract, url, title_entities, abstract_entities]
            AS cells
    FROM news
    UNION ALL SELECT split, line_no, 'behaviors',
        [impression_id, user_id, shown_at, history, impressions] FROM behaviors),
written AS (
    SELECT *, [regexp_replace(coalesce(cell, ''), '[\r\n]', ' ', 'g') for cell in cells] AS flat,
        array_to_string([
            if(regexp_matches(cell, '[\t"]'),
               '"' || replace(replace(cell, '\', '\\'), '"', '\"') || '"', cell)
            for cell in flat], chr(9)) AS raw_line
    FROM originals)
SELECT split, table_name,
    row_number() OVER (PARTITION BY split, table_name ORDER BY line_no) - 1 AS ord,
    raw_line, [nullif(cell, '') for cell in flat] AS fields
FROM written WHERE trim(raw_line, ' ' || chr(9)) <> ''"""
