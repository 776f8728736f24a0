"""DuckDB SQL reference queries for :mod:`clickrank.jobs.releases`."""

REGISTERED_ROWS = """
SELECT lower(model_name) AS model_name, model_version, tensor, row_no::VARCHAR AS row_key,
    if(tensor = 'word', token, NULL) AS token, vec
FROM model_weights LEFT JOIN model_words USING (row_no)
UNION ALL SELECT 'two_tower', 1, kind, owner_id, NULL, vec FROM id_vectors"""

QUANTIZED_WEIGHTS = """
WITH scaled AS (
    SELECT *, max(list_max([abs(x::DOUBLE) for x in vec])) OVER (PARTITION BY tensor) AS largest,
        coalesce(nullif(largest, 0) / 127, 1) AS scale
    FROM model_weights WHERE model_name = 'attention' AND model_version = 2)
SELECT tensor, row_no, scale, [round_even(x::DOUBLE / scale, 0)::TINYINT for x in vec] AS codes
FROM scaled"""
