"""Shared SQL expressions and CTEs for the DuckDB reference queries."""

from clickrank.functions.text import WHITE_SPACE


def pieces(text: str) -> str:
    """Build SQL that splits text on whitespace into non-empty tokens."""
    return f"coalesce(regexp_extract_all({text}, '[^{WHITE_SPACE}]+'), [])"


def tokenize_sql(title: str) -> str:
    """Build SQL that lowercases and tokenizes a title.

    Dotted I and final sigma are special-cased because DuckDB's ``lower`` does not apply their
    Unicode casing rules.
    """
    final_sigma = rf"regexp_replace({title}, '(\pL)Σ($|\PL)', '\1ς\2', 'g')"
    return pieces(f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))")


def pad_list_sql(values: str, length: int = 30, fill_value: str = "0") -> str:
    """Build SQL that truncates or right-pads a list to ``length`` elements."""
    return f"(coalesce({values}, []) || [{fill_value} for _ in range({length})])[:{length}]"


def loss(logit: str) -> str:
    """Build SQL for the logistic loss of ``logit`` against the ``label`` column."""
    logit = f"{logit}::DOUBLE"
    return f"CASE WHEN {logit} > 40 THEN {logit} ELSE ln(1 + exp({logit})) END - label * {logit}"


LOG_CTES = rf"""
lines AS (
    SELECT * REPLACE ({pieces("history")} AS history, {pieces("impressions")} AS impressions),
        CASE WHEN regexp_full_match(
            shown_at, '\d\d?/\d\d?/\d{{4}} (0?[1-9]|1[0-2]):\d\d:[0-5]\d [AP]M'
        ) THEN try_strptime(shown_at, '%m/%d/%Y %I:%M:%S %p') END AS shown_time
    FROM behaviors),
elements AS (
    SELECT line_no, split, user_id, shown_time, unnest(impressions) AS element,
        generate_subscripts(impressions, 1)::INT - 1 AS pos
    FROM lines),
candidates AS (
    SELECT *, split_part(element, '-', 1) AS item_id,
        try_cast(split_part(element, '-', 2) AS INT) AS label
    FROM elements WHERE regexp_full_match(element, '[^-]*(-\+?[0-9]{{1,9}})?')),
shown AS (SELECT * FROM candidates WHERE label IS NOT NULL),
clicks AS (
    SELECT line_no, split, unnest(history) AS id, generate_subscripts(history, 1) AS place
    FROM lines),
ids AS (
    SELECT DISTINCT split, unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS entry
    FROM shown WHERE user_id IS NOT NULL),
id_numbers AS (
    SELECT kind, entry, row_number() OVER (PARTITION BY kind ORDER BY entry) - 1 AS idx
    FROM ids WHERE split = 'train')"""

CATALOGUE_CTES = f"""
titles AS (SELECT *, {tokenize_sql("title")} AS all_words, all_words[:30] AS words FROM news),
articles AS (
    SELECT * FROM titles WHERE id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY split, id)),
tokens AS (
    SELECT split, line_no, unnest(words) AS token, generate_subscripts(words, 1) AS place
    FROM titles),
own_vocabularies AS (
    SELECT split, token,
        row_number() OVER (PARTITION BY split ORDER BY min([line_no, place]))::INT AS token_id
    FROM tokens GROUP BY split, token),
vocabulary AS (SELECT token, token_id FROM own_vocabularies WHERE split = 'train'),
encoded AS (
    SELECT articles.split, id,
        {pad_list_sql("list(token_id ORDER BY place) FILTER (token_id IS NOT NULL)")} AS token_ids,
        {pad_list_sql("list(coalesce(token_id, 0) ORDER BY place)")} AS ids_in_place,
        (count(place) - count(token_id))::INT AS unknown_words
    FROM articles LEFT JOIN tokens USING (line_no) LEFT JOIN vocabulary USING (token)
    GROUP BY articles.split, id)"""

DELIVERY_CTES = r"""
delivery AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') AS line,
        [nullif(field, '') for field in string_split(line, chr(9))] AS fields,
        trim(line, ' ' || chr(9)) = '' AS blank
    FROM delivery_lines),
delivered_articles AS (
    SELECT split, fields[1] AS id, arg_max(list_resize(fields, 8), line_no) AS fields
    FROM delivery WHERE file_name = 'news.tsv' AND NOT blank AND delivery.fields[1] IS NOT NULL
    GROUP BY 1, 2)"""

ENTITY_CTES = rf"""
entity_vectors AS (
    SELECT parts[1] AS entity_id, arg_max(try_cast(parts[2:] AS DOUBLE[]), line_no) AS vec
    FROM (SELECT line_no, {pieces("raw_line")} AS parts FROM entity_lines)
    WHERE len(parts) = 1 + len([
        1 for part in parts[2:]
        if regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(part AS DOUBLE))])
    GROUP BY 1)"""

TWO_TOWER_CTES = """
layers AS (
    SELECT tensor, list(vec::DOUBLE[] ORDER BY row_no) AS matrix FROM model_weights
    WHERE model_name = 'two_tower' AND model_version = 1 GROUP BY tensor),
network AS (
    SELECT any_value(matrix) FILTER (tensor = 'w1') AS w1,
        any_value(matrix[1]) FILTER (tensor = 'b1') AS b1,
        any_value(matrix[1]) FILTER (tensor = 'w2') AS w2,
        any_value(matrix[1][1]) FILTER (tensor = 'b2') AS b2
    FROM layers),
units AS (SELECT unnest(w1) AS w1, unnest(b1) AS b1, unnest(w2) AS w2, b2 FROM network),
pairs AS (
    SELECT user_id, item_id, times_shown, u.vec::DOUBLE[] AS u, i.vec::DOUBLE[] AS v
    FROM (SELECT user_id, item_id, count(*) AS times_shown FROM shown GROUP BY ALL)
    JOIN id_vectors u ON u.kind = 'user' AND u.owner_id = user_id
    JOIN id_vectors i ON i.kind = 'item' AND i.owner_id = item_id),
pair_scores AS (
    SELECT user_id, item_id,
        sum(w2 * greatest(list_inner_product(w1, u || v) + b1, 0)) + any_value(b2) AS score
    FROM pairs, units GROUP BY user_id, item_id),
scored AS (SELECT * FROM shown LEFT JOIN pair_scores USING (user_id, item_id))"""
