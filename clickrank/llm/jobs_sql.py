"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

_WORDS_QUERY = r"""
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

_WORD_POSITIONS_QUERY = """
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts"""

TEXTS_WITHOUT_REPEATED_PASSAGES = f"""
WITH texts AS ({_WORDS_QUERY}), places AS ({_WORD_POSITIONS_QUERY}),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) END AS passage
    FROM places),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS goes
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""

QUALITY_VERDICTS = rf"""
WITH texts AS ({_WORDS_QUERY}), places AS ({_WORD_POSITIONS_QUERY}),
windows AS (
    SELECT *, CASE WHEN place + 7 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) END AS passage
    FROM places),
counted AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT doc_id, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS repeated
    FROM counted),
repeats AS (SELECT doc_id, count(*) FILTER (repeated) AS n_repeat_words FROM covered GROUP BY ALL),
measured AS (
    SELECT doc_id, text, words, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN string_split(text, chr(10))
              IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed
            OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
            OR n_dup_lines > 2 AND 10 * n_dup_lines > 3 * len(lines)
            OR 10 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 3 * n_words
            OR 2 * len(regexp_extract_all(text, '\p{{Lu}}')) > word_chars
            OR 10 * len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[•‣▪*-]')]) > 9 * len(lines)
            OR 10 * len([l FOR l IN lines IF regexp_matches(l, '(…|\.\.\.)\r?$')]) > 3 * len(lines)
       ) AS kept
FROM measured"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32 + 1]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads"""

FILTER_ORDER_COUNTS = f"""
WITH texts AS ({_WORDS_QUERY}),
judged AS (
    SELECT doc_id, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts),
kinds AS (
    SELECT coalesce(lang, '') AS part, failed, quality, toxic, count(*) AS n
    FROM judged JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
fates AS (
    SELECT *, filter_order[step] AS name,
           coalesce([s for s in range(1, 6) if contains(failed, filter_order[s])][1], 6) AS goes
    FROM kinds, orders, range(1, 6) steps(step))
SELECT part, filter_order, step::INT AS step, sum(if(goes > step, n, 0))::BIGINT AS kept,
       sum(if(goes = step, n, 0))::BIGINT AS removed,
       sum(if(goes < step AND contains(failed, name), n, 0))::BIGINT AS redundant,
       sum(if(failed = name, n, 0))::BIGINT AS unique_fails,
       sum(if(goes = step AND quality = 1, n, 0))::BIGINT AS good_lost,
       sum(if(goes = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, name))::BIGINT AS shapley, name AS "filter"
FROM fates GROUP BY part, filter_order, fates.step, name"""

_TERMS_EXPR = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BEST_MATCHING_DOCUMENTS = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_EXPR} FROM documents) GROUP BY ALL),
asked AS (SELECT item_id, {_TERMS_EXPR} FROM (SELECT DISTINCT item_id, text FROM benchmark)),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS terms FROM counts),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, docs),
factors AS (
    SELECT doc_id, 25 + 75 * sum(tf)::BIGINT * docs // terms AS m
    FROM counts, corpus GROUP BY doc_id, docs, terms),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
