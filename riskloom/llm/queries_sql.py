"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORD = r"[^\x20\x09-\x0D]+"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

QUALITY_VERDICTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body FROM documents),
split AS (
    SELECT *, regexp_extract_all(body, '{_WORD}') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD}')) AS lines
    FROM texts
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, body, len(lines) AS n_lines, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT (
        base_failed
        OR 20 * n_symbols > length(body)
        OR 5 * len(regexp_extract_all(body, '\p{{Lu}}')) > 2 * length(body)
        OR 3 * len(regexp_extract_all(body, '[0-9]')) > length(body)
        OR 3 * n_dup_lines > 2 * n_lines
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
    ) AS kept
FROM measured
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS span FROM benchmark),
item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM items WHERE span > 0
),
doc_windows AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS place,
        unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM docs, (SELECT DISTINCT span FROM items WHERE span > 0)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + span)) AS hit
    FROM doc_windows JOIN item_windows USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = f"""
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
),
placed AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages),
counted AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS holders FROM placed),
judged AS (
    SELECT *, regexp_matches(line, '{_WORD}') AND holders >= 3 AND holders / host_pages > 0.02 AS dropped FROM counted
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS rest,
        count(*) FILTER (dropped) AS n
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, coalesce(n, 0) AS n_lines_dropped FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
