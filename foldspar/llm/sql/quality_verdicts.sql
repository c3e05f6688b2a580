-- What jobs.quality_verdicts returns under the default limits, in DuckDB's SQL.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, one, two, three) AS copies
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS one,
            unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM texts
    )
    WHERE three IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM windows, range(3) AS shifts(shift)
    WHERE copies > 1
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
        coalesce(nullif(regexp_replace(
            regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', '', 'g'), '\p{N}+', '0', 'g'
        ), ''), line) AS normalised
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS n
        FROM (SELECT *, string_split(body, chr(10)) AS parts FROM texts)
    )
), judged AS (
    SELECT *,
        count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS documents,
        count(DISTINCT doc_id) FILTER (size > 0) OVER (PARTITION BY source) AS host_documents,
        size > 0 AND documents >= 4 AND documents > least(100, 0.02 * host_documents) AS removed
    FROM lines
), cleaned AS (
    SELECT doc_id,
        count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(size) FILTER (removed), 0)::BIGINT AS n_removed_words,
        coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT removed), '') AS clean_text
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    n_removed_lines,
    n_removed_words,
    clean_text,
    n_words < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * n_words AS base_failed,
    n_removed_words > 0 AND n_words - n_removed_words < greatest(0.5 * n_words, 25) AS depleted,
    NOT (base_failed OR depleted) AS kept
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeated USING (doc_id)
