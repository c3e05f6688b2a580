WITH kept AS (
    SELECT doc_id, [
        word FOR word IN regexp_extract_all(coalesce(text, ''), '[^\t-\r\x{85}\pZ]+')
        IF word NOT IN ('the', 'of', 'and', 'is', 'le', 'la', 'de', 'der', 'die', 'el')
    ] AS words
    FROM documents
)
SELECT
    doc_id,
    lower(coalesce(array_to_string(words, ' '), '')) AS clean_text,
    len(words)::INT AS word_count
FROM kept
