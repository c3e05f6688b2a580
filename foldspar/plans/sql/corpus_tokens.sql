-- One row per token that has a word and a tag.
SELECT sent_id, pos, lower(token.word) AS word, token.tag AS tag
FROM (
    SELECT sent_id, unnest(range(len(tokens))) AS pos, unnest(tokens) AS token
    FROM tagged_sentences
)
WHERE token.word IS NOT NULL AND token.tag IS NOT NULL
