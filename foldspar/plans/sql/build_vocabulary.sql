WITH specials (kind, token, token_id, occurrences) AS (
    VALUES ('word', '<pad>', 0, 0), ('word', '<unk>', 1, 0), ('tag', '<pad>', 0, 0)
)
SELECT
    kind,
    token,
    row_number() OVER (PARTITION BY kind ORDER BY place) + (kind = 'word')::INT AS token_id,
    occurrences
FROM {{token_frequency}} ANTI JOIN specials USING (kind, token)
WHERE kind = 'tag' OR occurrences >= 3
UNION ALL
SELECT * FROM specials
