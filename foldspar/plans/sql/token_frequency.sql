SELECT *, row_number() OVER (PARTITION BY kind ORDER BY occurrences DESC, token) AS place
FROM (
    SELECT kind, token, count(*) AS occurrences
    FROM (
        SELECT unnest(['word', 'tag']) AS kind, unnest([word, tag]) AS token
        FROM {{corpus_tokens}}
    )
    GROUP BY kind, token
)
