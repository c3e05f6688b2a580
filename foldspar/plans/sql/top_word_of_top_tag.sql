SELECT
    tag,
    (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS tag_count,
    word,
    count(*) AS word_count
FROM {{corpus_tokens}}
GROUP BY tag, word
ORDER BY tag_count DESC, tag, word_count DESC, word
LIMIT 1
