WITH words AS (
    SELECT token AS word, token, token_id FROM {{build_vocabulary}} WHERE kind = 'word'
), encoded AS (
    SELECT
        sent_id,
        list(coalesce(token_id, 1) ORDER BY pos) AS ids,
        list(coalesce(token, '<unk>') ORDER BY pos) AS spellings
    FROM {{corpus_tokens}} LEFT JOIN words USING (word) GROUP BY sent_id
), sentences AS (
    SELECT
        sent_id,
        (row_number() OVER (ORDER BY sent_id) - 1) // 32 AS batch,
        coalesce(ids, []) AS ids,
        coalesce(spellings, []) AS decoded
    FROM tagged_sentences LEFT JOIN encoded USING (sent_id)
)
SELECT
    sent_id,
    batch,
    (row_number() OVER (PARTITION BY batch ORDER BY len(ids) DESC, sent_id) - 1)::INT AS slot,
    len(ids)::INT AS token_count,
    list_resize(ids, max(len(ids)) OVER (PARTITION BY batch), 0) AS word_ids,
    decoded
FROM sentences
