WITH lengths AS (
    SELECT len(tokens) AS n, min(len(tokens)) OVER () AS lo, max(len(tokens)) OVER () AS hi
    FROM tagged_sentences
), counts AS (
    SELECT if(lo = hi, 10, least(20 * (n - lo) // (hi - lo), 19)) AS bin, count(*) AS n
    FROM lengths GROUP BY 1
), bins AS (
    SELECT
        unnest(range(20)) AS bin,
        if(lo = hi, lo - 0.5, lo)::DOUBLE AS lo,
        greatest(hi - lo, 1) AS width
    FROM (SELECT DISTINCT lo, hi FROM lengths)
)
SELECT
    bin::INT AS bin,
    lo + bin * width / 20 AS lower_edge,
    lo + (bin + 1) * width / 20 AS upper_edge,
    coalesce(n, 0) AS sentence_count
FROM bins LEFT JOIN counts USING (bin)
