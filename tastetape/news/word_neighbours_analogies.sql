WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), bad_news AS (
    SELECT word, embedding FROM tokens JOIN lexicon USING (word) QUALIFY sum(valence) OVER (PARTITION BY article_id) < 0
), terms AS (
    (
        SELECT word AS probe, word, 1 AS factor FROM bad_news WHERE embedding IS NOT NULL
        GROUP BY word ORDER BY count(*) DESC, word LIMIT 70
    )
    UNION ALL
    SELECT 'burger-fries+salsa', word, if(word = 'fries', -1, 1) FROM lexicon
    WHERE word IN ('burger', 'fries', 'salsa') AND embedding IS NOT NULL QUALIFY count(*) OVER () = 3
), axes AS (
    SELECT word, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS axis FROM lexicon
), similarities AS (
    SELECT probe, word, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity
    FROM axes JOIN (SELECT probe, axis, sum(factor * x) AS y FROM terms JOIN axes USING (word) GROUP BY ALL) USING (axis)
    GROUP BY ALL HAVING sum(x * x) > 0 AND sum(y * y) > 0
)
SELECT probe, row_number() OVER (PARTITION BY probe ORDER BY round(similarity, 9) DESC, word)::INT AS neighbour_rank,
    word AS neighbour, similarity
FROM similarities ANTI JOIN terms USING (probe, word) QUALIFY neighbour_rank <= 5
