WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), lemmas AS (
    SELECT article_id, coalesce(lemma, word) AS word, row_number() OVER (PARTITION BY article_id ORDER BY place) AS p
    FROM tokens LEFT JOIN lexicon USING (word)
), pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_count, sum(1 / abs(a.p - b.p)) AS weight
    FROM lemmas a JOIN lemmas b USING (article_id) WHERE a.word <> b.word AND abs(a.p - b.p) <= 10 GROUP BY ALL
)
SELECT *, greatest(0, ln(
    weight * sum(weight) OVER () / (sum(weight) OVER (PARTITION BY word_a) * sum(weight) OVER (PARTITION BY word_b))
)) AS ppmi
FROM pairs QUALIFY word_a < word_b
