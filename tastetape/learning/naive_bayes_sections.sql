WITH articles AS (SELECT DISTINCT * FROM news_articles), tokens AS (
    SELECT * FROM (
        SELECT article_id, section, published_at, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS words FROM articles)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), training AS (
    SELECT * FROM tokens WHERE section IS NOT NULL AND published_at < '2018-06-01'
), classes AS (
    SELECT section AS class, count(*) + (SELECT count(DISTINCT word) FROM training) AS size,
        (count(DISTINCT article_id) + 1) / sum(count(DISTINCT article_id) + 1) OVER () AS prior
    FROM training GROUP BY section
), options AS (
    SELECT article_id, section, word, unnest((SELECT list(class) FROM classes)) AS class
    FROM articles ANTI JOIN training USING (article_id)
    LEFT JOIN (SELECT article_id, word FROM tokens SEMI JOIN training USING (word)) USING (article_id)
), scores AS (
    SELECT article_id, section, class,
        ln(prior) + coalesce(sum(ln((coalesce(n, 0) + 1) / size)) FILTER (word IS NOT NULL), 0) AS score
    FROM options JOIN classes USING (class)
    LEFT JOIN (SELECT section AS class, word, count(*) AS n FROM training GROUP BY ALL) USING (class, word)
    GROUP BY article_id, section, class, prior
), posteriors AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY article_id) AS probability
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY article_id)) AS odds FROM scores)
)
SELECT article_id, section, class AS predicted, probability FROM posteriors
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(probability, 9) DESC, class) = 1
