WITH dated AS (
    SELECT DISTINCT article_id, published_at::DATE AS news_date,
        CASE WHEN length(headline) > 3 THEN headline END AS headline
    FROM news_articles WHERE published_at IS NOT NULL
), scored AS (
    SELECT dated.*, coalesce(total, 0) AS s
    FROM dated LEFT JOIN (
        SELECT article_id, sum(valence) AS total
        FROM (SELECT article_id, unnest(regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+')) AS word FROM dated)
        JOIN lexicon USING (word) GROUP BY article_id
    ) USING (article_id)
), tokens AS (
    SELECT * FROM (
        SELECT news_date, s, unnest(words) AS word
        FROM (SELECT *, regexp_extract_all(lower(headline), '[\p{L}\p{N}_]+') AS words FROM scored)
    ) WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop)
), counts AS (
    SELECT date_trunc('quarter', news_date)::DATE AS quarter_start, if(s > 0, 'positive', 'negative') AS polarity,
        word, count(*) AS occurrences
    FROM tokens WHERE s <> 0 GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY quarter_start, polarity ORDER BY occurrences DESC, word)::INT AS word_rank
FROM counts QUALIFY word_rank <= 3000
