WITH first_headlines AS (
    SELECT published_at::DATE AS trade_date, list(headline ORDER BY published_at, article_id)[1:25] AS headlines
    FROM (SELECT DISTINCT * FROM news_articles)
    WHERE headline IS NOT NULL AND section IN ('Business', 'World', 'Technology', 'Opinion', 'Property')
    GROUP BY 1
), moves AS (
    SELECT trade_date, lead(index_value) OVER (ORDER BY trade_date) - index_value AS next_change,
        (SELECT coalesce(list(word), []) FROM lexicon WHERE is_stop) AS stopwords
    FROM index_prices
), days AS (
    SELECT trade_date, headlines, next_change, sign(next_change)::INT AS label,
        list_filter(
            list_transform(regexp_extract_all(array_to_string(headlines, ' '), '[A-Za-z]+'), lambda w: lower(w)),
            lambda w: NOT list_contains(stopwords, w)
        ) AS words,
        CASE WHEN trade_date < '2018-05-31' THEN 'train' WHEN trade_date >= '2018-06-01' THEN 'test' ELSE 'gap' END AS split
    FROM first_headlines JOIN moves USING (trade_date) WHERE next_change <> 0
)
SELECT trade_date, headlines, coalesce(array_to_string(words, ' '), '') AS document, next_change, label, split FROM days
