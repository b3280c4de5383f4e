WITH days AS (
    SELECT published_at::DATE AS news_date, list(headline ORDER BY published_at, article_id) AS listed
    FROM (SELECT DISTINCT article_id, published_at, section, headline FROM news_articles)
    WHERE published_at IS NOT NULL AND headline IS NOT NULL
        AND section IN ('Business', 'World', 'Technology', 'Opinion', 'Property')
    GROUP BY 1
)
SELECT news_date,
    listed[1] AS headline_1, listed[2] AS headline_2, listed[3] AS headline_3, listed[4] AS headline_4,
    listed[5] AS headline_5, listed[6] AS headline_6, listed[7] AS headline_7, listed[8] AS headline_8,
    listed[9] AS headline_9, listed[10] AS headline_10, listed[11] AS headline_11, listed[12] AS headline_12,
    listed[13] AS headline_13, listed[14] AS headline_14, listed[15] AS headline_15, listed[16] AS headline_16,
    listed[17] AS headline_17, listed[18] AS headline_18, listed[19] AS headline_19, listed[20] AS headline_20,
    listed[21] AS headline_21, listed[22] AS headline_22, listed[23] AS headline_23, listed[24] AS headline_24,
    listed[25] AS headline_25
FROM days
