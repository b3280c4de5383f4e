WITH versions AS (
    SELECT passage_id, 'true' AS side, markup FROM tagged_passages WHERE second_markup IS NOT NULL
    UNION ALL SELECT passage_id, 'predicted', second_markup FROM tagged_passages
), pieces AS (
    SELECT passage_id, side, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT *, string_split(regexp_replace(markup, '(<[^<> ]+>)', ' \1 ', 'g'), ' ') AS found FROM versions)
), marked AS (
    SELECT *, max(CASE WHEN is_tag THEN {'place': place, 'text': piece} END) OVER (
        PARTITION BY passage_id, side ORDER BY place
    ) AS tag
    FROM (SELECT *, regexp_full_match(piece, '<[^<> ]+>') AS is_tag FROM pieces WHERE piece <> '')
), tagged AS (
    SELECT passage_id, side, piece AS token, tag.place AS span,
        (row_number() OVER (PARTITION BY passage_id, side ORDER BY place) - 1)::INT AS token_no,
        CASE WHEN tag.text NOT LIKE '</%' THEN tag.text[2:-2] ELSE 'O' END AS label
    FROM marked WHERE NOT is_tag
), comparable AS (
    SELECT * FROM tagged WHERE passage_id IN (
        SELECT passage_id FROM tagged GROUP BY passage_id
        HAVING list(token ORDER BY token_no) FILTER (side = 'true')
            = list(token ORDER BY token_no) FILTER (side = 'predicted')
    )
), spans AS (
    SELECT passage_id, side, label, min(token_no) AS first_token, max(token_no) AS last_token,
        regexp_replace(string_agg(token, '' ORDER BY token_no), '[^\p{L}\p{N}_]', '', 'g') AS value
    FROM comparable WHERE label <> 'O' GROUP BY passage_id, side, label, span
), verdicts AS (
    SELECT side, label, bool_or(side = 'true') OVER (PARTITION BY passage_id, label, value) AS is_known,
        row_number() OVER (PARTITION BY passage_id, side, label ORDER BY first_token) AS place
    FROM spans
), scores AS (
    SELECT mode, coalesce(name, '(all)') AS label, count(*) FILTER (side = 'true') AS true_values,
        count(*) FILTER (side = 'predicted') AS predicted_values,
        count(*) FILTER (side = 'predicted' AND is_known) AS correct_values,
        coalesce(correct_values / nullif(predicted_values, 0), 0) AS precision_score,
        coalesce(correct_values / nullif(true_values, 0), 1) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1
    FROM (SELECT side, label AS name, is_known, unnest(if(place = 1, ['all', 'first'], ['all'])) AS mode FROM verdicts)
    GROUP BY mode, ROLLUP (name)
)
SELECT *, CASE WHEN label = '(all)' THEN avg(f1) FILTER (label <> '(all)') OVER (PARTITION BY mode) END AS macro_f1
FROM scores
