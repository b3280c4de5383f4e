WITH versions AS (SELECT passage_id, 'true' AS side, markup FROM tagged_passages), pieces AS (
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
)
SELECT passage_id, token_no, token, label,
    CASE WHEN label = 'O' THEN 'O' WHEN lag(span) OVER w = span THEN 'I-' || label ELSE 'B-' || label END AS bio,
    CASE WHEN length(token) > 3 THEN left(token, 3) END AS prefix,
    CASE WHEN length(token) > 3 THEN right(token, 3) END AS suffix,
    regexp_matches(token, '^\p{Lu}') AS is_capitalised, len(regexp_extract_all(token, '[0-9]'))::INT AS digit_count,
    lag(token, 1, '<START>') OVER w || '_&_' || lead(token, 1, '<END>') OVER w AS context,
    min(token_no) OVER (PARTITION BY passage_id, token) AS first_mention_no,
    coalesce(last_value(nullif(label, 'O') IGNORE NULLS) OVER (
        PARTITION BY passage_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 'O') AS last_label
FROM tagged WINDOW w AS (PARTITION BY passage_id ORDER BY token_no)
