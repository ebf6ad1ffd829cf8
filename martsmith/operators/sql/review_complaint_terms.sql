-- Words of reviews, and how much more often low scores come with them.
WITH r AS (
    SELECT review_id, order_id, min(review_score) AS score, any_value(list_distinct(regexp_extract_all(nfc_normalize(lower(
        coalesce(review_comment_title, '') || chr(10) || coalesce(review_comment_message, ''))), '\p{L}[\p{L}\p{M}]*'))) AS words
    FROM order_reviews GROUP BY 1, 2
), a AS (SELECT CAST(count(*) AS HUGEINT) AS n, CAST(count(*) FILTER (WHERE score IN (1, 2)) AS HUGEINT) AS low FROM r WHERE len(words) > 0),
w AS (
    SELECT word, count(*) AS n, count(*) FILTER (WHERE score IN (1, 2)) AS low FROM (SELECT unnest(words) AS word, score FROM r) GROUP BY 1
)
SELECT word, w.n AS reviews, w.low AS low_reviews,
       CASE WHEN a.low > 0 THEN CAST((200 * w.low * a.n + w.n * a.low) // (2 * w.n * a.low) AS DOUBLE) / 100 END AS lift
FROM w, a
